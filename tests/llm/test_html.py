"""Tests for main text extraction, using synthetic sites with known article text."""

import pytest

from mudcast.llm import queries
from mudcast.llm.html_templates import extract_main_text, extract_article_text
from tests.llm.texts import normalise_row_order, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"

# The last three layouts have no semantic markup to identify the element that contains the article.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav><a href=/>{junk}</a></nav><div class='ad'>{junk}</div>"
    "<article><h1>{title}</h1>{body}<section id=comments><p>{junk}</p></section></article><footer>{junk}</footer>",
    "labelled": "<div class=q>We use biscuits.</div><div class=r><div class=s>{junk}</div><div class=t><h2>{title}</h2>"
    "<div class=u>{body}<div class=v>Tell a friend!</div></div>{posts}</div></div><div class=w>{junk}</div>",
    "bare": "<div>Welcome</div><div><div>{junk}</div><div><h1>{title}</h1>{body}</div></div><div>Goodbye</div>",
    "table": "<table><tr><td>Banner</td></tr><tr><td><a href=/>{junk}</a><td><h3>{title}</h3>{body}<td>{junk}</table>",
}

# Articles whose markup uses a tag, class or id that usually indicates boilerplate. {last} is the article's last line.
MISLEADING_LAYOUTS = [
    "<div class=content-sidebar-wrap><div class=q><h1>{title}</h1>{body}<p>{last}</div><div class=sidebar>{junk}</div>",
    "<article class='post comments-open'><h2>{title}</h2>{body}<p>{last}</p>{comments}</article>",
    "<form><div class=menu>{junk}</div><div><h1>{title}</h1>{body}{advert}<p>{last}</div><input name=q></form>",
    "<article><h1>{title}</h1>{body}{advert}<section id=related-work><p>{last}</section>{comments}</article>",
    "<article><div class=entry-header><h1>{title}</h1></div>{body}<p>{last}<form>{junk}<input></form></article>",
    "<article><h1>{title}</h1>{body}<table><tr class=header><th>{last}</table>{advert}</article>",
    "<h1>{title}</h1>{body}<pre><span class=hljs-comment><span class=comment>{last}</span></span></pre>{comments}",
    "<div class=cookie-bar>{junk}</div><div class=widget><h2>{title}</h2>{body}<p>{last}</p>{advert}</div>{comments}",
    "<article><div class=header><h1>{title}</h1>{junk}</div>{body}<p>{last}<div class=x-share-y><a>{junk}</article>",
]


def page(rng, layout, *last_lines):
    title = generate_text(rng, 4)
    lines = [*(generate_text(rng, 40) for _ in range(rng.randrange(2, 6))), *last_lines]
    posts = "".join(
        f"<div class=x><p>{generate_text(rng, 40)}</p></div>"
        for _ in range(rng.randrange(5))
    )
    body = "".join(f"<p>{line}</p>" for line in lines)
    html = LAYOUTS[layout].format(
        junk=generate_text(rng, 15), title=title, body=body, posts=posts
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *lines]
    )


def test_per_host_templates_extract_only_article_text(frame, pick):
    cases = [
        (f"https://{layout}.example/{i}", *page(pick, layout))
        for layout in LAYOUTS
        for i in range(12)
    ]
    cases += [
        ("http://Mixed.example:80/", *page(pick, layout))
        for layout in 10 * ["labelled", "table"]
    ]
    cases += [
        ("http://lines.example", *page(pick, "bare", "A line that every article has."))
        for _ in range(5)
    ]
    cases += 4 * [("http://copies.example", *page(pick, "semantic"))]
    html, text = page(pick, "semantic")
    cases += [
        (
            "http://ads.example",
            html.replace("'ad'>", f"'ad'>{generate_text(pick, 30)}"),
            text,
        )
        for _ in range(4)
    ]
    cases += [
        ("http://alone.example", *page(pick, "semantic")),
        (None, *page(pick, "semantic", generate_text(pick, 300_000))),
    ]
    cases += [
        ("https://bare.example", None, ""),
        ("https://bare.example", "", ""),
        ("https://bare.example", "x", "x"),
    ]
    pages_df = frame(
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    actual = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS host", "3 AS slots")
    ).drop("url", "html")
    assert normalise_row_order(actual) == normalise_row_order(
        (page_id, 2, 3, case[2]) for page_id, case in enumerate(cases)
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_learns_templates_for_rare_layouts_within_a_host(frame, pick):
    def make_themed_page(theme, wrapper=""):
        html, text = page(pick, "labelled")
        return (
            html.replace("class=", f"class={theme}-").replace(
                "<body>", f"<body>{wrapper}"
            ),
            text,
        )

    layouts = 500 * ["labelled"] + 40 * ["table"] + 3 * ["bare"]
    cases = [("http://large.example", *page(pick, layout)) for layout in layouts]
    cases += [
        ("http://themes.example", *make_themed_page(theme))
        for theme in 3 * "abcdefghijkl"
    ]
    cases += [
        ("http://wrapped.example", *make_themed_page(theme, "<div class=page>"))
        for theme in 3 * "abcdefghijkl"
    ]
    cases += [("http://nested.example", *make_themed_page("a")) for _ in range(500)]
    cases += [
        ("http://nested.example", *make_themed_page(theme, "<div class=blog>"))
        for theme in 40 * "b" + 3 * "c"
    ]
    pages_df = frame(
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    actual = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    mismatched_urls = [
        url for page_id, (url, _, text) in enumerate(cases) if actual[page_id] != text
    ]
    assert len(mismatched_urls) == 0


def test_preserves_articles_with_boilerplate_like_markup_with_or_without_a_template(
    spark, frame, pick, tmp_path
):
    pages, expected = [], []
    for layout_index, layout in enumerate(MISLEADING_LAYOUTS):
        for url in [None, *20 * [f"https://site{layout_index}.example"]]:
            title = generate_text(pick, 4)
            last_line = f"é😀 {generate_text(pick, 9)}"
            lines, advert = [
                generate_text(pick, 40) for _ in range(pick.randrange(4, 7))
            ], generate_text(pick, 9)
            comments = "".join(
                f"<div class=comment>{generate_text(pick, 60)}</div>"
                for _ in range(pick.randrange(3))
            )
            boilerplate = {
                "comments": f"<div id=comments>{comments}</div>",
                "advert": f"<p class=ad-slot>{advert}</p>",
            }
            body = "".join(f"<p>{line}</p>" for line in lines)
            text = "\n".join([title, *lines, last_line])
            html = layout.format(
                title=title,
                body=body,
                last=last_line,
                junk=generate_text(pick, 15),
                **boilerplate,
            )
            expected.append((len(pages), url, text, len(text)))
            pages.append((len(pages), url, f"<html><body>{html}"))
    frame(pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        sorted(map(tuple, queries.page_texts(spark, str(tmp_path)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;&#65;&#x1F600;&copy<b>c</b> <i>d</i></p><p></p>e<br>f",
            "a b &A😀©c d\ne\nf",
        ),
        (
            "<p><b>open<br><p>next</i></p></div>1 < 2 &lt;p&gt; &am",
            "open\nnext\n1 < 2 <p> &am",
        ),
        (
            "<script>'</p><p>x'</script><!-- <p>x --><STYLE>p{}</Style><p title='>'>kept<!-- open",
            "kept",
        ),
        (
            "<ul><li>one<li>two</ul><form><p>no</form><p hidden>no<p>a<button>no</button>b",
            "one\ntwo\nab",
        ),
        (
            "<div>teaser</div><article><header><h1>Title</h1>by X</header><p>Body<aside>no</aside>",
            "Title\nBody",
        ),
        (
            "<form><div class='sidebar-layout'><main><p>Body</p></main></div></form>",
            "Body",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/>About</a></div><p>Some <a href=/>linked</a> prose",
            "Some linked prose",
        ),
        (
            "<div id=header><h1>Site</h1></div><div class=widget><h2>Title</h2>The body</div>",
            "Title\nThe body",
        ),
        (
            "<article class=comments-open>Body<form><input></form></article><p class=comment>A longer comment",
            "Body",
        ),
        (
            "<h1>Title</h1>Body<div id=comments><h3>Comments</h3>Far longer than the article</div>",
            "Title\nBody",
        ),
        ("<nav>Home</nav><div class=cookie-banner>Nothing but a notice</div>", ""),
        (20_000 * "<div><b>" + "deep" + 20_000 * "</i>", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_text_without_a_template(html, text):
    assert extract_article_text(html, None, None) == text
