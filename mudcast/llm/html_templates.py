"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is an element's
role or a text block combined with its role, and its occurrence vector holds its count on each page of the
host. Frequent tokens with the same vector come from the same part of the template. Properly nested classes
form the template, its variable regions are the slots, and the slot with the most text is the article.

Pages that the template does not explain are regrouped by their infrequent elements, and inference is repeated
on each group until no groups remain. A layout therefore gets a template however small its share of the host is.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mudcast.llm.frames import (
    ColumnDict,
    ddl_to_arrow_schema,
    to_string_or_empty,
    map_text_batches,
    quoted,
    materialize,
    make_text_udf,
    unnest_with_results,
)
from mudcast.llm.html_pages import (
    AMBIGUOUS_TEXT_FRACTION,
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Element,
    ParsedPage,
)
from mudcast.operators.columns import union_all, with_column_evaluated_once

ROOT_TOKEN = 0
TEXT_TAG = "#text"
OCCURRENCE_SCHEMA = "group long, page int, token long, parent long, tag string, labelled boolean, position long, count long"
TEMPLATE_SCHEMA = (
    "group long, slots array<long>, fixed array<array<long>>, settled array<long>"
)


class TokenStats(NamedTuple):
    """Statistics for a frequent token, aggregated over a group's pages. ``vector`` hashes its occurrence vector.

    ``rare_weight`` is the portion of its weight that comes from infrequent child containers.
    """

    token: int
    parent: int
    tag: str
    labelled: bool
    pages: int
    vector: int
    most: int
    position: float
    weight: float
    rare_weight: float

    @property
    def equivalence(self) -> tuple[int, int]:
        return self.pages, self.vector


def _compute_content_weights(page: ParsedPage) -> Counter:
    """Return the weighted amount of candidate article text in each element's subtree."""
    weights = Counter()
    role_counts = Counter(element.role for element in page.elements)
    for block in page.blocks:
        weights[block.element] += block.weight
    for element in reversed(page.elements[1:]):
        is_repeated_container = (
            element.labelled
            and element.tag != "p"
            and role_counts[element.role] > role_counts[element.parent.role]
        )
        weights[element] *= AMBIGUOUS_TEXT_FRACTION if is_repeated_container else 1
        weights[element.parent] += weights[element]
    return weights


def _iter_token_occurrences(page: ParsedPage) -> Iterator[list]:
    """Iterate over a page's distinct tokens, each with its first position, count and total weight."""
    occurrences = {}
    weights = _compute_content_weights(page)

    def add_occurrence(
        token: int,
        parent: Element | None,
        tag: str,
        labelled: bool,
        position: int,
        weight: float,
    ) -> None:
        entry = occurrences.setdefault(
            token, [token, parent and parent.role, tag, labelled, position, 0, 0.0]
        )
        entry[-2] += 1
        entry[-1] += weight

    for element in page.elements:
        add_occurrence(
            element.role,
            element.parent,
            element.tag,
            element.labelled,
            element.position,
            weights[element],
        )
    for block in page.blocks:
        add_occurrence(
            block.token,
            block.element,
            TEXT_TAG,
            block.element.labelled,
            block.position,
            block.weight,
        )
    return iter(occurrences.values())


def _find_valid_equivalence_classes(
    tokens: dict[int, TokenStats],
) -> list[list[TokenStats]]:
    """Return the properly nested equivalence classes, outermost first, each sorted by token position.

    A text token is included only if its element is in the same class. A class is properly nested if the parents of
    its outermost elements all belong to a single class that is itself properly nested.
    """
    classes = defaultdict(list)
    for token in sorted(
        tokens.values(), key=lambda token: (token.position, token.token)
    ):
        if (
            token.tag != TEXT_TAG
            or tokens[token.parent].equivalence == token.equivalence
        ):
            classes[token.equivalence].append(token)
    child_keys = defaultdict(list)
    for key, members in classes.items():
        parent_keys = {
            tokens[token.parent].equivalence
            for token in members
            if token.token != ROOT_TOKEN
        } - {key}
        if len(parent_keys) == 1 and key != tokens[ROOT_TOKEN].equivalence:
            child_keys[parent_keys.pop()].append(key)
    valid_keys = [tokens[ROOT_TOKEN].equivalence]
    for key in valid_keys:
        valid_keys.extend(child_keys[key])
    return [classes[key] for key in valid_keys]


def _find_article_slots(
    tokens: dict[int, TokenStats], template_tokens: set[int]
) -> list[int]:
    """Descend the template while one container holds most of the variable text, keeping headings along the path."""
    weights = {token_id: token.weight for token_id, token in tokens.items()}
    children = defaultdict(list)
    for text_token in (
        token
        for token in tokens.values()
        if token.tag == TEXT_TAG and token.pages == tokens[token.parent].pages
    ):
        ancestor = text_token.parent
        while ancestor is not None:
            weights[ancestor] -= text_token.weight
            ancestor = tokens[ancestor].parent
    for token in tokens.values():
        if token.tag != TEXT_TAG and weights[token.token] > 0:
            children[token.parent].append(token)
    slots, queue = [], children[None]
    for slot in queue:
        slot_children = children[slot.token]
        containers = [
            child
            for child in slot_children
            if child.tag in LAYOUT_TAGS
            and child.most == 1
            and child.token in template_tokens
        ]
        headings = [child for child in slot_children if child.tag in HEADING_TAGS]
        residual_weight = weights[slot.token] - sum(
            weights[child.token]
            for child in slot_children
            if child.tag in LAYOUT_TAGS | HEADING_TAGS
        )
        # Unlabelled containers whose count varies between pages are treated as paragraphs.
        has_paragraphs = any(
            child.tag in ("div", "section")
            and not child.labelled
            and child.pages < slot.pages
            for child in slot_children
        )
        ranked, selected = (
            sorted(
                containers,
                key=lambda container: (-weights[container.token], container.token),
            ),
            [],
        )
        for container in ranked:
            # Containers whose combined page count fits within the slot's are treated as alternative layouts.
            if container.pages + sum(other.pages for other in selected) <= slot.pages:
                selected.append(container)
        is_dominant = sum(weights[container.token] for container in selected) > max(
            weights[slot.token] / 2, 4 * residual_weight
        )
        if slot.tag == "article" or has_paragraphs or not is_dominant:
            slots.append(slot.token)
        else:
            slots.extend(heading.token for heading in headings)
            queue.extend(selected)
    return slots


def infer_template(frequent_tokens: pa.Table) -> dict[str, list]:
    """Infer a group's article ``slots`` (as roles) and ``fixed`` text tokens (by class) from its frequent tokens.

    A page with one of the ``settled`` slots needs no further template; the other slots may contain nested layouts.
    """
    tokens = {
        row["token"]: TokenStats(**row)
        for row in frequent_tokens.select(TokenStats._fields).to_pylist()
    }
    classes = _find_valid_equivalence_classes(tokens)

    def is_fixed(token: TokenStats) -> bool:
        # Identical text in an unlabelled element on only some pages is more likely a duplicated article.
        if token.tag != TEXT_TAG or token.parent == ROOT_TOKEN:
            return False
        return (
            token.labelled or token.pages == tokens[tokens[token.parent].parent].pages
        )

    def is_settled(slot: TokenStats) -> bool:
        return (
            slot.tag == "article"
            or slot.tag in LAYOUT_TAGS - {"html", "body"}
            and 2 * slot.rare_weight <= slot.weight
        )

    fixed = [texts for members in classes if (texts := list(filter(is_fixed, members)))]
    template_tokens = {token.token for members in classes for token in members}
    slots = _find_article_slots(tokens, template_tokens)
    return {
        "slots": slots,
        "fixed": [[text.token for text in texts] for texts in fixed if slots],
        "settled": [slot for slot in slots if is_settled(tokens[slot])],
    }


def _drop_template_text(blocks: list[Block], fixed: list[list[int]]) -> list[Block]:
    """Drop the text blocks of each equivalence class whose tokens appear in template order on this page."""
    tokens = [block.token for block in blocks] if fixed else []
    first_positions = {
        token: position for position, token in reversed(list(enumerate(tokens)))
    }
    tokens_to_drop = set()
    for members in fixed:
        positions = [
            first_positions[token] for token in members if token in first_positions
        ]
        if positions == sorted(positions):
            tokens_to_drop.update(members)
    return (
        [block for block, token in zip(blocks, tokens) if token not in tokens_to_drop]
        if tokens_to_drop
        else blocks
    )


def _match_layout(page: ParsedPage, layouts: Iterable[dict]) -> dict | None:
    """Return the most specific layout whose markers match the page and that has a slot on it, if any."""
    roles = {element.role for element in page.elements}
    marker_path = None
    best_match = None
    for layout in layouts:
        markers = layout["markers"]
        if not markers or markers[:-1] == marker_path and markers[-1] in roles:
            marker_path = markers
            if not roles.isdisjoint(layout["slots"]):
                best_match = layout
            if not roles.isdisjoint(layout["settled"]):
                break
    return best_match


def extract_article_text(
    html: str,
    slots: list[int] | None,
    fixed: list[list[int]] | None,
    layouts: list[dict] | None = None,
) -> str:
    """Return the text in the page's article slots, falling back to its markup where the template is inconclusive."""
    page = ParsedPage(html)
    if layouts and (layout := _match_layout(page, layouts)):
        slots, fixed = layout["slots"], layout["fixed"]
    slot_roles = set(slots or ())
    if any(
        element.tag in ("article", "main") and element.is_content
        for element in page.elements
    ):
        # If a host's articles are duplicates, the only variable text may be an adjacent ad.
        slot_roles -= {element.role for element in page.elements if element.doubtful}
    region = page.within(lambda element: element.role in slot_roles)
    has_container = any(element.tag in LAYOUT_TAGS for element in region)
    slot_elements = {
        element
        for element in region
        if element.role in slot_roles and element.tag not in ("", "html", "body")
    }
    if slot_elements and any(element.doubtful for element in region):
        page.weigh_names(slot_elements)
    blocks = [
        block
        for block in _drop_template_text(page.blocks, fixed if slot_roles else [])
        if block.element.is_content
    ]
    if has_container:
        blocks = [block for block in blocks if block.element in region]
    weights = _compute_content_weights(page)
    total_weight = sum(block.weight for block in blocks)
    for tag in "article", "main":
        candidates = [
            element
            for element in page.elements
            if element.tag == tag and (element in region or not has_container)
        ]
        best = max(
            (element for element in candidates if element.is_content),
            key=weights.__getitem__,
            default=None,
        )
        if best:
            article_elements = page.within(
                lambda element: element is best
                or element.role in slot_roles
                and element.tag in HEADING_TAGS
            )
            if (
                3
                * sum(
                    block.weight
                    for block in blocks
                    if block.element in article_elements
                )
                >= total_weight
            ):
                return "\n".join(
                    block.text for block in blocks if block.element in article_elements
                )
    is_narrowed = (
        has_container
        and not any(element.tag == "body" for element in region)
        and ROOT_TOKEN not in slot_roles
    )
    return "\n".join(
        block.text
        for block in blocks
        if is_narrowed or 2 * block.linked <= len(block.text)
    )


def _decode_html(html: pa.Array) -> Iterator[str]:
    return (
        page.decode(errors="replace")
        for page in html.cast(pa.large_binary()).to_pylist()
    )


def _hash_host(url: Column) -> Column:
    return xxhash64(
        lower(
            regexp_extract(
                to_string_or_empty(url),
                r"^(?:(?:[^:/?#]+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
                1,
            )
        )
    )


def _find_frequent_tokens(pages_df: DataFrame, min_pages: int) -> DataFrame:
    """Return statistics for the tokens that occur on at least ``min_pages`` pages of a group."""
    ddl = f"{OCCURRENCE_SCHEMA}, weight double"
    column_names = ddl_to_arrow_schema(ddl).names

    def tokenise_batch(batch: pa.RecordBatch) -> ColumnDict:
        pages = zip(
            batch["group"].to_pylist(),
            batch["page"].to_pylist(),
            _decode_html(batch["text"]),
        )
        rows = [
            (group, page, *entry)
            for group, page, html in pages
            for entry in _iter_token_occurrences(ParsedPage(html))
        ]
        return dict(zip(column_names, zip(*rows)))

    return materialize(
        map_text_batches(
            pages_df.select("group", F.hash("text").alias("page"), "text"),
            tokenise_batch,
            ddl,
        )
        .groupBy("group", "token", "parent", "tag", "labelled")
        .agg(
            count("*").alias("pages"),
            F.sum(F.hash("page", "count")).alias("vector"),
            F.max("count").alias("most"),
            avg("position").alias("position"),
            F.sum("weight").alias("weight"),
        )
        .where(col("pages") >= min_pages)
    )


def _infer_group_templates(
    tokens_df: DataFrame, min_support: float
) -> tuple[DataFrame, DataFrame]:
    """Return each group's template and the element tokens excluded from it for being below ``min_support``."""
    schema = ddl_to_arrow_schema(TEMPLATE_SCHEMA)

    def infer_group_template(frequent_tokens: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                {
                    "group": frequent_tokens["group"][0].as_py(),
                    **infer_template(frequent_tokens),
                }
            ],
            schema,
        )

    group_sizes_df = tokens_df.where(col("token") == ROOT_TOKEN).select(
        "group", col("pages").alias("group_pages")
    )
    joined_df = tokens_df.join(group_sizes_df, "group")
    is_frequent = col("pages") >= min_support * col("group_pages")
    rare_df = materialize(joined_df.where(~is_frequent & (col("tag") != TEXT_TAG)))
    containers_by_parent = rare_df.where(col("tag").isin(*sorted(LAYOUT_TAGS))).groupBy(
        "group", col("parent").alias("token")
    )
    rare_weights_df = containers_by_parent.agg(F.sum("weight").alias("rare_weight"))
    frequent_df = materialize(
        joined_df.where(is_frequent)
        .join(rare_weights_df, ["group", "token"], "left")
        .fillna(0, "rare_weight")
    )
    return (
        materialize(
            frequent_df.groupBy("group").applyInArrow(
                infer_group_template, TEMPLATE_SCHEMA
            )
        ),
        rare_df,
    )


def _regroup_unresolved_pages(
    pages_df: DataFrame, templates_df: DataFrame, rare_df: DataFrame, min_pages: int
) -> DataFrame:
    """Assign each page without a settled slot to a new group, keyed by its rare element most common among such pages.

    Only the assignments, keyed by page hash, are materialized; the page HTML never is.
    """

    def get_unresolved_roles(html: pa.Array, settled: pa.Array) -> ColumnDict:
        page_roles = (
            {element.role for element in ParsedPage(page).elements}
            for page in _decode_html(html)
        )
        return {
            "roles": [
                list(roles) * roles.isdisjoint(slots)
                for roles, slots in zip(page_roles, settled.to_pylist())
            ]
        }

    candidates_df = pages_df.join(
        templates_df.join(rare_df.select("group").distinct(), "group"), "group"
    )
    roles = make_text_udf(get_unresolved_roles, "roles array<long>")("text", "settled")[
        "roles"
    ]
    unresolved_df = with_column_evaluated_once(candidates_df, "roles", roles).where(
        size("roles") > 0
    )
    page_tokens_df = materialize(unresolved_df.select("group", "id", "roles")).select(
        "group", "id", explode("roles").alias("token")
    )
    token_counts_df = (
        page_tokens_df.groupBy("group", "token")
        .count()
        .where(col("count") >= min_pages)
    )
    markers_df = page_tokens_df.join(
        materialize(token_counts_df.join(rare_df, ["group", "token"], "left_semi")),
        ["group", "token"],
    )
    assignments_df = materialize(
        markers_df.groupBy("group", "id").agg(
            F.max(struct("count", "token")).alias("marker")
        )
    )
    return (
        pages_df.drop("marker")
        .join(assignments_df, ["group", "id"])
        .withColumns(
            {
                "group": xxhash64("group", "marker.token"),
                "markers": array_append("markers", col("marker.token")),
            }
        )
    )


def infer_host_templates(
    df: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 3,
    min_support: float = 0.1,
) -> DataFrame:
    """Infer a template for each host, and each of its less common ``layouts``, with at least ``min_pages`` pages.

    A token is frequent if it occurs on at least ``min_pages`` pages and a ``min_support`` fraction of its group's
    pages. Regardless of group size, a template is therefore inferred from at most ``1 / min_support`` pages' worth
    of tokens. The initial groups are the hosts. Each subgroup has less than ``min_support`` of its parent group's
    pages and is identified by its ``markers``, the path of rare elements that led to it. ``layouts`` is null for a
    host with a single template.
    """
    url = col(quoted(url_col))
    html = to_string_or_empty(col(quoted(html_col)))
    pages_df = df.where(url.isNotNull() & (html != "")).select(
        _hash_host(url).alias("host"), html.alias("text")
    )
    empty_markers = array().cast("array<long>")
    pages_df = pages_df.withColumns(
        {"group": col("host"), "markers": empty_markers, "id": xxhash64("text")}
    )
    templates_df, rare_df = _infer_group_templates(
        _find_frequent_tokens(pages_df, min_pages), min_support
    )
    layout_dfs = [
        templates_df.withColumns(
            {"host": col("group"), "markers": empty_markers, "marker": lit(None)}
        )
    ]
    while (
        not rare_df.isEmpty()
        and not (
            pages_df := _regroup_unresolved_pages(
                pages_df, templates_df, rare_df, min_pages
            )
        ).isEmpty()
    ):
        templates_df, rare_df = _infer_group_templates(
            _find_frequent_tokens(pages_df, min_pages), min_support
        )
        layout_dfs.append(
            templates_df.join(pages_df.drop("text", "id").distinct(), "group")
        )
    # Sort layouts by depth, outermost first, then by the marker priority used to assign pages to groups.
    layout = struct("markers", "slots", "fixed", "settled").alias("layout")
    sorted_layouts = sort_array(
        collect_list(struct(-size("markers"), "marker", layout)), asc=False
    )["layout"]
    hosts_df = (
        union_all(layout_dfs).groupBy("host").agg(sorted_layouts.alias("layouts"))
    )
    layouts = col("layouts")
    root_layout_cols = (layouts[0][name].alias(name) for name in ("slots", "fixed"))
    return hosts_df.select(
        "host", *root_layout_cols, when(size(layouts) > 1, layouts).alias("layouts")
    )


def extract_main_text(
    df: DataFrame,
    templates_df: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each row's article as ``text``, one block per line, with HTML entities decoded and whitespace collapsed.

    ``templates_df`` is the output of ``infer_host_templates`` and is inferred from ``df`` by default. Template text
    and everything outside the article slot are dropped, as are menus, ads, forms and comments within the slot that
    can be identified from their markup. The slot itself is never removed because of its class or id. Pages without
    a URL or a template are processed using markup heuristics alone.

    Null or empty HTML yields an empty string, and long HTML is never truncated. Duplicate rows get the same text,
    and ties between equally weighted slots are broken deterministically. An existing ``text`` column is overwritten,
    all other columns are preserved, and an empty input yields an empty DataFrame.
    """

    def extract_batch(html: pa.Array, *template_cols: pa.Array) -> ColumnDict:
        rows = zip(_decode_html(html), *template_cols)
        return {
            "text": [
                extract_article_text(page, *(field.as_py() for field in fields))
                for page, *fields in rows
            ]
        }

    host_templates_df = materialize(
        infer_host_templates(df, url_col, html_col)
        if templates_df is None
        else templates_df
    )
    keyed_df = df.select(
        struct("*").alias("row"), _hash_host(col(quoted(url_col))).alias("host")
    )
    text = make_text_udf(extract_batch, "text string")(
        to_string_or_empty(col("row")[html_col]), "slots", "fixed", "layouts"
    )["text"]
    return unnest_with_results(
        with_column_evaluated_once(
            keyed_df.join(host_templates_df, "host", "left"), "text", text
        ),
        "text",
    )
