"""Parse a possibly malformed HTML page into block-level elements with role hashes and text blocks."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Set
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from html import unescape
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
LAYOUT_TAGS = _name_set(
    "article body center div form html main section table tbody td tr"
)
BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | _name_set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    )
    | _name_set("header hgroup legend li menu nav ol p pre summary tfoot th thead ul")
)
BREAK_TAGS = _name_set("br hr")
VOID_TAGS = _name_set("area base col embed img input link meta param source track wbr")
RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer header menu nav object select svg template"
)
TABLE_PART_TAGS = _name_set("caption tbody td tfoot th thead tr")
CODE_TAGS = _name_set("code kbd pre samp")
CONTROL_TAGS = _name_set("button iframe input ins select textarea")
# ARIA roles that mark an element as boilerplate.
BOILERPLATE_ROLES = _name_set(
    "alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Maps a start tag to the innermost open blocks it implicitly closes. Any block start tag also closes an innermost <p>.
IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Keywords in a class or id that suggest the element is boilerplate.
BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor "
    "sponsored subscribe widget"
)
# Neutral keywords that only describe an element's position or structure.
CONTAINER_WORDS = _name_set(
    "area articles bar block body bottom box btn button buttons container form global icons inner item items left link "
    "links list main outer page panel posts primary reader right secondary section site slot stories thread top unit "
    "user wrap wrapper"
)
# Weight multiplier for likely boilerplate, such as text in a repeated container or one with a boilerplate class or id.
AMBIGUOUS_TEXT_FRACTION = 0.1

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
SELF_CLOSING_PATTERN = re.compile(r"""[\s"']?/""")
STATE_CLASS_PATTERN = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
NAME_WORD_PATTERN = re.compile(r"[a-z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
DIGITS_PATTERN = re.compile(r"\d+")


def hash_token(seed: int, text: str) -> int:
    """Hash ``text`` to a non-negative long, using ``seed`` to identify its context in the page."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class BoilerplateSignal(IntEnum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = 0
    HINTED = 1  # part of a class or id matches a boilerplate keyword
    NAMED = 2  # a whole class or id matches, or the element is a form
    DECLARED = 3  # boilerplate tag or ARIA role, or the element is hidden


NAME_BASED_SIGNALS = frozenset({BoilerplateSignal.HINTED, BoilerplateSignal.NAMED})


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``role`` hashes the tags and labels on its DOM path, so it is stable across similar pages.

    ``furniture`` flags explicit boilerplate (within a ``DECLARED`` element), and ``doubtful`` flags suspected
    boilerplate (within an element classified as such by its class or id).
    """

    tag: str
    parent: "Element | None"
    role: int
    position: int
    labelled: bool = False
    sign: BoilerplateSignal = BoilerplateSignal.NONE
    furniture: bool = False
    doubtful: bool = False

    @property
    def is_content(self) -> bool:
        return not (self.furniture or self.doubtful)


class Block(NamedTuple):
    """A line of decoded text, with its innermost enclosing block ``element`` and its link character count."""

    element: Element
    position: int
    text: str
    linked: int

    @property
    def token(self) -> int:
        return hash_token(self.element.role + 1, self.text)

    @property
    def plain(self) -> int:
        """The number of non-link characters, or 0 for explicit boilerplate."""
        return 0 if self.element.furniture else max(len(self.text) - self.linked, 0)

    @property
    def weight(self) -> float:
        return self.plain * (AMBIGUOUS_TEXT_FRACTION if self.element.doubtful else 1)


def _classify_name(name: str) -> BoilerplateSignal:
    words = set(NAME_WORD_PATTERN.findall(name))
    if words.isdisjoint(BOILERPLATE_WORDS) or STATE_CLASS_PATTERN.match(name):
        return BoilerplateSignal.NONE
    return (
        BoilerplateSignal.HINTED
        if words - BOILERPLATE_WORDS - CONTAINER_WORDS
        else BoilerplateSignal.NAMED
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, BoilerplateSignal]:
    """Return an element's label (its first class, id or ARIA role, without digits) and its boilerplate signal."""
    if (
        tag in ("html", "body", "main")
        or not attributes
        and tag != "form"
        and tag not in BOILERPLATE_TAGS
    ):
        return "", BoilerplateSignal.NONE
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    label = DIGITS_PATTERN.sub("", "".join(names[:1]))
    is_hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    if tag in BOILERPLATE_TAGS or is_hidden or attrs.get("role") in BOILERPLATE_ROLES:
        return label, BoilerplateSignal.DECLARED
    max_signal = (
        BoilerplateSignal.NONE
        if tag in HEADING_TAGS
        else (
            BoilerplateSignal.HINTED
            if tag in TABLE_PART_TAGS or tag in CODE_TAGS
            else BoilerplateSignal.NAMED
        )
    )
    return label, (
        BoilerplateSignal.NAMED
        if tag == "form"
        else min(
            max(map(_classify_name, names), default=BoilerplateSignal.NONE), max_signal
        )
    )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class ParsedPage:
    """A page's block-level ``elements`` (root first) and text ``blocks``, both in document order.

    ``controlled`` holds the elements that directly contain a form control or an iframe.
    """

    def __init__(self, html: str):
        self.elements = [Element("", None, 0, 0)]
        self.blocks = []
        # _open is the stack of open block elements; _nesting has (tag, inside a link, signal) for every open element.
        self._open = [self.elements[0]]
        self._nesting = [("", False, BoilerplateSignal.NONE)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._siblings = Counter()
        self.controlled = set()
        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            (closing, tag, attributes), position = match.groups(""), match.end()
            tag = tag.lower()
            if tag in CONTROL_TAGS:
                self.controlled.add(self._open[-1])
            if tag in BREAK_TAGS:
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not SELF_CLOSING_PATTERN.fullmatch(
                attributes[-2:]
            ):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif tag in BLOCK_TAGS:
                self._open_block(tag, attributes)
            elif (
                tag
                and tag not in VOID_TAGS
                and not SELF_CLOSING_PATTERN.fullmatch(attributes[-2:])
            ):
                self._open_inline(tag, attributes)
        self._text(html[position:])
        self._end_block()
        self._spread_furniture()
        self.weigh_names()

    def _text(self, text: str) -> None:
        _, in_link, signal = self._nesting[-1]
        if text and signal < BoilerplateSignal.NAMED:
            self._pieces.append(unescape(text))
            self._linked += in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._open[-1],
                        len(self.elements) + len(self.blocks),
                        text,
                        self._linked,
                    )
                )
            self._pieces, self._linked = [], 0

    def _open_inline(self, tag: str, attributes: str) -> None:
        (_, in_link, inherited_signal), (_, signal) = self._nesting[
            -1
        ], _classify_element(tag, attributes)
        # Inside code, class names such as "comment" come from syntax highlighting and do not indicate boilerplate.
        if signal == BoilerplateSignal.NAMED and any(
            self._open_tags[code_tag] for code_tag in CODE_TAGS
        ):
            signal = BoilerplateSignal.NONE
        self._nesting.append(
            (tag, in_link or tag == "a", max(inherited_signal, signal))
        )
        self._open_tags[tag] += 1

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            innermost_tag := self._open[-1].tag
        ) == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost_tag)
        (label, signal), parent = _classify_element(tag, attributes), self._open[-1]
        role = hash_token(parent.role, f"{tag} {label}")
        if tag in LAYOUT_TAGS and not label:
            # Unlabelled layout siblings can only be distinguished by their index.
            self._siblings[parent, role] += 1
            role = hash_token(role, str(self._siblings[parent, role]))
        _, in_link, inherited_signal = self._nesting[-1]
        # Blocks inherit the signal of an enclosing inline element, and it is then evaluated as if it were their own.
        signal = max(signal, inherited_signal)
        self.elements.append(
            Element(
                tag,
                parent,
                role,
                len(self.elements) + len(self.blocks),
                bool(label),
                signal,
            )
        )
        self._open.append(self.elements[-1])
        self._nesting.append(
            (
                tag,
                in_link,
                (
                    inherited_signal
                    if inherited_signal == BoilerplateSignal.DECLARED
                    else BoilerplateSignal.NONE
                ),
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._nesting.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._end_block()
                self._open.pop()

    def _spread_furniture(self) -> None:
        """Flag ``DECLARED`` subtrees as explicit boilerplate, except main content wrappers and article headings."""
        article_elements = self.within(lambda element: element.tag == "article")
        h1_ancestors = _with_ancestors(
            element for element in self.elements if element.tag == "h1"
        )
        content_roots = (
            node
            for node in self.elements
            if node.tag == "main" or node.tag == "article" and node in h1_ancestors
        )
        self._wrappers, header_elements = _with_ancestors(content_roots), set()
        for element in self.elements[1:]:
            if (
                element.parent in header_elements
                or element.tag == "header"
                and not element.parent.furniture
            ):
                header_elements.add(element)
            is_exempt = (
                element in self._wrappers
                or element.tag in HEADING_TAGS
                and element in article_elements
                and element in header_elements
            )
            element.furniture = (
                element.sign == BoilerplateSignal.DECLARED or element.parent.furniture
            ) and not is_exempt

    def weigh_names(self, slots: Set[Element] = frozenset()) -> None:
        """Flag suspected boilerplate (``doubtful``) by class or id, exempting ``slots``, their ancestors and title."""
        if not any(
            element.sign in NAME_BASED_SIGNALS and not element.furniture
            for element in self.elements
        ):
            return
        classifier = _BoilerplateNameClassifier(self, slots)
        exempt_elements = self._wrappers | _with_ancestors(slots)
        for element in self.elements[1:]:
            is_suspect = (
                element.parent.doubtful
                or element.sign in NAME_BASED_SIGNALS
                and classifier.gives_away(element)
            )
            element.doubtful = is_suspect and element not in exempt_elements
        for heading in classifier.headings[:1]:
            if heading.doubtful and heading.tag == "h1":
                heading.doubtful = not any(
                    node.tag == "article" or node in slots
                    for node in _with_ancestors([heading])
                )

    def within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate``, along with their descendants."""
        selected = set()
        for element in self.elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected


class _BoilerplateNameClassifier:
    """Checks class- and id-based boilerplate signals against the distribution of text on the page."""

    def __init__(self, page: ParsedPage, slots: Set[Element]):
        self.page, self.slots = page, slots
        self.blocks = [block for block in page.blocks if not block.element.furniture]
        self.plain = self._totals(attrgetter("plain"))
        self.major = {
            element
            for element in page.elements
            if 2 * self.plain[element] > self.plain[page.elements[0]]
        }

    def _totals(self, metric: Callable[[Block], int]) -> dict[Element, int]:
        totals = dict.fromkeys(self.page.elements, 0)
        for block in self.blocks:
            totals[block.element] += metric(block)
        for element in reversed(self.page.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    @cached_property
    def aside(self) -> set[Element]:
        """``NAMED`` elements that contain at most half of the page's text, and their descendants."""
        return self.page.within(
            lambda element: element.sign == BoilerplateSignal.NAMED
            and element not in self.major
        )

    @cached_property
    def headings(self) -> list[Element]:
        return sorted(
            (
                block.element
                for block in self.blocks
                if block.element.tag in HEADING_TAGS
            ),
            key=attrgetter("tag"),
        )

    @cached_property
    def titled(self) -> set[Element]:
        """The highest-level heading that is not in ``aside``, and its ancestors."""
        return _with_ancestors(
            [heading for heading in self.headings if heading not in self.aside][:1]
        )

    @cached_property
    def suspicious(self) -> set[Element]:
        """Elements that are link-heavy, contain controls, repeat with labelled children or are outside the main text."""
        page = self.page
        title_path = self.titled
        link_chars = self._totals(attrgetter("linked"))
        role_counts = Counter(node.role for node in page.elements)
        title_position = max((node.position for node in title_path), default=0)
        repeated = {
            node
            for node in page.elements[1:]
            if role_counts[node.role] > role_counts[node.parent.role]
        }
        articles = (
            {node for node in page.elements if node.tag == "article"}
            - repeated
            - self.aside
        )
        # The main text is in the articles and slots. Without slots, use the innermost container of the title and most text.
        containers = [
            node
            for node in self.major
            if node.tag != "p" and (node in title_path or not title_path)
        ]
        content_roots = articles | (
            self.slots or set(sorted(containers, key=attrgetter("position"))[-1:])
        )
        main_content = {
            node
            for node in page.within(content_roots.__contains__)
            if node.position > title_position
        }
        suspects = {
            node
            for node in page.elements
            if link_chars[node] >= self.plain[node] or node not in main_content
        }
        suspects |= _with_ancestors(page.controlled) | repeated & {
            node.parent for node in page.elements if node.labelled
        }
        return suspects - title_path - self.major - _with_ancestors(articles)

    def gives_away(self, element: Element) -> bool:
        """Return whether an element's class or id identifies it as boilerplate.

        A ``NAMED`` signal is sufficient unless the element starts the page's text and contains most of it.
        A ``HINTED`` signal also requires the element to be in ``suspicious``.
        """
        if element.sign == BoilerplateSignal.HINTED:
            return element in self.suspicious
        if (
            element not in self.major
            or element not in self.titled
            and element.tag != "form"
        ):
            return True
        preceding_blocks = (
            block for block in self.blocks if block.position < element.position
        )
        return (
            2
            * sum(
                block.plain
                for block in preceding_blocks
                if block.element not in self.aside
            )
            > self.plain[element]
        )
