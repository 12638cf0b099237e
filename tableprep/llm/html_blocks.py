"""Parse an HTML page into visible text blocks and their enclosing elements.

Real pages have missing and misnested end tags, so the parser follows HTML's main error recovery
rules and accepts any input. Run time is linear in the length of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML elements, grouped by their role in text layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_ELEMENTS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption table caption thead tbody tfoot "
    "tr td th hgroup details summary".split()
)
LAYOUT_ELEMENTS = frozenset(
    "div center section article main header footer nav aside menu form fieldset dialog".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_NON_TEXT_ELEMENTS = frozenset(
    "template svg canvas object audio video select button label".split()
)
_FORM_CONTROLS = frozenset("input select textarea button".split())
# Class name keywords that identify ads.
AD_KEYWORDS = frozenset(
    "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored".split()
)
_DOCUMENT_ELEMENTS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_BLOCK_ELEMENTS = TEXT_ELEMENTS | LAYOUT_ELEMENTS
_PHRASE_BLOCKS = HEADINGS | {"p"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``labels`` holds its lowercased class, id and role."""

    tag: str
    parent: "Element | None"
    labels: tuple[str, str, str] = ("", "", "")
    has_controls: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and text blocks, both in document order.

    Character references are decoded, and whitespace, including a single ``<br>``, collapses to one
    space. Scripts, styles, comments, form controls, inline ads and hidden elements produce no text.
    """
    state, position = _ParserState(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            state.add_text(html[position : match.start()])
        position = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if name in _FORM_CONTROLS and not closing:
            state.add_control(attributes)
        if closing:
            state.end(name)
        elif name not in _RAW_TEXT_ELEMENTS:
            state.start(name, attributes)
        elif name in ("script", "style") or not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    state.add_text(html[position:])
    state.end_block()
    return state.elements, state.blocks


class _ParserState:
    """The completed blocks and the stack of open elements for the page being parsed."""

    def __init__(self) -> None:
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Element, bool]] = [("", self.elements[0], False)]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._open[-1][2]:
            return
        if "&" in text:
            text = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self._parts.append(text)
        if self._open_counts["a"]:
            self._link_chars += len(text.strip())
        self._after_break = self._after_break and text.isspace()

    def add_control(self, raw_attributes: str) -> None:
        self._open[-1][1].has_controls |= (
            _parse_attributes(raw_attributes).get("type") != "hidden"
        )

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._open[-1][1])
                )
            self._parts, self._link_chars = [], 0

    def start(self, name: str, raw_attributes: str) -> None:
        if name in _VOID_ELEMENTS:
            if name == "hr" or (name == "br" and self._after_break):
                self.end_block()
            elif name == "br":
                self._parts.append(" ")
                self._after_break = True
            return
        # An anchor without an href is not a link, and legacy pages often leave it unclosed.
        is_skipped = (
            "href" not in raw_attributes.lower()
            if name == "a"
            else raw_attributes.endswith("/")
        )
        if name in _DOCUMENT_ELEMENTS or (is_skipped and name not in _BLOCK_ELEMENTS):
            return
        if name in _BLOCK_ELEMENTS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(name, ())
            while (
                tag := self._open[-1][1].tag
            ) in _PHRASE_BLOCKS or tag in tags_to_close:
                self.end(tag)
        elif name == "a" and self._open[-1][0] == "a":
            self.end(name)

        _, element, hidden = self._open[-1]
        attributes = (
            _parse_attributes(raw_attributes) if raw_attributes and name != "a" else {}
        )
        if name in _BLOCK_ELEMENTS:
            labels = tuple(
                attributes.get(label, "") for label in ("class", "id", "role")
            )
            element = Element(name, element, labels)
            self.elements.append(element)
        elif "class" in attributes:
            hidden = hidden or not AD_KEYWORDS.isdisjoint(
                re.split("[^a-z]", attributes["class"])
            )
        self._open.append(
            (
                name,
                element,
                hidden or name in _NON_TEXT_ELEMENTS or _is_hidden(attributes),
            )
        )
        self._open_counts[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_block()
            if name in HEADINGS and self._open[-1][1].tag in HEADINGS:
                name = self._open[-1][1].tag
        while self._open_counts[name]:
            tag = self._open[-1][0]
            # An inline end tag, such as </b>, does not close blocks opened inside that element.
            if (
                tag in _BLOCK_ELEMENTS
                and name not in _BLOCK_ELEMENTS
                and name not in _NON_TEXT_ELEMENTS
            ):
                return
            self._open.pop()
            self._open_counts[tag] -= 1
            if tag == name:
                return


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
