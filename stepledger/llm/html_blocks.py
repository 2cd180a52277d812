"""Lenient parser that turns possibly malformed HTML into text blocks and an element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]* (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags grouped by parsing behavior: raw text (content is not markup), void (no content) and block-level.
_RAW_TEXT_TAGS = "script style title textarea noscript noembed noframes iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Inline formatting elements. Their end tags are scoped to the enclosing block.
_FORMATTING_TAGS = frozenset(
    "b big code em font i mark s small span strike strong sub sup tt u".split()
)
# Maps a start tag to the elements it implicitly closes (those whose end tag is optional).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``box`` is the nearest block-level element enclosing its text, possibly itself."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    box: "Element | None" = None
    in_link: bool = False


@dataclass
class TextBlock:
    """The text between two block boundaries, stored as runs of ``(text, containing element)``."""

    box: Element
    runs: list[tuple[str, Element]]


class ParsedPage:
    """A parsed HTML page with its ``elements`` (parents before children) and ``blocks`` in document order.

    Unclosed elements are closed where a browser would close them or with their parent; unmatched end tags are ignored.
    Parsing is iterative, so there is no limit on nesting depth.
    """

    def __init__(self, source: str):
        self.root = self._current = Element("body", {}, None)
        self.root.box = self.root
        self.elements: list[Element] = [self.root]
        self.blocks: list[TextBlock] = []
        self._open: Counter[tuple] = Counter()
        self._block: TextBlock | None = None

        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._text(source[position : match.start()])
            position = match.end()
            closing_slash, tag, raw_attributes = match.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, raw_attributes)
            elif not raw_attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        self._text(source[position:])

    def _text(self, text: str) -> None:
        if self._block is None:
            if not text or text.isspace():
                return
            self._block = TextBlock(self._current.box, [])
            self.blocks.append(self._block)
        self._block.runs.append((_decode_char_refs(text), self._current))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block = None
            while tag != "br" and (
                self._current.box.tag == "p"
                or self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.box.tag)
        elif tag == "a" and self._current.tag == "a":
            self._close(tag)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith(('"/', "'/", " /"))
            or raw_attributes == "/"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self._current
        self._current = Element(
            tag,
            attributes,
            parent,
            parent.box,
            parent.in_link or (tag == "a" and "href" in attributes),
        )
        if tag in _BLOCK_TAGS:
            self._current.box = self._current
        self.elements.append(self._current)
        self._open[_scoped_tag_key(tag, self._current)] += 1

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.box.tag in HEADING_TAGS:
            tag = self._current.box.tag
        if self._open[_scoped_tag_key(tag, self._current)]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._block = None

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all of its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._current.tag
            self._open[_scoped_tag_key(closed_tag, self._current)] -= 1
            self._current = self._current.parent
            if closed_tag in _BLOCK_TAGS:
                self._block = None


def _scoped_tag_key(tag: str, element: Element) -> tuple:
    return tag, element.box if tag in _FORMATTING_TAGS else None


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references. Overlong numeric references become U+FFFD without being parsed."""
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
    )
