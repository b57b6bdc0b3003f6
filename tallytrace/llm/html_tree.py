"""Parse HTML into an element tree, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Set
from html import unescape

# As in browsers, elements beyond this depth become siblings. This bounds recursion without losing text.
MAX_DEPTH = 128

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav search section summary".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FOREIGN = frozenset({"math", "svg"})
_EMBEDDED = _FOREIGN | {"audio", "canvas", "noscript", "select", "video"}
_TABLE = frozenset({"table", "template"})
_TABLE_PARTS = _TABLE | CELLS | ROW_GROUPS | {"caption", "tr"}
_SCOPES = _TABLE | CELLS | {"button", "caption", "object"}
_STRUCTURE = _SCOPES | BLOCKS
_LIST_SCOPES = _SCOPES | LISTS
_ITEM_SCOPES = _STRUCTURE - {"address", "div", "p"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _STRUCTURE),
    "li": ({"li"}, _ITEM_SCOPES),
    "option": ({"option"}, _STRUCTURE),
    "optgroup": ({"option", "optgroup"}, _STRUCTURE),
    "tr": (CELLS | {"caption", "colgroup", "tr"}, _TABLE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _STRUCTURE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _STRUCTURE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE)),
    **dict.fromkeys(
        ROW_GROUPS, (CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}, _TABLE)
    ),
}

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the page.
_MARKUP = re.compile(
    r"""< (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
          (?P<attributes> (?: [^>=]++ | =\s*+ (?:"[^"]*+"?+|'[^']*+'?+)?+ )*+ ) >?
      | <!-- (?: -?> | .*? (?:--!?>|\Z) )
      | <[!?/] [^>]*+ >?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)

# Maps each raw text element to a pattern matching its content up to the end tag.
_RAW_TEXT_PATTERNS = {
    tag: re.compile(rf"(?:[^<]++|<(?!/{tag}[\s/>]))*+", re.ASCII | re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title xmp".split()
}

# Numeric character references far outside the Unicode range, which may exceed Python's int conversion limit.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{20,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or strings)."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_page(html: str) -> Element:
    """Parse any string in linear time and return a tagless root element. Unmatched end tags are ignored."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(_decode_entities(html[pos : markup.start()]))
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["slash"]:
            builder.end_tag(tag)
        elif tag:
            builder.start_tag(
                tag,
                _parse_attributes(markup["attributes"]),
                markup["attributes"].endswith("/"),
            )
            if tag in _RAW_TEXT_PATTERNS and builder.is_within(tag):
                raw_match = _RAW_TEXT_PATTERNS[tag].match(html, pos)
                builder.add_text(
                    _decode_entities(raw_match[0])
                    if tag == "textarea"
                    else raw_match[0]
                )
                pos = raw_match.end()
    builder.add_text(_decode_entities(html[pos:]))
    return builder.root


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    """Build an element tree from tags and text.

    ``head`` is omitted: its valid children are already invisible, and any other content implicitly closes it.
    """

    def __init__(self) -> None:
        self.root = Element("", {})
        self._open = [self.root]

    def start_tag(
        self, tag: str, attributes: dict[str, str], is_self_closing: bool
    ) -> None:
        """Open an element. Self-closing syntax only takes effect in SVG and MathML."""
        if tag == "head":
            return
        while tag in _IMPLIED_END_TAGS and self._end(*_IMPLIED_END_TAGS[tag]):
            continue
        if tag in BLOCKS:
            self._end({"p"}, _SCOPES)
        if tag in CELLS and self._open[-1].tag in ROW_GROUPS | {"table"}:
            self._begin(Element("tr", {}))
        self._begin(Element(tag, attributes))
        if is_self_closing and any(element.tag in _FOREIGN for element in self._open):
            self._end({tag}, _STRUCTURE)

    def end_tag(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._end({tag}, _SCOPES):
            self._open[-1].children.append(Element(tag, {}))
        elif tag in _TABLE_PARTS:
            self._end({tag}, _TABLE)
        elif tag in HEADINGS:
            self._end(HEADINGS, _SCOPES)
        elif tag == "li":
            self._end({tag}, _LIST_SCOPES)
        elif tag not in ("body", "html", "p"):
            self._end(
                {tag}, _SCOPES if tag in _STRUCTURE or tag in _EMBEDDED else _STRUCTURE
            )

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def is_within(self, tag: str) -> bool:
        return self._open[-1].tag == tag

    def _begin(self, element: Element) -> None:
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        if element.tag not in _VOID:
            self._open.append(element)

    def _end(self, tags: Set[str], scopes: Set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, and return whether one was found.

        The search stops at the nearest element in ``scopes``.
        """
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return True
            if self._open[depth].tag in scopes:
                break
        return False
