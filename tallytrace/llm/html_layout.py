"""Render an HTML element tree as plain text, similar to a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tallytrace.llm.html_tree import BLOCKS, CELLS, LISTS, PARAGRAPHS, Element

# Wider cells overflow and shift their neighbours right, so one long cell cannot add padding to every row.
MAX_COLUMN_WIDTH = 80

# The HTML standard's limit for colspan.
_MAX_COLUMN_SPAN = 1000

# Minimum and maximum spacing between adjacent cells on a line.
_COLUMN_GAP = 2
_MAX_PADDING = 4 * MAX_COLUMN_WIDTH

# Elements that browsers do not render as text, and elements that preserve whitespace.
_INVISIBLE = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_DECLARATION = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z-]+)")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def render_page_text(root: Element) -> str:
    flow = _TextFlow()
    _lay_out(root, flow, _LayoutContext())
    return "\n".join(flow.finished())


class _TextFlow:
    """Output line buffer. Spacing between blocks is deferred until more text is written."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._space_due = self._blank_due = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._append(line)
                self.break_line()
            self._append(remainder)
        elif text:
            text = _WHITE_SPACE.sub(" ", text)
            self._space_due |= text[0] == " "
            self._append(text.strip(" "))
            self._space_due |= text[-1] == " "

    def break_line(self) -> None:
        line = "".join(self._pieces).rstrip()
        if line and self._blank_due and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._pieces, self._space_due, self._blank_due = [], False, False

    def end_block(self, blank_line: bool) -> None:
        if self._pieces:
            self.break_line()
        self._blank_due |= blank_line

    def add_lines(self, lines: Iterable[str]) -> None:
        self.end_block(False)
        for line in lines:
            self._append(line)
            self.break_line()

    def finished(self) -> list[str]:
        self.end_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _append(self, text: str) -> None:
        if text:
            self._pieces += [" ", text] if self._space_due and self._pieces else [text]
            self._space_due = False


@dataclass
class _ListCounter:
    """Track the next list item number and its increment. A ``step`` of 0 produces bullets."""

    number: int = 0
    step: int = 0

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. " if self.step else "* "


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int
    align: str


class _LayoutContext(NamedTuple):
    """Inherited layout state. ``rows`` collects the cells of the directly enclosing table."""

    is_visible: bool = True
    preformatted: bool = False
    within_list: _ListCounter | None = None
    rows: list[list[_Cell]] | None = None


def _lay_out(element: Element, flow: _TextFlow, context: _LayoutContext) -> None:
    tag, attributes = element.tag, element.attributes
    style = (
        dict(_DECLARATION.findall(attributes["style"].lower()))
        if attributes.get("style")
        else {}
    )
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    display = style.get(
        "display", "none" if is_hidden else "block" if tag in BLOCKS else "inline"
    )
    if display == "none" or tag in _INVISIBLE:
        return

    is_block = display in ("block", "flex", "flow-root", "grid", "list-item", "table")
    blank_line = tag in PARAGRAPHS and not (tag in LISTS and context.within_list)
    context = _derive_context(element, style, context)
    if is_block:
        flow.end_block(blank_line)

    if tag == "br":
        flow.break_line()
    elif tag == "table":
        _lay_out_children(element, flow, context := context._replace(rows=[[]]))
        flow.add_lines(_render_table(context.rows))
    elif tag in CELLS and context.rows:
        lines = _render_box(element, context._replace(rows=None))
        colspan = min(
            max(_parse_int_attribute(element, "colspan", 1), 1), _MAX_COLUMN_SPAN
        )
        align = style.get("text-align") or (attributes.get("align") or "").lower()
        context.rows[-1].append(
            _Cell(lines, colspan, _parse_int_attribute(element, "rowspan", 1), align)
        )
    elif is_block and tag in ("blockquote", "dd", "li"):
        marker = (
            (context.within_list or _ListCounter()).marker(element)
            if tag == "li"
            else "  "
        )
        lines = _render_box(element, context)
        flow.add_lines(
            (" " * len(marker) if index else marker) + line
            for index, line in enumerate(lines)
        )
    else:
        if tag == "tr" and context.rows:
            context.rows.append([])
        separator = " " if tag in CELLS or tag in ("button", "option") else ""
        flow.write(separator, False)
        _lay_out_children(element, flow, context)
        flow.write(separator, False)

    if is_block:
        flow.end_block(blank_line)


def _derive_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if element.tag in _PREFORMATTED or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    if element.tag == "ol" and "reversed" in element.attributes:
        num_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        return context._replace(
            within_list=_ListCounter(
                _parse_int_attribute(element, "start", num_items), -1
            )
        )
    if element.tag in LISTS:
        return context._replace(
            within_list=_ListCounter(
                _parse_int_attribute(element, "start", 1), int(element.tag == "ol")
            )
        )
    return context


def _lay_out_children(
    element: Element, flow: _TextFlow, context: _LayoutContext
) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    for index, child in enumerate(children):
        if isinstance(child, Element):
            _lay_out(child, flow, context)
        elif context.is_visible:
            strip_newline = index == 0 and element.tag in _PREFORMATTED
            flow.write(
                child.removeprefix("\n") if strip_newline else child,
                context.preformatted,
            )


def _render_box(element: Element, context: _LayoutContext) -> list[str]:
    _lay_out_children(element, flow := _TextFlow(), context)
    return flow.finished()


def _render_table(rows: list[list[_Cell]]) -> Iterator[str]:
    grid = _place_cells(rows)
    offsets = _compute_column_offsets(grid)
    for row in grid:
        for line_index in range(max((len(cell.lines) for _, cell in row), default=0)):
            row = [
                (column, cell) for column, cell in row if line_index < len(cell.lines)
            ]
            parts, cursor = [], 0
            for column, cell in row:
                width = _display_width(cell.lines[line_index])
                padding = max(
                    offsets[column + cell.columns]
                    - offsets[column]
                    - _COLUMN_GAP
                    - width,
                    0,
                )
                start = offsets[column] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.align, 0)
                start = max(
                    min(start, cursor + _MAX_PADDING),
                    cursor + _COLUMN_GAP * bool(parts),
                )
                parts += [" " * (start - cursor), cell.lines[line_index]]
                cursor = start + width
            yield "".join(parts)


def _place_cells(rows: list[list[_Cell]]) -> list[list[tuple[int, _Cell]]]:
    """Assign each cell its starting column, skipping columns occupied by rowspans from earlier rows."""
    grid: list[list[tuple[int, _Cell]]] = []
    rowspans: dict[int, tuple[int, _Cell]] = {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while column in rowspans and rowspans[column][0] > row_index:
                column += rowspans[column][1].columns
            grid[-1].append((column, cell))
            rowspans[column] = row_index + cell.rows, cell
            column += cell.columns
    return grid


def _compute_column_offsets(grid: list[list[tuple[int, _Cell]]]) -> dict[int, int]:
    """Return the smallest start offset for each column that fits the cells ending before it."""
    spans_by_end: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for column, cell in (entry for row in grid for entry in row if entry[1].lines):
        width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
        spans_by_end[column + cell.columns].append((column, width + _COLUMN_GAP))
        spans_by_end.setdefault(column, [])
    offsets, offset = {}, 0
    for column in sorted(spans_by_end):
        offsets[column] = offset = max(
            [offset, *(offsets[start] + width for start, width in spans_by_end[column])]
        )
    return offsets


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
