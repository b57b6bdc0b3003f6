"""Parse the download list from fetched pages of the open-data portal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallytrace.sources.expansion import expand_rows

LIST_CLASS = "resource-list"

# HTML elements that have no end tag, and those whose content is not visible text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("script", "style")


def extract_list_items(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id",),
    list_class: str | None = LIST_CLASS,
) -> DataFrame:
    """Return one row per ``li``, at any depth, in each page's first ``ul`` with ``list_class`` (any ``ul`` if None).

    ``position`` is 1-based, ``item_text`` is all text within the item with whitespace collapsed,
    and ``href`` is its first link as written.
    """
    fetched_pages = pages.filter(col("html").isNotNull())
    schema = "position int, item_text string, href string"
    return expand_rows(
        fetched_pages, keep, ["html"], partial(_iter_item_rows, list_class), schema
    )


def extract_complete_lists(
    pages: DataFrame, keep: Sequence[str], list_class: str | None = LIST_CLASS
) -> DataFrame:
    """Return one row per page that contains the complete list, with the ``hrefs`` of its items.

    Pages where the list is missing or truncated are skipped, since they cannot show that an item is absent.
    """

    def extract_links(html: str) -> Iterator[dict]:
        items, is_complete = _parse_list(list_class, html)
        if is_complete:
            yield {"hrefs": [item.get("href") for item in items]}

    return expand_rows(
        pages.filter(col("html").isNotNull()),
        keep,
        ["html"],
        extract_links,
        "hrefs array<string>",
    )


def _iter_item_rows(list_class: str | None, html: str) -> Iterator[dict]:
    for position, item in enumerate(_parse_list(list_class, html)[0], start=1):
        yield {
            "position": position,
            "item_text": " ".join("".join(item["texts"]).split()),
            "href": item.get("href"),
        }


def _parse_list(list_class: str | None, html: str) -> tuple[list[dict], bool]:
    """Return the list items and whether the end of the list was reached."""
    collector = _ItemCollector(list_class)
    try:
        collector.feed(html)
        collector.close()
    except _EndOfList:
        return collector.items, True
    return collector.items, False


class _EndOfList(Exception):
    """Raised to stop parsing once the list is closed."""


class _ItemCollector(HTMLParser):
    """Collects list items. An end tag closes everything opened since its start tag; unmatched end tags are ignored."""

    def __init__(self, list_class: str | None):
        super().__init__()
        self.items: list[dict] = []
        self._list_class = list_class
        self._list_depth: int | None = None
        self._open_tags: list[str] = []
        self._open_items: dict[int, dict] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            return
        depth = len(self._open_tags)
        self._open_tags.append(tag)
        attr_values = {name: value or "" for name, value in attrs}
        if self._list_depth is None:
            if tag == "ul" and self._list_class in (
                None,
                *attr_values.get("class", "").split(),
            ):
                self._list_depth = depth
        elif tag == "li":
            self._open_items[depth] = {"texts": []}
            self.items.append(self._open_items[depth])
        elif tag == "a" and "href" in attr_values:
            for item in self._open_items.values():
                item.setdefault("href", attr_values["href"])

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if tag in self._open_tags else tag
        while closed_tag != tag:
            closed_tag = self._open_tags.pop()
            self._open_items.pop(len(self._open_tags), None)
            if len(self._open_tags) == self._list_depth:
                raise _EndOfList

    def handle_data(self, data: str) -> None:
        if self._open_items and self._open_tags[-1] not in _RAW_TEXT_TAGS:
            for item in self._open_items.values():
                item["texts"].append(data)
