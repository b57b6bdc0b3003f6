"""Extract visible text from web pages, preserving layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallytrace.llm.html_layout import render_page_text
from tallytrace.llm.html_tree import parse_page
from tallytrace.sources.expansion import expand_rows


def render_pages(
    pages_df: DataFrame, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return ``keep_cols`` and the visible ``text`` rendered from the full ``html`` of each row.

    Paragraphs are separated by a blank line and other blocks by a newline. List items are bulleted or
    numbered and indented by depth, table cells are padded into columns, and preformatted text is
    preserved. Scripts, styles, comments, closed dialogs and details, and content hidden by a ``hidden``
    or ``style`` attribute are omitted; style sheets are not applied. Menus and footers are retained.

    Null or empty HTML yields an empty string, and malformed markup is repaired. Rows are rendered
    independently without a shuffle, so duplicates are preserved. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    return expand_rows(
        pages_df,
        keep_cols,
        ["html"],
        lambda html: [{"text": render_page_text(parse_page(html or ""))}],
        "text string",
    )
