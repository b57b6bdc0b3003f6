"""Tests for parsing the download list from synthetic portal pages."""

import re
from collections import defaultdict
from html import escape
from itertools import pairwise
from random import Random

from tallytrace.plans import catalog as reports
from tallytrace.plans.acquisition import diff_portal_listings
from tallytrace.sources.portal import extract_list_items
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.made_up import timestamp_at, create_dataframe, log_archive_name

RESOURCE_LIST_TAG = '<ul class="resource-list">'

PAGE_CASES = {
    None: [],
    "": [],
    f"{RESOURCE_LIST_TAG}</ul>{RESOURCE_LIST_TAG}<li>second list</li></ul>": [],
    '<ul class="resource-lists Resource-List"><li>look-alike</li></ul><ol class="resource-list"><li>x</li></ol>': [],
    f"<!-- {RESOURCE_LIST_TAG}<li>comment</li> --><script>'{RESOURCE_LIST_TAG}<li>code'</script>{RESOURCE_LIST_TAG}<li>real</li></ul>": [
        ("real", None)
    ],
    "<UL CLASS='wide\tresource-list'><LI><A name=top></A><A title='a > b' HREF=/x>y</A></LI></UL>": [
        ("y", "/x")
    ],
    f'{RESOURCE_LIST_TAG}<li> a&nbsp;&amp;\n<b>b</b>c<br>d<!-- no --><style>p</style> <a href="?a=1&amp;b=2"></a></li></ul>': [
        ("a & bcd", "?a=1&b=2")
    ],
    f'{RESOURCE_LIST_TAG}<li>out <ul><li><a href="in">in</a></li></ul> <a href="late">side</a></li><li></li></ul><li>after</li>': [
        ("out in side", "in"),
        ("in", "in"),
        ("", None),
    ],
    f"{RESOURCE_LIST_TAG}<li><a href>bare</a></span><p>open</li><li>next</li></ul>": [
        ("bareopen", ""),
        ("next", None),
    ],
    f"<div>{RESOURCE_LIST_TAG}<li>closed from outside</div><li>gone</li>": [
        ("closed from outside", None)
    ],
    f"{RESOURCE_LIST_TAG}<li>whole</li><li>cut sh": [("whole", None), ("cut sh", None)],
}


def create_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id bigint, html string"
    )


def test_extracts_items_from_edge_case_pages(spark):
    expected = [
        (page_id, position, *item)
        for page_id, items in enumerate(PAGE_CASES.values())
        for position, item in enumerate(items, start=1)
    ]
    assert_rows_equal(extract_list_items(create_pages_df(spark, PAGE_CASES)), expected)


def test_extracts_all_items_from_long_list(spark):
    rng = Random(4)
    texts = ["".join(rng.choices("ab<>&\"'ç;", k=12)) for _ in range(3000)]
    page = RESOURCE_LIST_TAG + "".join(
        f'<li><a href="{escape(text)}">{escape(text)}</a></li>' for text in texts
    )
    assert_rows_equal(
        extract_list_items(create_pages_df(spark, [page])),
        [(0, position, text, text) for position, text in enumerate(texts, start=1)],
    )


def test_uses_first_list_when_list_class_is_none(spark):
    items_df = extract_list_items(
        create_pages_df(
            spark, [f"<ul><li>menu</li></ul>{RESOURCE_LIST_TAG}<li>x</li></ul>"]
        ),
        list_class=None,
    )
    assert_rows_equal(items_df, [(0, 1, "menu", None)])


def test_coverage_uses_latest_valid_fetch_per_url(spark, odd_dir):
    expected = [
        (log_archive_name("CE"), 2, 4, "both"),
        ("by hand.zip", 1, 2, "both"),
        ("new%20one.zip", 1, 0, "listed_only"),
        (log_archive_name("AC", 1), 0, 1, "landed_only"),
        (log_archive_name("AL"), 0, 2, "landed_only"),
        (log_archive_name("BA"), 0, 2, "landed_only"),
        ("CESP_2t_CE_271020241326.zip", 0, 2, "landed_only"),
        ("CESP_2t_AC_271020241326.zip", 0, 1, "landed_only"),
        ("CESP_1t_AC_061020240210.zip", 0, 1, "landed_only"),
        ("CESP_1t_AL_061020241406.zip", 0, 1, "landed_only"),
    ]
    assert_rows_equal(reports.portal_archive_coverage(spark, odd_dir), expected)
    assert reports.portal_resource_items(spark, odd_dir).count() == 9


def test_listing_changes_compare_valid_fetches_of_same_url(spark, odd_dir):
    changes = [
        (2, 1, "tied.zip", "added"),
        (2, 1, "old.zip", "removed"),
        (3, 2, "tied.zip", "removed"),
    ]
    changes += [
        (3, 2, log_archive_name("CE"), "added"),
        (3, 2, "new%20one.zip", "added"),
    ]
    expected = [("https://a.example", timestamp_at(5), *change) for change in changes]
    assert_rows_equal(reports.portal_listing_changes(spark, odd_dir), expected)


def test_invalid_fetch_between_identical_listings_produces_no_changes(spark):
    valid_html = f'{RESOURCE_LIST_TAG}<li><a href="a.zip">a</a></li><li><a href="b.zip">b</a></li></ul>'
    html_pages = [
        valid_html,
        valid_html[:60],
        "<p>Service unavailable</p>",
        None,
        valid_html,
        f"{RESOURCE_LIST_TAG}</ul>",
    ]
    fetches_df = create_dataframe(
        spark,
        "portal_pages",
        [
            (page_id, "u", timestamp_at(page_id), html)
            for page_id, html in enumerate(html_pages)
        ],
    )
    assert_rows_equal(
        diff_portal_listings(fetches_df),
        [("u", timestamp_at(5), 5, 4, name, "removed") for name in ("a.zip", "b.zip")],
    )


def has_complete_resource_list(html: str) -> bool:
    depth = 0
    for tag in re.findall(
        r"(?i)</?ul\b[^>]*>",
        re.sub(r"(?is)<!--.*?(-->|\Z)|<script.*?(</script>|\Z)", "", html),
    ):
        if depth or re.search(r"""[\s"'=]resource-list[\s"'>]""", tag):
            depth += -1 if tag.startswith("</") else 1
            if not depth:
                return True
    return False


def test_listing_changes_match_python_reference(spark, data_dir, tiny_blocks):
    archives_by_page = defaultdict(set)
    for item in (
        reports.portal_resource_items(spark, data_dir)
        .filter("href IS NOT NULL")
        .collect()
    ):
        if (name := re.split("[?#]", item.href)[0].split("/")[-1]).endswith(".zip"):
            archives_by_page[item.page_id].add(name)
    valid_pages = (
        page
        for page in by_hand.table(data_dir, "portal_pages")
        if has_complete_resource_list(page["html"] or "")
    )
    fetches = sorted(
        (page["url"], page["fetched_at"], page["page_id"]) for page in valid_pages
    )
    expected = [
        (
            url,
            fetched_at,
            page_id,
            prev_page_id,
            name,
            "added" if name in archives_by_page[page_id] else "removed",
        )
        for (prev_url, _, prev_page_id), (url, fetched_at, page_id) in pairwise(fetches)
        for name in archives_by_page[page_id] ^ archives_by_page[prev_page_id]
        if url == prev_url
    ]
    assert_rows_equal(reports.portal_listing_changes(spark, data_dir), expected)
