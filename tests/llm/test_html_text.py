"""Tests for HTML-to-text rendering. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallytrace.llm import catalog
from tallytrace.llm.html_layout import render_page_text
from tallytrace.llm.html_text import render_pages
from tallytrace.llm.html_tree import parse_page
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.llm.made_up import create_dataframe, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

WHITESPACE_CASES = [
    (
        "<h1>Title</h1><p>one\n  two</p><div>three</div><div>four</div>",
        "Title\n\none two\n\nthree\nfour",
    ),
    ("<div><div><p> a </p></div></div><p></p><p>b</p>", "a\n\nb"),
    ("un<b>broken</b> <i> word </i> s", "unbroken word s"),
    ("<br>a<br>b<br><br/>c</br>d<br>", "a\nb\n\nc\nd"),
    ("a<hr>b", "a\n\nb"),
    ("a<pre>\n  x  y\r\n\n\tz</pre>b", "a\n\n  x  y\n\n\tz\n\nb"),
    ("<div style='white-space: pre-wrap'>a  b\nc</div>", "a  b\nc"),
    ("<span style='display:block'>a</span>b<p style='display: inline'>c</p>", "a\nbc"),
    ("said<blockquote><p>a<p>b</blockquote>", "said\n\n  a\n\n  b"),
    ("&lt;p&gt; &amp;amp; a&nbsp;b &#233; 1 < 2", "<p> &amp; a\xa0b é 1 < 2"),
]
IMPLIED_TAG_CASES = [
    ("<head><title>t</title><meta charset=x><p>no end of head", "no end of head"),
    ("<p hidden>a<p>b<div>c</div>", "b\n\nc"),
    ("<p hidden><b>a<p>b", "b"),
    ("a</p>b</div></b>c", "a\n\nbc"),
    ("<h1 hidden>a<h2>b</h3>c", "b\n\nc"),
    ("<dl><dt>term<dd>one<dd>two<dt>next</dl>", "term\n  one\n  two\nnext"),
    ("<select><option hidden>a<option>b<option>c</select>", "b c"),
    ("<div hidden/>a</div>b<svg><defs/><text>c</text></svg>", "bc"),
    ("<body>a</body></html> b", "a b"),
]
VISIBILITY_CASES = [
    (
        "<script>var t='</p>a';</script><style>p{}</style><!-- b --><template><p>c</template>d",
        "d",
    ),
    (
        "<div style='color: red; DISPLAY : None !important'><p>a</div><img hidden alt=x>b",
        "b",
    ),
    (
        "<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</div>",
        "b",
    ),
    (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    (
        "<dialog>a</dialog><dialog open>b</dialog><noscript><p>c</noscript><video>d</video>e",
        "b\ne",
    ),
    (
        "<a title='x > y' href=a?b=c>a</a><![if x]>b<![endif]><?php c ?><!-->d<!-- never closed <p>e",
        "abd",
    ),
    (
        "<TEXTAREA><b>a &amp; b</TEXTAREA><svg><title/><text>c</text></svg><p class='cut sh",
        "<b>a & bc",
    ),
    ("<nav aria-hidden=true>menu</nav><footer>foot</footer>", "menu\nfoot"),
]
LIST_CASES = [
    ("a<ul><li>b<li hidden>c<li>d</ul>e", "a\n\n* b\n* d\n\ne"),
    ("<ul><li>a<ol><li>b<li>c<br>d</ol><li>e</ul>", "* a\n  1. b\n  2. c\n     d\n* e"),
    ("<ol start=9><li>a<li>b<li value=2>c<li>d</ol>", "9. a\n10. b\n2. c\n3. d"),
    ("<ol reversed><li>a<li>b</ol><li>stray", "2. a\n1. b\n\n* stray"),
]
TABLE_CASES = [
    (
        "<table><caption>c<tr><th>name<th>n<tr><td>a<td>100</table>",
        "c\nname  n\na     100",
    ),
    (
        "<table>\n<td align=right>1<td>a\n<tr><td>100<td>b<tr><td style='text-align:center'>2",
        "  1  a\n100  b\n 2",
    ),
    (
        "<table><tr><td colspan=2>wide title<td>c<tr><td>a<td>b<td>c</table>",
        "wide title  c\na  b        c",
    ),
    (
        "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td><td>e</table>",
        "a  b\n   c\nd     e",
    ),
    ("<table><tr><td>a<br>bbb<td>c<tr><td>日本<td>d</table>", "a     c\nbbb\n日本  d"),
    (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    (
        "<table>stray<thead><tr hidden><td>a<tbody><tr><td hidden>b<td>c</table><td>d<td>e",
        "stray\nc\n\nd e",
    ),
]

_VISIBLE_TAGS = "a b blockquote br caption dd div h1 li ol p pre span table tbody td th tr ul".split()
_MARKUP_FRAGMENTS = [
    template % tag
    for tag in _VISIBLE_TAGS
    for template in ("<%s>", "</%s>", "<%s colspan=3 rowspan=2 start=x />")
]


def rendered(page: str) -> str:
    return render_page_text(parse_page(page))


@pytest.mark.parametrize(
    "page, text",
    WHITESPACE_CASES + IMPLIED_TAG_CASES + VISIBILITY_CASES + LIST_CASES + TABLE_CASES,
)
def test_renders_expected_text(page, text):
    assert rendered(page) == text


@given(st.lists(st.sampled_from(_MARKUP_FRAGMENTS) | st.just("é"), max_size=60))
@settings(max_examples=1000, deadline=None)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(fragments):
    assert rendered("".join(fragments)).count("é") == fragments.count("é")


@given(st.text("<>/![]-&#;?=\"' axCDAT0\n\0", max_size=40))
@example(f"&#{'9' * 5000};")
@example("<a b='" * 100_000)
@settings(max_examples=1000, deadline=None)
def test_arbitrary_input_does_not_raise(page):
    assert isinstance(rendered(page), str)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_visible_text(opening):
    assert rendered(f"{opening}é" * 2000 + "<script>é</script>").count("é") == 2000


def test_oversized_cell_does_not_pad_every_row():
    page = f"<table><tr><td>{'x' * 100_000}<td>y" + "<tr><td>a<td>b" * 1000
    assert 100_000 < len(rendered(page)) < 200_000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>a"),
        (3, "u", "b"),
        (3, "u", "b"),
        (4, "u", "<p>c" * 10**5),
    ]
    expected_texts = ["", "", "a", "b", "b", "\n\n".join("c" * 10**5)]
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "'extra' AS text")
    assert_rows_equal(
        render_pages(pages),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert render_pages(create_dataframe(spark, [], PAGE_SCHEMA)).isEmpty()


def test_sample_pages_preserve_visible_characters_in_order(spark, sample_dir):
    def strip_formatting(text: str) -> str:
        return re.sub(r"[\s*]", "", text)

    markup_pattern = re.compile(
        r"<(script|style|title)\b.*?</\1>|<!--.*?-->|<[^>]*>", re.DOTALL
    )
    pages = by_hand.table(sample_dir, "pages")
    expected = {
        page["page_id"]: strip_formatting(
            html.unescape(markup_pattern.sub("", page["html"]))
        )
        for page in pages
    }
    assert {
        row.page_id: strip_formatting(row.text)
        for row in catalog.page_texts(spark, sample_dir).collect()
    } == expected
