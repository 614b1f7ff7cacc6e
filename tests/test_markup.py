"""Tests for listing page parsing. All HTML, valid or malformed, is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from longshot.ingest.markup import parse_match_links, page_count
from tests.support.by_hand import extract_links

BLOCK = '<div class="row hover:bg-[#f9e9cc]">'
LINK = '<a href="/x/" title="H">'
HTML_FRAGMENTS = [
    BLOCK,
    "<P CLASS='hover:bg-[#f9e9cc]\n'>",
    '<span class=hover:bg-[&#35;f9e9cc] class="other">',
    '<div class="group-hover:bg-[#f9e9cc]" data-x="hover:bg-[#f9e9cc]">',
    '<a class="hover:bg-[#f9e9cc]" href=/own>',
    '<img class="hover:bg-[#f9e9cc]" title="crest">',
    '<i class="hover:bg-[#f9e9cc]"/>',
    LINK,
    "<A data-tip='1 > 2' HREF = '/a?b=1&amp;c=2'>",
    '<a data-href="/no/" title=" A &amp; B&#39;s ">',
    '<a title="" href>',
    f"<!-- {BLOCK}{LINK} -->",
    f"<script>if (a < b) '{BLOCK}{LINK}'</SCRIPT>",
    *"<div> </div> </DIV> </p> </span> </a> </b> <br> </br> <abbr> text".split(),
    "1 < 2",
    "<!DOCTYPE html>",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25), st.integers(0, 40))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_links_match_standard_parser(fragments, chars_to_trim):
    html = "".join(fragments)
    html = html[: len(html) - chars_to_trim]
    assert parse_match_links(html) == list(extract_links(html))


@pytest.mark.parametrize(
    ("html", "links"),
    [
        (f"{BLOCK}<a>star</a>{LINK}</div>{BLOCK}{LINK}</div>", [(2, "/x/", "H", None)]),
        (
            f"{BLOCK}{BLOCK}{LINK}</div><a title=A>",
            [(1, "/x/", "H", "A"), (2, "/x/", "H", None)],
        ),
        (f"{BLOCK}</div>{LINK}", []),
        (f"{BLOCK}<!-- never closed {LINK}", []),
        (f'{BLOCK}<a title="never closed <a href=/x/>', []),
        (f"<![odd[ x ]]>{BLOCK}<a href='/?a&copy=1'>", [(1, "/?a&copy=1", None, None)]),
    ],
)
def test_parse_match_links(html, links):
    assert parse_match_links(html) == links


def test_entities_of_any_length_are_decoded():
    title = f"&#{'0' * 5000}65;&#x{'0' * 70}e9&#{'9' * 5000};&CounterClockwiseContourIntegral;"
    (link,) = parse_match_links(
        f'<p class="hover:bg-[#f9e9cc]"><a href="/" title="{title}"></a></p>'
    )
    assert link[2] == "Aé\ufffd∳"


def test_page_count():
    entries = [
        ("pagination-link on", "12"),
        ("pagination-link", "99999"),
        ("size-link", "50"),
    ]
    pagination_html = "".join(
        f'<a class="{css_class}" data-number="{number}">'
        for css_class, number in entries
    )
    assert page_count(pagination_html) == 12
    assert page_count(f"<!-- {pagination_html} -->") == page_count("") == 1


def test_pathological_html_parses_in_linear_time():
    start_time = time.perf_counter()
    for fragment in (
        '<a b="',
        "<a =",
        "<!--",
        "<script>",
        "</b><i>",
        f"{BLOCK}<a href=x>",
    ):
        parse_match_links(fragment * 30_000)
    assert time.perf_counter() - start_time < 20
