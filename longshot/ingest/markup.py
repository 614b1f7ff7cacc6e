"""Parse match blocks and pagination links from a listing page's HTML.

Tracking nested elements needs a stack, which Spark's built-in functions lack, so this runs in
Python workers. It only tokenises tags and reads the required attributes, which is several times
faster than ``html.parser``; the tests check that the two agree.
"""

import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import entities, unescape

from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSS classes that identify match blocks and pagination links on the site.
MATCH_CLASS = "hover:bg-[#f9e9cc]"
PAGER_CLASS = "pagination-link"

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TOKEN_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)                                            # a comment
      | (script|style|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])|\Z)   # an element of plain text
      | [!?][^>]*+                                                  # a declaration
      | (/?)([a-z][^\s/>]*+)                                        # a tag, ...
        ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)       # ... its attributes
        (>?)                                                        # ... and its end, unless cut
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[0-9A-Za-z]+[;=]?)")
_NUMERIC_ENTITY_PATTERN = re.compile(r"(#[xX]?)0*([0-9A-Fa-f]+);?")
_CLASS_SEPARATOR_PATTERN = re.compile(r"\s+", re.ASCII)
_PAGE_NUMBER_PATTERN = re.compile(r"[0-9]{1,4}")


def parse_match_links(html: str) -> list[tuple[int, str, str | None, str | None]]:
    """Return (position, href, home team, away team) for each block whose first anchor has an href.

    Positions are 1-based and count all blocks. The teams are the first two non-empty anchor titles.
    """
    anchors, blocks = _find_anchors_and_blocks(html)
    titles = [_get_attribute(anchor, "title") for anchor in anchors]
    title_indices = [index for index, title in enumerate(titles) if title]
    links = []
    for position, (first, end) in enumerate(blocks, start=1):
        anchor_range = range(first, len(anchors) if end is None else end)
        href = _get_attribute(anchors[first], "href") if anchor_range else None
        if href is not None:
            start = bisect_left(title_indices, first)
            teams = (
                titles[index]
                for index in title_indices[start : start + 2]
                if index in anchor_range
            )
            home, away, *_ = *teams, None, None
            links.append((position, href, home, away))
    return links


def page_count(html: str) -> int:
    """Return the highest page number in the pagination links, or 1 if there is none."""
    numbers = (
        _get_attribute(attributes, "data-number") or ""
        for is_end_tag, name, attributes in _iter_tags(html)
        if name == "a" and not is_end_tag and _has_class(attributes, PAGER_CLASS)
    )
    return max(
        (int(number) for number in numbers if _PAGE_NUMBER_PATTERN.fullmatch(number)),
        default=1,
    )


def _find_anchors_and_blocks(html: str) -> tuple[list[str], list[list]]:
    """Return each anchor's attribute text and each match block's range of anchor indices.

    An end tag implicitly closes any unclosed descendants. A block that is still open at the
    end of the page has None as its end index.
    """
    anchors = []
    blocks = []
    open_elements = []
    open_counts = Counter()
    for is_end_tag, name, attributes in _iter_tags(html):
        if is_end_tag:
            closed_tag = None
            while open_counts[name] and closed_tag != name:
                closed_tag, block = open_elements.pop()
                open_counts[closed_tag] -= 1
                if block:
                    block[1] = len(anchors)
            continue
        if name == "a":
            anchors.append(attributes)
        is_self_closing = name in _VOID_ELEMENTS or attributes[-2:] in (
            "/",
            " /",
            '"/',
            "'/",
        )
        block = None
        if _has_class(attributes, MATCH_CLASS):
            block = [len(anchors), len(anchors) if is_self_closing else None]
            blocks.append(block)
        if not is_self_closing:
            open_elements.append((name, block))
            open_counts[name] += 1
    return anchors, blocks


def _iter_tags(html: str) -> Iterator[tuple[str, str, str]]:
    for _, slash, name, attributes, is_complete in _TOKEN_PATTERN.findall(html):
        if is_complete:
            yield slash, name.lower(), attributes


def _has_class(attributes: str, class_name: str) -> bool:
    if class_name not in attributes and "&" not in attributes:
        return False
    return class_name in _CLASS_SEPARATOR_PATTERN.split(
        _get_attribute(attributes, "class") or ""
    )


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == attribute_name:
            return _ENTITY_PATTERN.sub(_decode_entity, "".join(value))
    return None


def _decode_entity(entity: re.Match) -> str:
    """Decode an HTML entity in an attribute, leaving query parameters such as '&copy=' intact."""
    numeric_match = _NUMERIC_ENTITY_PATTERN.fullmatch(entity[1])
    if not numeric_match:
        return entities.html5.get(entity[1], entity[0])
    # Python rejects very long integer strings, and no valid code point exceeds seven digits.
    return (
        unescape(f"&{numeric_match[1]}{numeric_match[2]};")
        if len(numeric_match[2]) <= 7
        else "\ufffd"
    )
