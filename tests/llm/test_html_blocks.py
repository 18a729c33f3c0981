"""Blocks of made-up pages with broken or unusual markup."""

from __future__ import annotations

import time

import pytest

from feira.llm.html_blocks import page_blocks


@pytest.mark.parametrize(("page", "want"), [
    ("<p>one</p><svg class='i'/><p>two</p>", ["one", "two"]),
    ("<p>one</p><object data=x /><p>two</p>", ["one", "two"]),
    ("<p>one</p><select class='i'><p>two</p>", ["one", "two"]),
    ("<div>one<select><option>a</div><p>two</p><select><option>b</select>", ["one", "two"]),
    ("<p>one <svg><g><text>icon</text></g></svg>two</p>", ["one two"]),
    ("<div><template><div>no</div></template>yes</div>", ["yes"]),
    ("<p>one</p><SCRIPT>if (a < b) '<p>no</p>'</Script ><p>two</p>", ["one", "two"]),
    ("<div><script>never ended</div><p>two</p>", ["two"]),
    ("<title>no</title><p>É İ</p><style>p {}</style>two", ["É İ", "two"]),
    ("1 < 2 <b>and</b> 3 <4", ["1 < 2 and 3 <4"]),
    ("", []),
])
def test_no_text_is_lost(page, want):
    assert [x.text for x in page_blocks(page)] == want


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<script></b>", "<!", "<select>", "</p>", "<a \"", "<center>y"])
def test_long_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    page_blocks(part * 40_000)
    assert time.process_time() - start < 5
