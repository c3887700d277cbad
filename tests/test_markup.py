"""Tests for the HTML parser. The markup is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.sources.markup import (
    HtmlTreeParser,
    get_attribute,
    get_text_lines,
    get_text,
)

FRAGMENTS = [
    *"""< > </ <td <! <!-- --> <![ <script </td> <br/> = " ' &# 1""".split(),
    " ",
]


def test_attributes_support_any_quote_style_and_angle_brackets():
    page = HtmlTreeParser().read(
        """<TD><IMG alt='a > "b"' title = " R&amp;D&nbsp;" class=it's></TD>"""
    )
    image = page.find("td/img")
    assert [
        get_attribute(image, name) for name in ("alt", "title", "class", "src")
    ] == ['a > "b"', "R&D", "it's", None]


def test_scripts_styles_and_comments_are_skipped_but_split_text():
    page = HtmlTreeParser().read(
        "<p>a<!-- <b>x</b> -->b<script>'<b>y</b>'</script>c<style>b{}</style>1 < 2 &euro;</p>"
    )
    assert get_text_lines(page.find("p"), without=None) == ["a", "b", "c", "1 < 2 €"]
    assert page.find(".//b") is None


def test_parser_recovers_from_unbalanced_tags():
    page = HtmlTreeParser().read("</i><div><p>a<br></br></div><div>b")
    assert [get_text(div) for div in page.findall("div")] == ["a", "b"]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12))
def test_parser_tolerates_arbitrary_markup(fragments):
    assert HtmlTreeParser().read("".join(fragments)).tag == "page"


def test_parser_tolerates_oversized_numeric_character_reference():
    assert HtmlTreeParser().read(f"<p>&#{'1' * 5000};</p>").tag == "page"
