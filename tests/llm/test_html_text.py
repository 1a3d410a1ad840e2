"""Tests for extracting visible text from HTML. The malformed markup is synthetic."""

import random
import re
import time

import pytest

from lotline.llm.html_text import extract_text, render
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.shapes import make_df

PAGES = {
    "inline spacing": (
        "a <b> b</b><i>c </i>\n\t d&nbsp;&amp;&#x41;&copy 1 < 2",
        "a bc d &A© 1 < 2",
    ),
    "block spacing": (
        "a<div>b<div>c</div></div><h1>d</h1><p></p><p>e<br>f<br><br>g</p>h",
        "a\nb\nc\n\nd\n\ne\nf\n\ng\n\nh",
    ),
    "metadata": (
        "<!DOCTYPE html><head><title>t</title><style>p{}</style><meta x='>'>a<!-- <p> -->b<?x?>",
        "ab",
    ),
    "markup in a script": (
        'a<SCRIPT>var t="</p><b>";</script >b<textarea>&lt;i>\n c</textarea>',
        "ab\n<i>\n c",
    ),
    "implied end of a hidden paragraph": (
        "<p hidden><b>a<p>b<div>c</div>d</p>e",
        "b\n\nc\nd\n\ne",
    ),
    "hidden by style": (
        '<p style="color:red; DISPLAY : none">a</p><span aria-hidden=true class=hidden>b</span>',
        "b",
    ),
    "visible within invisible": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b>c</div>',
        "b",
    ),
    "style rules": (
        "<style>/* .c{display:none} */ .a, #b {display:none} @media print {.c{display:none}} i{display:block}</style>"
        "<p class='x a'>a<p id=b>b<p class=c>c<i>d</i><p class=a style=display:inline>e",
        "c\nd\n\ne",
    ),
    "the open one of some tabs": (
        "<style>DIV.tab.open{display:block} .tab{display:none}</style>"
        "<div class=tab>a</div><div class='open tab'>b</div><p class='open tab'>c",
        "b",
    ),
    "later rule": (
        "<style>.a{display:none}</style><style>.b{display:block}</style><p class='b a'>a",
        "a",
    ),
    "important rule": (
        "<style>i{display:none !important} #a{display:inline}</style>"
        "<i id=a style=display:inline>a</i><i style='display:inline!important'>b</i>",
        "b",
    ),
    "parents and ancestors": (
        "<style>.plain nav > * b, :is(p, s, u) {display:none}</style><html class=plain>"
        "<nav><b>a</b><div><i>b<b>c</b></i></div></nav><b>d</b><u>e</u>",
        "a\nb\nd",
    ),
    "attributes and positions": (
        "<style><!-- [ROLE='note'], li:not(:first-child), a:hover {display:none} --></style>"
        "<p role=note>a</p><ul> <li>b<li>c</ul><b>d</b><a>e</a>",
        "- b\n\nde",
    ),
    "wide screen": (
        "<style>i{display:none} @media screen and (min-width: 40em){i{display:inline}}"
        "@media (max-width: 40em){b{display:none}}</style><style media=print>b{display:none}</style>"
        "<style media='print, screen'>u{display:none}</style><i>a</i><b>b</b><u>c</u>",
        "ab",
    ),
    "body hidden until loaded": (
        "<style>body, i{display:none}</style><body hidden>a<i>b</i>",
        "a",
    ),
    "style of a template": (
        "<template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    "menu in a row": (
        "<style>nav li{display:inline}</style><nav><ul><li>a<li>b</ul></nav>",
        "a b",
    ),
    "formatting that ends in a block": (
        "<font><ol><li>a</font>b<li>c</ol><b hidden>d<p>e</b>f",
        "1. ab\n2. c\n\nf",
    ),
    "lettered lists": (
        "<ol type=a start=26><li>a<ol type=I start=1994><li>b<li value=0>c</ol><li>d</ol>",
        "z. a\n   MCMXCIV. b\n   0. c\naa. d",
    ),
    "closed widgets": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>"
        "<dialog>e</dialog><template><p>f</template><svg><title/><desc>g</desc></svg>h",
        "a\nc\nd\nh",
    ),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=2>e</ol><li><li><p>f<p>g</ul>h",
        "- a\n  9. b\n     c\n  10. d\n  2. e\n- f\n\n  g\n\nh",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": (
        "a<pre>\r\n  b  <b>c</b>\n\n\td\n</pre>e",
        "a\n\n  b  c\n\n\td\n\ne",
    ),
    "table": (
        "<table><caption>Towns<thead><th>name<th>n<tbody><tr><td>東京<td>1<tr hidden><td>x<tr><td>Elmwick<td>22</table>",
        "Towns\nname     n\n東京     1\nElmwick  22",
    ),
    "spans and tall cells": (
        "<table><tr><td rowspan=2>a<br>b<td>c<td>d<tr><td colspan=2>a wide cell<td>e<tr><td><td>f</table>",
        "a  c  d\nb\n   a wide cell  e\n   f",
    ),
    "stray and nested": (
        "<table><tr><td>a<td><table><td>b<td>c<tr><td>d</table></td>stray</table>",
        "stray\na  b  c\n   d",
    ),
    "shown again if supported": (
        "<style>.m{display:none} @supports (display:grid){.m{display:grid}}</style><p class=m>a",
        "a",
    ),
    "shown again by position": (
        "<title>t</title><style>.t{display:none} .t:nth-child(1){display:block}</style><p class=t>a<p class=t>b",
        "a",
    ),
    "shown again after a sibling": (
        "<style>.a{display:none} .a+.a{display:block}</style><p class=a>a<p class=a>b",
        "b",
    ),
    "shown again in doubt": (
        "<style>p, i:has(b){display:none} p:has(i){display:block}</style><p><i>a</i>",
        "a",
    ),
    "too wide a screen": (
        "<style>@media (min-width:99999px){p{display:none}}</style><p>a",
        "a",
    ),
    "escapes, strings and layers": (
        r"<style>a::after{content:'}/*';display:none} .md\:hide{display:none} @layer x{#i{display:inline}}</style>"
        "<a>a</a><i id=i class=md:hide>b</i><b style='display:none;display:nonsense'>c</b>",
        "a",
    ),
    "contents": ('wo<span style="display:contents">r</span>d', "word"),
    "cells without a table": (
        "<style>span{display:table-cell}</style><div><span>a</span> <span>b</span></div>c",
        "a  b\nc",
    ),
    "a table made by styles": (
        "<style>p{display:table-row} b{display:table-cell}</style>"
        "<div style=display:table><p><b>abc</b><b>d</b><p><b>e</b><b>f</b></div>",
        "abc  d\ne    f",
    ),
    "flex items": ("<div style=display:flex><a>a</a><a>b</a></div>", "a\nb"),
    "cut short": ("a<p title='b>c", "a"),
    "stray end tags": ("</div></td>a</b></br>b</html>c", "a\nbc"),
}


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    html, expected = PAGES[name]
    assert render(html) == expected


@pytest.mark.parametrize("depth", [159, 20_000])
@pytest.mark.parametrize(
    "name",
    ["closed widgets", "implied end of a hidden paragraph", "nested lists", "table"],
)
def test_nesting_depth_does_not_affect_output(name, depth):
    html, expected = PAGES[name]
    assert render("<font>" * depth + html) == expected


def test_tag_soup_preserves_all_visible_words():
    rng = random.Random(1)
    tags = "p div b a li ul ol table tr td th tbody caption colgroup dl dd pre h1 h2 br select option form".split()
    for _ in range(300):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{n} " for n in range(60)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(range(60))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<td colspan=99 rowspan=999>",
        "<b></i>",
        f"&#{'9' * 5000};",
        "< ",
        "<blockquote>",
    ],
    ids=range(8),
)
def test_pathological_pages_render_fully_within_time_limit(unit):
    start_time = time.process_time()
    assert render("<table>" + f"{unit}x " * 4000).count("x") == 4000
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "sheet",
    [
        "p " + "div " * 30,
        "div" + " " * 50_000 + "!",
        "a," * 50_000 + "!",
        "@media all{" * 50_000,
    ],
    ids=range(4),
)
def test_pathological_stylesheets_render_within_time_limit(sheet):
    start_time = time.process_time()
    assert (
        render(
            f"<style>{sheet}{{display:none}}</style>"
            + "<b><div>x " * 300
            + "</b>" * 300
        ).count("x")
        == 300
    )
    assert time.process_time() - start_time < 10


def test_deeply_misnested_formatting_renders_within_time_limit():
    start_time = time.thread_time()
    assert render("<b><div>x " * 20_000 + "</b>" * 20_000).count("x") == 20_000
    assert time.thread_time() - start_time < 10


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, None, ""),
        (None, None, "<p>a"),
        (None, None, "<p>a"),
        (3, None, "<p>word" * 100_000),
    ]
    result_df = extract_text(
        with_clashing_columns(
            make_df(spark, "page_id long, url string, html string", rows)
        )
    )
    assert_same_rows(
        result_df,
        [
            (1, ""),
            (2, ""),
            (None, "a"),
            (None, "a"),
            (3, "\n\n".join(["word"] * 100_000)),
        ],
    )
