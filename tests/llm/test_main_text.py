"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from anteroom.llm import queries
from anteroom.llm.html_blocks import Page
from anteroom.llm.main_text import (
    BlockRules,
    explain_blocks,
    extract_main_text,
    main_text,
)
from tests.support import to_multiset, rows_in, table

PAGES_SCHEMA = "page_id bigint, html string"
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
SPAM_KEYWORDS = " ".join(["cheap flights hotels deals"] * 12)


def make_paragraph(subject: str, n_sentences: int = 4) -> str:
    return " ".join(
        [f"The {subject} is at the edge of a town, and it was there for years."]
        * n_sentences
    )


FIRST = make_paragraph("mill", 6)
SECOND = make_paragraph("bridge", 6)
OTHER = make_paragraph("shop")
ARTICLE_HTML = f"<h1>Old places</h1><p>{FIRST}</p><p>Or so.</p><h2>Further on</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = "\n".join(
    ["Old places", FIRST, "Or so.", "Further on", SECOND, "The end."]
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{OTHER}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>{OTHER}</footer></article><section><h3>3 replies</h3><p>{OTHER}</section></main>
        <aside>{OTHER}</aside>""",
    "class names": f"""<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}
        <div class="ad-slot">{OTHER}</div><div id=comments><p>{OTHER}<p>{OTHER}<p>{OTHER}<p>{OTHER}</div></div>
        <div role="complementary">{OTHER}</div></div><div class='site_footer'>{OTHER}</div>""",
    "bare containers": f"<div>Welcome{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div><div>© 2024</div>",
    "meaningless names": f"<div class=x1><p>{OTHER}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><p>{OTHER}</div>",
    "no containers": f"{MENU_HTML}{ARTICLE_HTML}<div>{SPAM_KEYWORDS}</div><div>Imprint</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint<td>{MENU_HTML}</table>",
    "one large form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form><form><label>{OTHER}</label></form>",
    "comments as articles": f"<article>{ARTICLE_HTML}<article><p>{OTHER}</article></article><article><p>{OTHER}</article>",
    "title in a header": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1>By me</header>"),
    "links in the article": f"<article>{ARTICLE_HTML}<h3>See also</h3>{MENU_HTML}<div>{SPAM_KEYWORDS}</div></article>",
    "sections": "<section>"
    + ARTICLE_HTML.replace("<h2>", "</section><section><h2>")
    + f"</section>{MENU_HTML}",
    "unclosed menu": f"<nav>{MENU_HTML}<main>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a\n\t b&nbsp;c <B>d</B>e<br>f<br> <br>g<hr>h", ["a b c de f", "g", "h"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2 > 0",
            ["<p> &amp; é😀 &bogus; 1 < 2 > 0"],
        ),
        (
            'a<script>t = "</p><p>no"</script>b<style>p {}</style><!-- <p>no</p> -->c<?php no ?>',
            ["abc"],
        ),
        (
            '<p title="1 > 0" data-x=\'<p>\'>a</p><p hidden>no<p style="display: none">no<p>b',
            ["a", "b"],
        ),
        (
            "<p>a <button>no</button><select><option>no</select><svg/>b<noscript><div>no</div></noscript> c",
            ["a b c"],
        ),
        ("</div></b>a<b><p>b</b>c</p>d<script>no", ["a", "bc", "d"]),
        ("a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "65;<a href='cut", ["a�bA"]),
    ],
    ids=[
        "white space",
        "references",
        "raw text",
        "attributes",
        "controls",
        "stray tags",
        "long numbers",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_short_blocks_inherit_label_from_nearest_classified_neighbors(spark):
    link = "<a href=/>Back to the start</a>"
    parts = [
        "one",
        link,
        "two",
        FIRST,
        "three",
        "four",
        SECOND,
        make_paragraph("hill", 2),
        link,
        make_paragraph("sea", 2),
        SPAM_KEYWORDS,
    ]
    html = "".join(
        f"<p>{part}</p>" if part in (FIRST, SECOND) else f"<div>{part}</div>"
        for part in parts
    )
    blocks = (
        explain_blocks(table(spark, PAGES_SCHEMA, [(1, html)]))
        .orderBy("block")
        .collect()
    )
    assert [block.first_label for block in blocks] == (
        "short bad short good short short good near_good bad near_good bad".split()
    )
    assert [block.block for block in blocks if block.kept] == [3, 4, 5, 6, 7]


def test_keeps_short_articles_and_unknown_languages():
    assert (
        main_text(
            f"{MENU_HTML}<article><p>Hi.<div class=ad>Buy</div><p>Bye.</article><p>Imprint"
        )
        == "Hi.\nBye."
    )
    russian_text = "Мельница стоит на краю города уже много лет. " * 6 + "Вот."
    assert (
        main_text(
            f"<div>{MENU_HTML}</div><div><p>{russian_text}<p>Да.</div><div>© 2024</div>"
        )
        == f"{russian_text}\nДа."
    )
    bilingual_html = f"<div>{FIRST}</div>{MENU_HTML}<div>{russian_text}</div>"
    assert (
        main_text(bilingual_html) == FIRST
        and main_text(bilingual_html, BlockRules(frozenset({"на", "уже"})))
        == russian_text
    )


@pytest.mark.parametrize(
    "sentence",
    [
        "Мельница стоит на краю города.",
        "Mylly seisoo kaupungin laidalla.",
        "磨坊在城边已经有很多年了。",
        "चक्की पुरानी है।",
    ],
    ids=["Russian", "Finnish", "Chinese", "Hindi"],
)
def test_extracts_sentences_without_known_stop_words_or_paragraph_tags(sentence):
    text = " ".join([sentence] * 30)
    assert (
        main_text(
            f"{MENU_HTML}<article>{text}<br><br>{text}<div>{SPAM_KEYWORDS}</div></article>"
        )
        == f"{text}\n{text}"
    )
    html_with_notice = f"<div class=a>{OTHER}</div>{MENU_HTML}<div class=b><h1>X</h1><div>{text}</div><div>{text}</div></div>"
    assert main_text(html_with_notice) == f"X\n{text}\n{text}"


def test_heading_anchors_and_table_headers_are_not_boilerplate():
    html = f"""<article>{ARTICLE_HTML}<section id=side-effects><h2>Side effects</h2><p>{FIRST}</section>
        <h3 id=social-life>Social life</h3><table><tr class=header><th>Year<tr><td>1900</table>
        <section id=reader-comments><h2>Reader comments</h2><p>{OTHER}</section>
        <div id=side-box><h2>About me</h2><p>{OTHER}</div></article>"""
    assert main_text(html) == "\n".join(
        [ARTICLE_TEXT, "Side effects", FIRST, "Social life", "Year", "1900"]
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                '"',
                "&#",
                "<!--",
                "-->",
                " ",
                "\n",
                "word",
                FIRST,
                "<div class=ad>",
                "<i hidden>",
            ]
        )
        | st.from_regex(
            r"</?(a|b|p|br|h1|li|td|tr|div|nav|main|header|article|script|svg|x-y)>",
            fullmatch=True,
        )
    )
)
def test_malformed_html_yields_trimmed_blocks_in_document_order(parts):
    html = "".join(parts)
    blocks = iter(block.text for block in Page(html).blocks)
    assert all(
        line == " ".join(line.split()) and line in blocks
        for line in main_text(html).splitlines()
    )


def test_handles_edge_case_rows_and_very_long_pages(spark):
    long_page = f"<p>{FIRST}" * 20_000 + "<p>Last."
    nested_page = "<div><b>" * 50_000 + FIRST + "</i>" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (None, ARTICLE_HTML),
        (5, ARTICLE_HTML),
        (5, ARTICLE_HTML),
        (6, long_page),
        (7, nested_page),
    ]
    expected_texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        f"{FIRST}\n" * 20_000 + "Last.",
        FIRST,
    ]
    pages = table(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["text", "n_chars", "kept"], F.lit("x"))
    )
    assert rows_in(extract_main_text(pages)) == to_multiset(
        (row[0], text, len(text), "x") for row, text in zip(rows, expected_texts)
    )
    empty_df = extract_main_text(table(spark, PAGES_SCHEMA, []))
    assert empty_df.columns == ["page_id", "text", "n_chars"] and empty_df.isEmpty()


def test_page_texts_query_extracts_full_article_from_every_sample_page(spark, data_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("</?br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert rows_in(queries.page_texts(spark, data_dir / "sf0.1")) == to_multiset(
        expected
    )
