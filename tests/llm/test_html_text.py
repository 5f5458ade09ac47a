"""Tests for main text extraction, using synthetic HTML pages with known article content."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    PAGE_SCHEMA,
    edited,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table
from whatif.llm.html_text import extract_main_text, extract_page_texts, main_text

TITLE, FIRST, SECOND, OTHER = (
    edited(random_words(seed, n)) for seed, n in enumerate((5, 60, 45, 12))
)
ARTICLE = "\n\n".join([TITLE, FIRST, "Yes.", SECOND])
HEADING = f"<h1>{TITLE}</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in random_words(9, 12))

LAYOUTS = {
    "named elements": f"""<header>{OTHER}</header><nav><ul>{LINKS}</ul></nav><aside>{OTHER}</aside>
        <main><article><header>{HEADING}</header><div>{PARAGRAPHS}</div></article></main>
        <footer>{OTHER}</footer>""",
    "no names at all": f"""<div><ul>{LINKS}</ul></div><div>{OTHER}</div>
        <div><div>{HEADING}{PARAGRAPHS}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div>{OTHER} <a href="/">terms</a></div>""",
    "comments longer than the article": f"""<div class="post">{HEADING}{PARAGRAPHS}</div>
        <section id="readerComments">{f"<article><p>{FIRST}</p></article>" * 9}</section>""",
    "furniture inside the article": f"""<article>{HEADING}<div class="ad-slot">{OTHER}</div>
        <p>{FIRST}<script>x = "</p>"</script><span hidden>{OTHER}</span><!-- {OTHER} --></p>
        <form><p>{OTHER}<button>Go</button></form><p>Yes.<ul>{LINKS}</ul><p>{SECOND}</article>""",
    "misleading wrapper": f"""<form><div class="page with-sidebar"><div>{HEADING}{PARAGRAPHS}</div>
        <div class="sidebar"><p>{OTHER}</p></div></div></form>""",
    "layout table": f"""<table><tr><td><ul>{LINKS}</ul><td>{HEADING}{PARAGRAPHS}
        <tr><td>{OTHER}</table>""",
    "sections": f"""<ul>{LINKS}</ul><div>{HEADING}<section><p>{FIRST}<p>Yes.</section>
        <section><p>{SECOND}</section></div>""",
    "title beside the text": f"<ul>{LINKS}</ul><div>{HEADING}<div>{PARAGRAPHS}</div></div>",
    "unnamed text that outweighs a marked article": f"""<h1>{OTHER}</h1>
        <main>{HEADING}{PARAGRAPHS}</main><div>{f"<p>{FIRST}</p>" * 9}</div>""",
    "unnamed comments after a titled text": f"""<div>{HEADING}{PARAGRAPHS}</div>
        <div>{f"<div><p>{FIRST}</p></div>" * 3}</div>""",
    "title above the article": f"""<main><header>{HEADING}</header><article>{PARAGRAPHS}</article>
        <ul>{LINKS}</ul></main>""",
    "teasers marked as articles": f"""<div><article><p>{OTHER}</article></div>
        <div>{HEADING}{PARAGRAPHS}</div>""",
    "names run together": f"""<article class="tag-social">{HEADING}{PARAGRAPHS}
        <div class="cookiebar">{OTHER}</div><ol id="commentlist"><li>{OTHER}</ol></article>""",
    "line breaks": f"<ul>{LINKS}</ul><div>{HEADING}{FIRST}<br><br>Yes.<br/> <br/>{SECOND}</div>",
    "unclosed tags": f"<title>{OTHER}</title>{HEADING}<p><b>{FIRST}<br><p><i>Yes.<p>{SECOND}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;lt;b\n\t&#233;&eacute; <b>un</b>broken <a href=x>link</a>,<br>next&nbsp;</p>"
    assert main_text(page) == "a&lt;b éé unbroken link, next"


def test_includes_lists_tables_and_preformatted_text():
    page = f"<div><p>Intro<ul><li>{FIRST}<li>{SECOND}</ul><table><tr><td>1<td>2</table><pre>a  b"
    assert main_text(page).split("\n\n") == ["Intro", FIRST, SECOND, "1", "2", "a b"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a\thref> </a> <li> <td> <tr> <h1> <article> <nav> <br> <svg> "
            "<script> <!-- --> <![x <? < > & &#x110000; &#xD800; text \n".split(" ")
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(parts):
    text = main_text("".join(parts))
    blocks = text.split("\n\n") if text else []
    assert all(block and block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize("ending", ["<a ", "<!--", "</", "<a b='"])
def test_drops_unterminated_tag_of_any_length(ending):
    assert main_text("<p>AT&T" + ending * 20_000) == main_text("<p>AT&T") == "AT&T"


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>word</p>" * 30_000
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "", "<nav>menu</nav>"),
        (4, "", long_html),
    ]
    pages += [(None, "", nested_html)] * 2
    df = with_clashing_columns(table(spark, PAGE_SCHEMA, pages)).selectExpr(
        "*", "0 AS text"
    )
    actual = extract_main_text(df)
    texts = ["", "", "", "\n\n".join(["word"] * 30_000), "deep", "deep"]
    assert collect_rows(actual, "text", "key") == [(text, "own key") for text in texts]
    assert (
        "Exchange" not in get_physical_plan(actual)
        and extract_main_text(df.limit(0)).isEmpty()
    )


def test_replaces_invalid_bytes_and_character_references(spark):
    # Deliberately corrupted for the test.
    page = b"<p>a\xff&#" + b"9" * 5000 + b";b"
    pages = table(spark, "html binary", [(page,)]).selectExpr("string(html)")
    assert collect_rows(extract_main_text(pages), "text") == [("a\ufffd\ufffdb",)]


def test_extracts_articles_from_medium_dataset(spark, medium):
    expected = []
    for page_id, url, page in read_parquet_rows(
        medium, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_rows(extract_page_texts(spark, medium)), expected)
