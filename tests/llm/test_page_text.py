"""Main text of web pages made up for these tests."""

from __future__ import annotations

import pytest

from tabscope.llm.page_text import blocks, extract_text, main_blocks

LONG = "The first part of the story that is told here goes on for a while and is as long as a paragraph should be."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad <p>x</p> --><div class="ad">{LONG}</div>
<article><h1>A &amp; B</h1><p><b>{LONG}<br><p>Short.&nbsp; one</p><script>x</script><p>&lt;tag&gt; é&#233;</p><aside>{LONG}</aside>
<ul><li><a href="/x">Related story</a></li></ul><div id="comments"><p>{LONG}</p></div><p>Zxq zxq</article><footer>&copy; {LONG}</footer></body></html>"""


def test_article_is_told_from_its_surroundings():
    assert main_blocks(blocks(PAGE)) == ["A & B", LONG, "Short. one", "<tag> éé", "Zxq zxq"]


@pytest.mark.parametrize(("page", "text"), [
    ("", []), ("just words", []), ("<p>", []), (f"<div><h2>Title</h2><p>{LONG}</p><p>Yes.</p></div><div><a>one</a> <a>two</a></div>", ["Title", LONG, "Yes."]),
    ("<article>zz", ["zz"]), ("<article><p title='a>b'>in", ["in"]), ("<article><p>1 < 2 <b", ["1 < 2"]), ("<main><p>a</p></main><article><p>b", ["a", "b"]),
    ("<article><header><h1>Head</h1></header><p>t", ["Head", "t"]), ("<article><p>x<!-- open", ["x"]), ("<script>never closed <p>x", [])])
def test_odd_pages(page, text):
    assert main_blocks(blocks(page)) == text


@pytest.mark.parametrize(("page", "text"), [
    (f"<div class='content no-sidebar'><article><p>{LONG}</article><div id='comments'><article><p>{LONG * 9}</article></div></div>", [LONG]),
    (f"<div class='has-sidebar'><p>{LONG}</div><div>Imprint</div>", [LONG]), (f"<div id='share'><main><p>{LONG}</main></div><div><p>{LONG * 9}</div>", [LONG]),
    (f"<article><p>{LONG}</article><div class='related'><article><p>{LONG * 9}</article></div>", [LONG]),
    (f"<html><head><title>T</title><script>'<p>'</script><body><p>{LONG}", [LONG]), (f"<head><meta charset=utf-8><title>T</title><p>{LONG}", [LONG])])
def test_names_and_open_heads_do_not_hide_the_main_text(page, text):
    assert main_blocks(blocks(page))[:1] == text


RUSSIAN = "Первая часть рассказа, который здесь приводится, занимает некоторое время и столь же длинна, как обычный абзац."
CHINESE = "这里讲述的故事的第一部分持续了一段时间,和一个普通段落一样长。" * 4


@pytest.mark.parametrize(("page", "text"), [
    (f"<ul><li><a>Меню</a></ul><div><h1>Заголовок</h1><p>{RUSSIAN}<p>{RUSSIAN}</div>", ["Заголовок", RUSSIAN, RUSSIAN]),
    (f"<div><p>{CHINESE}</p></div><div class='menu'>{CHINESE}</div>", [CHINESE]),
    (f"<article><p>{LONG}<p>See <a>the report that was published by the city last year</a>.</p><ul><li><a>Related story</a></ul></article>",
     [LONG, "See the report that was published by the city last year."]),
    (f"<article><div class='share-price'>{LONG}</div><div class='share-buttons'>{LONG}</div><div class='share'>{LONG}</div></article>", [LONG])])
def test_other_languages_linked_paragraphs_and_names_in_the_article(page, text):
    assert main_blocks(blocks(page)) == text


def test_long_pages_take_time_in_proportion():
    assert len(main_blocks(blocks("<article>" + "<div class='a b'>" * 3000 + f"<p>{LONG}" * 20000))) == 20000
    assert main_blocks(blocks("<article>" + "<a '" * 100_000)) is not None


def test_rows(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (None, "v", "", "x")]
    found = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.url or "", r.n_chars == len(r.text), bool(r.text)) for r in found) == [(0, "v", True, False), (1, "u", True, True), (1, "u", True, True), (2, "", True, False)]
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
