"""Main text of pages made up for the tests."""

import pytest

from eventlens.llm.site_text import Page, main_texts

SCHEMA = "page_id long, url string, html string, text string, page int"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  words", "plain words"), ("<p>a<p>b", "a\nb"),
    ("<article><h1>T&eacute;&amp;lt;</h1><p>one<b>two</b> <br>three&nbsp;</p></article><p>out", "Té&lt;\nonetwo three"),
    ("<p title='a > b'>kept<!-- <p>gone --><p>1 < 2 & 3", "kept\n1 < 2 & 3"),
    ("<script>var t='</p><p>no'</script><style>p{}</style><p>yes<script>", "yes"),
    ("<nav><ul><li>menu</ul></nav><aside>side</aside><p>text<footer>foot", "text"),
    ("<div class='cookie-notice'>ok?</div><div id=comments><article>nice</article></div><div>text", "text"),
    ("<form id=aspnet><input><main><p>text</main><button>go</button></form>", "text"),
    ("<article><header><h1>Title</h1></header><ul><li>a<li>b</ul><div class='share'>now</div></article>", "Title\na\nb"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"), ("</p></div><div>a</span></section>b", "ab"),
])
def test_one_page(html, text):
    assert Page(html or "").text == text


def test_hostile_pages_are_read_in_one_pass():
    for piece in ('<div a="', "<div>", "<!--", "<script>", "</b", "<a =", "<", "<p><b class=ad>"):
        Page(piece * 50_000)


def site_page(i: int, host: str = "a.example.com") -> tuple:
    template = "<div class=x1><p>Our shop</p></div>"
    body = f"{template}<article><p>Story {i}</p><p>All stories end.</p><div>Buy now</div></article><p>Bye</p>"
    return i, f"https://{host}/{i}", body, "x", 0


def test_template_goes_and_quoted_paragraphs_stay(spark):
    pages = [site_page(i) for i in range(20)] + [site_page(i, "b.example.com") for i in range(20, 23)]
    copies = [(i, "http://c.example.com/", "<div><p>Same</p></div><div>Twice</div>", None, None) for i in range(30, 60)]
    odd = [(None, None, None, None, None), (70, "no url", "<p>" + "word " * 100_000, "x", 0), (70, "no url", "<p>" + "word " * 100_000, "x", 0)]
    found = [tuple(r) for r in main_texts(spark.createDataFrame(pages + copies + odd, SCHEMA).repartition(4)).collect()]
    texts = {r[0]: r[2] for r in found}
    assert len(found) == len(pages + copies + odd) and all(len(r[2]) == r[3] for r in found)
    assert all(texts[i] == f"Story {i}\nAll stories end." for i in range(20))
    assert all(texts[i] == f"Story {i}\nAll stories end.\nBuy now" for i in range(20, 23))  # too few pages to tell
    assert all(texts[i] == "Same\nTwice" for i in range(30, 60))  # copies are one page
    assert texts[None] == "" and len(texts[70]) == 499_999


def test_template_of_pages_without_an_article(spark):
    pages = [(i, "https://d.example.com", f"<div><p>Menu of all</div><div><p>Story {i}</div>", "x", 0) for i in range(12)]
    assert {r.text for r in main_texts(spark.createDataFrame(pages, SCHEMA)).collect()} == {f"Story {i}" for i in range(12)}


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
