"""Main text of made-up pages."""

import time

from seriesflow.llm.html_text import extract_pages, main_text

LONG = "This is the story of a town by the sea, and of the people who lived in it for a long time."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class="sidebar-left">
<header><h2>Site</h2></header><nav><ul><li><a href="/x">{LONG}</a></li></ul></nav>
<div class='cookie-notice'>{LONG}</div><script>var t="</p><p>no";</script><!-- <p>no</p> -->
<article><header><h1>A &amp; B</h1></header><p>{LONG}&nbsp; <b>Bold</b>er<br>next
<p>Short.<aside>{LONG}</aside><p title="a>b">1 &lt; 2 <3</p><form><p>{LONG}</p></form>
<section id="comments"><p>{LONG}</p></section></article><footer>&copy; {LONG}</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == ["A & B", f"{LONG} Bolder next", "Short.", "1 < 2 <3"]


def test_short_blocks_follow_their_neighbours_without_an_article():
    page = (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><h1>Title</h1><p>{LONG}</p><p>So it was.</p>"
            f"<p>{LONG}</p><table><tr><td>zxc vbn<td>{'qwe rty ' * 20}</table><div>Imprint</div>")
    assert main_text(page).split("\n") == ["Title", LONG, "So it was.", LONG]


def test_elements_without_an_end_tag_leave_the_rest_of_the_page():
    for start in ("<head><title>No</title><meta charset=utf-8><body>", "<head><title>No</title>", "<button>", "<select>",
                  "<object data=x>", "<noscript>"):
        assert main_text(f"<html>{start}<p>{LONG}</p><p>{LONG}</p>").split("\n") == [LONG, LONG], start
    assert main_text(f"<p>{LONG}</p><script>var a = '<p>{LONG}</p>'") == LONG


def test_articles_in_forms_and_wrappers():
    article = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    menu = f"<nav>{LONG}</nav><div class=search>Search</div>"
    for start in ("<form id=aspnetForm>", "<div class='page no-sidebar'>", "<div class=has-comments>", "<div class='post comments-open'>",
                  "<div class=sidebar-layout>", "<div id=widget><main>"):
        page = f"<body>{start}{menu}<article>{article}</article><footer>{LONG}</footer>"
        assert main_text(page).split("\n") == ["Title", LONG, LONG], start
    comments = f"<section id=comments>{f'<article><p>{LONG}</p></article>' * 9}</section>"
    assert main_text(f"<article>{article}</article>{comments}<form><p>{LONG}</p></form>").split("\n") == ["Title", LONG, LONG]


def test_time_grows_with_the_page():
    for part in ("<a", "<a b='", "<!", "<!-", "<button>", "<p>", "</b>", "<p></b>", "<div class=x>", "<a b= ", "<form><p>x", "&lt", "<script"):
        started = time.process_time()
        main_text(part * 100_000)
        assert time.process_time() - started < 10, part


def test_odd_pages(spark):
    odd = [None, "", "plain", "<p", "<p>" * 2000, f"<main>{'x ' * 100_000}</main>", "<script>unclosed", "<a title=it's>x</a>"]
    frame = spark.createDataFrame([(i, None, h, "t") for i, h in enumerate(odd)],
                                  "page_id int, url string, html string, text string")
    rows = {r.page_id: r.text for r in extract_pages(frame).collect()}
    assert len(rows) == len(odd) and rows[0] == rows[1] == rows[6] == "" and len(rows[5]) == 199_999
    assert extract_pages(frame.limit(0)).count() == 0
