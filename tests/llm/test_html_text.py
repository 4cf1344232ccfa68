"""Main text of pages that the test makes up."""

import time

from panelforge.llm.html_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies for many long and tiresome reasons, which you may read.</div>{article}
<aside>Read more</aside><section id="comments"><p>A long comment by a reader, longer than the article.</p></section>
<form><label>Mail</label></form><footer>&copy; all</footer></body></html>"""
ARTICLE = """<h1>Title &amp; more</h1><p>First <b>bold
   word</b>s.<div class="ad">Buy!</div><p>Short.<br>After&nbsp;break</p><!-- no --><style>p{}</style>"""
WANT = "Title & more First bold words. Short. After break"


def test_article_element():
    assert main_text(PAGE.format(article=f"<article><header>Kicker</header>{ARTICLE}</article>")) == "Kicker " + WANT


def test_without_article_element():
    assert main_text(PAGE.format(article=f'<div id="content">{ARTICLE}</div>')) == WANT


def test_link_lists_end_the_text():
    links = "".join(f'<p><a href="/{i}">Another story</a></p>' for i in range(4))
    assert main_text(f"<div>{links}<p>The story itself.</p><p>Its end.</p>{links}</div>") == "The story itself. Its end."


def test_broken_markup():
    assert main_text("<p>a < b <b>c<p>d</b> e</p></div></article> f &am") == "a < b c d e f &am"
    assert main_text("<script>never closed") == ""
    assert main_text("plain") == "plain"


def test_article_in_a_wrapper_named_after_its_surroundings():
    for names in ("site has-sidebar", "content-sidebar-wrap", "page-header-fixed"):
        page = f'<div class="{names}"><div class="sidebar">Beside it</div><article>{ARTICLE}</article></div>'
        assert main_text(page) == WANT
    assert main_text('<div class="site has-sidebar"><p>The story.</p><div class="sidebar">No</div></div>') == "The story."


def test_reader_comments_marked_up_as_articles_stay_out():
    page = ('<article><p>Short story.</article><div id="comments"><article class="comment-body">'
            "<p>A remark that is longer than the story.</article></div>")
    assert main_text(page) == "Short story."


def test_unclosed_notice_ends_at_the_next_block():
    assert main_text('<article><p class="notice">Sign up<p>First.<p>Second.</article>') == "First. Second."
    assert main_text('<article><ul><li class="promo">Buy<li>One<li>Two</ul></article>') == "One Two"
    assert main_text('<article><ul><li>One<ul><li class="promo">Buy</ul>still one<li>Two</ul></article>') == "One still one Two"


STORY = "A paragraph of the story that is long enough to be told from a label or from a copyright line."


def test_pages_that_leave_out_or_wrap_what_html_allows():
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{STORY}") == STORY
    assert main_text(f"<head><title>T</title><p>{STORY}") == STORY
    assert main_text("<head><title>T</title>plain") == "plain"
    assert main_text(f'<form id="page"><nav>Menu</nav><article><p>{STORY}</article><input></form>') == STORY
    assert main_text(f'<table><td class="side">Links<td class="main-side"><article><p>{STORY}</article></table>') == STORY
    assert main_text(f"<article><p>{STORY}</p><form><p>Your mail</form></article>") == STORY


def test_titles_in_headers():
    for title in ('<header class="entry-header"><h1>Title</h1></header>', '<div class="post-header"><h1>Title</h1></div>',
                  '<h1 class="page-header">Title</h1>'):
        assert main_text(f"<header>Site</header><article>{title}<p>{STORY}</article>") == f"Title {STORY}"
        assert main_text(f"<header>Site</header><div>{title}<p>{STORY}</div>") == f"Title {STORY}"
    assert main_text(f"<div><h1>Title</h1><article><p>{STORY}</article></div>") == f"Title {STORY}"
    assert main_text(f"<div><h1>Site</h1><article><h1>Title</h1><p>{STORY}</article></div>") == f"Title {STORY}"


def test_names_that_only_look_like_side_names():
    assert main_text('<article><pre>x = 1 <span class="hljs-comment"># one</span></pre></article>') == "x = 1 # one"
    assert main_text('<article><p class="share-price">It rose.<p class="share">Share this</article>') == "It rose."


def test_links_inside_the_text():
    links = "".join(f"<li><a href=/{i}>Source</a>" for i in range(4))
    page = f"<body><nav>Menu</nav><div><p>{STORY}</p><ul>{links}</ul><p>{STORY}</p><ul>{links}</ul></div><p>(c) all</body>"
    assert main_text(page) == f"{STORY} {'Source ' * 4}{STORY}"


def test_unclosed_elements_take_linear_time():
    for part in ("<div>", "<p>a<div>", "<b>", "</section><div>", "<li><div>", "<table><td>"):
        began = time.process_time()
        main_text(f"{part * 50_000}<p>{STORY}")
        assert time.process_time() - began < 5, part


def test_whole_table(spark):
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "<p>" + "long " * 50_000, 1), (3, "u", "<p>x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = [tuple(r) for r in extract_main_text(pages).orderBy("page_id", "n_chars").collect()]
    assert [(r[0], r[3]) for r in got] == [(1, 0), (2, 0), (3, 1), (3, 249_999)]
    assert extract_main_text(pages.limit(0)).collect() == []
