import pytest

from pollframe.llm.html_text import LABELLED, extract_text, main_text, trained_tree

PAGE = """<!DOCTYPE html><html><head><title>Site &amp; title</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header class="top"><a href="/">Home</a><p>A slogan of the site</p></header>
<nav><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></nav><div class="ad">Buy this very good thing today, it is only one coin.</div>
<div id=cookie-notice>We use cookies and would like you to know</div>
<article><header><h1>Fish &amp; chips</h1></header><p><b>First  line<br>goes
on&nbsp;here with <a href=x>a link</a> in it and some more words.<p>Yes.</p><ul><li>Oil<li>Salt</ul>
<blockquote>Caf&eacute; &#8212; 3 &lt; 4</blockquote><aside>Related: more fish for you</aside><script>track()</script></article>
<section class="comments"><p>I really liked this recipe and have made it many times for my whole family.</p></section>
<form><label>Your mail</label><input name=m></form><footer>&copy; 2024 The fish people of the north sea coast</footer>"""


def test_keeps_the_article_alone():
    assert main_text(PAGE) == "Fish & chips\n\nFirst line goes on here with a link in it and some more words.\n\nYes.\n\nOil\n\nSalt\n\nCafé — 3 < 4"


def test_pages_without_an_article_element():
    body = "word " * 60
    html = f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><h2>Title of the text</h2><p>{body}</p><p>Short.</p><p>{body}</p><div><a href=3>Next page</a></div>"
    assert main_text(html) == "\n\n".join(["Title of the text", body.strip(), "Short.", body.strip()])


STORY = "<h1>A title</h1><p>" + "word " * 40 + "</p><p>The end of it.</p>"


@pytest.mark.parametrize("html", [
    f'<div class="content-sidebar-wrap"><article>{STORY}</article></div>',
    f'<div class="sidebar-layout"><main>{STORY}</main></div>',
    f'<form id="page"><article>{STORY}</article></form>',
    f'<article><p class="ad">Buy now{STORY}</article>',
    f'<article><ul><li class="share">Tell others<li class="share">Tell more</ul>{STORY}</article>',
    f'<button>Menu<article>{STORY}</article>',
    f'<div><button>Menu</div><article>{STORY}</article>',
    f'<article>{STORY}<div class="related-posts"><article><p>Another story of ours</p></article></div></article>',
    f'<main>{STORY}<ol><li><article class="comment-body"><p>I liked this very much indeed.</p></article></ol></main>',
])
def test_wrappers_and_missing_end_tags_lose_no_article(html):
    assert main_text(html) == "A title\n\n" + ("word " * 40).strip() + "\n\nThe end of it."


def test_headings_and_sections_of_an_article_may_have_any_id():
    html = f'<article>{STORY}<h2 id="related-work">Related work</h2><section id="related-work"><p>Others did it before.</p></section></article>'
    assert main_text(html).endswith("The end of it.\n\nRelated work\n\nOthers did it before.")


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tree_fits_its_table():
    for *row, label in LABELLED.tolist():
        tree = trained_tree()
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        assert tree == bool(label)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "u", "<script>never closed"), (4, "u", "<<<p>&&#;</"), (5, "u", "<article>é🎉</article>"), (6, "u", "<div>" * 3000 + "<article>" + "x " * 300_000)]
    found = extract_text(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")).collect()
    assert len(found) == len(rows) and found[5].text == "é🎉" and found[5].n_chars == 2
    assert found[0].text == found[1].text == found[3].text == "" and found[6].n_chars == 599_999
