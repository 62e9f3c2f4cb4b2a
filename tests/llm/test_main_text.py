"""Main text of web pages. All pages are made up for the test."""

from spendgrid.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<nav><a href="/">Home</a></nav><div class="sidebar"><p>%s</p></div>
<div class="post-%d"><header>By line</header><h1>Title &amp; more</h1>
<p>First   &eacute;<b>bold</b>
line<br>after<p>Second <a href=x>link</a> paragraph<script>var t = "</p>";</script>
<ul><li>one<li>two</ul><table><tr><td>cell</table><!-- <p>no</p> --><p hidden>unseen</p>
<div class="comments"><p>Reader says</p></div></div><form><p>Name</p></form>
<aside>More</aside><footer>&copy; me</footer></body></html>"""
TEXT = "Title & more\nFirst ébold line after\nSecond link paragraph\none\ntwo\ncell"


def extracted(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "url string, html string, main_text string")
    return [r.main_text for r in main_text.extract_main_text(df).orderBy("url", "html").collect()]


def test_article_without_its_surroundings(spark):
    rows = [("http://a.example/1", PAGE % ("short", 17)), ("HTTP://A.example:80/2", PAGE % ("long " * 200, 18))]
    assert extracted(spark, rows) == [TEXT, TEXT]


def test_a_short_page_follows_the_other_pages_of_its_host(spark):
    page = '<body><div class="main"><p>{}</p></div><div class="box"><p>{}</p></div></body>'
    rows = [(f"http://h.example/{i}", page.format("article text " * 9, "small box")) for i in range(5)]
    rows.append(("http://h.example/9", page.format("Brief.", "a box that is longer than the article")))
    assert extracted(spark, rows)[-1] == "Brief."
    assert extracted(spark, rows[-1:]) == ["a box that is longer than the article"]


def test_an_article_split_over_containers_stays_whole(spark):
    page = ('<body><div class="box">Box</div><{0}><h1>Title</h1><div class="lead">Lead.</div><div class="text"><div class="tags">'
            '<a href="/t">tag</a></div><div class="body">{1}</div></div></{0}></body>')
    long = "long text " * 50
    rows = [(f"http://{tag}.example/{i}", page.format(tag, text)) for tag in ("article", "div") for i, text in enumerate([long, "Brief."])]
    assert [text.replace("tag\n", "") for text in extracted(spark, rows)] == [
        f"Title\nLead.\n{long.strip()}", "Title\nLead.\nBrief."] * 2


def test_an_article_inside_layout_named_like_boilerplate():
    def text(html):
        return main_text.container_text(main_text.page_blocks(html), None)

    inner = '<div class="post">{}<p>Long text of the article.</p></div><div class="sidebar"><p>Side</p></div>'
    for name in ("content-sidebar-wrap", "has-sidebar"):
        page = f'<body><nav>Menu</nav><div class="{name}">{inner}</div></body>'
        assert text(page.format("")) == "Long text of the article."
        assert text(page.format("<h1>Title</h1>")) == "Title\nLong text of the article."
    comments = '<div class="comments-area"><article class="comment-body"><p>' + "Reader says. " * 40 + "</p></article></div>"
    assert text(f"<body><article><h1>Title</h1><p>Short article.</p></article>{comments}</body>") == "Title\nShort article."
    assert text('<body><div class="ad">Buy</div><article></article></body>') == ""


def test_parts_of_an_article_named_after_its_subject():
    def text(inner):
        page = f"<body><nav>Menu</nav><article><h1>Title</h1><p>First.</p>{inner}<p>Last.</p></article></body>"
        return main_text.container_text(main_text.page_blocks(page), None).removeprefix("Title\nFirst.").removesuffix("Last.").strip()

    for kept in ('<h2 id="related-work">Kept</h2>', '<section id="social-impact"><p>Kept</p></section>', '<p title="a hidden gem">Kept</p>',
                 '<p data-id="search">Kept</p>', '<div class="share-price">Kept</div>', '<p id="newsletter">Kept</p>'):
        assert text(kept) == "Kept", kept
    for gone in ('<div class="related-posts"><p>Gone</p></div>', '<p hidden>Gone</p>', '<div class="social-share">Gone</div>',
                 '<div class="share-price"><a href="/">Gone</a></div>', '<p class="ad">Gone</p>', '<div role="search">Gone</div>',
                 '<p aria-hidden="true">Gone</p>', '<div style="color:red; display: none">Gone</div>', '<div id="comments">Gone</div>'):
        assert text(gone) == "", gone


def test_an_articles_own_header_gives_its_headings():
    page = ("<body><header><h1>Site</h1></header><article><header><h1>Title</h1><p>By line</p><nav><h2>Menu</h2></nav></header>"
            "<p>Text.</p></article></body>")
    assert main_text.container_text(main_text.page_blocks(page), None) == "Title\nText."


def test_odd_pages(spark):
    rows = [(None, None), (None, ""), ("b", "plain &lt; text"), ("c", "<p>open <i>tag"), ("d", "<div><p>cut <a href='x"),
            ("e", "a < b & c <!-- never closed <p>x</p>"), ("f", "<div>" * 3000 + "deep"), ("g", "</p></div><p>x</p></body>y")]
    assert extracted(spark, rows) == ["", "", "plain < text", "open tag", "cut", "a < b & c", "deep", "x\ny"]
    assert extracted(spark, []) == []
