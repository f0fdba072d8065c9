from orderhouse.llm.site_style import extract_main_text, main_text

SCHEMA = "page_id long, url string, html string, text string, host int"


def extracted(spark, pages):
    rows = [(i, url, html, "x", 1) for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_labelled_parts_and_markup_go():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> --><div class="ad-box">Buy</div>
    <article><h1>A &amp; B</h1><p><b>One\n  two<br>three<p>Caf&eacute; &#8212; 5 &lt; 6</p><form>Your mail <input></form>
    <div id="readerComments"><p>First!</p></div><ul><li>x<li>y</ul>tail</article><aside>More</aside><footer>&copy; me</footer>"""
    assert main_text(page, set()) == "A & B\nOne two three\nCafé — 5 < 6\nx\ny\ntail"


def test_branches_that_recur_on_a_site_go(spark):
    page = "<body><div class=a><span>Welcome to our site</span></div><div class=b><p>Story {0} of {0}</p></div><div class=c>Call us</div></body>"
    pages = [(f"https://one.example/{i}", page.format(i)) for i in range(12)]
    pages += [("https://two.example/", page.format("x"))]  # one page tells nothing about its site
    texts = extracted(spark, pages)
    assert [texts[i] for i in range(12)] == [f"Story {i} of {i}" for i in range(12)]
    assert texts[12] == "Welcome to our site\nStory x of x\nCall us"


def test_nodes_below_a_long_path_are_told_apart(spark):
    deep = "".join(f"<div class='layout-part-{'x' * 30}-{'abcdefghijklmnopqrstuvwxyz'[i]}'>" for i in range(20))
    page = deep + "<section>Welcome to our site</section><table><td>Story {0}</table>"
    texts = extracted(spark, [(f"https://one.example/{i}", page.format(i)) for i in range(12)])
    assert texts == {i: f"Story {i}" for i in range(12)}


def test_a_reposted_article_stays_whole(spark):
    page = "<article><h1>Same</h1><p>Same text.</p><div>Follow us</div></article>"
    assert set(extracted(spark, [(f"http://a.example/{i}", page) for i in range(20)]).values()) == {"Same\nSame text."}


def test_odd_pages(spark):
    pages = [("http://a.example", None), (None, ""), (None, "<p>no host"), ("http://a.example", "5 < 6 & <3"), ("x", "<article>a<!-- open"), ("x", "<p title='open>text")]
    pages += [("http://a.example", "<div>" * 3000 + "deep")] + [("http://a.example", "<p>twice</p>")] * 2
    texts = extracted(spark, pages)
    assert [texts[i] for i in (0, 1, 2, 3, 4, 6, 7, 8)] == ["", "", "no host", "5 < 6 & <3", "a", "deep", "twice", "twice"]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
