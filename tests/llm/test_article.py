"""Main text of pages.  The pages are made up, apart from those of the test tables."""

import html
import os
import re

from streamtally.llm.article import extract, learn, main_text


def marked_text(page):
    """What an ``article`` element holds, block by block."""
    inner = re.search(r"<article>(.*?)(?:</article>|<[^>]*\Z|\Z)", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", inner)
    return "\n\n".join(t for b in blocks if (t := " ".join(html.unescape(re.sub("<br>", " ", b).replace("<b>", "")).split())))


def test_pages_that_mark_their_content(spark):
    pages = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/pages.parquet")
    weights = learn(pages.where("page_id % 5 = 0"))
    rows = pages.select("html", extract("html", weights).alias("text")).collect()
    right = sum(r.text == marked_text(r.html) for r in rows)
    assert right >= 0.99 * len(rows)


def test_everything_else_is_left_out(spark):
    words = "word " * 30
    page = f"""<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav><div id="cookie-notice">{words}</div>
    <div><h1>Head &amp; more</h1><p>{words}<p class=x>a&nbsp;b<br>c <i>d</i>e</p><script>if (a<b) "</p>"</script><div class="ad">{words}</div><ul><li>one</li></ul><p>{words}</p></div>
    <section class="comments"><p>{words}</p></section><form><input>{words}</form><aside>{words}</aside><footer>{words}</footer></body></html>"""
    weights = learn(spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/pages.parquet"))
    assert main_text(page, weights) == "\n\n".join(["Head & more", words.strip(), "a b c de", "one", words.strip()])
    for odd in (None, "", "<", "<p", "<div></div>", "<!-- a"):
        assert main_text(odd, weights) in ("", "<")
    assert main_text("just text", weights) == "just text" and len(main_text("<p>" + "a " * 500_000, weights)) == 999_999


def test_wrappers_around_the_content_stay():
    words = ("word " * 30).strip()
    for inner in (f"<p>{words}</p>", f"<article><p>{words}</p></article>"):
        for wrapper in ("form", 'div class="content with-sidebar"'):
            page = f"<body><{wrapper}><nav>Home</nav>{inner}<aside>more</aside></{wrapper.split()[0]}></body>"
            assert main_text(page, {}) == words
    comments = f'<section class="comments"><p>{words} {words}</p></section>'
    assert main_text(f"<body><article><p>{words}</p></article>{comments}</body>", {}) == words


def test_names_are_compared_whole():
    words = ("word " * 30).strip()
    for name in ("market-share", "ad-hoc", "search-for-meaning", "headers", "shared"):
        assert main_text(f'<body><article><p>{words}</p><div class="{name}">more of the same</div></article></body>', {}) == f"{words}\n\nmore of the same"
    for name in ("site-header", "x ad-slot-3", "cookie-notice", "side-bar", "share_buttons"):
        assert main_text(f'<body><article><p>{words}</p><div class="{name}">more of the same</div></article></body>', {}) == words


def test_unclosed_tags_take_linear_time():
    for piece in ("<p ", "<!", "<p class='a' ", "</", '<p "'):
        assert "word" in main_text("<p>" + "word " * 1000 + "</p>" + piece * 100_000, {})
