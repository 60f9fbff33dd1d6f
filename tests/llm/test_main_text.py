"""Main-text extraction on made-up pages."""

import random

from tripwire.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t="<p>no</p>";</script></head>
<body class="no-sidebar"><header><a href="/">Site</a></header><div id="cookie-notice">We use cookies.</div><nav><ul><li><a href="/a">{0}</a></li></ul></nav>
<div class="ad">Buy {0}!</div><main><h1>Head   {0} &amp; more&hellip;</h1><!-- <p>old</p> --><p class="lead">First&nbsp;{0}
 line.<p>Second <b>bo</b>ld <a href="x > y">link</a>.<form><input name=q><button>Go</button></form><div class='share-buttons'>Share</div>
<section id="comments"><article class="comment">Nice!</article></section></main><aside>More {0}</aside><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings():
    assert main_text.main_text(PAGE.format("x1")) == "Head x1 & more…\nFirst x1 line.\nSecond bold link."


def test_broken_markup():
    assert main_text.main_text("") == main_text.main_text("<!-- never closed <p>x</p>") == main_text.main_text("<script>x</p>") == ""
    assert main_text.main_text("a < b &lt;i&gt; </div></p>c<br>d <p title='unclosed>e") == "a < b <i>\nc\nd e"
    assert main_text.main_text("<b " * 100_000 + "<p>end</p>").endswith("end")
    assert main_text.main_text("<ul><li><a>one</a><li><a>two</a></ul><div>text</div>") == "text"


def site(rng, number):
    """A page whose markup names nothing: only its recurrence tells the template."""
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(12)]
    paragraphs = "".join(f"<div class=k2>{' '.join(words[k : k + 3])}</div>" for k in range(0, rng.choice([6, 9, 12]), 3))
    extra = "<div class=k4>Only sometimes here</div>" if number % 3 == 0 else ""
    html = f"<div class=k0>Welcome to our site</div><div class=k1>{paragraphs}{extra}</div><div class=k3>All rights reserved</div>"
    return html, "\n".join(" ".join(words[k : k + 3]) for k in range(0, 3 * paragraphs.count("k2"), 3))


def test_template_is_deduced_from_the_pages_of_a_host(spark, monkeypatch):
    rng = random.Random(5)
    pages = [site(rng, k) for k in range(30)]
    rows = [(k, f"https://Site.example/{k}", html, "t") for k, (html, _) in enumerate(pages)]
    rows += [(100, "https://few.example/", pages[0][0], None), (101, None, pages[0][0], None), (102, "https://site.example/x", None, None), (103, "no url", "", None)]
    rows += [(200 + k, "http://copies.example", "<p>The same article on each page.</p>", None) for k in range(20)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    for size in (20_000, 7):
        monkeypatch.setattr(main_text, "HOST_PAGES", size)
        got = {r.page_id: r for r in main_text.extract_main_text(table).collect()}
        assert len(got) == len(rows)
        assert all(got[k].text == text and got[k].host == "t" for k, (_, text) in enumerate(pages))
        assert got[100].text == got[101].text == "Welcome to our site\n" + pages[0][1] + "\nOnly sometimes here\nAll rights reserved"
        assert got[102].text == got[103].text == "" and got[200].text == "The same article on each page."
        assert all(r.n_chars == len(r.text) for r in got.values())


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
