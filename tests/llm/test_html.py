"""Main-text extraction on pages made up for the tests."""

import time

import pytest

from ratewise.llm.html import blocks_of, extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy <b>now</b></div>
<div id=c{n} class="post post-{n}"><h1>Title {n}</h1><p><b>First &lt;line&gt;<br>same&nbsp;block<p>{body}
<ul><li>one<li>two</ul><form><input> name</form></div>
<div class="comments"><p>{comment}</p></div><footer>&copy; x</footer></body></html>"""


def test_host_votes_find_the_article(spark):
    pages = [(n, f"https://a.example.com/{n}", PAGE.format(n=n, body="Long text. " * 30, comment="me too " * 90)) for n in range(6)]
    # On this page another container has more text, but the host's other pages outvote it.
    pages.append((6, "http://A.example.com:80/x", PAGE.format(n=6, body="Short.", comment="").replace("<footer>", f"<div>{'extra ' * 80}</div><footer>")))
    rest = [(7, "https://b.example.com", "<p>only one &eacute;"), (8, None, None), (9, "bad", ""), (10, "bad", "just text"), (10, "bad", "just text")]
    df = spark.createDataFrame([(*r, "old") for r in pages + rest], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got[1] == "Title 1\nFirst <line> same block\n" + " ".join(["Long text."] * 30) + "\none\ntwo"
    assert got[6] == "Title 6\nFirst <line> same block\nShort.\none\ntwo"
    assert (got[7], got[8], got[9], got[10]) == ("only one é", "", "", "just text")
    assert extract_main_text(df).count() == 12
    assert extract_main_text(df.limit(0)).count() == 0


def test_whole_article_around_its_largest_part(spark):
    long = "Body text. " * 40
    forms = {
        "nested": "<article><h1>Title {n}</h1><p>Lead {n}</p><div class=entry-content><p>{long}{n}</p></div></article>",
        "split": "<div class=page><div class=first>{long}{n}</div><div class=second>{half}{n}</div></div>",
        "plain": "<h1>Title {n}</h1><div class=links><a href=/>Other page {n}</a></div><div class=text>{long}{n}</div>",
        "template": "<div>All rights kept.</div><div class=text>{long}{n}</div>",
    }
    pages = [(f"{k}{n}", f"https://{k}.example.com/{n}", f"<body>{v.format(n=n, long=long, half=long[:220])}</body>") for k, v in forms.items() for n in range(3)]
    pages.append(("alone", "https://alone.example.com", pages[0][2]))
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id string, url string, html string")).collect()}
    for n in range(3):
        assert got[f"nested{n}"] == f"Title {n}\nLead {n}\n{long}{n}"
        assert got[f"split{n}"] == f"{long}{n}\n{long[:220]}{n}"
        assert got[f"plain{n}"] == f"Title {n}\n{long}{n}"
        assert got[f"template{n}"] == f"{long}{n}"
    assert got["alone"] == got["nested0"]


def test_broken_markup():
    texts = lambda html: [t for _, t, _ in blocks_of(html)]
    assert texts("<div><p>a<div>b</p>c") == ["a", "b", "c"]
    assert texts("a < b <i>c</i> <script>x") == ["a < b c"]
    assert texts('<p title="a > b">t</p><!-- open') == ["t"]
    assert texts("<p>" * 3000 + "deep") == ["deep"]


def test_names_of_layouts_do_not_hide_the_article(spark):
    text = "Some text of the article. " * 9
    names = ["elementor-widget-text-editor", "category-social-media", "has-sidebar", "post-12 comments-open", "theme-banner-off"]
    pages = [(f"{i}{n}", f"https://h{i}.example.com/{n}", f"<body><div class='{c}'><p>{text}{n}</p></div></body>") for i, c in enumerate(names) for n in range(4)]
    df = spark.createDataFrame(pages, "page_id string, url string, html string")
    assert all(r.text == text + r.page_id[1:] for r in extract_main_text(df).collect())


def test_adverts_comments_and_formulas():
    texts = lambda html: [t for _, t, _ in blocks_of(html)]
    assert texts("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> then") == ["If x=1 then"]
    assert texts("<p>a <span class=advert>buy <span>this</span> now</span>b <b class='x'>c</b></p>d") == ["a b c", "d"]
    assert texts("<p>a <span class=ad>buy<p>b</span>c") == ["a", "bc"]
    assert texts("<article class='post promoted-story'>a</article><article class='comment depth-1'>b</article>") == ["a"]
    assert texts("<div class=related-posts>a</div><div id=cookie-notice>b</div><div class='ad ad-slot-3'>c</div>d") == ["d"]


def test_an_announcement_after_the_article_stays_out(spark):
    text = "Some text of the article. " * 9
    html = "<body><h1>T{n}</h1><div class=x>{text}{n}</div><div class=next><h3><a href=/>Next {n}</a></h3><p>Another story {n}</p></div></body>"
    pages = [(n, f"https://a.example.com/{n}", html.format(n=n, text=text)) for n in range(4)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.text for r in got} == {f"T{n}\n{text}{n}" for n in range(4)}


@pytest.mark.parametrize("part", ['<a "', "<a b=\"", "<!", "<div>", "<div></p>", "<script ", "<span class=ad>", "<", "<a b='<i c=\"", "&", "<li>"])
def test_broken_pages_take_linear_time(part):
    started = time.process_time()
    blocks_of(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 5
