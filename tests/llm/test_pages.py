from citydesk.llm import html_text, url_filters, web_archive
from citydesk.llm.training_pages import MAIN, make_pages
from citydesk.sources.tables import new_work_dir


def test_main_text_of_unseen_layouts():
    model = html_text.train()
    pages = list(make_pages(150, seed=10**6))
    want = ["\n\n".join(t.replace(MAIN, "") for t in html_text.PageTree(p).texts if t and MAIN in t) for p in pages]
    got = html_text.extract(model, [p.replace(MAIN, "") for p in pages])
    assert sum(a == b for a, b in zip(want, got, strict=True)) >= 0.95 * len(pages)
    odd = [None, "", "just text\n here", "<p>One &amp; two</p><p>Three</p>", "<div>unclosed <b>a", "</p></div>x"]
    assert html_text.extract(model, odd)[:4] == ["", "", "just text here", "One & two\n\nThree"]


def test_text_after_unclosed_elements_is_read():
    def read(html):
        return [text for text in html_text.PageTree(html).texts if text]

    for tag in ("button", "select", "svg"):
        assert read(f"<article><p>One</p><{tag}>x<p>Two</p></article><p>Three</p>") == ["One", "Two", "Three"]
    for tag in ("object", "canvas", "video"):
        assert read(f"<div><div>One<{tag}><div>x</div>y</div><p>Two</p></div>") == ["One", "Two"]
    assert read("<p>One <button>x<button>y</button> two</p>") == ["One two"]
    assert read("<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1</annotation></math> holds</p>") == ["So a=1 holds"]
    assert read("<div><svg><foreignObject><p>x</p></foreignObject></svg><button><div>y</div></button>One</div>") == ["One"]


def test_archives_round_trip(spark):
    page = "<p>\u00e9" + "x" * 2000
    rows = [(1, "http://a/\u00fc\n?x y", page), (2, None, page), (2, None, page), (None, "u", page), (5, "u", None), (7, "u\r\nA: b", "a\r\n\r\nb"), (8, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id int, url string, html string, digest string")
    got = web_archive.read_pages(web_archive.archive_pages(pages, new_work_dir(spark, "archives"))).collect()
    assert sorted((str(r.page_id), r.url, r.record_type, str(r.refers_to), r.html or "") for r in got) == sorted(
        [
            ("1", "http://a/\u00fc\n?x y", "revisit", "2", ""),
            ("2", "", "response", "None", page),
            ("2", "", "response", "None", page),
            ("None", "u", "revisit", "2", ""),
            ("5", "u", "response", "None", ""),
            ("7", "u\r\nA: b", "response", "None", "a\r\n\r\nb"),
            ("8", "u", "response", "None", "a\r\n\r\nb"),
        ]
    )
    assert web_archive.read_pages(web_archive.archive_pages(pages.limit(0), new_work_dir(spark, "archives"))).count() == 0


def test_rules_and_links_judge_pages(spark):
    rows = [
        ("http://a.Example.NET/en/1?x", None, "example.net/en/", "allow"),
        ("http://b.net/fr", None, "net/", "block"),
        ("http://bnet/fr", None, None, "allow"),
        ("http://far.q/1", '<a href="http://near.q/">', None, "block"),
        ("http://near.q/1", "<a HREF='//b.net/1'>", None, "block"),
        ("http://x.org/fr/#a", None, "org/fr/", "allow"),
        ("no address", None, None, "allow"),
        (None, None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], r[1], "h") for i, r in enumerate(rows)], "page_id int, url string, html string, host string")
    got = {r.id: (r.rule, r.verdict) for r in url_filters.judge_pages(pages, url_filters.RULES).collect()}
    assert got == {i: r[2:] for i, r in enumerate(rows)}
