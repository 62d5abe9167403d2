from pyspark.sql import functions as F

from goldrec.llm.urls import RULES, host, judge_urls, labelled_by_content, lexical, path, train

URLS = {
    "https://WWW.Example.com/en/a?x=/b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "ftp://x.net/es/1#top": ("x.net", "/es/1", "net/es/", "block"),
    "http://x.net/ES/1": ("x.net", "/ES/1", None, None),
    "http://com?q": ("com", "", None, None),
    "http://user:1@h.org:80/p://q": ("user:1@h.org:80", "/p://q", None, None),
    "no scheme.com/": ("", "", None, None),
    "x\n://y.com/\n": ("y.com", "/\n", "com/", "allow"),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, 1, None if i == 3 else "<p>x" * i * 9) for i, u in enumerate(URLS)], "page_id long, url string, host int, html string")
    rows = {r.page_id: r for r in judge_urls(pages, RULES, labelled_by_content(pages)).collect()}
    assert len(rows) == len(URLS)
    for i, (h, p, rule, verdict) in enumerate(URLS.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (h, p, rule)
        assert rows[i].verdict == verdict or verdict is None and rows[i].verdict in ("allow", "block")


def test_held_out_accuracy(spark):
    """Spam URLs, made up for the test, are longer, with more digits and parameters."""
    n = F.col("id")
    spam = F.concat(F.lit("http://win"), n % 50, F.lit(".example.org/"), F.sha2(n.cast("string"), 256), F.lit("?a=1&b=2&c="), n)
    fine = F.concat(F.lit("https://site"), n % 50, F.lit(".example.org/news/story-"), F.substring(F.sha2(n.cast("string"), 256), 1, 3))
    urls = spark.range(3000).select(n.alias("page_id"), (n % 3 == 0).cast("double").alias("label"), F.when(n % 3 == 0, spam).otherwise(fine).alias("url"))
    rows = judge_urls(urls.where("page_id >= 2000"), {}, urls.where("page_id < 2000")).collect()
    right = sum((r.verdict == "block") == (r.page_id % 3 == 0) for r in rows)
    assert len(rows) == 1000 and right >= 980


def test_labels_come_from_what_pages_say(spark):
    # Made-up pages.
    prose = "<p>" + "plain words " * 30 + "</p>"
    pages = {
        prose: 0, prose + "<footer>Best CASINO!</footer>": 1, prose + "<script>casino()</script><!-- ads -->": 0, prose + "<a href='/ads'>casinos</a>": 0,
        "<nav>" + prose + "</nav><p>short</p>": 1, "<style>" + prose + "</style>": 1, "": 1, "<p>\n" + "line\n" * 50: 0,
    }
    rows = spark.createDataFrame([(str(i), p) for i, p in enumerate([*pages, None])] + [(None, prose)], "url string, html string")
    assert {int(r.url): r.label for r in labelled_by_content(rows).collect()} == dict(enumerate(pages.values()))


def test_sites_never_seen_before(spark):
    """Thin listing pages, made up for the test, are told by their URLs on hosts without labels."""
    n = F.col("id")
    site = F.concat(F.lit("https://"), F.substring(F.sha2(F.floor(n / 10).cast("string"), 256), 1, 10), F.lit(".example.org/"))
    listing = n % 4 == 0
    url = F.concat(site, F.when(listing, F.concat(F.lit("tag?page="), n, F.lit("&sort=new"))).otherwise(F.concat(F.lit("stories/2020/a-day-out-"), n)))
    html = F.when(listing, "<p>more</p>").otherwise("<p>" + "words of a story " * 20)
    pages = spark.range(4000).select(n.alias("page_id"), url.alias("url"), html.alias("html"))
    rows = judge_urls(pages.where("page_id >= 3000"), {}, labelled_by_content(pages.where("page_id < 3000"))).collect()
    right = sum((r.verdict == "block") == (r.page_id % 4 == 0) for r in rows)
    assert len(rows) == 1000 and right >= 980


def test_labels_outside_the_sample_count(spark):
    """Two pages a site, all URLs of one shape: only the labels of a site tell it from others."""
    n = F.col("id")
    site = F.substring(F.sha2(F.floor(n / 2).cast("string"), 256), 1, 12)
    urls = spark.range(4000).select(
        F.concat(F.lit("https://"), site, F.lit(".example.org/"), F.substring(F.sha2(n.cast("string"), 256), 1, 8)).alias("url"),
        (F.floor(n / 2) % 2).cast("double").alias("label"),
    ).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    scored = train(urls, rows=400).score(lexical(urls))
    assert scored.where((F.col("block_probability") > 0.5) == (F.col("label") == 1)).count() >= 3900


def test_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, RULES, labelled_by_content(pages)).count() == 0
    assert pages.select(host(F.col("url")), path(F.col("url"))).count() == 0
