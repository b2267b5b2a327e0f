"""URL verdicts against plain Python, on addresses made up for the tests."""

from pyspark.sql import functions as F

from shelfwise.llm.url_filter import bloom_filter, canonical, url_verdicts

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
SCHEMA = "page_id long, url string, key string, host int"
CASES = {
    "https://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
    "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://example.com/de/?q=http://b/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://listed.org/fr/1": ("listed.org", "/fr/1", "org/fr/", "allow"),
    "https://www.listed.org/a/?b=2&a=1&utm_source=x#top": ("www.listed.org", "/a/", None, "block"),
    "http://listed.org/a?a=1": ("listed.org", "/a", None, "allow"),
    "http://É.org?x/y": ("É.org", "", None, "allow"),
    "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
}


def test_rules_come_before_the_list(spark):
    pages = spark.createDataFrame([(i, u, "k", 1) for i, u in enumerate(CASES)] + [(None, "http://x.net/", "k", 1)], SCHEMA)
    listed = spark.createDataFrame([("http://listed.org/a?a=1&b=2",), ("http://listed.org/fr/1",), (None,), ("",)], "url string")
    got = url_verdicts(pages, listed, RULES).drop("listed").collect()
    want = [(i, *v) for i, v in enumerate(CASES.values())] + [(None, "x.net", "/", "net/", "block")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert url_verdicts(pages.limit(0), listed, RULES).count() == 0
    assert url_verdicts(pages, listed.limit(0), RULES).where("listed").count() == 0


def test_every_listed_url_is_found_and_no_other(spark):
    urls = spark.range(60_000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.org/p/%d", F.col("id") % 97, "id").alias("url"))
    got = url_verdicts(urls.union(urls.limit(5)), urls.where("page_id % 3 = 0"), [])
    assert got.count() == 60_005
    assert got.where("listed != (page_id % 3 = 0)").isEmpty()
    assert bloom_filter(urls.select(canonical(F.col("url")).alias("key"))).count() <= 1 << 16
