"""URL filtering by host rules and a long list of canonical URLs.

A blocked Bloom filter of the listed URLs passes every listed URL and few
others; an exact join with the list then removes the false hits.  Each URL sets
eight bits, one in each word of a single block, so a test reads one row of the
filter.  The number of blocks is fixed: the filter is broadcast at a known size,
and a list too long for it only lets more URLs through to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import ascii_lower, stored

BLOCKS, WORDS = 1 << 16, 8
Rule = tuple[str, str, str]  # verdict, host, path
#: Query parameters that only track where a visitor came from.
TRACKING = "utm_[a-z]+|fbclid|gclid|ref"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, fragment, tracking or trailing slash."""
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike(f"^(({TRACKING})=.*)?$")))
    return F.concat(F.regexp_replace(host_of(url), "^www\\.", ""), F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def block_of(key: Column) -> Column:
    """The block of the filter that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _bit(key: Column, word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    places = F.xxhash64(F.lit("bits"), key)
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftrightunsigned(places, 6 * word).bitwiseAND(63).cast("int"))


def bloom_filter(listed: DataFrame) -> DataFrame:
    """The filter of the column ``key``: ``block`` and its words ``w0`` to ``w7``, at most ``BLOCKS`` rows."""
    return listed.groupBy(block_of(F.col("key")).alias("block")) \
        .agg(*(F.bit_or(_bit(F.col("key"), i)).alias(f"w{i}") for i in range(WORDS)))


def may_be_listed(key: Column) -> Column:
    """Whether ``key`` passes the words of its block, which its row was joined with."""
    passed = F.lit(True)
    for i in range(WORDS):
        passed = passed & (F.col(f"w{i}").bitwiseAND(_bit(key, i)) != 0)
    return passed


def _ruled(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = found.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def url_verdicts(pages: DataFrame, listed_urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest of the ``rules`` whose host is the page's or a parent domain of it and whose path
    starts the page's path decides.  Otherwise a page is blocked if ``listed_urls``
    (column ``url``) has its canonical URL.  A null URL or one without ``://`` has an empty host and
    path, fits no rule and is allowed.  Repeated pages and list entries change nothing.
    """
    key = canonical(F.col("url"))
    listed = stored(listed_urls.where(host_of(F.col("url")) != "").select(key.alias("key")).distinct(), "listed-urls")
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          F.when(host_of(F.col("url")) != "", key).alias("key")).withColumn("by_rule", _ruled(rules))
    tested = judged.join(F.broadcast(bloom_filter(listed)), block_of(F.col("key")) == F.col("block"), "left") \
        .withColumn("possible", F.when(may_be_listed(F.col("key")), F.col("key")))
    # Only possible hits are joined, so the pages that the filter rules out share no key.
    joined = tested.where("possible is not null").join(listed.withColumnRenamed("key", "hit"), F.col("possible") == F.col("hit"), "left") \
        .unionByName(tested.where("possible is null").withColumn("hit", F.lit(None).cast("string")))
    return joined.select(
        "page_id", "host", "path", "by_rule.rule",
        F.coalesce("by_rule.verdict", F.when(F.col("hit").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.col("hit").isNotNull().alias("listed"))
