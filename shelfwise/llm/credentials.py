"""Secret scanning with linked multipart credentials.

Strong patterns are secrets wherever they stand.  Weak ones (an identifier that
could name an account, a random-looking string, an endpoint) mean little alone, so
they are reported only if a complementary part lies near them in the same text or in
the same block of settings: an identifier or endpoint needs a secret, a secret an
identifier or endpoint.

Everything is Spark's own expressions.  Matches become rows with the lengths of the
match and of the gap before it, running sums give their positions, and an
interval join over bins of the text finds the partners.  Equal texts are
linked once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

#: How many characters may lie between two parts that belong together.
REACH = 300


class Pattern(NamedTuple):
    """A kind of match: its regular expression, role, and the least length of one of its groups."""
    kind: str
    regex: str
    role: str
    strong: bool
    group: int = 0
    least: int = 1


PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "secret", True, 2, 6),
    # A run shorter than the least length fails wherever it starts, so the length can be part of the pattern.
    Pattern("access", r"AKIA[A-Z0-9]{16,}", "identifier", True),
    Pattern("hex", r"[0-9a-f]{24,}", "secret", True),
    Pattern("account", r"(?i)\b(?:user(?:name)?|login|account|client_?id)\x20*[:=]\x20*[\w.@-]{3,}", "identifier", False),
    Pattern("random", r"(?<![\w+/])(?=[a-z+/]*[A-Z0-9])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}",
            "secret", False),
    Pattern("endpoint", r"""\b[a-z][a-z0-9+]{1,9}://[^\s"'<>]+""", "endpoint", False),
)
#: Lines of settings, comments, section names or brackets without a blank line between them belong together at any length.
SETTINGS = Pattern("settings", r"""(?m)(?:^[\x20\t]*+(?:(?:-|export)\x20)?+(?:["'\w.-]++[\x20\t]*+[:=]|[#;\[\]{}])[^\n]*+\n?+){2,}+""",
                   "scope", False)
PARTNERS = {"identifier": ["secret"], "endpoint": ["secret"], "secret": ["identifier", "endpoint"]}


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("text"), text).alias("b"))


def _matches(order: int, p: Pattern) -> Column:
    """Each match of a pattern with its length and the length of the text since the one before."""
    hits = F.regexp_extract_all("text", F.lit(p.regex), F.lit(0))
    checked = F.regexp_extract_all("text", F.lit(p.regex), F.lit(p.group)) if p.group else hits
    rows = F.arrays_zip(hits.alias("hit"), checked.alias("checked"), F.split("text", p.regex, -1).alias("gap"))
    described = F.transform(F.slice(rows, 1, F.size(hits)), lambda r, i: F.struct(
        F.lit(order).alias("order"), i.alias("at"), F.char_length(r["gap"]).alias("gap"),
        F.char_length(r["hit"]).alias("length"), (F.char_length(r["checked"]) >= p.least).alias("valid")))
    return F.when(F.col("text").rlike(p.regex), described)


def _spans(docs: DataFrame) -> DataFrame:
    """``key``, ``order`` (of the pattern; blocks of settings last), ``start`` and ``end`` of every valid match, once for equal texts."""
    texts = docs.select("text").where("text is not null")
    found = texts.select(_text_key(F.col("text")).alias("key"), F.explode(F.flatten(F.array_compact(F.array(
        *(_matches(i, p) for i, p in enumerate((*PATTERNS, SETTINGS))))))).alias("m"))
    run = Window.partitionBy("key", "order").orderBy("at")
    return found.select("key", "m.*").dropDuplicates(["key", "order", "at"]) \
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(run)) \
        .where("valid").select("key", "order", (F.col("end") - F.col("length")).alias("start"), "end")


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans that have a partner within reach or in their block of settings and do not repeat a strong one."""
    named = spans.join(F.broadcast(spans.sparkSession.createDataFrame(
        [(i, p.role, p.strong, PARTNERS[p.role]) for i, p in enumerate(PATTERNS)],
        "order int, role string, strong boolean, partners array<string>")), "order")
    # The gap lies between an end and a start, so both ends of a part are looked up, and those of its partners nearby.
    ends = named.withColumn("bin", F.explode(F.expr(f"array_distinct(array(start div {REACH}, end div {REACH}))")))
    near = named.withColumn("bin", F.explode(F.expr(
        f"array_distinct(flatten(transform(array(start div {REACH}, end div {REACH}), b -> array(b - 1, b, b + 1))))")))
    fits = "w.key = p.key and array_contains(w.partners, p.role) and (w.end <= p.start or p.end <= w.start)"
    close = ends.where("not strong").alias("w").join(near.alias("p"), F.expr(
        f"{fits} and w.bin = p.bin and greatest(w.start, p.start) - least(w.end, p.end) <= {REACH}"), "left_semi")
    # Long spans reach over several bins, so overlaps are looked up in every bin that a span touches.
    touched = F.explode(F.expr(f"sequence(start div {REACH}, (end - 1) div {REACH})"))
    blocks = spans.where(F.col("order") == len(PATTERNS)).withColumn("bin", touched)
    inside = named.withColumn("bin", F.expr(f"start div {REACH}")).alias("s").join(blocks.alias("b"), F.expr(
        "s.key = b.key and s.bin = b.bin and s.start >= b.start and s.start < b.end")) \
        .select("s.*", F.col("b.start").alias("block"))
    together = inside.where("not strong").alias("w").join(
        inside.alias("p"), F.expr(f"{fits} and w.block = p.block"), "left_semi")
    linked = close.select(*named.columns).unionByName(together.select(*named.columns)) \
        .dropDuplicates(["key", "order", "start", "end"])
    covered = linked.withColumn("bin", touched).alias("w").join(
        named.where("strong").withColumn("bin", touched).alias("p"),
        F.expr("w.key = p.key and w.bin = p.bin and w.start < p.end and p.start < w.end"), "left_semi")
    same = ["key", "order", "start", "end"]
    return linked.select(*same).join(covered.select(*same).distinct(), same, "left_anti")


def _listed(rows: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then by the order of the patterns."""
    kinds = F.array(*(F.lit(p.kind) for p in PATTERNS))
    return F.array_join(F.transform(F.array_sort(rows), lambda s: F.concat_ws(
        ":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document with the secrets in its whole text.

    Columns: ``doc_id``, ``n_assign``, ``n_access`` and ``n_hex`` (how many strong
    matches of each kind), ``base_sha256`` (of the list of these) and ``spans`` (the
    list with linked weak parts added).  Positions count code points and ends are
    exclusive.  Null and empty texts have no spans; every row gives one row.
    """
    spans = stored(_spans(docs), "secret-spans")
    strong = [i for i, p in enumerate(PATTERNS) if p.strong]
    reported = spans.where(F.col("order").isin(strong)).unionByName(_linked(spans))
    span = F.struct("start", "order", "end")
    per_text = stored(reported.groupBy("key").agg(
        *(F.count_if(F.col("order") == i).alias(f"n_{PATTERNS[i].kind}") for i in strong),
        _listed(F.collect_list(F.when(F.col("order").isin(strong), span))).alias("base"),
        _listed(F.collect_list(span)).alias("spans")), "secret-lists")
    return docs.select("doc_id", _text_key(F.col("text")).alias("doc_key")) \
        .join(per_text, F.col("doc_key") == F.col("key"), "left").select(
        "doc_id", *(F.coalesce(f"n_{PATTERNS[i].kind}", F.lit(0).cast("long")).alias(f"n_{PATTERNS[i].kind}") for i in strong),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
