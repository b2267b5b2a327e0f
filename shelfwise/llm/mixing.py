"""Mixing a corpus to target domain weights with soft domain membership.

A naive Bayes classifier, fitted on labelled documents, gives every document a
probability for each domain.  A document then counts towards all domains in
proportion, and the rates at which documents enter the mix solve a least-squares
problem: the expected tokens of each domain shall match the domain's target, no
rate may be negative, and rates shall stay close to one.

The problem has as many unknowns as documents but only one residual per domain.
A document's rate therefore follows from one price per domain, and Newton steps
find the prices.  Each step is one aggregation to a few sums; no rates are moved or
collected.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

log = logging.getLogger(__name__)

#: Domains of labelled documents, by the first rule that holds.
DOMAINS = {"toxic": "toxic = 1", "poor": "quality = 0", "clean": "quality = 1"}
WEIGHTS = {"clean": 0.94, "poor": 0.04, "toxic": 0.02}
#: How many labelled documents the classifier is fitted on at most.
LABELLED = 5_000
CUE_WORDS = 60
#: A wanted domain with a smaller share of all tokens has no documents of its own to steer.
LEAST_SHARE = 0.001
#: How little it counts that rates stay close to one, against a missed target.
SLACK = 1e-6
TOLERANCE = 1e-6
#: Missed shares from this on are logged.
LEAST_MISS = 1e-3
MOST_STEPS = 100

_WORDS = "split(lower(text), '[\\\\s.,;:!?]+')"
#: Each feature is a number whose place among the limits is what the classifier sees.
FEATURES = {"signs": (0.02, 0.2, 0.6), "shouts": (0.05, 0.3), "variety": (0.1, 0.2, 0.3), "cues": (0.5, 1.5, 2.5)}


def _described(docs: DataFrame, cues: list[str]) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and more) with its token count and features instead of the text."""
    per_word = "/ greatest(n_tokens, 1)"
    rest = [F.col(c) for c in docs.columns if c != "text"]
    words = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("words", F.expr(_WORDS))
    return words.withColumn("n_tokens", F.when(F.col("text") == "", 0).otherwise(F.size("words"))).select(
        *rest, "n_tokens",
        F.expr(f"regexp_count(text, '[#$%&*|@^~<>=+]') {per_word}").alias("signs"),
        F.expr(f"regexp_count(text, '[A-Z]{{2,}}') {per_word}").alias("shouts"),
        F.expr(f"size(array_distinct(words)) {per_word}").alias("variety"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, cues)).cast("array<string>"))).alias("cues"))


def _place(feature: str) -> Column:
    return sum(((F.col(feature) > limit).cast("int") for limit in FEATURES[feature]), F.lit(0))


def _domain() -> Column:
    rule = F.when(F.lit(False), None)
    for name, condition in DOMAINS.items():
        rule = rule.when(F.expr(condition), name)
    return rule


def _cue_words(known: DataFrame) -> list[str]:
    """The words that most set toxic documents apart."""
    per_word = known.select((F.col("domain") == "toxic").cast("int").alias("toxic"),
                            F.explode(F.array_distinct(F.expr(_WORDS))).alias("word")) \
        .groupBy("word").agg(F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("outside"))
    odds = (F.col("inside") + 0.1) / (F.col("outside") + 0.1)
    rows = per_word.where("inside >= 4").select("word", odds.alias("odds")).where("odds > 3") \
        .orderBy(F.desc("odds"), "word").limit(CUE_WORDS).collect()
    return [r["word"] for r in rows]


def memberships(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``doc_id``, ``n_tokens`` and, for each domain, the probability ``p_<domain>`` of every document.

    The classifier is fitted on at most ``labelled`` labelled documents, chosen
    by a hash of their id.
    """
    chosen = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")) \
        .select("doc_id", _domain().alias("domain")).where("doc_id is not null and domain is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    known = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    cues = _cue_words(known)
    seen = _described(known, cues).groupBy("domain", *(_place(f).alias(f) for f in FEATURES)) \
        .agg(F.count(F.lit(1)).alias("n")).collect()
    scores = {}
    for domain in DOMAINS:
        rows = [r for r in seen if r["domain"] == domain]
        total = sum(r["n"] for r in rows)
        score = F.lit(math.log((total + 1) / (sum(r["n"] for r in seen) + len(DOMAINS))))
        for feature, limits in FEATURES.items():
            n = [sum(r["n"] for r in rows if r[feature] == i) for i in range(len(limits) + 1)]
            chances = F.array(*(F.lit(math.log((k + 0.1) / (total + 0.1 * len(n)))) for k in n))
            score = score + F.get(chances, F.col(f"at_{feature}"))
        scores[domain] = score
    placed = _described(docs.select("doc_id", "text"), cues).select(
        "doc_id", "n_tokens", *(_place(f).alias(f"at_{f}") for f in FEATURES))
    scored = placed.select("doc_id", "n_tokens", *(s.alias(f"s_{d}") for d, s in scores.items()))
    best = F.greatest(*(F.col(f"s_{d}") for d in DOMAINS))
    raised = scored.select("doc_id", "n_tokens", *(F.exp(F.col(f"s_{d}") - best).alias(f"e_{d}") for d in DOMAINS))
    total = sum((F.col(f"e_{d}") for d in DOMAINS), F.lit(0.0))
    return raised.select("doc_id", "n_tokens", *((F.col(f"e_{d}") / total).alias(f"p_{d}") for d in DOMAINS))


def fitted_rates(members: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``members`` with ``rate``: how many copies of each document the mix expects.

    The domain with the largest weight is taken whole, and the other targets follow
    from the ``weights``, so documents of a scarce domain get rates above one and
    a domain of weight 0 is kept out.  Domains that are wanted but have next to no tokens
    are left out of the fit.
    If no rates meet all targets, the result is the closest mix, and the shares it
    reaches are logged.  Raises an error if the steps do not settle.
    """
    names = list(weights)
    p = [F.col(f"p_{d}") for d in names]
    # Documents of equal probabilities have equal rates.
    alike = stored(members.groupBy(*p).agg(F.sum("n_tokens").cast("double").alias("tokens")), "mix-members")
    tokens = F.col("tokens")

    def sums(*columns: Column) -> np.ndarray:
        return np.array([v or 0.0 for v in alike.agg(*(F.sum(c) for c in columns)).first()], dtype=float)

    now = sums(*(tokens * x for x in p))
    wanted = np.array([weights[d] for d in names], dtype=float)
    there = np.flatnonzero(now > np.where(wanted > 0, LEAST_SHARE * now.sum(), 0))
    share = wanted[there]
    if not share.any():
        return members.withColumn("rate", F.lit(1.0))
    names, p, now = [names[i] for i in there], [p[i] for i in there], now[there]
    total, k = now.sum(), len(p)
    target = share * now[share.argmax()] / share.max() / total

    def rate(price: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((x * float(c) for x, c in zip(p, price)), F.lit(1.0)))

    def state(price: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The value to minimize, the share of tokens in each domain, and how these answer to the prices."""
        r = rate(price)
        got = sums(tokens * r * r, *(tokens * x * r for x in p),
                   *(F.when(r > 0, tokens * x * y).otherwise(0.0) for x in p for y in p)) / total
        return got[0] / 2 - price @ target + SLACK * price @ price / 2, got[1:k + 1], got[k + 1:].reshape(k, k)

    price = np.zeros(k)
    value, reached, answer = state(price)
    for _ in range(MOST_STEPS):
        slope = reached - target + SLACK * price
        if np.abs(slope).max() <= TOLERANCE * target.sum():
            if np.abs(reached - target).max() > LEAST_MISS * target.sum():
                log.warning("domain shares of the mix (reached, wanted): %s", {
                    d: (round(float(a), 4), round(float(b), 4))
                    for d, a, b in zip(names, reached / reached.sum(), target / target.sum())})
            return members.withColumn("rate", rate(price))
        step = np.linalg.solve(answer + SLACK * np.eye(k), -slope)
        after = state(price + step)
        while after[0] > value + 1e-4 * slope @ step + 1e-12 * abs(value) and np.abs(step).max() > 1e-12:
            step = step / 2
            after = state(price + step)
        price, (value, reached, answer) = price + step, after
    raise RuntimeError(f"document rates have not settled after {MOST_STEPS} steps")


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None,
                 labelled: int = LABELLED) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, its domain probabilities and its ``rate``.

    Null and empty texts have no tokens and take part with the rate that their
    probabilities give.  Repeated rows and null ids are documents of their own; without labels,
    all domains are equally likely.
    """
    members = stored(memberships(docs, labels, labelled), "domain-members")
    return fitted_rates(members, weights or WEIGHTS).select(
        "doc_id", "n_tokens", *(f"p_{d}" for d in DOMAINS), "rate")


def mixed(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None,
          labelled: int = LABELLED) -> DataFrame:
    """The mix: rows of ``docs``, each as often as its rate says, with its columns.

    A rate's fraction becomes one more copy for that share of documents, by a hash
    of the id.
    """
    part = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1_000_003)) / 1_000_003
    copies = mixing_rates(docs, labels, weights, labelled) \
        .groupBy("doc_id").agg(F.max(F.floor(F.col("rate") + part)).cast("int").alias("_copies")) \
        .where("_copies > 0").withColumnRenamed("doc_id", "_id")
    return docs.join(stored(copies, "mix-copies"), F.expr("doc_id <=> _id")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
