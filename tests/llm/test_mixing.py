"""Domain probabilities and document rates, on texts made up for the tests."""

import numpy as np
import pytest

from shelfwise.llm.mixing import DOMAINS, fitted_rates, mixed, mixing_rates


def members(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens int, p_toxic double, p_poor double, p_clean double")


def totals(rows):
    return {d: sum(r.rate * r.n_tokens * r[f"p_{d}"] for r in rows) for d in DOMAINS}


def test_expected_domain_tokens_match_the_targets(spark):
    draw = np.random.default_rng(2)
    shares = draw.dirichlet([0.5, 0.5, 1.0], 400)
    rows = [(i, int(draw.integers(1, 3000)), *map(float, p)) for i, p in enumerate(shares)]
    weights = {"clean": 0.7, "poor": 0.2, "toxic": 0.1}
    got = fitted_rates(members(spark, rows), weights).collect()
    assert all(r.rate >= 0 for r in got)
    sums = totals(got)
    assert {d: v / sum(sums.values()) for d, v in sums.items()} == pytest.approx(weights, abs=1e-4)


def test_targets_out_of_reach_give_the_closest_mix(spark):
    rows = [(1, 100, 0.0, 0.5, 0.5), (2, 100, 0.0, 0.4, 0.6), (3, 0, 0.0, 1.0, 0.0)]
    got = fitted_rates(members(spark, rows), {"clean": 0.9, "poor": 0.1, "toxic": 0.1}).collect()
    assert all(np.isfinite(r.rate) and r.rate >= 0 for r in got)
    one, two = (next(r.rate for r in got if r.doc_id == i) for i in (1, 2))
    assert two > one


def test_scarce_domains_are_raised_to_their_targets(spark):
    rows = [(i, 100, 0.01, 0.01, 0.98) if i % 9 else (i, 100, 0.8, 0.0, 0.2) for i in range(900)]
    rows += [(i, 100, 0.0, 0.9, 0.1) for i in range(900, 905)]
    weights = {"clean": 0.9, "poor": 0.04, "toxic": 0.06}
    got = fitted_rates(members(spark, rows), weights).collect()
    sums = totals(got)
    assert {d: v / sum(sums.values()) for d, v in sums.items()} == pytest.approx(weights, abs=1e-3)
    assert all(r.rate > 1 for r in got if r.doc_id >= 900)


def test_domains_of_weight_zero_are_kept_out(spark):
    rows = [(i, 100, 0.0, 0.1, 0.9) for i in range(90)] + [(i, 100, 0.95, 0.0, 0.05) for i in range(90, 100)]
    got = fitted_rates(members(spark, rows), {"clean": 0.9, "poor": 0.1, "toxic": 0}).collect()
    assert all((r.rate < 0.01) == (r.doc_id >= 90) for r in got)


def corpus(spark):
    clean = [f"the quiet river runs past the old mill and number {i} stays there" for i in range(60)]
    toxic = [f"you are a wretch and a lout said number {i} to the old mill" for i in range(20)]
    poor = [f"mill### river$$$ old%%% number&&& {i}" for i in range(20)]
    rows = [(i, t, "x") for i, t in enumerate([*clean, *toxic, *poor, None, ""])] + [(None, clean[0], None)]
    labels = [(i, int(i < 80), int(60 <= i < 80)) for i in range(100) if i % 2 == 0]
    return (spark.createDataFrame(rows, "doc_id long, text string, rate string"),
            spark.createDataFrame([*labels, (None, 1, 0), (0, None, None)], "doc_id long, quality int, toxic int"))


def test_unlabelled_documents_follow_their_domain(spark):
    docs, labels = corpus(spark)
    got = {r.doc_id: r for r in mixing_rates(docs, labels).collect()}
    assert len(got) == 103
    for i in range(1, 100, 2):
        assert got[i]["p_clean" if i < 60 else "p_toxic" if i < 80 else "p_poor"] > 0.5
        assert (got[i].rate > 0.9) == (i < 60)
    stay = mixed(docs, labels)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} >= set(range(60))
    assert stay.where("doc_id between 60 and 99").count() < 15


def test_empty_tables(spark):
    docs, labels = corpus(spark)
    assert mixed(docs.limit(0), labels).count() == 0
    rates = mixing_rates(docs, labels.limit(0))
    assert rates.count() == 103 and rates.select("rate").distinct().count() == 1
