"""Reports over the run log of past loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arith import div_round_sql

RUN_COLUMNS = ["run_id", "run_type", "status", "started_at", "finished_at", "duration_seconds",
               "rows_extracted", "rows_loaded", "error_message"]


def run_history(runs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent runs, newest first (ties by the larger run id).

    An ordered limit is planned as a per-task top-n followed by one small
    merge, not a full sort.
    """
    return runs.select(*RUN_COLUMNS).orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(int(n))


def run_reliability(runs: DataFrame) -> DataFrame:
    """Runs per week (weeks start on Monday): how many ran, succeeded, failed
    or never finished, how many were FULL, the lower median and the maximum
    duration, and the rows loaded by successful runs."""
    w = runs.selectExpr("*", "CAST(date_trunc('week', started_at) AS DATE) AS week_start")
    agg = w.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if((F.col("status") == "RUNNING") | F.col("finished_at").isNull()).alias("unfinished"),
        F.count_if(F.col("run_type") == "FULL").alias("full_runs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)").alias("median_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.sum(F.when(F.col("status") == "SUCCESS", F.col("rows_loaded"))).alias("rows_loaded"))
    return agg.selectExpr(
        "week_start", "CAST(runs AS BIGINT) AS runs", "CAST(succeeded AS BIGINT) AS succeeded",
        "CAST(failed AS BIGINT) AS failed", "CAST(unfinished AS BIGINT) AS unfinished",
        "CAST(full_runs AS BIGINT) AS full_runs",
        "CAST(median_duration_seconds AS DECIMAL(8,2)) AS median_duration_seconds",
        "CAST(max_duration_seconds AS DECIMAL(8,2)) AS max_duration_seconds",
        "CAST(coalesce(rows_loaded, 0) AS BIGINT) AS rows_loaded")


def feed_quality_trend(run_log: DataFrame) -> DataFrame:
    """Rows delivered, kept, repeated and dropped per week and feed, from the metrics of successful runs.

    Runs whose metrics are not a JSON object with an object of feeds under
    ``sources`` are left out.  A missing count is 0; weeks start on Monday.
    """
    counts = {"input_rows": "input", "valid_rows": "valid", "duplicate_rows": "duplicates", "dropped_rows": "dropped"}
    schema = "sources map<string, struct<" + ", ".join(f"{c}: bigint" for c in counts.values()) + ">>"
    feeds = run_log.where("status = 'SUCCESS'").select(
        F.date_trunc("week", "started_at").cast("date").alias("week_start"),
        F.explode(F.from_json("source_metrics", schema)["sources"]).alias("feed", "m"))
    rows = feeds.select("week_start", "feed", *(F.coalesce(F.col(f"m.{c}"), F.lit(0).cast("long")).alias(n) for n, c in counts.items()))
    weekly = rows.groupBy("week_start", "feed").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("input_rows") == 0).alias("empty_runs"),
        *(F.sum(n).alias(n) for n in counts))
    share = div_round_sql("CAST(dropped_rows AS DECIMAL(20,0)) * 100", "CAST(input_rows AS DECIMAL(20,0))", 2, 18)
    return weekly.selectExpr("*", f"CASE WHEN input_rows > 0 THEN {share} END AS dropped_pct")
