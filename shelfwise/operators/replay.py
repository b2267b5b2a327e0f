"""Replaying the sales history as one incremental run per landing day.

Run d takes the lines landed on day d whose parsed ``updated_at`` is strictly
after the checkpoint left by run d−1, cleans them as one batch, merges them
with the incoming row always winning, and sets the checkpoint to the batch's
newest valid ``updated_at``.

Computed day by day this is a chain of dependent jobs, but it has a closed
form.  Whether a line survives cleaning inside its day's batch does not depend
on the checkpoint: any line that could supersede it is newer, so it passes the
same filter.  Hence the valid rows of run d are the day's valid rows V_d that
are newer than the checkpoint, and the checkpoint after run d is the running
maximum of max(updated_at over V_d).  The final fact keeps, per sale, the
loaded row of the latest landing day.  Everything is then one plan: a window
per landing day and sale id, a running maximum over one row per day, and a
window per sale id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_sales
from shelfwise.operators.loading import FACT_COLUMNS, cost_sales
from shelfwise.sources.sales_files import SALES_FIELDS


def replay_daily_runs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The sales fact a daily incremental schedule leaves behind (see module notes)."""
    # Only the day matters of where a line landed.  Both readings of the cleaned lines below ask for a day, so they share one shuffle.
    days = lines.select(*SALES_FIELDS, F.to_date("landed_at").alias("landing_day")).where("landing_day IS NOT NULL")
    valid = clean_sales(days, per=("landing_day",)).tagged.where("reason IS NULL")
    valid = valid.select(*[c for c in valid.columns if not c.startswith("raw_")])
    newest = valid.groupBy("landing_day").agg({"updated_at": "max"}).withColumnRenamed("max(updated_at)", "_m")
    marks = newest.selectExpr(
        "landing_day", "max(_m) OVER (ORDER BY landing_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _cp")
    # One row per landing day.  The sales stay where cleaning put them, with all versions of a sale together.
    loaded = valid.join(F.broadcast(marks), "landing_day").where("_cp IS NULL OR updated_at > _cp")
    last = loaded.selectExpr("*", "row_number() OVER (PARTITION BY _k ORDER BY landing_day DESC) AS _rn") \
        .where("_rn = 1")
    return cost_sales(last, products).select(*FACT_COLUMNS)
