import datetime as dt
import json
from decimal import Decimal

from shelfwise.operators.runs import feed_quality_trend


def test_weekly_counts_per_feed(spark):
    def metrics(**feeds):
        return json.dumps({"sources": feeds, "marts": {"dm_daily_sales": 3}})

    monday, sunday = dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 8, 23, 59)
    rows = [(monday, "SUCCESS", metrics(tills={"input": 300, "valid": 290, "duplicates": 9, "dropped": 1}, crm={"input": 0})),
            (sunday, "SUCCESS", metrics(tills={"input": 0, "valid": None, "extra": "x"})),
            (dt.datetime(2026, 3, 9), "SUCCESS", metrics(tills={"input": 8, "valid": 7, "dropped": 1})),
            (monday, "success", metrics(tills={"input": 5})), (monday, "FAILED", metrics(tills={"input": 5})),
            (monday, "SUCCESS", None), (monday, "SUCCESS", "not JSON"), (monday, "SUCCESS", '{"sources": [1]}')]
    log = spark.createDataFrame(rows, "started_at timestamp_ntz, status string, source_metrics string")
    got = sorted(map(tuple, feed_quality_trend(log).collect()))
    week = monday.date()
    assert got == [(week, "crm", 1, 1, 0, 0, 0, 0, None), (week, "tills", 2, 1, 300, 290, 9, 1, Decimal("0.33")),
                   (dt.date(2026, 3, 9), "tills", 1, 0, 8, 7, 0, 1, Decimal("12.50"))]
