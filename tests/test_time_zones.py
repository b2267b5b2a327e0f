"""Results do not depend on the session time zone."""

import pytest

from shelfwise.plans import analytics_jobs as A
from shelfwise.plans import jobs as J

QUERIES = [J.scan_crm_customers_job, J.upsert_products_job, J.upsert_customers_job, A.incremental_filter,
           J.clean_sales_job]


@pytest.mark.parametrize("job", QUERIES, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, small_dir, job):
    base = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
