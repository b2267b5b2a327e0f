import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import sales_rows
from shelfwise.operators.cleaning import clean_sales
from shelfwise.operators.loading import FACT_COLUMNS, cost_sales, merge_sales, upsert
from shelfwise.operators.replay import replay_daily_runs
from shelfwise.plans.pipeline import RUNS, LoadRun, current_runs, extract_feeds
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.sales_files import SALES_FIELDS, sales_lines
from shelfwise.sources.tables import RawFeeds

PRODUCTS = "product_id string, cost_price decimal(12,2)"


def _line(sale_id, qty, ts, **kw):
    return {"sale_id": sale_id, "sale_date": "2026-01-01", "store_id": "S", "product_id": "P",
            "quantity": qty, "unit_price": "10", "updated_at": ts, **kw}


def _landing(spark, root, files):
    """Write each (name, landed_at, rows) as its own landing folder; return the glob."""
    for i, (name, landed, rows) in enumerate(files):
        sales_rows(spark, rows, file_name=name, landed_at=landed).coalesce(1) \
            .write.parquet(os.path.join(root, f"_day={i:03d}"))
    return os.path.join(root, "_day=*", "*.parquet")


FILES = [
    ("a.csv", dt.datetime(2026, 1, 2, 2), [_line("S1", "1", "2026-01-01T10:00:00"),
                                            _line("S2", "2", "2026-01-01T11:00:00"),
                                            _line("S2", "-1", "2026-01-01T12:00:00")]),
    ("b.csv", dt.datetime(2026, 1, 3, 2), [_line("S1", "5", "2026-01-01T10:00:00"),
                                            _line("S3", "3", "2026-01-02T09:00:00")]),
    ("c.csv", dt.datetime(2026, 1, 4, 2), [_line("S3", "7", "2026-01-01T09:00:00"),
                                            _line("S2", "4", "2026-01-01T11:30:00")]),
]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_versions_of_a_sale_are_gathered_once_for_all_files(spark):
    lines = sales_rows(spark, [_line("S1", "1", "2026-01-01T10:00:00")], file_name="a.csv", landed_at=dt.datetime(2026, 1, 2))
    per_file = clean_sales(sales_lines(lines), per=("file_name",)).tagged
    newest = per_file.selectExpr("sale_id", "row_number() OVER (PARTITION BY _k ORDER BY updated_at DESC) AS place")
    assert _shuffles(newest) == 1
    assert newest.collect() == [("S1", 1)]


def test_merge_with_few_known_rows_moves_no_stored_rows(spark):
    kind = "sale_id string, updated_at int, sale_key long"
    stored = spark.createDataFrame([("a", 1, 1), ("b", 5, 2), ("c", 1, 3)], kind)
    batch = spark.createDataFrame([("a", 2, 4), ("b", 4, 5), ("d", 1, 6)], kind)
    rules = {"keep": ("sale_key",), "guard": ("updated_at",)}
    merged = upsert(stored, batch, ["sale_id"], known=stored.where("sale_id < 'c'"), few=True, **rules)
    assert _shuffles(merged) == 0
    shuffled = upsert(stored, batch, ["sale_id"], known=stored.where("sale_id < 'c'"), **rules)
    for found in (merged, shuffled, upsert(stored, batch, ["sale_id"], **rules)):
        assert sorted(found.collect()) == [("a", 2, 1), ("b", 5, 2), ("c", 1, 3), ("d", 1, 6)]


def test_replay_matches_day_by_day_runs(spark):
    from shelfwise.functions.parse import iso_timestamp_sql
    rows = [
        ("d1.csv", dt.datetime(2026, 1, 2, 2), _line("A", "1", "2026-01-01T10:00:00")),
        ("d1.csv", dt.datetime(2026, 1, 2, 2), _line("B", "1", "2026-01-01T20:00:00")),
        ("d2.csv", dt.datetime(2026, 1, 3, 2), _line("A", "2", "2026-01-02T10:00:00")),
        ("d2.csv", dt.datetime(2026, 1, 3, 2), _line("C", "1", "2026-01-01T15:00:00")),
        ("d3.csv", dt.datetime(2026, 1, 4, 2), _line("B", "3", "2026-01-03T01:00:00")),
        ("d3.csv", dt.datetime(2026, 1, 4, 2), _line("B", "-1", "2026-01-03T02:00:00")),
        ("d4.csv", dt.datetime(2026, 1, 5, 2), _line("D", "1", "2026-01-02T09:00:00")),
    ]
    lines = None
    for name, landed, r in rows:
        part = sales_lines(sales_rows(spark, [r], file_name=name, landed_at=landed))
        lines = part if lines is None else lines.unionByName(part)
    products = spark.createDataFrame([], PRODUCTS)
    days = sorted({landed.date() for _, landed, _ in rows})
    fact, mark = {}, None
    for day in days:
        batch = lines.where(F.to_date("landed_at") == F.lit(day))
        if mark is not None:
            batch = batch.where(F.expr(iso_timestamp_sql("updated_at")) > F.lit(mark))
        valid = clean_sales(batch).valid.collect()
        for r in valid:
            fact[r["sale_id"]] = r["quantity"]
        if valid:
            mark = max(r["updated_at"] for r in valid)
    got = {r["sale_id"]: r["quantity"] for r in replay_daily_runs(lines, products).collect()}
    assert got == fact


def test_a_replay_shuffles_the_sales_lines_once(spark, tmp_path):
    landing = _landing(spark, str(tmp_path / "land"), FILES)
    fact = replay_daily_runs(spark.read.parquet(landing), spark.createDataFrame([("P", 4)], "product_id string, cost_price int"))
    assert {r["sale_id"] for r in fact.collect()} == {"S1", "S3"}
    assert "ReusedExchange" in fact._jdf.queryExecution().executedPlan().toString()


def test_warehouse_tables_are_compressed_with_zstd(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    warehouse.replace("core/whole", spark.range(3))
    warehouse.replace("core/parts", spark.range(3), partition_by="id")
    files = [path.name for path in tmp_path.glob("warehouse/core/**/part-*.parquet")]
    assert len(files) >= 4 and all(name.endswith(".zstd.parquet") for name in files)


def test_a_load_takes_sales_lines_without_their_landing_file(spark, small_dir):
    lines = extract_feeds(RawFeeds.from_folder(spark, small_dir), {})["sales_csv"]
    assert lines.columns == list(SALES_FIELDS)


def test_full_load_twice_and_empty_incremental(spark, small_dir, tmp_path):
    feeds = RawFeeds.from_folder(spark, small_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    first = sorted(tuple(r) for r in LoadRun(feeds, wh, "FULL").run().collect())
    fact1 = sorted(tuple(r) for r in wh.read("core/fct_sales").select(*FACT_COLUMNS).collect())
    second = sorted(tuple(r) for r in LoadRun(feeds, wh, "FULL").run().collect())
    fact2 = sorted(tuple(r) for r in wh.read("core/fct_sales").select(*FACT_COLUMNS).collect())
    assert first == second and fact1 == fact2
    incremental = LoadRun(feeds, wh, "INCREMENTAL").run().collect()
    assert all(r["rows_valid"] == 0 for r in incremental)
    assert sorted(tuple(r) for r in wh.read("core/fct_sales").select(*FACT_COLUMNS).collect()) == fact1
    runs = current_runs(wh).collect()
    assert len(runs) == 3 and {r["status"] for r in runs} == {"SUCCESS"}
    assert wh.exists(RUNS)


def test_constraint_violation_stops_the_load_before_writing(spark, small_dir, tmp_path):
    import pytest as _pytest
    from shelfwise.plans.pipeline import ConstraintViolation
    feeds = RawFeeds.from_folder(spark, small_dir)
    long_name = spark.createDataFrame(
        [(1, "f.json", dt.datetime(2026, 1, 1),
          '[{"product_id": "PX", "product_name": "' + "n" * 300 + '", "retail_price": 5, '
          '"updated_at": "2026-01-01T00:00:00"}]')],
        "doc_id long, file_name string, received_at timestamp_ntz, body string")
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    with _pytest.raises(ConstraintViolation):
        LoadRun(feeds.replace(product_docs=long_name), wh, "FULL", enforce_constraints=True).run()
    assert not wh.exists("core/dim_products") and not wh.exists("staging/stg_products")
    assert [r["status"] for r in current_runs(wh).collect()] == ["FAILED"]


def test_moved_sale_leaves_its_old_month(spark, tmp_path):
    from decimal import Decimal

    from shelfwise.plans.facts import FCT_SALES, merge_sales_into
    schema = ("sale_id string, sale_date date, store_id string, product_id string, customer_id string, "
              "quantity int, unit_price decimal(12,2), discount decimal(5,2), total_amount decimal(12,2), "
              "cost_amount decimal(12,2), profit_amount decimal(12,2), payment_method string, "
              "updated_at timestamp_ntz")

    def rows(*items):
        data = [(sid, d, "S", "P", None, 1, Decimal("1"), Decimal("0"), Decimal("1"), Decimal("0"), Decimal("1"),
                 "CARD", dt.datetime(2026, 3, 1)) for sid, d in items]
        return spark.createDataFrame(data, schema)

    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    merge_sales_into(wh, rows(("S1", dt.date(2026, 1, 5)), ("S2", dt.date(2026, 1, 6)),
                              ("S9", dt.date(2026, 2, 1))))
    merge_sales_into(wh, rows(("S1", dt.date(2026, 2, 3))))
    stored = {r["sale_id"]: r["sale_date"] for r in wh.read(FCT_SALES).collect()}
    assert stored == {"S1": dt.date(2026, 2, 3), "S2": dt.date(2026, 1, 6), "S9": dt.date(2026, 2, 1)}
    ranges = {str(r["sale_month"]): (r["lo"], r["hi"]) for r in wh.read(FCT_SALES + "_id_ranges").collect()}
    assert ranges == {"2026-01-01": ("S2", "S2"), "2026-02-01": ("S1", "S9")}


def test_incremental_after_reset_extracts_like_full_and_read_mart_is_ordered(spark, small_dir, tmp_path):
    import pytest as _pytest
    from shelfwise.plans.pipeline import STATE, read_mart
    from shelfwise.sources.checkpoints import cleared_checkpoints
    feeds = RawFeeds.from_folder(spark, small_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    full = {r["feed"]: r["rows_extracted"] for r in LoadRun(feeds, wh, "FULL").run().collect()}
    cleared = cleared_checkpoints(wh.read(STATE)).selectExpr(
        "source_name", "last_extracted_at", "CAST(NULL AS STRING) AS last_extracted_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at")
    wh.replace(STATE, cleared)
    again = {r["feed"]: r["rows_extracted"] for r in LoadRun(feeds, wh, "INCREMENTAL").run().collect()}
    assert again == full
    first = read_mart(wh, "dm_daily_sales", 5).collect()
    dates = [r["sale_date"] for r in first]
    assert len(first) == 5 and dates == sorted(dates)
    assert dates[0] == wh.read("marts/dm_daily_sales").agg(F.min("sale_date")).first()[0]
    with _pytest.raises(ValueError):
        read_mart(wh, "dm_daily_sales", 501)
    with _pytest.raises(KeyError):
        read_mart(wh, "dm_unknown", 10)
