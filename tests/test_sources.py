import json
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.sources.product_docs import read_product_json_files, scan_product_docs
from shelfwise.sources.sales_files import read_sales_csv
from shelfwise.sources.stock_api import read_stock_api, with_retries
from shelfwise.sources.stock_pages import scan_stock_pages


def test_csv_landing_files_are_read_by_column_name(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("sale_date,sale_id,store_id,product_id,quantity,unit_price,updated_at\n"
                                  "2026-01-01,007,S1,P1,2,9.99,2026-01-01T10:00:00\n"
                                  "2026-01-01,S2,S1,P1,NA,,2026-01-01T11:00:00\n")
    (folder / "b.csv").write_text("sale_id,updated_at,sale_date,store_id,product_id,customer_id\n"
                                  "S3,2026-01-02T10:00:00,2026-01-02,S2,P2,C1\n")
    rows = {r["sale_id"]: r for r in read_sales_csv(spark, str(folder)).collect()}
    assert set(rows) == {"007", "S2", "S3"}
    assert rows["007"]["unit_price"] == "9.99" and rows["007"]["customer_id"] is None
    assert rows["S2"]["quantity"] is None and rows["S2"]["unit_price"] is None
    assert rows["S3"]["customer_id"] == "C1" and rows["S3"]["file_name"].endswith("b.csv")
    assert rows["S3"]["landed_at"] is not None


def test_line_breaks_in_quoted_headers_and_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"till\nnote, free",sale_id,"a ""b"", c",store_id,quantity\n'
                                    '"said ""hi"",\nthen left",S1,x,ST1,2\n,S2,,ST2,3\n')
    (tmp_path / "b.csv").write_text("store_id,sale_id\nST3,S3\n")
    rows = {r.sale_id: (r.store_id, r.quantity) for r in read_sales_csv(spark, str(tmp_path)).collect()}
    assert rows == {"S1": ("ST1", "2"), "S2": ("ST2", "3"), "S3": ("ST3", None)}


def test_half_a_surrogate_pair_in_a_catalog_text(spark):
    # A text that was cut inside an emoji, made up for the test.
    body = '[{"product_id": "P1", "product_name": "cup \\ud83d"}, {"product_id": "P2", "product_name": "\\ud83d\\ude00"}]'
    docs = spark.createDataFrame([(1, "a.json", None, body)], "doc_id long, file_name string, received_at timestamp_ntz, body string")
    names = {r.product_id: r.product_name for r in scan_product_docs(docs).records.collect()}
    assert names == {"P1": "cup \ufffd", "P2": "\U0001f600"}


def test_missing_landing_folder_is_an_empty_batch(spark, tmp_path):
    assert read_sales_csv(spark, str(tmp_path / "nothing-here")).count() == 0


def test_catalog_files_and_shapes(spark, tmp_path):
    folder = tmp_path / "catalog"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps({"products": [{"product_id": "P1", "retail_price": 12.90}],
                                               "exported_by": "x"}, indent=2))
    (folder / "b.json").write_text('[{"product_id": "P2", "is_active": false}, {"product_id": "P3"}]')
    (folder / "c.json").write_text('{"items": [{"product_id": "P4"}]}')
    (folder / "d.json").write_text('{"products": [{"product_id": "P5"')
    docs = read_product_json_files(spark, str(folder))
    scan = scan_product_docs(docs)
    recs = {r["product_id"]: r for r in scan.records.collect()}
    assert set(recs) == {"P1", "P2", "P3"}
    assert recs["P1"]["retail_price"] == "12.9" and recs["P2"]["is_active"] == "false"
    assert recs["P3"]["position"] == 1
    bad = scan.quarantine.collect()
    assert len(bad) == 1 and bad[0]["file_name"].endswith("d.json")


def test_records_of_large_catalogs_are_handed_on_piece_by_piece(spark):
    body = json.dumps([{"product_id": f"P{i}", "cost_price": i} for i in range(8000)])
    docs = spark.createDataFrame([(i, "f", None, b) for i, b in enumerate([body] * 4 + [None, "[]"])],
                                 "doc_id long, file_name string, received_at timestamp_ntz, body string")
    scan = scan_product_docs(docs)
    counts = {r.doc_id: (r["count"], r["max(position)"]) for r in scan.records.groupBy("doc_id").agg(
        F.count("*").alias("count"), F.max("position")).collect()}
    assert counts == dict.fromkeys(range(4), (8000, 7999))
    last = scan.records.where("doc_id = 3 AND position = 7999").first()
    assert (last.product_id, last.cost_price, last.brand) == ("P7999", "7999", None)
    assert [r.doc_id for r in scan.quarantine.collect()] == [4]
    # Documents go to Python as rows; an Arrow batch would hold the records of up to 10,000 documents.
    assert "BatchEvalPython [_all_records" in scan.records._jdf.queryExecution().executedPlan().toString()


def _save_endpoint(folder, items, limit=1000):
    for offset in range(0, len(items), limit):
        page = folder / f"page_offset={offset}"
        page.mkdir(parents=True)
        body = {"total": len(items), "limit": limit, "offset": offset, "items": items[offset:offset + limit]}
        (page / "part-0.json").write_text(json.dumps(body) + "\n")


def test_paged_api_reads_every_page(spark, tmp_path):
    items = [{"store_id": f"S{i % 7}", "product_id": f"P{i}", "quantity_on_hand": str(i),
              "reorder_level": None, "last_restock_date": None, "updated_at": "2026-01-01T00:00:00"}
             for i in range(2500)]
    _save_endpoint(tmp_path / "endpoint", items)
    pages = read_stock_api(spark, f"file://{tmp_path / 'endpoint'}", delay=0.01)
    assert pages.count() == 3
    flat = scan_stock_pages(pages)
    assert flat.count() == 2500
    assert flat.where("reorder_level IS NULL").count() == 2500


def test_many_pages_share_few_tasks(spark):
    def fetch(url, offset, limit, updated_after, timeout):
        # Pages may hold fewer rows than asked for, also before the last one.
        return {"total": 999, "items": [{"product_id": f"P{offset}"}] if offset % 3 else []}

    pages = read_stock_api(spark, "made-up", limit=1, fetch=fetch)
    assert pages.rdd.getNumPartitions() <= 256
    assert sorted(r.page_offset for r in pages.collect()) == [k for k in range(999) if k % 3 or k == 0]


def test_retries_wait_longer_each_time():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("temporarily unavailable")
        return "ok"

    assert with_retries(flaky, attempts=3, delay=1.0, sleep=waits.append) == "ok"
    assert waits == [1.0, 2.0]
    calls.clear()
    with pytest.raises(OSError):
        with_retries(flaky, attempts=2, delay=0.5, sleep=waits.append)


def test_wide_files_and_quoted_line_breaks_lose_nothing(spark, tmp_path):
    names = [f"extra_{i}" for i in range(69)] + ["sale_id", "payment_method"]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + "x," * 69 + 'S1,"ca\nrd, ""blue"""\n' + "x," * 69 + "S2,cash\n")
    rows = {r.sale_id: r.payment_method for r in read_sales_csv(spark, str(tmp_path)).collect()}
    assert rows == {"S1": 'ca\nrd, "blue"', "S2": "cash"}


def test_csv_lines_are_not_gathered_by_file(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text(f"sale_id,payment_method\nS{i},card\n")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the files were large
    try:
        rows = read_sales_csv(spark, str(tmp_path))
        assert sorted(r.sale_id for r in rows.collect()) == ["S0", "S1", "S2"]
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pages_without_a_total_are_read_to_the_end(spark):
    def fetch(url, offset, limit, updated_after, timeout):
        return [{"store_id": "S1", "product_id": f"P{i}"} for i in range(offset, min(offset + limit, size))]

    for size in (0, 999, 2500, 9000):
        pages = read_stock_api(spark, "made-up", limit=1000, fetch=fetch)
        items = scan_stock_pages(pages)
        assert items.select("product_id").distinct().count() == items.count() == size


def test_documents_keep_their_spelling(spark, tmp_path):
    bodies = ['{"products": [{"product_id": "P1", "retail_price": 12.90, "cost_price": 1e3, "extra": 1}, 5]}',
              '[{"product_id": "P2", "product_id": "P3", "retail_price": 12345678901.12345678, "is_active": true}]',
              '{"products": [{"brand": {"a": [1.50, null, "x"]}}]}', '{"items": []}', '[NaN]', '{"products": [', "", None]
    docs = spark.createDataFrame([(i, "f", None, b) for i, b in enumerate(bodies)],
                                 "doc_id long, file_name string, received_at timestamp_ntz, body string")
    scan = scan_product_docs(docs)
    got = {(r.doc_id, r.position): r for r in scan.records.collect()}
    assert set(got) == {(0, 0), (0, 1), (1, 0), (2, 0)}
    assert (got[0, 0].retail_price, got[0, 0].cost_price) == ("12.90", "1e3")
    assert (got[1, 0].product_id, got[1, 0].retail_price, got[1, 0].is_active) == ("P3", "12345678901.12345678", "true")
    assert got[2, 0].brand == '{"a":[1.50,null,"x"]}' and got[0, 1].product_id is None
    assert {r.doc_id for r in scan.quarantine.collect()} == {4, 5, 6, 7}
    assert read_product_json_files(spark, str(tmp_path / "none.json")).count() == 0


def test_catalog_files_keep_their_names_and_set_broken_ones_apart(spark, tmp_path):
    from shelfwise.sources.product_docs import scan_catalog_files
    files = {"1/file_name=a b.json": '[{"product_id": "P1", "cost_price": 12.90}, {"product_id": " P2"}]',
             "2/file_name=a b.json": '{"products": [{"product_id": "P3", "is_active": true}]}',
             "3/file_name=007": '{"items": []}', "4/file_name=cut.json": '{"products": ['}
    for name, body in files.items():
        folder = tmp_path / "landing" / f"doc_id={name}"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(body)
    landing, broken = str(tmp_path / "landing"), str(tmp_path / "broken")
    rows = scan_catalog_files(spark, f"{landing}/*/*", broken, landing).collect()
    assert {(r.file_name, r.position, r.product_id, r.cost_price, r.is_active) for r in rows} == {
        ("a b.json", 0, "P1", "12.90", None), ("a b.json", 1, " P2", None, None), ("a b.json", 0, "P3", None, "true")}
    assert [r.file_name for r in spark.read.parquet(broken).collect()] == ["cut.json"]
    absent = str(tmp_path / "absent")
    assert scan_catalog_files(spark, f"{absent}/*", f"{broken}-2", absent).collect() == []
