import datetime as dt
from decimal import Decimal

import pytest

from helpers import sales_rows
from shelfwise.operators.cleaning import clean_customers, clean_inventory, clean_products, clean_sales
from shelfwise.sources.sales_files import sales_lines

T0 = "2026-01-01T00:00:00"


def _counts(result):
    r = result.counts().first()
    return r["input_count"], r["valid_count"], r["duplicate_count"], r["dropped_count"]


def test_a_void_and_a_correction_leave_the_last_word_of_each_sale(spark):
    def line(sale, quantity, at, method=None, total=None):
        return {"sale_id": sale, "sale_date": "2025-11-28", "store_id": "STR_00042", "product_id": "PRD_00000815",
                "quantity": quantity, "unit_price": "19.95", "discount": "0.25", "payment_method": method,
                "total_amount": total, "updated_at": f"2025-11-{at}"}

    rows = [line("SALE_1", "4", "28T09:15:00", "qr"), line("SALE_1", "6", "29T08:00:00", " Online "),
            line("SALE_1", "5", "28T17:40:00", "card"), line("SALE_2", "1", "28T10:00:00", "voucher", "14.965"),
            line("SALE_3", "2", "28T11:00:00"), line("SALE_3", "-2", "30T11:00:00")]
    result = clean_sales(sales_lines(sales_rows(spark, rows)))
    got = {r["sale_id"]: (r["quantity"], r["payment_method"], r["total_amount"]) for r in result.valid.collect()}
    # 6 x 19.95 x 0.75 = 89.775, and 14.965 as given; both round to the even cent.
    assert got == {"SALE_1": (6, "ONLINE", Decimal("89.78")), "SALE_2": (1, "OTHER", Decimal("14.96"))}
    assert _counts(result) == (6, 2, 3, 1)


def test_newer_invalid_row_removes_older_valid_one(spark):
    base = {"sale_id": "S1", "sale_date": "2026-01-01", "store_id": "S", "product_id": "P", "unit_price": "10"}
    rows = [{**base, "quantity": "1", "updated_at": "2026-01-01T10:00:00"},
            {**base, "quantity": "-1", "updated_at": "2026-01-01T11:00:00"}]
    result = clean_sales(sales_lines(sales_rows(spark, rows)))
    assert _counts(result) == (2, 0, 1, 1)


def test_ids_are_stripped_before_keeping_the_latest(spark):
    base = {"sale_date": "2026-01-01", "store_id": " S ", "product_id": "\tP", "quantity": "1",
            "unit_price": "10", "updated_at": T0}
    rows = [{**base, "sale_id": "007"}, {**base, "sale_id": " 007"}]
    valid = clean_sales(sales_lines(sales_rows(spark, rows))).valid.collect()
    assert [(r["sale_id"], r["store_id"], r["product_id"]) for r in valid] == [("007", "S", "P")]


def test_timestamps_with_and_without_fractions_both_parse(spark):
    base = {"sale_date": "2026-01-01", "store_id": "S", "product_id": "P", "quantity": "1", "unit_price": "10"}
    rows = [{**base, "sale_id": "A", "updated_at": "2026-01-01T10:00:00"},
            {**base, "sale_id": "B", "updated_at": "2026-01-01 10:00:00.123456"}]
    assert clean_sales(sales_lines(sales_rows(spark, rows))).valid.count() == 2


def test_missing_payment_column_and_null_method(spark):
    df = spark.createDataFrame(
        [("S1", "2026-01-01", "S", "P", "1", "10", T0)],
        "sale_id string, sale_date string, store_id string, product_id string, quantity string, "
        "unit_price string, updated_at string")
    assert clean_sales(sales_lines(df)).valid.first()["payment_method"] == "OTHER"


def test_fractional_quantity_truncates_and_totals_repair(spark):
    base = {"sale_date": "2026-01-01", "store_id": "S", "product_id": "P", "updated_at": T0}
    rows = [{**base, "sale_id": "Q", "quantity": "0.5", "unit_price": "10"},
            {**base, "sale_id": "G", "quantity": "1", "unit_price": "10", "total_amount": "99"},
            {**base, "sale_id": "D", "quantity": "1", "unit_price": "10", "discount": "1.5"},
            {**base, "sale_id": "E", "quantity": "1e3", "unit_price": "0.015", "discount": "15%"}]
    out = {r["sale_id"]: r for r in clean_sales(sales_lines(sales_rows(spark, rows))).valid.collect()}
    assert out["Q"]["quantity"] == 0
    assert out["G"]["total_amount"] == Decimal("99.00")
    assert out["D"]["discount"] == Decimal("1.00") and out["D"]["total_amount"] == Decimal("0.00")
    assert out["E"]["quantity"] == 1000 and out["E"]["discount"] == Decimal("0.00")
    assert out["E"]["total_amount"] == Decimal("15.00")


def test_computed_totals_round_half_to_even(spark):
    base = {"sale_date": "2026-01-01", "store_id": "S", "product_id": "P", "updated_at": T0, "quantity": "1"}
    rows = [{**base, "sale_id": "A", "unit_price": "0.125"}, {**base, "sale_id": "B", "unit_price": "0.135"}]
    out = {r["sale_id"]: r["total_amount"] for r in clean_sales(sales_lines(sales_rows(spark, rows))).valid.collect()}
    assert out == {"A": Decimal("0.12"), "B": Decimal("0.14")}


def test_sales_without_updated_at_fail_before_any_write(spark):
    df = spark.createDataFrame([("S1", "2026-01-01")], "sale_id string, sale_date string")
    with pytest.raises(ValueError):
        sales_lines(df, required=("updated_at",))
    with pytest.raises(ValueError):
        clean_sales(df)


def test_product_names_are_tidied_and_prices_must_be_positive(spark):
    recs = spark.createDataFrame(
        [("PRD_7", "\tcrème brûlée SET (6pc) ", "KITCHEN ware", " Maison ", "7.40", "24.99", "true", T0),
         ("PRD_8", "gift wrap", "kitchen ware", "Maison", "0.10", "0", "true", T0),
         ("PRD_9", None, "kitchen ware", "Maison", "1", "2", "true", T0)],
        "product_id string, product_name string, category string, brand string, cost_price string, "
        "retail_price string, is_active string, updated_at string")
    result = clean_products(recs)
    got = [(r["product_id"], r["product_name"], r["category"], r["brand"], r["retail_price"]) for r in result.valid.collect()]
    assert got == [("PRD_7", "Crème Brûlée Set (6Pc)", "Kitchen Ware", "Maison", Decimal("24.99"))]
    assert _counts(result) == (3, 1, 0, 2)


def test_products_defaults_and_flags(spark):
    recs = spark.createDataFrame(
        [("A", "x", None, None, None, "12.90", '"false"'.strip('"'), T0),
         ("B", "y", "toys", " Brand ", "12,90", "20", "0", T0),
         ("C", "z", "toys", "b", "1", "20", "maybe", "not a date")],
        "product_id string, product_name string, category string, brand string, cost_price string, "
        "retail_price string, is_active string, updated_at string")
    out = {r["product_id"]: r for r in clean_products(recs).valid.collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["category"] == "Uncategorized" and out["A"]["brand"] == "Generic"
    assert out["A"]["cost_price"] == Decimal("0.00") and out["A"]["is_active"] is False
    assert out["B"]["cost_price"] == Decimal("0.00") and out["B"]["brand"] == "Brand"
    assert out["B"]["is_active"] is False


def test_products_latest_ties_break_by_receipt_then_document(spark):
    recs = spark.createDataFrame(
        [("P", "old", "c", "b", "1", "10", None, T0, dt.datetime(2026, 1, 1), 1, 0),
         ("P", "new", "c", "b", "1", "10", None, T0, dt.datetime(2026, 1, 2), 1, 0),
         ("Q", "first", "c", "b", "1", "10", None, T0, dt.datetime(2026, 1, 1), 5, 0),
         ("Q", "second", "c", "b", "1", "10", None, T0, dt.datetime(2026, 1, 1), 5, 1)],
        "product_id string, product_name string, category string, brand string, cost_price string, "
        "retail_price string, is_active string, updated_at string, received_at timestamp_ntz, doc_id long, "
        "position int")
    out = {r["product_id"]: r["product_name"] for r in clean_products(recs).valid.collect()}
    assert out == {"P": "New", "Q": "Second"}


def test_customer_contacts_are_normalised_or_dropped(spark):
    seen = dt.datetime(2025, 9, 3, 7, 30)
    rows = spark.createDataFrame(
        [("CUST_31", "SIOBHÁN", "o'neil  ", "\tSiobhan+Shop@Mail.Example ", "None", "CORK", "SILVER", seen, seen),
         ("CUST_32", " олег", "петров-водкин", "oleg(at)mail.example", "+7 000 111", None, "  ", None, seen)],
        "id string, first_name string, last_name string, email string, phone string, city string, "
        "loyalty_tier string, created_at timestamp_ntz, updated_at timestamp_ntz")
    out = {r["id"]: r for r in clean_customers(rows).valid.collect()}
    one, two = out["CUST_31"], out["CUST_32"]
    assert (one["full_name"], one["email"], one["phone"]) == ("Siobhán O'Neil", "siobhan+shop@mail.example", None)
    assert (one["city"], one["loyalty_tier"]) == ("Cork", "Silver")
    assert (two["full_name"], two["email"], two["phone"]) == ("Олег Петров-Водкин", None, "+7 000 111")
    assert two["created_at"] == seen


def test_stock_counts_must_be_whole_and_not_negative(spark):
    fetched = dt.datetime(2025, 12, 8, 4)
    cases = {"PRD_A": ("0", "0", None), "PRD_B": ("-3", "4", None), "PRD_C": (" 37.0", None, "2025-11-30"),
             "PRD_D": (None, "4", None), "PRD_E": ("many", "4", "soon")}
    items = spark.createDataFrame(
        [(9, fetched, i, "STR_00007 ", product, *values, "2025-12-07T22:00:00") for i, (product, values) in enumerate(cases.items())],
        "page_id long, fetched_at timestamp_ntz, position int, store_id string, product_id string, "
        "quantity_on_hand string, reorder_level string, last_restock_date string, updated_at string")
    result = clean_inventory(items)
    out = {r["product_id"]: r for r in result.valid.collect()}
    assert set(out) >= {"PRD_A", "PRD_C"} and not {"PRD_B", "PRD_E"} & set(out)
    assert out["PRD_C"]["store_id"] == "STR_00007" and out["PRD_C"]["quantity_on_hand"] == 37
    assert out["PRD_C"]["reorder_level"] == 10 and out["PRD_C"]["last_restock_date"] == dt.date(2025, 11, 30)