import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.functions import (
    decimal_sql,
    div_round_sql,
    flag_sql,
    iso_date_sql,
    iso_timestamp_sql,
    null_tokens_sql,
    strip_sql,
    title_sql,
)


def _eval(spark, values, sql, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.selectExpr(sql).collect()]


def test_strip_removes_unicode_white_space(spark):
    out = _eval(spark, ["  a b\t", " x ", "\n\ny\r\n", None], strip_sql("v"))
    assert out == ["a b", "x", "y", None]


def test_title_case_capitalises_each_run_of_letters(spark):
    values = ["o'neil", "anna-maria", "3d tv", "  laptop pro  ", "ДАРИМИ ёнари", "o'clock", None]
    out = _eval(spark, values, title_sql(strip_sql("v")))
    assert out == ["O'Neil", "Anna-Maria", "3D Tv", "Laptop Pro", "Дарими Ёнари", "O'Clock", None]


def test_null_tokens_match_whole_values_only(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", " NaN", "none", "x"]
    out = _eval(spark, values, null_tokens_sql("v"))
    assert out == [None] * 9 + [" NaN", "none", "x"]


def test_iso_timestamps_parse_with_space_fraction_and_zone(spark):
    values = ["2025-07-01T16:44:49", "2025-07-01 09:55:51", "2025-07-01T16:47:48.980572",
              "2025-07-08T17:03:17Z", "2025-07-01T16:44:49+03:00", "2025-07-01T01:00:00-02:30",
              "yesterday", "2025/07/01 10:00:00", "2026-02-30T10:00:00", None]
    out = _eval(spark, values, iso_timestamp_sql("v"))
    assert out == [dt.datetime(2025, 7, 1, 16, 44, 49), dt.datetime(2025, 7, 1, 9, 55, 51),
                   dt.datetime(2025, 7, 1, 16, 47, 48, 980572), dt.datetime(2025, 7, 8, 17, 3, 17),
                   dt.datetime(2025, 7, 1, 13, 44, 49), dt.datetime(2025, 7, 1, 3, 30),
                   None, None, None, None]


def test_iso_dates_reject_other_formats_and_impossible_days(spark):
    out = _eval(spark, ["2026-01-31", "2026/01/31", "31.01.2026", "2026-02-30", "0000-00-00", "n/a"],
                iso_date_sql("v"))
    assert out == [dt.date(2026, 1, 31), None, None, None, None, None]


def test_numbers_parse_exactly_and_reject_junk(spark):
    out = _eval(spark, ["12.90", "1e3", "-2", "2.5", "NaN", "inf", "abc", "12,90", "1 299.00", " 7 "],
                decimal_sql("v"))
    assert out[:4] == [Decimal("12.9"), Decimal("1000"), Decimal("-2"), Decimal("2.5")]
    assert out[4:9] == [None] * 5
    assert out[9] == Decimal("7")


def test_is_active_is_false_only_for_false_words(spark):
    out = _eval(spark, ["false", "FALSE", "0", " false ", "true", "1", None, "yes", "0.0"], flag_sql("v"))
    assert out == [False, False, False, False, True, True, True, True, True]


@settings(max_examples=60, deadline=None)
@given(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0))
def test_division_rounds_half_away_from_zero_exactly(spark, num, den):
    n, d = Decimal(num) / 100, Decimal(den) / 100
    got = spark.sql(f"SELECT {div_round_sql(f'CAST({n} AS DECIMAL(20,2))', f'CAST({d} AS DECIMAL(20,2))', 2)}") \
        .first()[0]
    q = n / d
    want = (abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) * (1 if q >= 0 else -1)
    assert got == want


def test_division_by_zero_is_null(spark):
    assert spark.sql(f"SELECT {div_round_sql('CAST(5 AS DECIMAL(10,2))', 'CAST(0 AS DECIMAL(10,2))')}").first()[0] is None
