"""Column-level helpers: text normalisation, lenient parsing and exact rounding.

All of them build native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.  The ``*_sql`` forms return SQL
expression text for ``selectExpr``; the others return a ``Column``.
"""

from shelfwise.functions.arith import div_round, div_round_sql, pct, pct_sql, round_half_even, round_half_up
from shelfwise.functions.parse import (
    decimal_sql,
    flag_sql,
    iso_date_sql,
    iso_timestamp_sql,
    parse_decimal,
    parse_flag,
    parse_iso_date,
    parse_iso_timestamp,
)
from shelfwise.functions.text import (
    CSV_NULL_TOKENS,
    lit_sql,
    null_tokens,
    null_tokens_sql,
    strip_sql,
    strip_ws,
    title_case,
    title_sql,
)

__all__ = [
    "CSV_NULL_TOKENS", "decimal_sql", "div_round", "div_round_sql", "flag_sql", "iso_date_sql",
    "iso_timestamp_sql", "lit_sql", "null_tokens", "null_tokens_sql", "parse_decimal", "parse_flag",
    "parse_iso_date", "parse_iso_timestamp", "pct", "pct_sql", "round_half_even", "round_half_up",
    "strip_sql", "strip_ws", "title_case", "title_sql",
]
