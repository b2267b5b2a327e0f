"""The same text, parsing and rounding rules in DuckDB's SQL dialect.

The reference SQL of the queries (checked against the Spark jobs in the tests)
is written for DuckDB over the raw tables; these helpers give it the exact
rules the Spark expressions apply, so the two engines state the same result.
"""

from __future__ import annotations

# Unicode White_Space, as Java's (?U)\s matches it.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_ISO_TS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}(?::?\d{2})?)?$"
NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(e: str) -> str:
    return (f"CASE WHEN {e} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({e}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') END")


def null_tokens(e: str) -> str:
    return f"CASE WHEN {e} IN {NULL_TOKENS} THEN NULL ELSE {e} END"


def iso_ts(e: str) -> str:
    zone = f"regexp_extract({e}, '{_ISO_TS}', 2)"
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    offset = (f"(CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END) * "
              f"(coalesce(try_cast({digits}[1:2] AS INTEGER), 0) * 60 + coalesce(try_cast({digits}[3:4] AS INTEGER), 0))")
    return (f"CASE WHEN regexp_full_match({e}, '{_ISO_TS}') THEN "
            f"try_cast(regexp_extract({e}, '{_ISO_TS}', 1) AS TIMESTAMP) - to_minutes(CAST({offset} AS BIGINT)) END")


def iso_date(e: str) -> str:
    return f"CASE WHEN regexp_full_match({e}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast({e} AS DATE) END"


def dec(e: str, width: int = 38, scale: int = 10) -> str:
    return f"try_cast({e} AS DECIMAL({width},{scale}))"


def div_round(num: str, den: str, scale: int = 2, width: int = 18) -> str:
    """``num / den`` rounded half away from zero, in exact integer arithmetic."""
    n = f"CAST(abs({num}) * 10000000000 AS HUGEINT)"
    d = f"CAST(abs({den}) * 10000000000 AS HUGEINT)"
    q = f"((2 * {n} * {10 ** scale} + {d}) // (2 * {d}))"
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    sign = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END)"
    return (f"CASE WHEN {den} <> 0 THEN CAST(CAST({q} * {sign} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(10,{scale})) "
            f"AS DECIMAL({width},{scale})) END")


def pct(part: str, whole: str, scale: int = 2, width: int = 18) -> str:
    return div_round(f"({part}) * 100", whole, scale, width)
