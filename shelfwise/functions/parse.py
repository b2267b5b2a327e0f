"""Lenient parsing of text fields: bad text becomes null instead of failing the job.

As in ``text``, each helper has a ``*_sql`` form over SQL expression text and a
``Column`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_sql

# ISO 8601 date and time: T or a space between them, optional seconds and
# fraction, optional zone (Z, +03:00, +0300 or +03).  Group 1 is the local
# time, group 2 the zone.  Written once with SQL-literal escaping.
_ISO_TS = ("'^(\\\\d{4}-\\\\d{2}-\\\\d{2}[T ]\\\\d{2}:\\\\d{2}(?::\\\\d{2}(?:\\\\.\\\\d{1,9})?)?)"
           "(Z|[+-]\\\\d{2}(?::?\\\\d{2})?)?$'")
# The same without a zone, which most feeds write.
_ISO_LOCAL_TS = "'^\\\\d{4}-\\\\d{2}-\\\\d{2}[T ]\\\\d{2}:\\\\d{2}(?::\\\\d{2}(?:\\\\.\\\\d{1,9})?)?\\\\z'"
_ISO_DATE = "'^\\\\d{4}-\\\\d{2}-\\\\d{2}$'"


def iso_timestamp_sql(e: str) -> str:
    """ISO 8601 text to ``timestamp_ntz`` in UTC; anything else (and null) gives null.

    A zone offset is applied and then dropped, so ``10:00+03:00`` becomes
    ``07:00``.  The result does not depend on the session time zone.
    """
    zone = f"regexp_extract({e}, {_ISO_TS}, 2)"
    digits = f"regexp_replace({zone}, '[^0-9]', '')"
    # The zone is validated by the pattern, so its digits cast safely; casting
    # empty text with try_cast would take a slow failure path on every row.
    offset = (f"CASE WHEN length({zone}) > 1 THEN "
              f"(CASE WHEN substring({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substring({digits}, 1, 2) AS INT) * 60 + "
              f"CASE WHEN length({digits}) >= 4 THEN CAST(substring({digits}, 3, 2) AS INT) ELSE 0 END) "
              f"ELSE 0 END")
    local = f"try_cast(regexp_extract({e}, {_ISO_TS}, 1) AS TIMESTAMP_NTZ)"
    # Text without a zone is cast as it is; taking it apart first takes twice as long.
    return (f"CASE WHEN {e} RLIKE {_ISO_LOCAL_TS} THEN try_cast({e} AS TIMESTAMP_NTZ) WHEN {e} RLIKE {_ISO_TS} THEN "
            f"{local} - make_dt_interval(0, 0, {offset}, 0) END")


def iso_date_sql(e: str) -> str:
    """``YYYY-MM-DD`` text to a date; other formats and impossible dates give null."""
    return f"CASE WHEN {e} RLIKE {_ISO_DATE} THEN try_cast({e} AS DATE) END"


def decimal_sql(e: str, precision: int = 38, scale: int = 10) -> str:
    """Number text (exponent form allowed) to an exact decimal; NaN, infinity and
    other text give null.  ``"12,90"`` and ``"1 299.00"`` are not numbers."""
    return f"try_cast({e} AS DECIMAL({precision},{scale}))"


def flag_sql(e: str) -> str:
    """Catalog ``is_active``: false for false, "false" or "0" in any case and
    padding; true for everything else, null and absent included."""
    return f"NOT coalesce(lower({strip_sql(e)}) IN ('false', '0'), false)"


def parse_iso_timestamp(name: str) -> Column:
    return F.expr(iso_timestamp_sql(name))


def parse_iso_date(name: str) -> Column:
    return F.expr(iso_date_sql(name))


def parse_decimal(name: str, precision: int = 38, scale: int = 10) -> Column:
    return F.expr(decimal_sql(name, precision, scale))


def parse_flag(name: str) -> Column:
    return F.expr(flag_sql(name))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or None).

    Built from text, so it means the same wall-clock time whatever the
    session's and the Python process's time zones are; a ``datetime`` handed
    to ``lit`` would become an instant in the local zone instead.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
