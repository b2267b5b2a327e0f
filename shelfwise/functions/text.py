"""Text normalisation that matches Python's ``str`` methods, as native expressions.

Each helper has a ``*_sql`` form that takes and returns Spark SQL expression
text, so a whole projection can be handed to ``selectExpr`` in one call; the
plain form wraps it in a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a CSV export writes for "no value"; matched on the whole field.
CSV_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"]


def lit_sql(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(e: str) -> str:
    """Remove any Unicode white space at either end.

    Spark's ``trim`` removes spaces only and leaves tabs, newlines and
    no-break spaces in place.
    """
    return f"regexp_replace({e}, '(?U)^\\\\s+|\\\\s+$', '')"


def title_sql(e: str) -> str:
    """In each run of letters, upper-case the first and lower-case the rest.

    ``initcap`` splits on spaces only and gives ``O'clock`` or ``3d Tv``; this
    splits the text into runs of letters and non-letters (Cyrillic and accented
    letters included), so ``o'clock`` becomes ``O'Clock`` and ``3d tv`` ``3D Tv``.
    """
    pieces = f"regexp_extract_all({e}, '(\\\\p{{L}}+|\\\\P{{L}}+)', 1)"
    cased = ("transform(" + pieces + ", p -> CASE WHEN p RLIKE '^\\\\p{L}' "
             "THEN concat(upper(substring(p, 1, 1)), lower(substring(p, 2))) ELSE p END)")
    return f"CASE WHEN {e} IS NULL THEN NULL ELSE array_join({cased}, '') END"


def null_tokens_sql(e: str, tokens=tuple(CSV_NULL_TOKENS)) -> str:
    """Null when the whole value is one of ``tokens``; otherwise unchanged."""
    listed = ", ".join(lit_sql(t) for t in tokens)
    return f"CASE WHEN {e} IN ({listed}) THEN NULL ELSE {e} END"


def strip_ws(name: str) -> Column:
    return F.expr(strip_sql(name))


def title_case(name: str) -> Column:
    return F.expr(title_sql(name))


def null_tokens(name: str, tokens=tuple(CSV_NULL_TOKENS)) -> Column:
    return F.expr(null_tokens_sql(name, tokens))
