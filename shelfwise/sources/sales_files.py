"""Sales landing files: till CSV exports read by column name into raw text rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import CSV_NULL_TOKENS, null_tokens_sql

# The eleven fields of a till export line, in export order.
SALES_FIELDS = ("sale_id", "sale_date", "store_id", "product_id", "customer_id", "quantity",
                "unit_price", "discount", "total_amount", "payment_method", "updated_at")

RAW_SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES_FIELDS]
    + [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
)


def sales_lines(raw: DataFrame, keep_landing: bool = True, required: tuple[str, ...] = (),
                with_order: bool = False) -> DataFrame:
    """Raw sales lines as text, each field selected by name.

    Absent optional fields come back null, so column order and missing columns
    do not matter.  Whole-field null tokens (empty, NA, N/A, n/a, NULL, null,
    None, NaN, nan) become null; every other value is kept byte for byte.
    ``file_name`` is kept, and ``landed_at`` too unless ``keep_landing`` is off.
    Fields named in ``required`` must be present in ``raw``; loads ask for
    ``updated_at`` so that a batch without it fails before anything is written.
    With ``with_order``, ``_src_order`` keeps each line's position in the
    source: its file and row index for files read by Spark.
    """
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"sales batch has no {', '.join(missing)} column")
    cols = [f"{null_tokens_sql(f'CAST(`{c}` AS STRING)', CSV_NULL_TOKENS)} AS {c}" if c in present
            else f"CAST(NULL AS STRING) AS {c}" for c in SALES_FIELDS]
    cols.append("file_name" if "file_name" in present else "CAST(NULL AS STRING) AS file_name")
    if keep_landing:
        cols.append("CAST(landed_at AS TIMESTAMP_NTZ) AS landed_at" if "landed_at" in present
                    else "CAST(NULL AS TIMESTAMP_NTZ) AS landed_at")
    if with_order:
        try:
            cols.append("named_struct('f', _metadata.file_path, 'i', _metadata.row_index) AS _src_order")
            return raw.selectExpr(*cols)
        except AnalysisException:
            cols[-1] = "named_struct('f', '', 'i', monotonically_increasing_id()) AS _src_order"
    return raw.selectExpr(*cols)


def scan_sales_files(raw: DataFrame) -> DataFrame:
    """The raw sales rows with their landing file (one row per line, repeats kept)."""
    return sales_lines(raw, keep_landing=False)


def _header_width(spark: SparkSession, path: str) -> int:
    """The most fields that a header of the files under ``path`` has.

    A header ends with the first line by which all quotes are closed.
    """
    quotes = "length(value) - length(replace(value, '\"', ''))"
    lines = spark.read.text(path).selectExpr(
        "value", f"{quotes} AS quotes", "_metadata.file_path AS file", "named_struct('b', _metadata.file_block_start, "
        "'r', monotonically_increasing_id()) AS place")
    firsts = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.min_by("quotes", "place").alias("quotes"))
    headers = firsts.where("quotes % 2 = 0").select("header")
    broken = firsts.where("quotes % 2 = 1").select("file")
    if not broken.isEmpty():
        so_far = "sum(quotes) OVER (PARTITION BY file ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
        # Lines of the header: before them, no line has closed all quotes.
        open_lines = lines.join(broken, "file").selectExpr("*", f"{so_far.format('CURRENT ROW')} AS upto") \
            .selectExpr("*", "coalesce(max(upto % 2 = 0) OVER (PARTITION BY file ORDER BY place "
                             "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended").where("NOT ended")
        headers = headers.union(open_lines.groupBy("file").agg(
            F.expr("array_join(transform(array_sort(collect_list(struct(place, value))), l -> l.value), ' ')")).drop("file"))
    names = F.regexp_replace("header", '"[^"]*"', "")
    return headers.agg(F.max(F.size(F.split(names, ",")))).first()[0] or 1


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read till CSV files under ``path``, binding every field by its header name.

    Spark's CSV reader applies the first file's header to all files, so files
    whose columns come in another order would bind by position.  Instead the
    lines are read positionally, each file's header is taken from its first
    line (a table with one row per file), and every named field is picked from
    its position in that file's header.  The landing file and its modification
    time become ``file_name`` and ``landed_at``.  A missing landing folder is an
    empty batch, not an error.

    Quoted fields may hold line breaks, so a file is read by one task; the read
    scales with the number of files.
    """
    try:
        width = _header_width(spark, path)
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
        raw = (spark.read.schema(schema).option("header", False).option("escape", '"').option("multiLine", True)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("mode", "PERMISSIVE").csv(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], RAW_SALES_SCHEMA)
        raise
    fields = "array(" + ", ".join(f"_c{i}" for i in range(width)) + ")"
    lines = raw.selectExpr(f"{fields} AS _f", "_metadata.file_path AS _file",
                           "_metadata.file_block_start AS _block",
                           "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS landed_at",
                           "monotonically_increasing_id() AS _row")
    # The first line of a file's first block is its header.
    headers = lines.where("_block = 0").groupBy("_file").agg(
        F.min_by("_f", "_row").alias("_header"), F.min("_row").alias("_hrow"))
    # One row per file: broadcast, so that the lines are not gathered by file.
    data = lines.join(F.broadcast(headers), "_file").where("NOT (_block = 0 AND _row = _hrow)")
    named = [f"CASE WHEN array_position(transform(_header, h -> trim(h)), '{c}') > 0 "
             f"THEN element_at(_f, CAST(array_position(transform(_header, h -> trim(h)), '{c}') AS INT)) END AS {c}"
             for c in SALES_FIELDS]
    return sales_lines(data.selectExpr(*named, "_file AS file_name", "landed_at"))
