"""Catalog JSON documents: one text row per product record."""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors parse documents without importing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_FIELDS = ("product_id", "product_name", "category", "brand", "cost_price",
                  "retail_price", "is_active", "updated_at")

_RECORDS = "array<struct<" + ",".join(f"{c}:string" for c in PRODUCT_FIELDS) + ">>"


@dataclass(frozen=True)
class ProductScan:
    """Product records found in the documents, and the documents that are not JSON."""

    records: DataFrame
    quarantine: DataFrame


class _Number(str):
    """A JSON number as it is written."""

    __slots__ = ()


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _spelled(value: object) -> str | None:
    """A JSON value as text: strings and numbers as written, other values as JSON."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_nested(v)}" for k, v in value.items()) + "}"
    return "[" + ",".join(map(_nested, value)) + "]"


def _nested(value: object) -> str:
    if value is None:
        return "null"
    plain = isinstance(value, str) and not isinstance(value, _Number)
    return json.dumps(value, ensure_ascii=False) if plain else _spelled(value)


def _storable(text: str | None) -> str | None:
    """``text`` with halves of surrogate pairs, which JSON can spell but UTF-8 cannot, as U+FFFD."""
    return text and re.sub("[\ud800-\udfff]", "\ufffd", text)


def _all_records(body: str | None) -> list[dict] | None:
    """The product records of one document as text fields; null if the document is not JSON."""
    try:
        found = json.loads(body or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    records = found.get("products") if isinstance(found, dict) else found
    return [{c: _storable(_spelled(r.get(c))) for c in PRODUCT_FIELDS} if isinstance(r, dict) else dict.fromkeys(PRODUCT_FIELDS)
            for r in records] if isinstance(records, list) else []


def scan_product_docs(docs: DataFrame) -> ProductScan:
    """Parse each document body and flatten its product records.

    A body that is an object with a ``products`` array, or a bare array, yields
    one row per element with its 0-based ``position``; any other valid shape
    yields nothing.  Values become text the way the document spells them, so
    ``12.90`` and ``1e3`` stay as they are and long numbers lose no digit.  Of a
    repeated key the last value counts; extra keys are ignored.  Half a surrogate pair, as cut-off
    text may end in, becomes the replacement character.  Bodies that do
    not parse as JSON go to ``quarantine`` with their ``doc_id`` and
    ``file_name``.  Spark's own JSON functions normalise numbers and reject repeated keys, so
    the documents are parsed in Python, in the task that reads them.  Records take many times the room of
    their text, so documents are passed as rows, a hundred at a time, and not in Arrow's batches of 10,000.
    """
    records = F.udf(_all_records, _RECORDS, useArrow=False)
    parsed = docs.select("doc_id", "file_name", "received_at", records("body").alias("_records"))
    quarantine = parsed.where("_records IS NULL").select("doc_id", "file_name")
    rows = (parsed.selectExpr("doc_id", "file_name", "received_at", "posexplode(_records) AS (position, _r)")
            .selectExpr("doc_id", "file_name", "received_at", "CAST(position AS INT) AS position",
                        *[f"_r.{c} AS {c}" for c in PRODUCT_FIELDS]))
    return ProductScan(rows, quarantine)


def scan_catalog_files(spark: SparkSession, path: str, quarantine: str, named_below: str | None = None) -> DataFrame:
    """Every product record of the catalog files under ``path``, as text with ``file_name`` and ``position``.

    The names of files that are not JSON are written to the new folder ``quarantine``; see
    ``read_product_json_files`` for the other arguments.
    """
    scan = scan_product_docs(read_product_json_files(spark, path, named_below))
    scan.quarantine.write.parquet(quarantine)
    return scan.records.select("file_name", "position", *PRODUCT_FIELDS)


def read_product_json_files(spark: SparkSession, path: str, named_below: str | None = None) -> DataFrame:
    """Catalog files under ``path`` as documents: one row per whole file.

    ``doc_id`` is a stable 64-bit hash of the file path and ``received_at`` the
    file's modification time.  A multi-line JSON file cannot be split, so the
    read scales with the number of files.  A missing file or folder is an empty batch.
    A document's ``file_name`` is its path.  If the files lie in folders ``file_name=<name>`` somewhere
    below the folder ``named_below``, it is that name instead, and several files may share one.
    """
    reader = spark.read
    if named_below:
        reader = reader.schema("value string, file_name string").option("basePath", named_below)
    try:
        raw = reader.text(path, wholetext=True)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "doc_id long, file_name string, received_at timestamp_ntz, body string")
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("file_name" if named_below else "_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )
