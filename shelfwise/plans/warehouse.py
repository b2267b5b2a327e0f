"""A folder of Parquet tables with atomic replacement, for staging, core, marts and state.

Parquet cannot be updated in place, and a table cannot be overwritten while it
is being read.  So every write goes to a new folder, and a small commit log
(itself Parquet, appended once per commit) says which folder holds each part of
each table.  A reader sees a new version only after its commit row is written;
a job that dies mid-write leaves an unreferenced folder behind and the old
version intact.

A table is a set of parts.  Unpartitioned tables have one part; the sales fact
has one part per sale month and the snapshot fact one per snapshot date, so an
incremental load rewrites only the months or dates it touches.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

WHOLE = ""
#: Takes about a third less disk than Spark's default.
COMPRESSION = "zstd"


class Warehouse:
    """Tables under ``root``: ``staging/…``, ``core/…``, ``marts/…``, ``state/…``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._parts: dict[str, dict[str, str]] | None = None
        self._schemas: dict[str, T.StructType] = {}
        self._pending: list[tuple[str, dict[str, str], list[str]]] | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A new, empty warehouse at ``root`` (a folder that does not exist yet)."""
        wh = cls(spark, root)
        spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.parquet(wh._log_path)
        wh._parts = {}
        return wh

    # -- commit log ----------------------------------------------------------

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _load_log(self) -> dict[str, dict[str, str]]:
        if self._parts is None:
            parts: dict[str, dict[str, str]] = {}
            try:
                rows = (self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)
                        .orderBy("version").collect())
            except Exception as err:  # a new warehouse has no log yet
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            for r in rows:
                table = parts.setdefault(r["table_name"], {})
                if r["op"] == "set":
                    table[r["part"]] = r["path"]
                elif r["op"] == "drop":
                    table.pop(r["part"], None)
            self._parts = parts
        return self._parts

    def _commit(self, table: str, sets: dict[str, str], drops: Iterable[str] = ()) -> None:
        drops = [p for p in drops if p not in sets]
        if self._pending is not None:
            self._pending.append((table, dict(sets), drops))
        else:
            self._write_log([(table, dict(sets), drops)])
        parts = self._load_log().setdefault(table, {})
        for p in drops:
            parts.pop(p, None)
        parts.update(sets)

    def _write_log(self, changes: list[tuple[str, dict[str, str], list[str]]]) -> None:
        version = time.time_ns()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for table, sets, drops in changes:
            rows += [(table, p, None, version, "drop", now) for p in drops]
            rows += [(table, p, path, version, "set", now) for p, path in sets.items()]
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    @contextmanager
    def transaction(self):
        """Group writes into one commit: readers (and later runs) see all of
        them or none.  Inside the block the pending versions are already read
        back; if the block fails nothing is committed."""
        if self._pending is not None:
            yield self
            return
        saved = {t: dict(p) for t, p in self._load_log().items()}
        self._pending = []
        try:
            yield self
            changes, self._pending = self._pending, None
            self._write_log(changes)
        except BaseException:
            self._pending = None
            self._parts = saved
            raise

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    # -- reading -------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return bool(self._load_log().get(table))

    def parts(self, table: str) -> dict[str, str]:
        return dict(self._load_log().get(table, {}))

    def read(self, table: str, schema: T.StructType | None = None,
             parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows of ``table`` (optionally only some parts).

        A table never written reads as empty with ``schema``.
        """
        current = self.parts(table)
        if parts is not None:
            wanted = set(parts)
            current = {p: path for p, path in current.items() if p in wanted}
        if not current:
            schema = schema or self._schemas.get(table)
            if schema is None:
                raise KeyError(f"table {table} has never been written")
            return self.spark.createDataFrame([], schema)
        paths = sorted(current.values())
        df = self.spark.read.parquet(*paths)
        return df

    # -- writing -------------------------------------------------------------

    def replace(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the whole table with ``df``."""
        self._schemas[table] = df.schema
        written = self._write_parts(table, df, partition_by)
        self._commit(table, written, drops=list(self.parts(table)))

    def replace_parts(self, table: str, df: DataFrame, partition_by: str, parts: Iterable[str], gather: bool = True) -> None:
        """Rewrite the listed parts of a partitioned table with the rows of ``df``.

        ``parts`` names every part to replace, including parts left empty.  Without ``gather`` no row is
        moved: each task writes a file for each part that it has rows of.  That suits rows read from files, since
        a few tasks read many small files.
        """
        self._schemas[table] = df.schema
        written = self._write_parts(table, df, partition_by, gather)
        self._commit(table, written, drops=[p for p in parts if p not in written])

    def write_only(self, table: str, df: DataFrame, partition_by: str | None = None) -> dict[str, str]:
        """Write ``df`` to a new folder of ``table`` without committing it."""
        self._schemas[table] = df.schema
        return self._write_parts(table, df, partition_by)

    def commit_replace(self, table: str, written: dict[str, str]) -> None:
        """Make folders from ``write_only`` the whole content of ``table``."""
        self._commit(table, written, drops=list(self.parts(table)))

    def append(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Add the rows of ``df`` as new parts (parts of the same value are merged)."""
        self._schemas[table] = df.schema
        if partition_by is None:
            folder = self._new_folder(table)
            df.write.parquet(folder)
            self._commit(table, {f"a{time.time_ns()}": folder})
            return
        existing = self.parts(table)
        values = [r[0] for r in df.select(F.col(partition_by).cast("string")).distinct().collect()]
        if not values:
            return
        touched = [v for v in values if v in existing]
        if touched:
            old = self.read(table, parts=touched)
            df = old.unionByName(df.select(*old.columns))
        written = self._write_parts(table, df, partition_by)
        self._commit(table, written)

    def _write_parts(self, table: str, df: DataFrame, partition_by: str | None, gather: bool = True) -> dict[str, str]:
        folder = self._new_folder(table)
        if partition_by is None:
            df.write.option("compression", COMPRESSION).parquet(folder)
            return {WHOLE: folder}
        # The partition value stays in the files as a data column, so any part
        # can be read on its own; the folder names carry it too.  Rows are
        # gathered by part, so a task writes few folders; adaptive execution splits a large
        # month over many tasks again.  The written values
        # (one per month or date) are observed during the write.
        obs = Observation(f"parts_{time.time_ns()}")
        keyed = df.withColumn("_part", F.col(partition_by).cast("string"))
        keyed = keyed.hint("rebalance", "_part") if gather else keyed
        keyed.observe(obs, F.collect_set("_part").alias("parts")).write.partitionBy("_part") \
            .option("compression", COMPRESSION).parquet(folder)
        values = obs.get.get("parts") or []
        return {str(v): f"{folder}/_part={v}" for v in values if v is not None}
