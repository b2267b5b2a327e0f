"""The paged stock API as a Spark data source: every page, fetched in parallel.

The endpoint answers ``GET <url>?limit=<n>&offset=<k>[&updated_after=<ts>]``
with ``{"total": …, "limit": …, "offset": …, "items": [...]}`` (a bare array of
items is accepted too).  The reader fetches the first page on the driver to
learn ``total``, then deals the pages to a bounded number of input partitions, so they are
fetched by the executors side by side and a long list of pages does not need as many tasks.  Where an endpoint gives no ``total``,
each of a few partitions fetches every so many pages until one is short.  Every fetch is tried up to ``attempts``
times, waiting ``delay × 2^(n−1)`` seconds after the n-th failure.

A response may also name its own ``page_id``, ``source_name`` and ``fetched_at``, as saved pages do.

Besides ``http(s)://`` endpoints, a ``file://`` URL names a folder of saved
responses (``<folder>/page_offset=<k>/*.json``, one response per folder), which
serves recorded pages the same way.

Usage::

    spark.dataSource.register(StockApiDataSource)
    pages = (spark.read.format("stock_api").option("url", url)
             .option("source_name", "inventory_api").load())
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, source_name string, fetched_at timestamp_ntz, page_offset int, page_limit int, "
               "items array<struct<store_id:string, product_id:string, quantity_on_hand:string, "
               "reorder_level:string, last_restock_date:string, updated_at:string>>")
ITEM_FIELDS = ("store_id", "product_id", "quantity_on_hand", "reorder_level", "last_restock_date", "updated_at")


def with_retries(fn, attempts: int = 3, delay: float = 1.0, sleep=time.sleep):
    """Call ``fn`` until it succeeds, at most ``attempts`` times, waiting
    ``delay × 2^(n−1)`` after the n-th failure; the last error is raised."""
    for n in range(1, attempts + 1):
        try:
            return fn()
        except Exception:
            if n == attempts:
                raise
            sleep(delay * 2 ** (n - 1))
    raise ValueError("attempts must be at least 1")


def fetch_page(url: str, offset: int, limit: int, updated_after: str | None = None,
               timeout: float = 10.0) -> dict:
    """One response of the endpoint as a dict with ``total`` and ``items``."""
    if url.startswith("file://"):
        folder = url[len("file://"):]
        files = sorted(glob.glob(os.path.join(folder, f"page_offset={offset}", "*.json")))
        if not files:
            raise FileNotFoundError(f"no saved page at offset {offset} under {folder}")
        with open(files[0], encoding="utf-8") as fh:
            body = json.loads(fh.readline())
    else:
        query = {"limit": limit, "offset": offset}
        if updated_after:
            query["updated_after"] = updated_after
        full = f"{url}{'&' if '?' in url else '?'}{urllib.parse.urlencode(query)}"
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            body = json.loads(resp.read().decode("utf-8"))
    return body


class PageOffset(InputPartition):
    """The page at ``offset`` and every page ``stride`` rows on, below ``end`` or, without one, until a page is short."""

    def __init__(self, offset: int, stride: int, end: int | None = None):
        self.offset = offset
        self.stride = stride
        self.end = end


class StockApiReader(DataSourceReader):
    #: How many partitions share the pages of an endpoint that gives no total.
    READERS = 8
    #: How many partitions share the pages of an endpoint that gives one, at most.
    MOST_PARTITIONS = 256

    def __init__(self, options: dict, fetch=fetch_page):
        self.fetch = fetch
        self.url = options["url"]
        self.limit = int(options.get("limit", 1000))
        self.updated_after = options.get("updated_after")
        self.attempts = int(options.get("attempts", 3))
        self.delay = float(options.get("delay", 1.0))
        self.timeout = float(options.get("timeout", 10.0))
        self.source_name = options.get("source_name", "inventory_api")

    def _fetch(self, offset: int) -> dict:
        body = with_retries(lambda: self.fetch(self.url, offset, self.limit, self.updated_after, self.timeout),
                            self.attempts, self.delay)
        return {"items": body} if isinstance(body, list) else body

    def partitions(self):
        first = self._fetch(0)
        if first.get("total") is not None:
            pages = max(1, -(-int(first["total"]) // self.limit))
            rows, end = -(-pages // self.MOST_PARTITIONS) * self.limit, pages * self.limit
            return [PageOffset(k, self.limit, min(k + rows, end)) for k in range(0, end, rows)]
        if len(first.get("items", [])) < self.limit:
            return [PageOffset(0, self.limit, self.limit)]
        return [PageOffset(k * self.limit, self.READERS * self.limit) for k in range(self.READERS)]

    def read(self, partition: PageOffset):
        offset = partition.offset
        while partition.end is None or offset < partition.end:
            page = self._fetch(offset)
            rows = page.get("items", [])
            fetched = page.get("fetched_at") or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            items = [tuple(None if it.get(f) is None else str(it.get(f)) for f in ITEM_FIELDS) for it in rows]
            if items or offset == 0:
                yield (page.get("page_id", offset // self.limit), page.get("source_name", self.source_name), fetched,
                       page.get("offset", offset), page.get("limit", self.limit), items)
            if partition.end is None and len(items) < self.limit:
                return
            offset += partition.stride


class StockApiDataSource(DataSource):
    """``spark.read.format("stock_api")``: one row per fetched page."""

    fetch = staticmethod(fetch_page)

    @classmethod
    def name(cls) -> str:
        return "stock_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return StockApiReader(self.options, self.fetch)


def read_stock_api(spark, url: str, source_name: str = "inventory_api", limit: int = 1000,
                   updated_after: dt.datetime | None = None, attempts: int = 3, delay: float = 1.0,
                   fetch=fetch_page):
    """Every page of the stock endpoint as a DataFrame of pages.

    ``fetch`` takes (url, offset, limit, updated_after, timeout) and returns one
    response; give another to read pages from elsewhere.
    """
    import sys

    from pyspark import cloudpickle
    # Executors run the reader without importing this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(type("StockApiPages", (StockApiDataSource,), {"fetch": staticmethod(fetch)}))
    reader = (spark.read.format("stock_api").option("url", url).option("source_name", source_name)
              .option("limit", limit).option("attempts", attempts).option("delay", delay))
    if updated_after is not None:
        reader = reader.option("updated_after", updated_after.isoformat())
    return reader.load()


def fetched_pages(spark, url: str, folder: str, **options):
    """Every page of the endpoint, fetched once and written to ``folder``, which must not exist yet.

    Takes the options of ``read_stock_api``.  Later steps read the landed pages, so a retried task fetches nothing again.
    """
    pages = read_stock_api(spark, url, **options)
    pages.write.parquet(folder)
    return spark.read.schema(pages.schema).parquet(folder)
