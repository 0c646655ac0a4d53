"""Fetching a paged JSON catalogue: a Spark data source with one partition per page.

Page 1 says how many pages there are.  The other pages are fetched by the
tasks, each once, from whatever address ``urllib`` opens (``https``, ``file``).
A page that is missing, or no valid JSON, fails the job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marketlens.sources.catalogue import IncompleteCatalogue
from marketlens.sources.published import PublishedTables

_TIMEOUT_SECONDS = 60


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def fetch_page(address: str, page: int) -> tuple[int, dt.datetime, str]:
    """Number, UTC time and body of one page; ``{page}`` in the address stands for the number."""
    with urlopen(address.replace("{page}", str(page)), timeout=_TIMEOUT_SECONDS) as response:
        body = response.read().decode("utf-8")
    json.loads(body, parse_constant=_no_constant)
    return page, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body


class _Page(InputPartition):
    def __init__(self, page: int, fetched: tuple | None = None):
        super().__init__(page)
        self.fetched = fetched


class _PageReader(DataSourceReader):
    def __init__(self, address: str):
        self.address = address

    def partitions(self) -> list[InputPartition]:
        first = fetch_page(self.address, 1)
        stated = json.loads(first[2])
        total = stated.get("pagination", {}).get("totalPages") if isinstance(stated, dict) else None
        if not isinstance(total, int) or isinstance(total, bool) or total < 0:
            raise IncompleteCatalogue("page 1 has no pagination.totalPages")
        return [_Page(1, first), *(_Page(page) for page in range(2, total + 1))] if total else [_Page(0)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        if partition.value:
            yield partition.fetched or fetch_page(self.address, partition.value)


class PagedCatalogue(DataSource):
    """``spark.read.format("paged_catalogue").option("address", "https://host/markets?page={page}")``."""

    @classmethod
    def name(cls) -> str:
        return "paged_catalogue"

    def schema(self) -> str:
        return "page int, fetched_at timestamp_ntz, body string"

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(self.options["address"])


def fetch_catalogue(spark: SparkSession, address: str, folder: str) -> DataFrame:
    """Fetch all pages and store them under ``folder``, in place of the catalogue there once all are fetched."""
    spark.dataSource.register(PagedCatalogue)
    store = PublishedTables(spark, folder)
    fetched = store.begin()
    fetched.write("pages", spark.read.format("paged_catalogue").option("address", address).load())
    store.publish(fetched, ["catalogue"], replace=True)
    return store.read("pages")
