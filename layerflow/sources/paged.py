"""A Spark data source reading a paged JSON directory API in parallel.

Each page is one request returning a JSON array of flat records, in key
order.  Partition ``i`` of ``N`` reads pages ``i + 1, i + 1 + N, ...`` on an
executor and stops at its first empty page, so ``N`` requests run at once
and no driver loop is involved.  In incremental mode (``mark`` set, pages
in descending key order) a partition also stops at its first page holding
no key above the mark, because such keys lead the order.

Options:

* ``url``: page URL template with ``{page}`` and ``{per_page}``, for example
  ``https://host/v1/breweries?page={page}&per_page={per_page}&sort=id:asc``;
  ``file://`` URLs read page files, which is how it is tested.
* ``per_page`` (default 200), ``partitions`` (default 8),
  ``mark`` (optional), ``key`` (default ``id``), ``timeout`` seconds (default 30).

Read as a stream (``readStream``), the source's position is the largest key read
so far.  Pages come in ascending key order; each micro-batch reads the records
above the position up to the last one listed, in parallel ranges of keys.

Rows carry ``page`` and the 16 record fields as text.  Any failed request
fails the task, and with it the read, rather than silently ending the scan.

Register with ``spark.dataSource.register(DirectoryApiSource)`` and read with
``spark.read.format("directory_api").option("url", ...).load()``; on a
cluster the package must be importable by executors (``addPyFile``).
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from layerflow.records import RECORD_FIELDS

SCHEMA = "page int, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)


def fetch_page(url: str, timeout: float) -> list[dict]:
    """One page of records; an empty list past the end."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        data = json.loads(resp.read().decode("utf-8"))
    if not isinstance(data, list):
        raise ValueError(f"page is not a JSON array: {url}")
    return data


class _Stride(InputPartition):
    def __init__(self, index: int, count: int):
        super().__init__(index)
        self.index = index
        self.count = count


class DirectoryApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.per_page = int(options.get("per_page", 200))
        self.partitions_count = int(options.get("partitions", 8))
        self.mark = options.get("mark")
        self.key = options.get("key", "id")
        self.timeout = float(options.get("timeout", 30))

    def partitions(self) -> list[InputPartition]:
        return [_Stride(i, self.partitions_count) for i in range(self.partitions_count)]

    def read(self, partition: _Stride) -> Iterator[tuple]:
        page = partition.index + 1
        while True:
            records = fetch_page(self.url.format(page=page, per_page=self.per_page), self.timeout)
            if not records:
                return
            if self.mark is not None:
                records = [r for r in records if r.get(self.key) is not None and r[self.key] > self.mark]
                if not records:
                    return
            for r in records:
                yield (page, *[_text(r.get(f)) for f in RECORD_FIELDS])
            page += partition.count


class _KeyRange(InputPartition):
    """Keys above ``low`` up to ``high``; reading starts at the page where they were seen."""

    def __init__(self, index: int, low: str | None, high: str, page: int):
        super().__init__(index)
        self.low, self.high, self.page = low, high, page


class DirectoryStreamReader(DataSourceStreamReader):
    """Follows a directory by its keys.  An unreadable page fails the batch, which is then read again."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.per_page = int(options.get("per_page", 200))
        self.partitions_count = int(options.get("partitions", 8))
        self.key = options.get("key", "id")
        self.timeout = float(options.get("timeout", 30))
        self.latest: str | None = None

    def _page(self, page: int) -> list[dict]:
        return fetch_page(self.url.format(page=page, per_page=self.per_page), self.timeout)

    def _last_page(self) -> int:
        """The last page with records, 0 for an empty directory, in a number of requests that grows with its logarithm."""
        end = 1
        while self._page(end):
            end *= 2
        return self._first_page(end // 2, end, lambda records: not records) - 1

    def _first_page(self, low: int, high: int, reached) -> int:
        """The first page after ``low`` for which ``reached`` holds, given that it holds for ``high``."""
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if reached(self._page(middle)) else (middle, high)
        return high

    def initialOffset(self) -> dict:
        return {"key": None}

    def latestOffset(self) -> dict:
        last = self._last_page()
        if last:
            top = self._page(last)[-1][self.key]
            self.latest = top if self.latest is None else max(top, self.latest)
        return {"key": self.latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        low, high = start["key"], end["key"]
        if high is None or (low is not None and high <= low):
            return []
        beyond = lambda key: lambda records: not records or records[-1][self.key] > key
        last = self._last_page()
        first = 1 if low is None else self._first_page(0, last + 1, beyond(low))
        step = max(1, -(-(last + 1 - first) // self.partitions_count))
        ranges = []
        for page in range(first, last + 1, step):
            ends = self._page(page + step - 1)
            upper = min(high, ends[-1][self.key]) if ends and page + step <= last else high
            ranges.append(_KeyRange(len(ranges), low, upper, page))
            low = upper
        return ranges

    def read(self, partition: _KeyRange) -> Iterator[tuple]:
        page = partition.page
        records = self._page(page)
        # Records listed or delisted since then may have moved the range.
        while page > 1 and (not records or partition.low is None or records[0][self.key] > partition.low):
            page -= 1
            records = self._page(page)
        while records:
            for r in records:
                if (partition.low is None or r[self.key] > partition.low) and r[self.key] <= partition.high:
                    yield (page, *[_text(r.get(f)) for f in RECORD_FIELDS])
            if records[-1][self.key] >= partition.high:
                return
            page += 1
            records = self._page(page)

    def commit(self, end: dict) -> None:
        """The position is kept in the query's checkpoint."""


class DirectoryApiSource(DataSource):
    """Paged JSON directory API as a batch and streaming source (format ``directory_api``)."""

    @classmethod
    def name(cls) -> str:
        return "directory_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return DirectoryApiReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return DirectoryStreamReader(self.options)
