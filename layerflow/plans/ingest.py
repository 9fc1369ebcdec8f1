"""Checkpointed landing of a paged directory source into the raw JSON layer.

Without a saved mark the whole source is landed in ascending pages of 200;
otherwise only records whose key sorts above the mark, in descending pages
of 50.  Each page becomes one new JSON file named by the write time of the
page.  The mark is saved once, after every page is written, as
the greater of the old mark and the largest key landed, so it never moves
backwards and a stopped run leaves it as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerflow.functions import iso_text, page_file_name, page_of_file_name
from layerflow.operators.paging import paged_full_scan, paged_incremental_scan
from layerflow.records import FULL_PAGE_SIZE, INCREMENTAL_PAGE_SIZE, KEY, RECORD_FIELDS
from layerflow.sources.raw_json import land_page_files, scan_raw_json
from layerflow.sources.tables import path_exists

STATE_SCHEMA = "max_id string, timestamp string"


@dataclass(frozen=True)
class SavedMark:
    """The saved checkpoint: whether one exists, and its mark (null means load everything)."""

    exists: bool
    mark: str | None


def read_mark(spark: SparkSession, state_path: str) -> SavedMark:
    """Read the newest saved mark.

    Only a missing state location means there is none; any other error
    reading it fails the run.
    """
    if not path_exists(spark, state_path):
        return SavedMark(False, None)
    state = spark.read.schema(STATE_SCHEMA).parquet(state_path)
    top = state.orderBy(F.col("timestamp").desc_nulls_last()).select("max_id").first()
    if top is None:
        return SavedMark(False, None)
    return SavedMark(True, top["max_id"])


def save_mark(spark: SparkSession, state_path: str, mark: str | None, at: dt.datetime) -> None:
    """Record a new mark with its ISO time as a new file; earlier marks stay as history."""
    row = spark.createDataFrame([(mark, iso_text(at))], STATE_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(state_path)


@dataclass
class Landing:
    """What a landing run wrote: its records (with page and file name) and the new mark."""

    records: DataFrame
    landed: int
    mode: str
    old_mark: str | None
    new_mark: str | None


def plan_landing(source: DataFrame, saved: SavedMark, key: str = KEY) -> tuple[str, DataFrame]:
    """Choose full or incremental mode and page the source accordingly."""
    fields = [c for c in RECORD_FIELDS if c in source.columns]
    source = source.select(*fields)
    if not saved.exists or saved.mark is None:
        return "full", paged_full_scan(source, key, FULL_PAGE_SIZE)
    return "incremental", paged_incremental_scan(source, key, saved.mark, INCREMENTAL_PAGE_SIZE)


def land_pages(
    pages: DataFrame, raw_path: str, run_at: dt.datetime, key: str = KEY
) -> tuple[DataFrame, int, str | None]:
    """Write each page as one new JSON file and return the landed rows, count and top key.

    Count and top key are observed during the write, and the rows returned are
    read back from the files, so the pages are computed and stored once.
    """
    spark = pages.sparkSession
    seen = Observation(f"landing_{uuid.uuid4().hex}")
    named = pages.withColumn("file_name", page_file_name(run_at, "page")).drop("page")
    observed = named.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(key).alias("top"))
    files = land_page_files(observed, raw_path)
    if not files:
        return named.select("file_name", F.lit(0).alias("page"), *[c for c in pages.columns if c != "page"]).limit(0), 0, None
    fields = pages.drop("page").schema
    name = F.col("_metadata.file_name").alias("file_name")
    page = page_of_file_name(F.col("_metadata.file_name"), run_at).alias("page")
    rows = scan_raw_json(spark, files, fields).select(name, page, *fields.fieldNames())
    metrics = seen.get
    return rows, int(metrics.get("rows", 0) or 0), metrics.get("top")


def ingest_directory(
    source: DataFrame,
    raw_path: str,
    state_path: str,
    at: dt.datetime | None = None,
    save_state_path: str | None = None,
    key: str = KEY,
) -> Landing:
    """Land the records a run should copy, then save the new mark.

    ``state_path`` is where the saved mark is read; the new mark is written
    to ``save_state_path`` (the same place by default).  A run that lands
    nothing keeps the mark; an empty source saves a null mark.
    """
    spark = source.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc)
    saved = read_mark(spark, state_path)
    mode, pages = plan_landing(source, saved, key)
    records, landed, top = land_pages(pages, raw_path, at, key)
    candidates = [m for m in (saved.mark, top) if m is not None]
    new_mark = max(candidates) if candidates else None
    save_mark(spark, save_state_path or state_path, new_mark, at)
    return Landing(records, landed, mode, saved.mark, new_mark)


def next_mark(source: DataFrame, old_mark: str | None, key: str = KEY) -> DataFrame:
    """One row: the greater of the old mark and the largest key above it in ``source``."""
    batch = source if old_mark is None else source.where(F.col(key) > F.lit(old_mark))
    top = batch.agg(F.max(key).alias("_top"))
    return top.select(F.greatest(F.col("_top"), F.lit(old_mark).cast("string")).alias("max_id"))


def ingest_from_api(
    spark: SparkSession,
    full_url: str,
    incremental_url: str,
    raw_path: str,
    state_path: str,
    at: dt.datetime | None = None,
    partitions: int = 8,
    key: str = KEY,
) -> Landing:
    """Land pages read from the paged directory API, then save the new mark.

    ``full_url`` serves ascending pages (used without a saved mark, 200 per
    page); ``incremental_url`` serves descending pages (50 per page), read
    only down to the first page without a key above the mark.  Both are
    templates with ``{page}`` and ``{per_page}``.  Pages are fetched in
    parallel by the ``directory_api`` source and written once each.
    """
    from layerflow.sources.paged import DirectoryApiSource

    spark.dataSource.register(DirectoryApiSource)
    at = at or dt.datetime.now(dt.timezone.utc)
    saved = read_mark(spark, state_path)
    reader = spark.read.format("directory_api").option("partitions", partitions).option("key", key)
    if not saved.exists or saved.mark is None:
        mode, pages = "full", reader.option("url", full_url).option("per_page", FULL_PAGE_SIZE).load()
    else:
        mode = "incremental"
        pages = (
            reader.option("url", incremental_url)
            .option("per_page", INCREMENTAL_PAGE_SIZE)
            .option("mark", saved.mark)
            .load()
        )
    records, landed, top = land_pages(pages, raw_path, at, key)
    candidates = [m for m in (saved.mark, top) if m is not None]
    new_mark = max(candidates) if candidates else None
    save_mark(spark, state_path, new_mark, at)
    return Landing(records, landed, mode, saved.mark, new_mark)
