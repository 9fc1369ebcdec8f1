"""Curating raw records into the typed, partitioned curated table.

The default job inserts the latest raw version of every key not yet stored
and never changes stored rows.  The compatibility mode appends every raw row
whose key is not stored, repeats and key-less rows included.  The merge
replaces stored keys whose latest version changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from layerflow.functions import utc_day
from layerflow.operators.conform import conform_records, stamp_audit_time
from layerflow.operators.layout import cluster_for_write
from layerflow.operators.quality import Rule, split_row_violations
from layerflow.operators.keys import latest_per_key, new_records, rows_without_equal
from layerflow.records import CURATED_SCHEMA, INGESTION_AT, KEY, LATE_FIELDS, PARTITION_COLUMNS, RECORD_FIELDS
from layerflow.session import stored_once
from layerflow.sources.raw_json import body_records, parse_bodies
from layerflow.sources.tables import (
    append_partitioned,
    as_stored,
    path_exists,
    read_or_init_table,
    remembered_schema,
    replace_keys,
    scan_table,
    write_snapshot,
)

NEWEST_FIRST = ("landed_at", "file_name")


def latest_conformed(
    raw: DataFrame, key: str = KEY, newest_first: Sequence[str] = NEWEST_FIRST, keep: Sequence[str] = ()
) -> DataFrame:
    """The latest version of every non-null key, typed to the contract, with the columns in ``keep``."""
    return conform_records(latest_per_key(raw, key, newest_first), keep=keep)


def curate_increment(
    raw: DataFrame,
    curated: DataFrame,
    at: dt.datetime | None = None,
    reference_mode: bool = False,
    key: str = KEY,
    newest_first: Sequence[str] = NEWEST_FIRST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows to append to the curated table.

    By default: one row per non-null key absent from ``curated``, its latest
    raw version.  The anti join runs before the latest-version window, so
    only unseen keys are sorted.  With ``reference_mode``: every raw row
    whose key is not stored, repeats and null keys included.  Columns in
    ``keep`` follow the contract's.
    """
    unseen = new_records(raw, curated, [key])
    rows = conform_records(unseen, keep=keep) if reference_mode else latest_conformed(unseen, key, newest_first, keep)
    stamped = stamp_audit_time(rows, INGESTION_AT, at)
    return stamped.select(*[c for c in stamped.columns if c not in keep], *keep)


@dataclass
class CurateResult:
    rows: DataFrame
    appended: int
    null_key_rows: int


def curate_into(
    raw: DataFrame,
    curated_path: str,
    at: dt.datetime | None = None,
    reference_mode: bool = False,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    key: str = KEY,
    rules: Sequence[Rule] | None = None,
    quarantine_path: str | None = None,
    earlier: DataFrame | None = None,
    newest_first: Sequence[str] = NEWEST_FIRST,
    keep: Sequence[str] = (),
) -> CurateResult:
    """Append the curation increment to the table at ``curated_path``.

    The table is created empty with the contract schema when missing.  The
    increment is staged once, so the emptiness test, the null-key report and
    the append all read the same rows; nothing is written when no row is new.
    With ``rules`` and ``quarantine_path``, raw rows breaking a row-level
    Error rule are appended to the quarantine with their reasons and only the
    clean rows are curated.  ``earlier`` holds curated rows kept in another
    table, whose keys count as stored.  Columns in ``keep`` are stored beside
    the contract's, and the table remembers them.
    """
    spark = raw.sparkSession
    if rules is not None and quarantine_path is not None:
        clean, quarantined = split_row_violations(raw, rules)
        quarantine(quarantined, quarantine_path)
        raw = clean
    curated = read_or_init_table(spark, curated_path, CURATED_SCHEMA, partition_by)
    if earlier is not None:
        curated = curated.select(key).unionByName(earlier.select(key))
    seen = Observation(f"curate_{uuid.uuid4().hex}")
    nulls = raw.observe(seen, F.count_if(F.col(key).isNull()).alias("null_keys"))
    rows = curate_increment(nulls, curated, at, reference_mode, key, newest_first, keep)
    staged = stored_once(rows, "curate-increment")
    null_keys = int(seen.get.get("null_keys", 0) or 0)
    appended = staged.count()
    if appended:
        append_partitioned(staged, curated_path, partition_by)
    return CurateResult(staged, appended, null_keys)


def curate_page_files(
    files: DataFrame,
    curated_path: str,
    quarantine_path: str,
    at: dt.datetime | None = None,
    earlier: DataFrame | None = None,
) -> CurateResult:
    """Curate a folder of raw page files, whatever JSON layout each file has.

    ``files`` holds ``file_name``, ``landed_at`` and ``body`` (see
    ``scan_page_files``).  Of an id's records the one in the file with the
    greatest name is taken, since names carry the write time; within that file
    the one whose fields are smallest in order, nulls first.  Invalid files go to
    the quarantine with their reason, each once, and give no rows.
    """
    parsed = stored_once(parse_bodies(files.select("file_name", "landed_at", "body")).drop("body"), "parsed-pages")
    quarantine(parsed.where(F.col("objects").isNull()).select("file_name", "landed_at", "reason"), quarantine_path)
    records = body_records(parsed, keep=("file_name",), extra=()).drop("pos")
    return curate_into(records, curated_path, at, earlier=earlier, newest_first=("file_name",))


def replay_monthly_runs(raw: DataFrame, curated_path: str, late_fields: Sequence[str] = LATE_FIELDS) -> None:
    """Curate the raw records month by month, as if a run had followed each UTC calendar month of ``landed_at``.

    Every run sees the records landed in its month, appends the ids that no
    earlier run stored and is stamped with the first instant of the next month.
    A field of ``late_fields`` reaches the table with the first month in which a
    record has it; the table then keeps the column.
    """
    spark = raw.sparkSession
    read_or_init_table(spark, curated_path, CURATED_SCHEMA, PARTITION_COLUMNS)
    day = utc_day("landed_at")
    brought = [F.count(F.col(c)).alias(c) for c in late_fields]
    # One row per calendar month, however many records there are.
    months = raw.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(*brought)
    for m in months.where(F.col("year").isNotNull()).orderBy("year", "month").collect():
        start = dt.datetime(m["year"], m["month"], 1, tzinfo=dt.timezone.utc)
        end = dt.datetime(m["year"] + m["month"] // 12, m["month"] % 12 + 1, 1, tzinfo=dt.timezone.utc)
        landed = raw.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end)))
        curate_into(landed, curated_path, end, keep=[c for c in late_fields if m[c]])


def quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows to the quarantine, leaving out those that an earlier run put there."""
    if path_exists(rows.sparkSession, path):
        held = rows.sparkSession.read.schema(rows.schema).parquet(path).select(F.struct(*rows.columns).alias("_held"))
        rows = rows.join(held, F.struct(*rows.columns) == F.col("_held"), "left_anti")
    rows.write.mode("append").parquet(path)


def merge_latest_versions(
    curated: DataFrame, raw: DataFrame, at: dt.datetime | None = None, key: str = KEY, partition_by: Sequence[str] = ()
) -> DataFrame:
    """The curated table after merging the latest raw versions.

    A key whose latest conformed version equals none of its stored rows (or
    has none) is replaced by that one version; every other stored row stays
    as it is, repeats and null keys included.  Rerunning changes nothing.
    Text of ``partition_by`` columns is taken as partition folders keep it.
    """
    curated = as_stored(curated, partition_by)
    latest = as_stored(latest_conformed(raw, key), partition_by)
    replacements = stored_once(_replacements(curated, latest, at, key), "replacements")
    kept = curated.join(replacements.select(key), key, "left_anti")
    return kept.unionByName(replacements)


def _replacements(curated: DataFrame, latest: DataFrame, at: dt.datetime | None, key: str) -> DataFrame:
    return stamp_audit_time(rows_without_equal(latest, curated, key, RECORD_FIELDS), INGESTION_AT, at)


def upsert_table(
    raw: DataFrame,
    curated_path: str,
    at: dt.datetime | None = None,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    key: str = KEY,
) -> int:
    """Merge the latest raw versions into the stored table as one new version.

    Returns the number of replaced or new keys.  Without any, nothing is
    written, so running the same merge again leaves the table alone.  Columns
    that the table gained beside the contract's stay, and new versions bring
    their own values for them.
    """
    spark = raw.sparkSession
    curated = scan_table(spark, curated_path, CURATED_SCHEMA)
    stored = remembered_schema(spark, curated_path) or CURATED_SCHEMA
    added = [c for c in stored.fieldNames() if c in raw.columns and c not in CURATED_SCHEMA.fieldNames()]
    latest = as_stored(latest_conformed(raw, key, keep=added), partition_by)
    staged = stored_once(_replacements(curated, latest, at, key), "replacements")
    changed = staged.count()
    if changed:
        replace_keys(spark, curated_path, staged, key, CURATED_SCHEMA, partition_by)
    return changed


def rebuild_from_raw(raw: DataFrame, at: dt.datetime | None = None, key: str = KEY) -> DataFrame:
    """The curated table rebuilt from all raw records: one latest typed row per key."""
    return stamp_audit_time(latest_conformed(raw, key), INGESTION_AT, at)


def replace_curated(
    raw: DataFrame,
    curated_path: str,
    at: dt.datetime | None = None,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> DataFrame:
    """Replace the curated table with a rebuild from raw as a new committed version; return its rows."""
    rows = stored_once(rebuild_from_raw(raw, at), "rebuilt")
    write_snapshot(cluster_for_write(rows, partition_by), curated_path, partition_by)
    return rows
