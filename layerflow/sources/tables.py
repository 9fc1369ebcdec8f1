"""Reading and writing layer tables.

Tables are folders of Parquet files, optionally partitioned.  Two layouts are
supported:

* a plain table: the folder holds the data (appends add files);
* a snapshot table: each replacement writes a complete new version into
  ``snapshot=<id>/`` and then appends one row naming it to ``_commits/``.
  Readers take the newest committed version, so they see the old or the new
  table and never a mix.  Appends go into the current version.

A partitioned table keeps its schema in ``_schemas/`` beside the data, whatever
its layout.  Appends, merges and replacements may widen it and check their
types against it before they write; readers who name no columns get all of it.
Its folder names are ASCII whatever the partition values are (see
``folder_text``); ``scan_table`` gives the values themselves.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.operators.layout import cluster_for_write, partitioned_writer, text_of_folder, with_text
from layerflow.session import stored_once

COMMITS = "_commits"
SCHEMAS = "_schemas"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def current_version(spark: SparkSession, path: str) -> str:
    """The folder holding the readable version of a table."""
    commits = f"{path.rstrip('/')}/{COMMITS}"
    if not path_exists(spark, commits):
        return path
    latest = spark.read.parquet(commits).agg(F.max("snapshot").alias("s")).first()
    if latest is None or latest["s"] is None:
        return path
    return f"{path.rstrip('/')}/snapshot={latest['s']}"


def folder_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns whose values the folder names below ``path`` hold, read off one branch of folders."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    while inner := fs.globStatus(hadoop.Path(folder, "[!._]*=*")):
        folder = inner[0].getPath()
        names.append(unquote(folder.getName().partition("=")[0]))
    return names


def partition_values(df: DataFrame, path: str) -> DataFrame:
    """A plain scan of files below ``path`` with partition values in place of their folder names."""
    return with_text(df, folder_columns(df.sparkSession, path), text_of_folder)


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read the current contents of a table.

    With a schema, partition columns keep its types: a city ``007`` stays text.
    Without one, the schema kept with the table is used, added columns included.
    """
    reader = spark.read.format(fmt)
    schema = schema or remembered_schema(spark, path)
    version = current_version(spark, path)
    if schema is None:
        return partition_values(reader.load(version), version)
    # Partition columns come back last; restore the schema's order.
    return partition_values(reader.schema(schema).load(version), version).select(*[F.col(f"`{n}`") for n in schema.fieldNames()])


def read_or_init_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table, creating it empty with ``schema`` only when its location is missing.

    Any other read error propagates instead of creating a table.
    """
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        _remember_schema(spark, path, schema)
    return scan_table(spark, path, schema)


def append_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", cluster: bool = True
) -> None:
    """Append rows to a table as new files, one folder level per partition column.

    With ``cluster`` the rows of each partition value are first brought
    into as few write tasks as their size allows (see ``cluster_for_write``),
    so an append adds about one file per partition it touches.  A table that
    keeps its schema learns new columns; a type conflict fails before writing.
    """
    spark = df.sparkSession
    known = remembered_schema(spark, path)
    if known is not None:
        _remember_schema(spark, path, merged_schema(known, df.schema), known)
    if partition_by and cluster:
        df = cluster_for_write(df, partition_by)
    writer = partitioned_writer(df, partition_by) if partition_by else df.write
    writer.mode("append").format(fmt).save(current_version(spark, path))


def merged_schema(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """The stored schema widened by the incoming columns.

    Raises ``ValueError`` when a column exists in both with different types, or
    under names that differ only in case, before anything is written.
    """
    by_name = {f.name.lower(): f for f in stored.fields}
    added, conflicts = [], []
    for f in incoming.fields:
        known = by_name.get(f.name.lower())
        if known is None:
            added.append(f)
        elif known.name != f.name:
            conflicts.append(f"{f.name} is stored as {known.name}")
        elif known.dataType != f.dataType:
            conflicts.append(f"{f.name}: {known.dataType.simpleString()} vs {f.dataType.simpleString()}")
    if conflicts:
        raise ValueError("column type conflict: " + "; ".join(conflicts))
    return T.StructType(list(stored.fields) + added)


def remembered_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The widest schema kept with a table, or None when it keeps none."""
    saved = f"{path.rstrip('/')}/{SCHEMAS}"
    if not path_exists(spark, saved):
        return None
    widest = spark.read.schema("columns int, schema string").parquet(saved).orderBy(F.col("columns").desc()).first()
    return None if widest is None else T.StructType.fromJson(json.loads(widest["schema"]))


def _remember_schema(spark: SparkSession, path: str, schema: T.StructType, known: T.StructType | None = None) -> None:
    """Keep ``schema`` with the table unless it has all its columns already."""
    if known is None or len(schema) > len(known):
        saved = spark.createDataFrame([(len(schema), schema.json())], "columns int, schema string")
        saved.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{SCHEMAS}")


def append_with_new_columns(
    df: DataFrame,
    path: str,
    stored_schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> T.StructType:
    """Append rows that may bring new columns; return the table's widened schema.

    Older files lack the new columns and read them as null.  ``stored_schema``
    describes a table that does not keep its schema yet; from now on it does.
    A type conflict fails before anything is written.
    """
    spark = df.sparkSession
    known = remembered_schema(spark, path)
    schema = merged_schema(known or stored_schema, df.schema)
    _remember_schema(spark, path, schema, known)
    append_partitioned(df, path, partition_by)
    return schema


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its order; those that ``df`` lacks are null."""
    return df.select(*[F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _snapshot_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    skip_empty: bool = False,
    tag: int | None = None,
) -> tuple[bool, int]:
    """Replace a table with ``df`` as a new version, committed after its files are written.

    The rows are computed once: a row count is observed during the write.
    Columns that earlier versions of a partitioned table had stay, as null where
    ``df`` lacks them.
    With ``skip_empty`` an empty result is not committed, so readers keep
    the previous version.  ``tag`` is stored with the commit (a stream keeps
    its batch number there).  Returns ``(committed, rows)``.
    """
    spark = df.sparkSession
    known = remembered_schema(spark, path)
    if known is not None or partition_by:
        schema = merged_schema(known, df.schema) if known is not None else df.schema
        _remember_schema(spark, path, schema, known)
        df = with_schema(df, schema)
    snap = _snapshot_id()
    seen = Observation(f"snapshot_{snap.replace('-', '_')}")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = partitioned_writer(counted, partition_by) if partition_by else counted.write
    writer.mode("errorifexists").parquet(f"{path.rstrip('/')}/snapshot={snap}")
    rows = int(seen.get.get("rows", 0) or 0)
    if skip_empty and rows == 0:
        return False, 0
    commit = spark.createDataFrame(
        [(snap, dt.datetime.now(dt.timezone.utc), rows, tag)],
        "snapshot string, committed_at timestamp, rows bigint, tag bigint",
    )
    commit.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{COMMITS}")
    return True, rows


def latest_commit(spark: SparkSession, path: str):
    """The newest commit row (snapshot, committed_at, rows, tag), or None."""
    if not path_exists(spark, f"{path.rstrip('/')}/{COMMITS}"):
        return None
    commits = spark.read.parquet(f"{path.rstrip('/')}/{COMMITS}")
    return commits.orderBy(F.col("snapshot").desc()).first()


def committed_rows(spark: SparkSession, path: str) -> int | None:
    """Row count recorded with the newest committed version, if any."""
    if not path_exists(spark, f"{path.rstrip('/')}/{COMMITS}"):
        return None
    commits = spark.read.parquet(f"{path.rstrip('/')}/{COMMITS}")
    top = commits.orderBy(F.col("snapshot").desc()).select("rows").first()
    return None if top is None else int(top["rows"])


def as_stored(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows as a partitioned table gives them back: empty partition text is null."""
    text = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}) if text else df


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, key: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Put ``rows`` in place of all stored rows with their keys; all other rows stay, with every column they have.

    The result is written as a new version and committed at the end.  Readers
    see the old or the new table, whatever partitions a key leaves or enters,
    and an interrupted run changes nothing.  ``schema`` describes a table that
    does not keep its schema yet.
    """
    whole_schema = merged_schema(remembered_schema(spark, path) or schema, rows.schema)
    stored = scan_table(spark, path, whole_schema)
    kept = stored.join(rows.select(key), key, "left_anti").select(*stored.columns)
    whole = stored_once(kept.unionByName(with_schema(rows, whole_schema)), "merged")
    write_snapshot(cluster_for_write(whole, partition_by), path, partition_by)


def partition_files(
    spark: SparkSession, path: str, partition_by: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Rows and data files per partition folder of a table.

    Each row of the table names its file through the ``_metadata`` column, so
    the listing is one distributed scan.
    """
    table = scan_table(spark, path, schema)
    return table.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def partition_sizes(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows, data files and bytes per partition folder of a plain scan of a table."""
    file = F.col("_metadata")
    per_file = table.groupBy(*partition_by, file["file_path"].alias("_file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(file["file_size"]).alias("bytes")
    )
    return per_file.groupBy(*partition_by).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )
