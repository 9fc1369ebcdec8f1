"""Physical layout of partitioned writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.session import stored_once

# Rows per output file of a partition; larger partitions are split.
ROWS_PER_FILE = 1_000_000
# Starts the folder name of a text beyond ASCII; its UTF-8 bytes follow in base64.
ENCODED = "utf8~"


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Bring the rows of each output partition into as few tasks as their size allows.

    Each partition value gets ``ceil(rows / rows_per_file)`` write tasks, so an
    ordinary partition is written as one file and a hot one (a city holding a
    large share of rows) is split evenly instead of landing in one task.
    """
    # Empty text and null share one partition folder, so they share a key here.
    keys = [
        (F.when(F.col(c) != "", F.col(c)) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)).alias(f"_k_{c}")
        for c in partition_by
    ]
    keyed = df.select("*", *keys)
    key_cols = [f"_k_{c}" for c in partition_by]
    counts = stored_once(
        keyed.groupBy(*[F.col(k).alias(f"_p{k}") for k in key_cols]).agg(F.count(F.lit(1)).alias("_rows")), "partition-rows"
    )
    rows = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    counts = counts.withColumn("_slices", F.ceil(F.col("_rows") / F.lit(rows_per_file))).drop("_rows")
    cond = [F.col(k).eqNullSafe(F.col(f"_p{k}")) for k in key_cols]
    sliced = keyed.join(counts, cond, "inner").select(
        *[F.col(c) for c in df.columns],
        *[F.col(k) for k in key_cols],
        F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_slices")).alias("_slice"),
    )
    tasks = write_task_count(df.sparkSession, rows, rows_per_file)
    return sliced.repartition(tasks, *[F.col(k) for k in key_cols], F.col("_slice")).drop("_slice", *key_cols)


def folder_text(text: Column) -> Column:
    """A partition value in ASCII, since Java creates other folder names only under a UTF-8 locale.

    Text in plain ASCII stays as it is.
    """
    # Base64 as used in URLs: no slash, no padding.
    encoded = F.translate(F.base64(F.encode(text, "UTF-8")), "+/=\r\n", "-_")
    return F.when(text.rlike(r"[^\x00-\x7F]") | text.startswith(ENCODED), F.concat(F.lit(ENCODED), encoded)).otherwise(text)


def text_of_folder(name: Column) -> Column:
    """The partition value that ``folder_text`` wrote as ``name``."""
    encoded = F.translate(F.substr(name, F.lit(len(ENCODED) + 1)), "-_", "+/")
    return F.when(name.startswith(ENCODED), F.unbase64(encoded).cast("string")).otherwise(name)


def with_text(df: DataFrame, columns: Sequence[str], change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` made to those of the columns that it has as text."""
    text = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: change(F.col(f"`{c}`")) for c in text}) if text else df


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """A writer with one folder level per partition column; ``scan_table`` reads the values back."""
    return with_text(df, partition_by, folder_text).write.partitionBy(*partition_by)


def write_task_count(spark, rows: int = 0, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Tasks for a write into many folders.

    Writing many partition folders costs per file, not per byte, so such
    writes keep an explicit task count instead of letting size-based
    coalescing funnel all folders into a few tasks.  The count grows with the
    rows, so that a task writes about ``rows_per_file`` of them at most.
    """
    # Asked without a default, which Spark would check as a value for this setting.
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    least = max(int(configured) if configured.isdigit() else 0, 4 * spark.sparkContext.defaultParallelism)
    return max(least, 2 * -(-rows // rows_per_file))
