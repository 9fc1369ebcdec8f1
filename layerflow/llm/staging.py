"""Intermediate tables of the text jobs, and columns computed in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.session import work_path


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the shared work folder and return the written table.

    This cuts the lineage: later steps read files every executor can reach,
    so a lost executor costs only its own tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of an Arrow batch that are turned into Python objects at a time.
ROWS_AT_ONCE = 256


def in_slices(fn: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``fn`` over a few rows at a time, which bounds a worker's memory."""

    def run(*columns: pa.Array) -> pa.Array:
        parts = [fn(*(c.slice(i, ROWS_AT_ONCE) for c in columns)) for i in range(0, max(1, len(columns[0])), ROWS_AT_ONCE)]
        return parts[0] if len(parts) == 1 else pa.concat_arrays(parts)

    return run


def text_column(fn: Callable[[list[str]], pa.Array], returns: T.DataType | str) -> Callable[[Column], Column]:
    """A column function over whole texts, run once per row in Arrow batches.

    A null text is treated as the empty text.  The function counts as
    non-deterministic for the optimizer, which keeps it from being evaluated
    a second time inside a pushed-down filter.
    """
    sliced = in_slices(lambda texts: fn([t or "" for t in texts.to_pylist()]))

    def run(texts: pa.Array) -> pa.Array:
        return sliced(texts)

    return lambda column: F.arrow_udf(run, returns).asNondeterministic()(column.cast("string"))


def packed_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row as key (_id), text (_text) and all else (_row), so that no column name can clash with a job's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text"), F.struct(*others).alias("_row"))


def unpacked_rows(rows: DataFrame, docs: DataFrame, text: str, new_text: Column, *more: Column) -> DataFrame:
    """The columns of ``docs`` again, with a new text, then ``more``."""
    return rows.select(*[new_text.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns], *more)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
