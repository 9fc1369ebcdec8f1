"""Casting landed text records to the curated column contract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions import parse_number
from layerflow.records import CURATED_SCHEMA, INGESTION_AT, RECORD_FIELDS


def conform_records(
    df: DataFrame, schema: T.StructType | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the contract's record fields in order, typed, dropping every other column.

    Text stays as landed: no trimming, no case change.  Numeric fields take
    the value of their text with blanks trimmed; text that is no number
    becomes null.  A contract field missing from ``df`` is an error.
    Columns named in ``keep`` follow unchanged.
    """
    schema = schema or T.StructType([f for f in CURATED_SCHEMA.fields if f.name in RECORD_FIELDS])
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks contract fields: {missing}")
    return df.select(*[_typed(df, f) for f in schema.fields], *[F.col(c) for c in keep])


def _typed(df: DataFrame, field: T.StructField) -> Column:
    source = df.schema[field.name].dataType
    col = F.col(field.name)
    if source == field.dataType:
        return col.alias(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)) and isinstance(source, T.StringType):
        return parse_number(col).cast(field.dataType).alias(field.name)
    return col.try_cast(field.dataType).alias(field.name)


def stamp_audit_time(df: DataFrame, column: str = INGESTION_AT, at: dt.datetime | None = None) -> DataFrame:
    """Add an audit time column with one value per write: ``at``, or the query's clock."""
    value = F.current_timestamp() if at is None else F.lit(at).cast(T.TimestampType())
    return df.withColumn(column, value)

