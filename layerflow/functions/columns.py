"""Column expressions for numbers in text, file-name clocks and value classes.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or exponent number, as the directory writes coordinates.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Value classes of the data-type constraint, tested in this order; a text
# value matching none of them is String.
FRACTIONAL_PATTERN = r"^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$"
INTEGRAL_PATTERN = r"^[-+]? ?[0-9]+$"
BOOLEAN_VALUES = ("true", "false")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text, blanks trimmed, is a decimal or exponent number."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The numeric value of a text with blanks trimmed; null when it is no number."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(T.DoubleType()))


def value_class(c: Column | str, data_type: T.DataType) -> Column:
    """Classify a value as Fractional, Integral, Boolean or String.

    Text is classified by its content, so a city named ``007`` is Integral;
    numeric and boolean columns are classified by their declared type.
    Null stays null.
    """
    col = _col(c)
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(col.isNotNull(), F.lit("Fractional"))
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(col.isNotNull(), F.lit("Integral"))
    if isinstance(data_type, T.BooleanType):
        return F.when(col.isNotNull(), F.lit("Boolean"))
    text = col.cast(T.StringType())
    return (
        F.when(text.isNull(), F.lit(None).cast(T.StringType()))
        .when(text.rlike(FRACTIONAL_PATTERN), F.lit("Fractional"))
        .when(text.rlike(INTEGRAL_PATTERN), F.lit("Integral"))
        .when(text.isin(*BOOLEAN_VALUES), F.lit("Boolean"))
        .otherwise(F.lit("String"))
    )


def file_name_time(c: Column | str) -> Column:
    """The UTC instant written in a page file name ``YYYY_MM_DD_HH_MM_SS_ffffff.json``.

    The text is rewritten into ISO form with an explicit ``Z`` so the result
    does not depend on the session time zone.
    """
    name = _col(c)
    parts = F.regexp_extract(
        name, r"^(\d{4})_(\d{2})_(\d{2})_(\d{2})_(\d{2})_(\d{2})_(\d{6})", 0
    )
    iso = F.regexp_replace(
        parts,
        r"^(\d{4})_(\d{2})_(\d{2})_(\d{2})_(\d{2})_(\d{2})_(\d{6})$",
        "$1-$2-$3T$4:$5:$6.$7Z",
    )
    return F.when(parts != "", iso.try_cast(T.TimestampType()))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def page_file_name(run_at: dt.datetime, page: Column | str) -> Column:
    """File name of a landed page: the run's UTC clock plus one microsecond per page.

    Pages of one run get distinct names that sort in page order.  The clock
    is rendered from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.lit(_epoch_micros(run_at)) + _col(page).cast("long") - F.lit(1)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros)
    of_day = micros - days * day_micros

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy_MM_dd"),
        F.lit("_"),
        two(F.floor(of_day / F.lit(3_600_000_000))),
        F.lit("_"),
        two(F.floor(of_day / F.lit(60_000_000)) % 60),
        F.lit("_"),
        two(F.floor(of_day / F.lit(1_000_000)) % 60),
        F.lit("_"),
        F.lpad((of_day % F.lit(1_000_000)).cast("string"), 6, "0"),
        F.lit(".json"),
    )


def page_of_file_name(name: Column | str, run_at: dt.datetime) -> Column:
    """The page that ``page_file_name`` named so in the run of ``run_at``."""
    return (F.unix_micros(file_name_time(name)) - F.lit(_epoch_micros(run_at)) + F.lit(1)).cast("int")


def _epoch_micros(ts: dt.datetime) -> int:
    delta = _as_utc(ts) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _as_utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def iso_text(ts: dt.datetime) -> str:
    """ISO-8601 text with microseconds and no zone, in UTC."""
    return _as_utc(ts).replace(tzinfo=None).isoformat(timespec="microseconds")


def same_values(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when every pair is equal, treating two nulls as equal.

    The unequal pairs are counted, so that in a join condition the pairs do
    not become join keys: the join then moves rows by its real key only.
    """
    unequal = F.lit(0)
    for a, b in zip(left, right, strict=True):
        unequal = unequal + F.when(a.eqNullSafe(b), 0).otherwise(1)
    return unequal == 0
