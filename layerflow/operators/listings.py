"""Directory listings that describe the same brewery under different ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.operators.components import linked_groups, links_by_shared_value
from layerflow.records import KEY, PARTITION_COLUMNS

# Besides the place, one of these must agree; phones agree on their digits alone.
IDENTIFYING_TEXT, PHONE = ("name", "address_1"), "phone"


def _plain(c: str) -> Column:
    """Text without blanks and in lower case; null when nothing is left."""
    return F.nullif(F.lower(F.replace(F.col(c), F.lit(" "), F.lit(""))), F.lit(""))


def repeated_listings(source: DataFrame, key: str = KEY, place: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Records listed more than once: (key, group_id, group_size).

    Two records belong together if they agree on the whole place and on name,
    phone or first address line, or if a chain of such records joins them.
    Missing values agree with nothing.  The smallest key names the group.
    """
    marks = {c: _plain(c) for c in IDENTIFYING_TEXT}
    marks[PHONE] = F.nullif(F.regexp_replace(PHONE, "[^0-9]", ""), F.lit(""))
    where = F.struct(*[_plain(c).alias(c) for c in place])
    known_place = F.lit(True)
    for c in place:
        known_place = known_place & _plain(c).isNotNull()
    values = [F.when(v.isNotNull(), F.struct(F.lit(c).alias("kind"), where.alias("place"), v.alias("text"))) for c, v in marks.items()]
    rows = source.where(F.col(key).isNotNull() & known_place).select(key, F.array(*values).alias("_values"))
    groups = linked_groups(links_by_shared_value(rows, key, "_values"))
    # Links leave the smallest record itself out.
    sizes = groups.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = groups.unionByName(sizes.select(F.col("component").alias("node"), "component"))
    return members.join(sizes, "component").select(F.col("node").alias(key), F.col("component").alias("group_id"), "group_size")
