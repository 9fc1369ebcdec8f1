"""The brewery record contract: field names, schemas and summary dimensions.

The directory API sends 16 flat text fields per record.  The curated table
keeps them in this order, types the coordinates as doubles and adds the
audit column ``ingestion_at``.  These names and their order must match the
landed data and the schema contract table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 record fields in contract order.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

KEY = "id"
# Fields that hold numbers once curated.
NUMERIC_FIELDS = ("longitude", "latitude")
# The record fields other than the key, in contract order.
VALUE_FIELDS = tuple(f for f in RECORD_FIELDS if f != KEY)
# Location columns the curated table is partitioned by.
PARTITION_COLUMNS = ("country", "state", "city")
# Dimensions of the summary table.
SUMMARY_DIMENSIONS = ("brewery_type", "country", "state", "city")
# Audit columns stamped on write.
INGESTION_AT = "ingestion_at"
UPDATE_AT = "update_at"
# Columns the quality suite requires to be present on every row.
REQUIRED_COLUMNS = ("id", "name", "brewery_type", "city", "country", "state", "postal_code")

# A field the source added later; kept in raw, dropped by curation.
LATE_FIELDS = ("country_code",)

TEXT_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

CURATED_SCHEMA = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in NUMERIC_FIELDS else T.StringType())
        for f in RECORD_FIELDS
    ]
    + [T.StructField(INGESTION_AT, T.TimestampType())]
)

RAW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + list(TEXT_RECORD_SCHEMA.fields)
    + [T.StructField("country_code", T.StringType())]
)

# Page sizes the directory API is read with: full loads ascend in pages of
# 200, incremental loads descend in pages of 50.
FULL_PAGE_SIZE = 200
INCREMENTAL_PAGE_SIZE = 50
