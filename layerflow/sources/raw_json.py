"""The raw JSON layer: landing records as files and parsing landed page bodies.

Records are landed as JSON Lines with null fields written out, so a column
stays present even when all its values are null.  Landed page bodies from
the source are either JSON arrays of objects (indented or on one line) or
JSON Lines; they are parsed with Spark's variant type, which keeps every
value's JSON kind, so numbers and numeric text can be told apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions import parse_number
from layerflow.operators.layout import write_task_count
from layerflow.records import LATE_FIELDS, NUMERIC_FIELDS, RECORD_FIELDS, TEXT_RECORD_SCHEMA

# The columns of Spark's ``binaryFile`` source.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Page files renamed at the same time.
RENAMING_THREADS = 16


def land_raw_json(df: DataFrame, path: str) -> None:
    """Write records as new JSON files under ``path``; existing files are never touched.

    Null fields are written explicitly.
    """
    df.write.mode("append").option("ignoreNullFields", False).json(path)


def land_page_files(df: DataFrame, path: str, file_column: str = "file_name", resume: bool = False) -> list[str]:
    """Write each page of records as one new JSON file named by ``file_column``; return the files' paths.

    The pages are first written to a hidden folder, which readers skip, and
    then renamed one by one, so that a page is visible whole or not at all.  A
    name that is taken fails the landing; its file stays as it was.  With
    ``resume`` it counts as landed, so that a stopped landing can be run again.
    """
    spark = df.sparkSession
    hidden = f"{path.rstrip('/')}/_landing-{uuid.uuid4().hex}"
    paged = df.repartition(write_task_count(spark), F.col(file_column))
    paged.write.partitionBy(file_column).option("ignoreNullFields", False).json(hidden)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(hidden)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def publish(written) -> str:
        name = unquote(written.getParent().getName().partition("=")[2])
        target = hadoop.Path(path, name)
        if resume and fs.exists(target):
            return target.toString()
        if fs.exists(target) or not fs.rename(written, target):
            raise FileExistsError(f"page file cannot be landed: {target}")
        return target.toString()

    pages = [s.getPath() for s in fs.globStatus(hadoop.Path(hidden, f"{file_column}=*/part-*")) or []]
    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        landed = sorted(pool.map(publish, pages))
    fs.delete(folder, True)
    return landed


def scan_raw_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType = TEXT_RECORD_SCHEMA) -> DataFrame:
    """Read landed JSON Lines records with an explicit text schema.

    Malformed input fails the read instead of becoming null rows.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path if isinstance(path, str) else list(path))


def scan_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw page files of a folder, one row each: ``file_name``, ``landed_at``, ``body``.

    ``landed_at`` is the time the file became visible.  A missing folder fails.
    Spark skips files of zero bytes, so these are not listed.
    """
    return page_files(spark.read.format("binaryFile").load(folder))


def page_files(files: DataFrame) -> DataFrame:
    """Rows of Spark's ``binaryFile`` source, read or streamed, as page files."""
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def page_file_records(files: DataFrame) -> DataFrame:
    """The records of raw page files as text, with the file they come from; an invalid file fails the job."""
    parsed = parse_bodies(files)
    refused = F.raise_error(F.concat(F.lit("invalid page file "), F.col("file_name"), F.lit(": "), F.col("reason")))
    checked = parsed.withColumn("objects", F.when(F.col("objects").isNull(), refused).otherwise(F.col("objects")))
    return body_records(checked, numeric=()).drop("pos")


# Reasons a landed body is quarantined.
REASON_MALFORMED = "malformed JSON"
REASON_NOT_OBJECTS = "array element is not an object"
REASON_BAD_LINE = "line is not a JSON object"
REASON_EMPTY = "no text"


def strict_json(text: Column) -> Column:
    """The JSON value that ``text`` consists of as a variant; null when it is anything else.

    Spark's parser reads the first value of a text and ignores what follows.
    Only a text that is one whole value still parses as the element of an
    array and as the member of an object: after the first value an array goes
    on with a value and an object with a name and a colon.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def parse_bodies(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``objects`` (array of record variants, null when invalid) and ``reason``.

    A body is valid when it is a JSON array of objects, indented or not, or has
    one JSON object on each non-blank line and at least one.  An empty array is
    valid and holds no records.  Anything beside that makes the whole body
    invalid: text behind the array, two objects on a line, an object spread
    over lines, a trailing comma, a name that an object repeats.
    """
    text = F.col(body)
    as_array = F.try_variant_get(strict_json(text), "$", "array<variant>")
    lines = F.filter(F.split(text, r"\r?\n"), lambda s: s.rlike(r"[^ \t\r]"))
    parsed_lines = F.transform(lines, strict_json)
    array_ok = as_array.isNotNull() & F.forall(as_array, _is_object)
    lines_ok = (
        as_array.isNull()
        & (F.size(parsed_lines) > 0)
        & F.forall(parsed_lines, lambda v: v.isNotNull() & _is_object(v))
    )
    objects = F.when(array_ok, as_array).when(lines_ok, parsed_lines)
    reason = (
        F.when(array_ok | lines_ok, F.lit(None).cast("string"))
        .when(as_array.isNotNull(), F.lit(REASON_NOT_OBJECTS))
        .when(F.coalesce(F.size(lines), F.lit(0)) <= 0, F.lit(REASON_EMPTY))
        .when(F.ltrim(text).startswith("["), F.lit(REASON_MALFORMED))
        .when(F.exists(parsed_lines, lambda v: v.isNull()), F.lit(REASON_MALFORMED))
        .otherwise(F.lit(REASON_BAD_LINE))
    )
    return files.withColumn("objects", objects).withColumn("reason", reason)


def field_text(obj: Column, name: str) -> Column:
    """A top-level field of a record object as text; a missing key or JSON null gives null."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def field_kind(obj: Column, name: str) -> Column:
    """The JSON kind of a present, non-null field value; null otherwise."""
    return json_kind(F.try_variant_get(obj, f"$.{name}", "variant"))


def json_kind(v: Column) -> Column:
    """string, number, boolean, object or array for a variant value; null for JSON null."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def body_records(
    parsed: DataFrame,
    keep: Sequence[str] = ("file_name", "landed_at"),
    fields: Sequence[str] = RECORD_FIELDS,
    numeric: Sequence[str] = NUMERIC_FIELDS,
    extra: Sequence[str] = LATE_FIELDS,
) -> DataFrame:
    """One row per record object of the valid bodies, with its position in the file.

    Text fields take the JSON value as text; numeric fields take a JSON
    number as is and numeric text as its value, anything else as null.
    """
    exploded = parsed.where(F.col("objects").isNotNull()).select(
        *[F.col(c) for c in keep], F.posexplode("objects").alias("pos", "_obj")
    )
    cols = []
    for f in list(fields) + list(extra):
        text = field_text(F.col("_obj"), f)
        cols.append((parse_number(text) if f in numeric else text).alias(f))
    return exploded.select(*[F.col(c) for c in keep], "pos", *cols)


def parse_landed_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of valid landed page files and a quarantine of the invalid ones.

    Returns ``(records, quarantine)``; the quarantine has ``file_name``,
    ``landed_at`` and ``reason``.
    """
    parsed = parse_bodies(files)
    records = body_records(parsed)
    quarantine = parsed.where(F.col("objects").isNull()).select("file_name", "landed_at", "reason")
    return records, quarantine
