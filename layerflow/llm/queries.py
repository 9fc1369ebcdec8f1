"""The text operators applied to the shared tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import bpe_automaton, licenses, line_dedup, packing, quality, repeats, simhash, token_files, url_rules, vector_search, web_archives
from layerflow.llm.staging import tokenizer_file
from layerflow.session import work_path
from layerflow.sources.tables import load_table

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    rows = quality.quality_verdicts(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    m = F.col("measures")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *[m[x].alias(x) for x in names], quality.base_failed(m).alias("base_failed"), "kept")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which given rule."""
    pages = load_table(spark, folder, "pages").select("page_id", "url")
    labelled = url_rules.labelled_urls(pages, load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    return url_rules.judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_summary(licenses.license_places(load_table(spark, folder, "documents")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("value")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = load_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def automaton_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded by the BPE automaton, as digests to compare."""
    both = bpe_automaton.round_trip(F.col("text"), tokenizer_file(WORD_BPE))
    rows = load_table(spark, folder, "documents").select("doc_id", both.alias("both"))
    n_tokens = (F.length("both.ids") / 4).cast("bigint")
    return rows.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(load_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to compressed token files and read back, with a checksum of each document's ids."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(load_table(spark, folder, "documents"), path, tokenizer_file(WORD_BPE), END_OF_DOCUMENT)
    rows = token_files.read_token_files(spark, path)
    return rows.select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats or nearly repeats an earlier line of the corpus."""
    return line_dedup.repeated_lines(load_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier document has."""
    rows = repeats.without_repeats(load_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda a, x: a + x["end"] - x["begin"])
    return rows.select(
        "doc_id", (F.length("_kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("_spans").cast("bigint").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, with what each record holds."""
    path = work_path(spark, "web-archives")
    pages = load_table(spark, folder, "pages")
    web_archives.write_archive(pages, path)
    whole = lambda c: F.col(c).cast(pages.schema["page_id"].dataType)
    return web_archives.read_archive(spark, path).select(
        whole("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", whole("refers_to").alias("refers_to")
    )
