"""License notices found by diagonal voting, with built-in functions only.

Texts and the known phrases are cut into pairs of neighbouring words.  Every
pair of a text is joined by its hash to the places where it stands in a
phrase.  Pairs of one copied phrase share their offset (text position minus
phrase position): they vote for one diagonal.  An inserted or missing word
moves the rest of the phrase to a neighbouring diagonal, so neighbours are
merged before the share of the phrase that was found is checked.  A phrase may
be as long as a whole license.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The two letters outside ASCII whose small form lies inside it.
INTO_ASCII = ("İ", "K")
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count only where all their words stand in a row.
EXACT_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Notices that also count with a few words changed, added or missing.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
FOUND_SHARE = 0.8
# Diagonals this far apart belong to one place; places may be this much longer than the phrase.
MERGE_DISTANCE, LONGEST = 2, 1.5
# The pairs of a phrase that were found are marked in numbers of this many bits.
MARKS = 63
# Phrases of more pairs than this together are left to Spark's own choice of a join.
SENT_TO_ALL = 100_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z; other letters may change too, but never into ASCII.

    ``lower`` is many times faster than ``translate``, which is left for texts
    with one of the two letters that ``lower`` would turn into ASCII.
    """
    odd = text.contains(INTO_ASCII[0]) | text.contains(INTO_ASCII[1])
    return F.when(odd, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def word_list(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters outside ASCII."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN_WORDS), "")


def word_pairs(words: Column) -> Column:
    """One hash for each word with its successor (the last word stands alone)."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def phrase_pairs(spark, exact: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """The pair hashes of all phrases with their place; phrases have two words or more."""
    rows = [(i, label, text, i < len(exact)) for i, (label, text) in enumerate([*exact, *notices])]
    if any(len(text.split()) < 2 for _, _, text, _ in rows):
        raise ValueError("a phrase has two words or more")
    table = spark.createDataFrame(rows, "phrase int, label string, text string, exact boolean")
    table = table.withColumn("words", word_list(F.col("text"))).withColumn("pairs", F.size("words") - 1)
    placed = table.select("phrase", "label", "exact", "pairs", F.posexplode(word_pairs(F.col("words"))).alias("place", "pair"))
    return placed.where(F.col("place") < F.col("pairs"))


def license_places(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    exact: Sequence[tuple[str, str]] = EXACT_PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """One row per found place, and one without a label per document.

    Columns: the key, n_words, label, exact, first_word, last_word (both from
    0) and share, the part of the phrase's word pairs that was found.  A null
    text has no words; rows with the same key are taken as one document whose
    places are merged; an empty table gives no rows.
    """
    # The row without a phrase keeps documents without any match.
    no_phrase = docs.sparkSession.range(1).select(
        F.lit(-1).alias("phrase"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"),
        F.lit(1).alias("pairs"), F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("pair"),
    )
    known = phrase_pairs(docs.sparkSession, exact, notices).unionByName(no_phrase)
    words = docs.select(F.col(key).alias("_key"), word_list(F.col(text)).alias("_words"))
    pairs = words.select(
        "_key",
        F.size("_words").cast("bigint").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(None).cast("bigint")), word_pairs(F.col("_words")))).alias("_at", "_pair"),
    )
    if sum(len(phrase.split()) for _, phrase in [*exact, *notices]) <= SENT_TO_ALL:
        known = F.broadcast(known)
    hits = pairs.join(known, F.col("_pair").eqNullSafe(F.col("pair")))
    part, mark = F.floor(F.col("place") / MARKS), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place") % MARKS)
    votes = hits.groupBy("_key", "phrase", "label", "exact", "pairs", (F.col("_at") - 1 - F.col("place")).alias("_diagonal"), part.alias("_part")).agg(
        F.max("n_words").alias("n_words"),
        F.bit_or(mark).alias("_seen"),
        F.min(F.col("_at") - 1).alias("_first"),
        F.max(F.col("_at")).alias("_last"),
    )
    in_order = Window.partitionBy("_key", "phrase").orderBy("_diagonal")
    apart = F.col("_diagonal") - F.lag("_diagonal").over(in_order) > F.when(F.col("exact"), 0).otherwise(MERGE_DISTANCE)
    merged = (
        votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_place", F.sum("_new").over(in_order))
        .groupBy("_key", "phrase", "label", "exact", "pairs", "_place", "_part")
        .agg(F.max("n_words").alias("n_words"), F.bit_or("_seen").alias("_seen"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .groupBy("_key", "phrase", "label", "exact", "pairs", "_place")
        .agg(
            F.max("n_words").alias("n_words"), F.sum(F.bit_count("_seen")).alias("_found"),
            F.min("_first").cast("bigint").alias("first_word"), F.max("_last").cast("bigint").alias("last_word"),
        )
    )
    share = F.col("_found") / F.col("pairs")
    longest = F.when(F.col("exact"), F.col("pairs") + 1).otherwise((F.col("pairs") + 1) * LONGEST)
    complete = share >= F.when(F.col("exact"), 1.0).otherwise(FOUND_SHARE)
    verified = F.col("label").isNull() | (complete & (F.col("last_word") - F.col("first_word") < longest))
    return merged.where(verified).select(
        F.col("_key").alias(key), "n_words", "label", "exact", "first_word", "last_word", share.alias("share")
    )


def license_summary(places: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: exact places counted and located, labels, best share."""
    exact, found = F.col("exact"), F.col("label").isNotNull()
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return places.groupBy(key).agg(
        F.max("n_words").alias("n_words"),
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    )
