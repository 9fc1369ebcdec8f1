"""Quality rules whose cutoffs come with a guarantee.

Every text gets a few measures.  A rule rejects documents whose measure lies
above a cutoff.  Cutoffs are chosen per stratum (by default the language) on
documents that people labelled.  The rules are tightened one after the other,
and an exact binomial test must show each time that all cutoffs so far together
reject at most the allowed share of good documents; the first failure ends the
search.  How far each rule is to go is settled beforehand on the bad documents
and on good ones that the test leaves out, so the tests need no split of the
error or of the allowed share between the rules.

What is promised, each with probability ``1 - error / 2``:

* Strata with cutoffs of their own, all at once: of the good documents of the
  stratum, at most the allowed share is rejected.
* All other strata share cutoffs tested on the labels of all strata together:
  of all good documents taken together, at most the allowed share lies above
  them.  For a single one of these strata nothing is promised, but one whose own
  good documents speak against the shared cutoffs gets none.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.llm.staging import staged, text_column

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, "
    "n_dup_lines bigint, n_repeat_words bigint"
)
# Share of good documents that all rules together may reject, and the
# probability that a promise is broken.
FALSE_REJECTIONS, ERROR = 0.01, 0.05
STEPS = 100
# One in so many good documents is left out of the tests.
LEFT_OUT = 5


def repeated_window_words(words: Sequence[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    if len(known) == len(words):
        return 0
    codes, top = ids[:n], len(known)
    for k in range(1, width):
        if top > 2**62 // len(known):
            codes = np.unique(codes, return_inverse=True)[1]
            top = int(codes.max()) + 1
        codes = codes * len(known) + ids[k : k + n]
        top *= len(known)
    _, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + n] |= again
    return int(covered.sum())


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def _measures(texts: list[str]) -> pa.Array:
    columns = zip(*map(measure, texts), strict=True) if texts else [[]] * 6
    names = [x.split()[0] for x in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)


text_measures = text_column(_measures, f"struct<{MEASURES.replace(' bigint', ': bigint')}>")


def base_failed(m: Column) -> Column:
    """The fixed rules: under 50 words, or over half of the words in repeated passages."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def default_rules(m: Column) -> dict[str, Column]:
    """Measures between 0 and 1 of which large values speak against a document."""
    share = lambda a, b: F.coalesce(m[a] / F.nullif(m[b], F.lit(0)), F.lit(0.0))
    return {
        "symbols": F.least(share("n_symbols", "word_chars"), F.lit(1.0)),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial(n, p): how likely so few rejections are if the true share were p."""
    if k >= n:
        return 1.0
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    total = 0.0
    for i in range(k, -1, -1):
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p)
        if term < total * 1e-17:
            break
    return min(total, 1.0)


def safe_steps(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, allowed: float, error: float) -> list[int | None]:
    """For each rule the step to cut at, or None.

    ``steps`` has a row for each combination of steps and a column per rule;
    ``good`` and ``bad`` count its documents.  Step ``i`` holds values in
    (i-1, i] / STEPS, and a cut at ``i`` rejects the steps above ``i``.  Each
    rule goes for the loosest cut that rejects the most bad documents which
    the rules before it keep.
    """
    n_aside = int(good.sum()) // LEFT_OUT
    aside = np.random.default_rng(0).multivariate_hypergeometric(good, n_aside, method="marginals")
    tested = good - aside
    n, lost, kept = int(tested.sum()), 0, np.ones(len(steps), bool)
    cuts: list[int | None] = [None] * steps.shape[1]
    for rule, own in enumerate(steps.T):
        above = lambda x: np.bincount(own[kept], x[kept], STEPS + 1)[::-1].cumsum()[::-1][1:].astype(np.int64)
        caught, risked, rejected = above(bad), above(aside), above(tested)
        fair = np.flatnonzero(risked <= allowed * n_aside / len(cuts))
        goal = max(fair, key=lambda i: (caught[i], i), default=None)
        if goal is None or not caught[goal]:
            continue
        safe = [i for i in range(goal, STEPS) if binomial_tail(lost + int(rejected[i]), n, allowed) <= error]
        cut = max(safe, key=lambda i: (caught[i], i), default=None)
        if cut is not None and caught[cut]:
            cuts[rule] = int(cut)
        if cut != goal:
            break
        lost, kept = lost + int(rejected[goal]), kept & (own <= goal)
    return cuts


def safe_cutoffs(
    labelled: DataFrame,
    stratum: str,
    good: str,
    rules: Sequence[str],
    false_rejections: float = FALSE_REJECTIONS,
    error: float = ERROR,
) -> DataFrame:
    """Cutoffs (stratum, one column per rule, null where none is safe).

    ``labelled`` has the stratum, the label ``good`` (1 or 0, nulls are left
    out) and one column per rule.  Only counts per stratum and combination of
    steps are gathered.  A null stratum is a stratum of its own.  The result
    has a row for each stratum with a cutoff, and each of those needs hundreds
    of labelled documents, so it stays small against the labels.  The error is
    divided by the number of strata with enough good documents for any cutoff.
    """
    step = lambda c: F.ceil(F.least(F.greatest(F.col(c), F.lit(0.0)), F.lit(1.0)) * STEPS).cast("int")
    rows = labelled.where(F.col(good).isNotNull()).select(
        F.col(stratum).cast("string").alias("stratum"), (F.col(good) > 0).alias("good"), F.array(*[step(r) for r in rules]).alias("steps")
    )
    counts = rows.groupBy("stratum", "steps").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    least = math.log(error) / math.log1p(-false_rejections)
    strata = counts.groupBy("stratum").agg(F.sum("good").alias("n")).agg(F.count_if(F.col("n") >= least).alias("strata"))
    names = list(rules)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        steps = np.array(rows["steps"].tolist(), np.int64).reshape(len(rows), len(names))
        order = np.lexsort(steps.T)
        good, bad = (rows[x].to_numpy(np.int64)[order] for x in ("good", "bad"))
        cuts = safe_steps(steps[order], good, bad, false_rejections, error / max(1, int(rows["strata"].iloc[0])))
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]]} | {x: [None if c is None else c / STEPS] for x, c in zip(names, cuts, strict=True)})

    schema = "stratum string, " + ", ".join(f"`{r}` double" for r in names)
    # One row: the number of strata.
    chosen = counts.crossJoin(F.broadcast(strata)).groupBy("stratum").applyInPandas(choose, schema)
    return chosen.where(F.coalesce(*[F.col(f"`{r}`") for r in names]).isNotNull())


def cutoffs_for_all(
    labelled: DataFrame,
    stratum: str,
    good: str,
    rules: Sequence[str],
    false_rejections: float = FALSE_REJECTIONS,
    error: float = ERROR,
) -> DataFrame:
    """Cutoffs (shared, stratum, one column per rule) that cover every stratum.

    The row with ``shared`` holds for all strata without a row of their own.
    Strata whose good documents speak against it have a row without cutoffs.
    """
    own = safe_cutoffs(labelled, stratum, good, rules, false_rejections, error / 2)
    together = labelled.withColumn(stratum, F.lit(None).cast("string"))
    shared = staged(safe_cutoffs(together, stratum, good, rules, false_rejections, error / 2), "shared-cutoffs")
    # One row at most.
    limits = F.broadcast(shared.select(F.struct(*rules).alias("_limits")))
    tried = labelled.where(F.col(good) > 0).crossJoin(limits).groupBy(F.col(stratum).cast("string").alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~passes({r: F.col(r) for r in rules}, F.col("_limits"))).alias("k")
    )
    too_many = F.udf(lambda k, n: k > 0 and 1 - binomial_tail(k - 1, n, false_rejections) <= error, "boolean")
    against = tried.where(too_many("k", "n")).select("stratum", *[F.lit(None).cast("double").alias(r) for r in rules])
    # A stratum's own cutoffs come before having none.
    single = own.unionByName(against).groupBy("stratum").agg(*[F.max(r).alias(r) for r in rules])
    return single.select(F.lit(False).alias("shared"), "*").unionByName(shared.select(F.lit(True).alias("shared"), "*"))


def passes(rules: Mapping[str, Column], cutoffs: Column) -> Column:
    """True unless a rule's value lies above the cutoff of the document's stratum."""
    out = F.lit(True)
    for name, value in rules.items():
        out = out & F.coalesce(value <= cutoffs[name], F.lit(True))
    return out


def judged(measured: DataFrame, cutoffs: DataFrame, measures: str, stratum: str, verdict: str) -> DataFrame:
    """Add the boolean ``verdict``: the fixed rules, then the cutoffs that hold for the row's stratum."""
    rules = default_rules(F.col(measures))
    limits = F.struct(*[F.col(r) for r in rules])
    # Bounded by the labels, and one row.
    own = F.broadcast(cutoffs.where("NOT shared").select(F.col("stratum").alias("_stratum"), limits.alias("_own")))
    shared = F.broadcast(cutoffs.where("shared").select(limits.alias("_shared")))
    same = F.col(stratum).cast("string").eqNullSafe(F.col("_stratum"))
    kept = ~base_failed(F.col(measures)) & passes(rules, F.coalesce("_own", "_shared"))
    return measured.join(own, same, "left").join(shared, F.lit(True), "left").withColumn(verdict, kept).drop("_stratum", "_own", "_shared")


def learned_cutoffs(measured: DataFrame, labels: DataFrame, key: str, stratum: str, label: str, measures: str) -> DataFrame:
    """Safe cutoffs from the measured documents that have a label, staged for reuse.

    Documents that the fixed rules reject anyway are left out: the promise
    is about those that the cutoffs decide on.
    """
    rules = default_rules(F.col(measures))
    marks = labels.select(F.col(key).alias("_key"), F.col(label).alias("_good"))
    rows = measured.where(~base_failed(F.col(measures))).join(marks, F.col(key) == F.col("_key"))
    rows = rows.select(F.col(stratum).alias("_of"), "_good", *[v.alias(r) for r, v in rules.items()])
    return staged(cutoffs_for_all(staged(rows, "quality-labels"), "_of", "_good", list(rules)), "quality-cutoffs")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict (doc_id, lang, measures, kept) of every document.

    A null text counts as empty and fails for having under 50 words.
    Repeated rows are judged each for itself; labels without a document have
    no effect; empty tables give an empty result.
    """
    measured = staged(docs.select("doc_id", "lang", text_measures(F.col("text")).alias("measures")), "quality-measures")
    cutoffs = learned_cutoffs(measured, labels, "doc_id", "lang", "quality", "measures")
    return judged(measured, cutoffs, "measures", "lang", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Every text is measured once.  The verdicts are then joined by id, language
    and a hash of the text, so that rows that repeat an id are judged apart.
    """
    row_hash = F.xxhash64("lang", "text")
    measured = docs.select("doc_id", "lang", row_hash.alias("_hash"), text_measures(F.col("text")).alias("measures"))
    measured = staged(measured, "quality-measures")
    cutoffs = learned_cutoffs(measured, labels, "doc_id", "lang", "quality", "measures")
    kept = staged(judged(measured, cutoffs, "measures", "lang", "_kept").where("_kept").select(F.col("doc_id").alias("_id"), "_hash"), "kept-documents")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), row_hash.alias("_own"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash"))
    return rows.join(kept, same, "left_semi").select("_row.*")
