"""The text operators against brute force, the original tokenizers and exact round trips."""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerflow.llm import bpe_automaton, licenses, line_dedup, packing, quality, repeats, simhash, token_files, url_rules, vector_search
from layerflow.llm.components import components
from tests.llm.rows import documents, made_up_texts

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(tokenizer: Tokenizer, text: str | None, end: int | None = None) -> np.ndarray:
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + ([] if end is None else [end]), "<u4")


def groups(n: int, linked) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(i):
                if linked(i, j):
                    low[i] = low[j] = min(low[i], low[j])
    return low


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that plain best-fit packing needs, longest pieces first."""
    gaps: list[int] = []
    for x in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= x]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - x)
    return len(gaps)


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()
    prints = [slow_fingerprint(t or "") for t in texts]
    want = groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["value"] % 2**64, r["component"]) for r in rows} == {i: (p, c) for i, (p, c) in enumerate(zip(prints, want, strict=True))}
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(want) and kept.columns == documents(spark, []).columns


@pytest.mark.parametrize("per_block", [4, 10_000])
def test_trie_join_finds_every_close_pair(spark, per_block):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.int64)
    values = {int(b) ^ sum(1 << int(x) for x in rng.choice(63, k, replace=False)) for b in base for k in range(7)}
    values = sorted(values)
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value bigint, node bigint")
    found = {r["node"]: r["component"] for r in components(simhash.near_links(rows, 4, per_block)).collect()}
    want = groups(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 4)
    assert [found.get(i, i) for i in range(len(values))] == want


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(99, 98), (7, 7)], "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in components(chain).collect()} == {i: 0 for i in range(1, 51)} | {99: 98}
    assert components(chain.where("a < 0")).count() == 0


def test_automaton_equals_the_tokenizer(spark):
    texts, original = made_up_texts(), Tokenizer.from_file(WORD_BPE)
    ids = documents(spark, texts).select("doc_id", bpe_automaton.encoded(F.col("text"), WORD_BPE).alias("ids"))
    rows = ids.select("*", bpe_automaton.decoded(F.col("ids"), WORD_BPE).alias("again")).collect()
    for r in rows:
        want = ids_of(original, texts[r["doc_id"]])
        assert bytes(r["ids"]) == want.tobytes()
        assert r["again"] == original.decode(want.tolist(), skip_special_tokens=False)
    both = documents(spark, texts).select("doc_id", bpe_automaton.round_trip(F.col("text"), WORD_BPE).alias("x")).select("doc_id", "x.ids", "x.text")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, rows))


def test_automaton_of_repeated_letters():
    automaton = bpe_automaton.TokenAutomaton([("a", "a"), ("aa", "aa")], {"a": 0, "aa": 1, "aaaa": 2})
    assert [automaton.encode("a" * n) for n in (1, 3, 5, 7)] == [[0], [1, 0], [2, 0], [2, 1, 0]]


def test_token_files_round_trip(spark, scratch):
    texts, original = made_up_texts(), Tokenizer.from_file(WORD_BPE)
    token_files.write_token_files(documents(spark, texts).repartition(5), f"{scratch}/tokens", WORD_BPE, 2)
    rows = {r["key"]: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text in enumerate(texts):
        want = ids_of(original, text, 2)
        assert (rows[i]["start"], bytes(rows[i]["ids"])) == (start, want.tobytes())
        start += len(want)
    token_files.write_token_files(documents(spark, []), f"{scratch}/none", WORD_BPE, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_repeated_long_documents_come_back_once_each(spark, scratch):
    # Both copies fill a block of their own, with the same key and the same content.
    text = "word " * (token_files.BLOCK_TOKENS + 5)
    rows = documents(spark, [text, text, "end"], [1, 1, 2]).repartition(1)
    token_files.write_token_files(rows, f"{scratch}/tokens", WORD_BPE, 2)
    got = sorted((r["key"], r["start"], len(r["ids"]) // 4) for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect())
    size = got[0][2]
    assert size > token_files.BLOCK_TOKENS and got == [(1, 0, size), (1, size, size), (2, 2 * size, 2)]


def test_ids_that_do_not_fit_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="65535"):
        token_files.write_token_files(documents(spark, ["a"]), f"{scratch}/tokens", WORD_BPE, 70_000)


def test_long_words_that_differ_by_a_swap_have_other_hashes():
    word = bytearray(b"a" * 9000)
    word[5], other = ord("b"), bytearray(word)
    other[5], other[5 + 4096] = other[5 + 4096], other[5]
    assert line_dedup.word_hashes(bytes(word))[1] != line_dedup.word_hashes(bytes(other))[1]


def test_good_documents_that_share_an_id_are_judged_apart(spark):
    good = " ".join(f"word{i}" for i in range(80))
    docs = documents(spark, [good, "short", None, good + " more"], [1, 1, 2, None])
    kept = quality.keep_good_documents(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == [good, good + " more"]


@pytest.mark.parametrize("n", [0, 1, 63, 5_000, 300_000])
def test_block_reads_from_any_place(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 40_000).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=2)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    for first in (0, n // 3, max(0, n - 2)):
        assert (coder.decode(block, first, first + 100) == ids[first : first + 100]).all()
    assert int(coder.of.sum()) == 1 << token_files.SCALE_BITS


def test_packing_places_every_piece(spark):
    texts, original = made_up_texts(), Tokenizer.from_file(BYTE_BPE)
    rows = packing.pack_documents(documents(spark, texts), BYTE_BPE, 256).collect()
    for r in rows:
        ids = ids_of(original, texts[r["doc_id"]], 0)
        assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        assert r["length"] == 256 or r["piece"] == 0
    assert sum(r["length"] for r in rows) == sum(len(ids_of(original, t, 0)) for t in texts)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= best_fit([r["length"] for r in rows], 256)


def test_packing_fills_gaps_exactly():
    counts = np.bincount([7, 3, 6, 4, 5, 3, 2, 4, 3, 3], minlength=11)
    plan = packing.packing_plan(counts, 10)
    assert sum(times for _, times in plan) == 4 and all(sum(p) == 10 for p, _ in plan)
    assert packing.packing_plan(np.zeros(11, int), 10) == []


def test_repeated_passages_match_brute_force(spark):
    texts = made_up_texts()
    rows = {r["doc_id"]: bytes(r["_kept"]) for r in repeats.without_repeats(documents(spark, texts)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {j + k for j, s in enumerate(own) if s in seen for k in range(50)}
        assert rows[i] == bytes(b for j, b in enumerate(data) if j not in gone), i
        seen.update(own)
    keyless = documents(spark, [texts[0], texts[0]], [None, 4])
    assert repeats.remove_repeats(keyless).where(F.col("text") == texts[0]).count() == 2


def test_repeated_lines_match_brute_force(spark):
    texts = made_up_texts()
    lines = [(i, n, frozenset(x.encode().lower().split())) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n"))]
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    want = {(i, n) for k, (i, n, s) in enumerate(lines) if any(near(s, other) for _, _, other in lines[:k])}
    assert {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(documents(spark, texts)).collect()} == want
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    kept = {i: [x for n, x in enumerate(t.split("\n")) if (i, n) not in want] for i, t in enumerate(texts) if t is not None}
    assert {i: t for i, t in left.items() if t is not None} == {i: "\n".join(x) for i, x in kept.items()}


def test_repeated_lines_name_the_earliest_similar_line(spark):
    # The last line is like lines 1 and 2.  Under its rarest word only line 2 is
    # found; line 0 comes first under the next one and is unlike it.
    common = [f"w{i}" for i in range(8)]
    texts = ["second", " ".join(["second", *common, "other"]), " ".join(["rarest", "second", *common[1:], "more"]), " ".join(["rarest", "second", *common])]
    texts += [" ".join([w] * 50) for w in common]
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["first_doc_id"], r["share"]) for r in rows] == [(3, 1, pytest.approx(9 / 11))]


def test_lines_differing_in_words_of_like_hashes_stay(spark):
    # The upper halves of these words' hashes are equal.
    one, two = "id305393", "id395635"
    assert len(set((line_dedup.word_hashes(f"{one} {two}".encode())[1] >> 32).tolist())) == 1
    texts = [one, two, f"a b c d e f g {one}", f"a b c d e f g {two}", f"{one} {two} x", f"{one} x", f"X {two} {one} {two}"]
    assert [(r["doc_id"], r["first_doc_id"], r["share"]) for r in line_dedup.repeated_lines(documents(spark, texts)).collect()] == [(6, 4, 1.0)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    points = [rng.normal(size=8).tolist() for _ in range(300)]
    points += [points[3]] * 9 + [None, [0.0] * 8, [math.nan] * 8, [None] * 8, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(points)), "vec_id bigint, embedding array<float>")
    found = vector_search.nearest(rows, rows.where("vec_id % 50 = 0 OR vec_id = 3"))
    got = {q: [r["vec_id"] for r in found.where(F.col("query_id") == q).orderBy("rank").collect()] for q in (0, 3, 250)}
    unit = np.array(points[:309], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for q, ids in got.items():
        score = np.round(unit @ unit[q], 9)
        order = [i for i in np.lexsort((np.arange(309), -score)).tolist() if i != q]
        assert ids == order[:5]


def test_binomial_tail_is_exact():
    exact = sum(math.comb(40, i) * 0.1**i * 0.9 ** (40 - i) for i in range(3))
    assert quality.binomial_tail(2, 40, 0.1) == pytest.approx(exact, rel=1e-12)
    assert quality.binomial_tail(40, 40, 0.1) == 1


def test_cutoffs_keep_their_promise(spark):
    rng = np.random.default_rng(2)
    rows = [("a", int(g), float(v)) for g, v in zip([1] * 5000 + [0] * 500, [*rng.beta(1, 20, 5000), *rng.beta(5, 5, 500)], strict=True)]
    rows += [("few", 1, 0.1), ("few", 0, 0.9), (None, None, None)]
    labelled = spark.createDataFrame(rows, "stratum string, good int, x double")
    (row,) = quality.safe_cutoffs(labelled, "stratum", "good", ["x"], 0.02, 0.05).collect()
    fresh = rng.beta(1, 20, 100_000)
    assert row["stratum"] == "a" and (fresh > row["x"]).mean() <= 0.02 and sum(v > row["x"] for s, g, v in rows if g == 0) > 400


def test_small_strata_share_cutoffs(spark):
    rng = np.random.default_rng(4)
    # Good and bad documents of each stratum; "odd" has good documents full of what is bad elsewhere.
    sizes = {"large": (3000, 200), "medium": (900, 50), "small": (80, 20)}
    rows = [(s, int(i < g), 0.02 * rng.random() if i < g else 0.3, 0.4 * rng.random(), 0.0) for s, (g, b) in sizes.items() for i in range(g + b)]
    rows += [("odd", 1, 0.5, 0.1, 0.0)] * 8
    labelled = spark.createDataFrame(rows, "stratum string, good int, x double, y double, z double")
    found = {r["stratum"]: r for r in quality.cutoffs_for_all(labelled, "stratum", "good", ["x", "y", "z"]).collect()}
    assert set(found) == {"large", "medium", "odd", None} and found[None]["shared"]
    assert all(0.02 <= found[s]["x"] < 0.3 for s in ("large", "medium", None)) and found["odd"]["x"] is None
    measured = spark.createDataFrame([(s, (100, 100, 20, 1, 0, 0)) for s in ("small", "odd", "new", None)], f"lang string, m struct<{quality.MEASURES.replace(' bigint', ': bigint')}>")
    cutoffs = spark.createDataFrame([(True, None, 0.1, None, None), (False, "odd", None, None, None)], "shared boolean, stratum string, symbols double, repeated_lines double, repeated_words double")
    kept = {r["lang"]: r["kept"] for r in quality.judged(measured, cutoffs, "m", "lang", "kept").collect()}
    assert kept == {"small": False, "odd": True, "new": False, None: False}


def test_quality_measures(spark):
    assert quality.measure("a b c a b c\nx #1\nx #1\n \n") == (10, 12, 2, 3, 1, 6)
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")
    docs = documents(spark, [" ".join(f"w{i}" for i in range(60)), None, "same words here " * 30])
    assert [r["kept"] for r in quality.quality_verdicts(docs, labels).orderBy("doc_id").collect()] == [True, False, False]
    assert [r["doc_id"] for r in quality.keep_good_documents(docs, labels).collect()] == [0]


def test_url_rules(spark):
    hosts = [f"http://s{i}.net/{'es' if i % 2 else 'de'}/{i}" for i in range(100)]
    urls = ["HTTPS://A.Example.com/en/1?x#y", "http://www.example.com/en/", "http://b.com/x", "http://q.org/es/5", "http://c.com", None, "no url", *hosts]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("clash"))
    labelled = spark.createDataFrame([(u, "block" if "/es/" in u else "allow") for u in hosts], "url string, verdict string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, labelled).collect()}
    assert rows[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert rows[1][2:] == ("www.example.com/en/", "allow") and rows[2][2:] == ("com/", "allow")
    # Mined: everything labelled under /es/ is blocked.
    assert rows[3][2:] == (None, "block") and rows[4] == ("c.com", "", None, "allow")
    assert rows[5] == rows[6] == ("", "", None, "allow") and len(rows) == len(urls)


def test_url_rules_are_mined_from_labelled_documents(spark):
    # Made-up pages: a given rule blocks all of /es/ on .net, but only documents on "spam" hosts are labelled bad.
    urls = [f"http://{'spam' if i % 4 == 0 else 'fine'}.s{i}.net/es/{i}{'.html' if i % 3 else '/?x'}" for i in range(100)]
    urls += ["http://a.org/es/500", "http://spam.org/de/501", "http://b.net/de/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    docs = spark.createDataFrame([(i, "es") for i in range(100)], "doc_id bigint, lang string")
    labels = spark.createDataFrame([(i, int(i % 8 != 0), int(i % 8 == 4)) for i in range(100)], "doc_id bigint, quality int, toxic int")
    labelled = url_rules.labelled_urls(pages, docs, labels)
    assert {(r["url"], r["verdict"]) for r in labelled.collect()} == {(u, "block" if "spam" in u else "allow") for u in urls[:100]}
    verdicts = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages, labelled).collect()}
    assert [verdicts[u] for u in urls[100:]] == ["allow", "block", "allow"] and verdicts[urls[1]] == "block"


def test_license_places(spark):
    texts = [
        "X. General  Public-license; general public; ALL RIGHTS RESERVED all rights reserved", "CC BY", "cc", None,
        "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files",
        "İ K cc by é",
    ]
    rows = licenses.license_summary(licenses.license_places(documents(spark, texts))).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == [
        (12, 3, 1, 9, "gpl,reserved"), (2, 1, 0, 0, "cc-by"), (1, 0, None, None, ""), (0, 0, None, None, ""), (21, 0, None, None, ""), (5, 1, 2, 2, "cc-by"),
    ]
    assert rows[4]["labels"] == "mit" and 0.8 <= rows[4]["score"] < 1


def test_license_places_equal_a_search_word_by_word(spark):
    rng = np.random.default_rng(8)
    phrases = [("one", "a b"), ("two", "b a b"), ("three", "c c")]
    texts = [" ".join(rng.choice(["a", "b", "c", "d"], n)) for n in rng.integers(0, 60, 80)]
    found = licenses.license_places(documents(spark, texts), exact=phrases, notices=()).where("label IS NOT NULL").collect()
    wanted = {
        (i, label, at)
        for i, text in enumerate(texts)
        for label, phrase in phrases
        for at in range(len(text.split()))
        if text.split()[at : at + len(phrase.split())] == phrase.split()
    }
    assert len(found) == len(wanted) and {(r["doc_id"], r["label"], r["first_word"]) for r in found} == wanted


def test_whole_licenses_are_found(spark):
    words = [f"w{i}" for i in range(1000)]
    changed = [w for i, w in enumerate(words) if i % 50]
    texts = ["before " + " ".join(words) + " after", " ".join(changed), " ".join(words[:700]), " ".join(words[::-1])]
    for kind, wanted in (("notices", [(0, 1, 1000), (1, 0, 979)]), ("exact", [(0, 1, 1000)])):
        given = {"exact": (), "notices": (), kind: [("long", " ".join(words))]}
        rows = licenses.license_places(documents(spark, texts), **given).where("label = 'long'").orderBy("doc_id").collect()
        assert [(r["doc_id"], r["first_word"], r["last_word"]) for r in rows] == wanted


def test_few_reranked_vectors_suffice(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 16))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(rows, rows.where("vec_id % 50 = 0"), pivots=256, reranked=300).collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    score = unit[::50] @ unit.T
    score[np.arange(60), np.arange(60) * 50] = -2
    best = {(q * 50, int(i)) for q, row in enumerate(score) for i in np.argsort(-row)[:5]}
    assert len(found) == 300 and len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * 300


def test_empty_tables(spark):
    none, labels = documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.quality_verdicts(none, labels).count() == 0
    assert packing.pack_documents(none, BYTE_BPE).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert licenses.license_places(none).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.nearest(vectors, vectors).count() == 0
