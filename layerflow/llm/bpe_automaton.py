"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce.  At
first every letter may follow every other.  A merge of ``u`` and ``v`` then
adds a gadget: the state behind ``u`` loses its arc for ``v``, because the two
now merge, and every state with an arc for ``u`` gets one for ``uv``, which
leads to a copy of the state behind ``v`` as it is at that moment.

Copies share what they have in common: a state stores the arcs it lost itself
and the state it was copied from.  A text has exactly one accepted sequence,
so encoding a word means finding the path whose labels spell it, and decoding
means writing down the labels.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.llm.staging import in_slices, text_column
from layerflow.llm.tokens import SEPARATORS, RememberedWords, byte_letters, small_letters

NEVER = 1 << 62
# Transitions that a worker keeps once they are worked out.
TABLE_SIZE = 300_000


class TokenAutomaton:
    """The automaton of a list of merges.  Tokens are numbered by ``ids``, which maps labels to numbers."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int], word_end: str = ""):
        self.ids, self.word_end = ids, word_end
        self.longest = max(map(len, ids), default=1)
        size = max(ids.values(), default=-1) + 1
        self.size = size
        # State t lies behind token t.  copied[t] and copy_time[t]: from which state and when it was copied.
        self.lost: list[dict[int, int]] = [{} for _ in range(size)]
        self.copied, self.copy_time = [-1] * size, [NEVER] * size
        self.left_part = [-1] * size
        self.table: dict[int, bool] = {}
        for time, (u, v) in enumerate(merges):
            self._add_merge(ids[u], ids[v], ids[u + v], time)

    def _add_merge(self, u: int, v: int, merged: int, time: int) -> None:
        self.lost[u][v] = time
        self.copied[merged], self.copy_time[merged] = v, time
        self.left_part[merged] = u

    def _has_arc(self, state: int, token: int) -> bool:
        """An arc for ``uv`` was added where ``u`` had one at that time, so the parts of the token are traced back.

        A copy was made before its merge took arcs away; an added arc looks
        at the arcs that are left after it.
        """
        before = NEVER
        while state >= 0:
            lost, part, until = self.lost[state], token, NEVER
            while lost and part >= 0:
                gone = lost.get(part, NEVER)
                if gone < before and gone <= until:
                    return False
                until = min(until, self.copy_time[part])
                part = self.left_part[part]
            before = min(before, self.copy_time[state])
            state = self.copied[state]
        return True

    def follows(self, state: int, token: int) -> bool:
        """Whether the token may come in this state, from the transition table."""
        at = state * self.size + token
        known = self.table.get(at)
        if known is None:
            known = self._has_arc(state, token)
            if len(self.table) < TABLE_SIZE:
                self.table[at] = known
        return known

    def encode(self, word: str) -> list[int]:
        """The labels' numbers on the only path that spells the word.

        Longer labels are tried first.  Where a place in the word turns out
        to lead nowhere, it does so for good, since only one path leads there.
        """
        ids, end = self.ids, len(word)
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        start, stop = 0, min(end, self.longest)
        while start < end:
            while stop > start:
                token = ids.get(word[start:] + self.word_end if stop == end else word[start:stop])
                if token is not None and stop not in dead and (not path or self.follows(path[-1], token)):
                    break
                stop -= 1
            if stop > start:
                path.append(token)
                starts.append(start)
                start, stop = stop, min(end, stop + self.longest)
            elif not path:
                raise ValueError(f"no path spells {word!r}")
            else:
                dead.add(start)
                path.pop()
                start, stop = starts.pop(), start - 1
        return path


class AutomatonTokenizer:
    """Encodes texts as a lower-casing word-level BPE tokenizer file says, by its automaton."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = TokenAutomaton(merges, model["vocab"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: label for label, i in (model["vocab"] | self.special).items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.blanks = regex.compile(rf"[^\S{SEPARATORS}]+")
        self.letters = {b: c for c, b in byte_letters().items()}
        self.words = RememberedWords(self._learn)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        out = {}
        for word in words:
            ids: list[int] = []
            for part in self.word.findall(small_letters(word)):
                ids += self.automaton.encode(part.encode("utf-8").decode("latin-1").translate(self.letters))
            out[word] = np.array(ids, "<u4").tobytes()
        return out

    def _split(self, text: str) -> list[str]:
        return self.blanks.split(text) if any(map(text.__contains__, SEPARATORS)) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        plain = [not any(map(t.__contains__, self.special)) for t in texts]
        ids = self.words.encode([self._split(t) if p else [] for p, t in zip(plain, texts, strict=True)])
        return [x if p else self._with_special(t) for p, t, x in zip(plain, texts, ids, strict=True)]

    def _with_special(self, text: str) -> bytes:
        parts = self.split_special.split(text)
        ids = self.words.encode([self._split(p) if p not in self.special else [] for p in parts])
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else x for p, x in zip(parts, ids, strict=True))

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids with blanks between them, as tokenizers write them without a decoder."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def automaton_tokenizer(path: str) -> AutomatonTokenizer:
    """One tokenizer per worker and file."""
    return AutomatonTokenizer(path)


def encoded(text: Column, tokenizer: str) -> Column:
    """A text's ids as little-endian unsigned 32-bit integers; a null text has none."""
    return text_column(lambda texts: pa.array(automaton_tokenizer(tokenizer).encode(texts), pa.binary()), "binary")(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text that the tokenizer gives back for ids in that form; null gives the empty text."""
    def texts(blobs: pa.Array) -> pa.Array:
        decode = automaton_tokenizer(tokenizer).decode
        return pa.array([decode(np.frombuffer(b or b"", "<u4")) for b in blobs.to_pylist()], pa.string())

    def run(blobs: pa.Array) -> pa.Array:
        return in_slices(texts)(blobs)

    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """A text's ids, as ``encoded`` gives them, and the text that comes back from them: a struct (ids, text).

    One worker does both, so that an executor holds the tokenizer half as often.
    """

    def run(texts: list[str]) -> pa.Array:
        coder = automaton_tokenizer(tokenizer)
        ids = coder.encode(texts)
        again = [coder.decode(np.frombuffer(x, "<u4")) for x in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(again, pa.string())], ["ids", "text"])

    return text_column(run, "struct<ids: binary, text: string>")(text)
