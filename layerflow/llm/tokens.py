"""Token ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Words whose ids a worker remembers, about 75 MB; further words are encoded each time.
REMEMBERED = 300_000
# Blanks for str.split that the tokenizer takes for symbols.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, with its byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE tokenizer file.

    It gives the same ids several times faster.  The file's vocabulary must
    number tokens in the order of their merges.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def byte_level_ids(path: str, text: str) -> np.ndarray:
    """Ids (uint32) of a text; special tokens written in it count as such."""
    return byte_level_encoder(path).encode_to_numpy(text, allowed_special="all")


class RememberedWords:
    """Ids of blank-separated words.  Most words repeat, so ids are remembered up to a number of words.

    ``learn`` gives the ids (little-endian unsigned 32-bit integers) of a list
    of new words; it is called once for each batch of texts.
    """

    def __init__(self, learn: Callable[[list[str]], dict[str, bytes]], remembered: int = REMEMBERED):
        self.learn, self.remembered = learn, remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of every text, given as its words."""
        new = list(set().union(*texts) - self.known.keys())
        fresh = self.learn(new) if new else {}
        full = len(self.known) + len(fresh) > self.remembered
        self.known.update(fresh)
        out = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        if full:
            for word in fresh:
                del self.known[word]
        return out


def small_letters(text: str) -> str:
    """Composed and lower-cased letter by letter, so that a sigma has one small form."""
    return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()


class WordEncoder:
    """Encodes texts with a lower-casing BPE tokenizer that marks the ends of words.

    New words are encoded by a faster BPE coder with the same vocabulary, in
    which a control character stands for the mark.  Texts with control
    characters or special tokens go to the tokenizer itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = tuple(t["content"] for t in spec["added_tokens"])
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        byte_of, mark = byte_letters(), spec["model"]["end_of_word_suffix"]
        vocab = {x: i for x, i in spec["model"]["vocab"].items() if x not in self.special}
        as_bytes = lambda label: bytes(byte_of[c] for c in label.removesuffix(mark)) + (b"\x1f" if label.endswith(mark) else b"")
        self.coder = tiktoken.Encoding("words", pat_str=r"[^\x1f]+\x1f", mergeable_ranks={as_bytes(x): i for x, i in vocab.items()}, special_tokens={})
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for x, i in vocab.items() if x.endswith(mark)]] = True
        self.words = RememberedWords(self._learn)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        pieces: list[str] = []
        counts = []
        for word in words:
            own = [word] if word.isalpha() else self.word.findall(word)
            pieces += own
            counts.append(len(own))
        ids = self.coder.encode_to_numpy("\x1f".join(pieces) + "\x1f" if pieces else "").astype("<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
        cuts = [0, *ends[np.cumsum(counts)].tolist()]
        blob = ids.tobytes()
        return {w: blob[4 * a : 4 * b] for w, a, b in zip(words, cuts, cuts[1:], strict=False)}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        whole = [any(map(t.__contains__, (*SEPARATORS, *self.special))) for t in texts]
        # Small letters first: fewer words differ, so fewer are new.
        ids = self.words.encode([[] if w else small_letters(t).split() for w, t in zip(whole, texts, strict=True)])
        return [self._whole(t) if w else x for w, t, x in zip(whole, texts, ids, strict=True)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and file."""
    return WordEncoder(path)
