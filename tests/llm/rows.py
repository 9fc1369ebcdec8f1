"""Small made-up documents for the text operators, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, value bigint, _key string, words string"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "en", 7, "x", None) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def made_up_texts(seed: int = 3, count: int = 60) -> list[str | None]:
    """Texts of invented words with exact copies, near copies, shared passages, repeats and odd characters."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeorst") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = line(25)
    texts: list[str | None] = []
    for i in range(count):
        own = "\n".join(line(rng.randint(1, 30)) for _ in range(rng.randint(1, 5)))
        texts.append(own + (f"\n{shared}\n" if i % 7 == 0 else "") + line(3))
    near = texts[1].split(" ")
    near[len(near) // 2] = "changed"
    return [*texts, texts[1], " ".join(near), texts[2].upper(), None, "", " \n\t", "é" * 70, "é" * 90, "word " * 3000, "İK Σ 你好 <|endoftext|> end"]
