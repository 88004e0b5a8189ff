"""Small made-up documents with the odd rows that corpus jobs must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bands string, size string, shard string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (60, 200, 35, 13, 400)]
    out: dict[int, str | None] = dict(enumerate(base, 10))
    for i in range(12):  # copies with ever more words changed
        words = base[1].split()
        for k in range(i):
            words[(k * 31 + i) % len(words)] = f"new{i}x{k}"
        out[100 + i] = " ".join(words)
    shared = sentence(rng, 30)
    out |= {200 + i: f"{sentence(rng, 20)}\n{shared}  {sentence(rng, 9)}" for i in range(5)}
    out |= {300: None, 301: "", 302: " \t\n", 303: "one", 304: "ONE", 305: "a b c d e", 306: "A b  c d E", 307: base[0], 308: base[0],
            309: "é 日本 " * 50, 310: "!!! ??", 311: sentence(rng, 9000), 312: "x" * 70_000}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with null metadata here and there, and columns whose names jobs use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "hot", len(t or ""), "b", "s", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
