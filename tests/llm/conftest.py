"""Small documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, hash long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Prose, copies, near copies, odd and empty texts; ``hash`` clashes with names that operators use."""
    texts = [prose(i, 20 + 7 * i) for i in range(40)]
    texts += [texts[5], texts[5], texts[30].replace("e", "E", 3), None, "", " \n\t ", "a", "é ü  ß\xa0x <|endoftext|> </s>", "x" * 5000]
    texts += [texts[39] + " " + prose(99, 3000)]
    rows = [(i, text, None if i % 3 else "en", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}
