"""The corpus pipeline, stage by stage, on a small corpus that has a case for each."""

from __future__ import annotations

import os

import corpus_pipeline
from roadwatch.llm.scratch import materialize
from tests.llm.conftest import prose

PASSAGE = prose(4242, 60)


def good(seed: int) -> str:
    return "\n".join(prose(seed * 10 + line, 14) + "." for line in range(5))


def bad(seed: int) -> str:
    return "\n".join([prose(seed, 9), (prose(seed + 7, 6).upper() + "!! ") * 4, "$$$ ".join(prose(seed, 20).split())])


def test_each_stage_does_its_work(spark, scratch_dir):
    # Made-up texts and addresses.
    texts = {i: good(i) for i in range(200)} | {1000 + i: bad(i) for i in range(60)}
    texts |= {2000: texts[3], 2001: texts[3], 2002: f"{prose(1, 40)}.\n{PASSAGE}\n{prose(2, 40)}.", 2003: good(777) + "\nwrite to someone@example.org today."}
    texts |= {2004: None, 2005: "\n".join(good(5000 + i) for i in range(60))}
    documents = spark.createDataFrame([(i, t, "en", None if i % 2 else "web") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame([(i, int(i < 1000)) for i in texts if i < 2000 and i % 4], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, scratch_dir), "stage")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert docs.columns == documents.columns
    assert len([i for i in kept["quality"] if 1000 <= i < 2000]) <= 3
    assert len([i for i in kept["quality"] if i < 1000]) >= 197
    assert {3, 2000, 2001} & set(kept["near duplicates"]) == {3}
    assert set(kept["quality"]) - set(kept["near duplicates"]) == {2000, 2001} & set(kept["quality"])
    assert set(kept["near duplicates"]) - set(kept["benchmark passages"]) == {2002}
    assert set(kept["personal data"]) == set(kept["benchmark passages"])
    masked = kept["personal data"][2003]["text"]
    assert "example.org" not in masked and "[EMAIL]" in masked
    assert set(kept["packing"]) == set(kept["personal data"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(kept["packing"])
