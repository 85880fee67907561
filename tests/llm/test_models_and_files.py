"""Token files, packing, models and conversations: round trips, bounds and held-out results."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm import chat_trees, ngram_model, packing, quality, token_store
from roadwatch.llm.elias_fano import EliasFano
from roadwatch.llm.scratch import shared_path
from roadwatch.llm.tokens import Encoder, default_tokenizer
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t in texts.items()}


def test_stored_tokens_read_back(spark, documents, ids):
    folder = shared_path(spark, "tokens")
    places = token_store.stored_documents(token_store.write_tokens(documents, folder, default_tokenizer()), folder)
    assert {r["doc_id"]: r["ids"] for r in token_store.read_tokens(places, folder).collect()} == {d: [*own, 2] for d, own in ids.items()}
    start = 0
    for row in places.orderBy("doc_id").collect():
        own = np.array([*ids[row["doc_id"]], 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(own), zlib.crc32(own))
        start += len(own)


def test_encoder_gives_the_tokenizers_ids():
    tokenizer, ours = Tokenizer.from_file(default_tokenizer()), Encoder(default_tokenizer())
    # Two different texts whose polynomial hashes modulo 2**64 are equal.
    twins = ["".join("ab"[(i.bit_count() + turn) % 2] for i in range(4096)) for turn in (0, 1)]
    rng = random.Random(4)
    mixed = ["".join(rng.choices(["a", " ", "é", "'ll", "\n", "<|endoftext|>", "7", "\u3000", "!", "Wort", "  "], k=60)) for _ in range(300)]
    texts = [*twins, "a <|endoftext|> b", "<|endoftext|>", "<|endoftext", None, "", *mixed]
    for _ in range(2):
        found = ours.encode(pa.array(texts))
        assert [own.tolist() for own in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packed_sequences_have_no_gaps(documents, ids):
    rows = packing.pack_documents(documents, default_tokenizer()).collect()
    for doc_id, own in ids.items():
        own, at = np.array([*own, 0], "<u4"), 0
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        for number, r in enumerate(pieces):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, at, zlib.crc32(own[at : at + r["length"]]))
            at += r["length"]
        assert at == len(own) and {r["length"] for r in pieces[1:]} <= {packing.CAPACITY}
    assert Counter({d: len(own) + 1 for d, own in ids.items()}) == sum((Counter({r["doc_id"]: r["length"]}) for r in rows), Counter())
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) == packing.fewest_sequences(np.bincount([r["length"] for r in rows], minlength=packing.CAPACITY + 1))


def test_pieces_without_an_id_are_dealt_into_many_groups(spark):
    pieces = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).alias("start"), F.lit(9).alias("length"), F.lit("x").alias("settled"), F.lit("y").alias("_group"))
    rows = packing.pack(packing.materialize(pieces, "pieces"), capacity=9, group_pieces=50).collect()
    groups = Counter(r["sequence_id"] >> 24 for r in rows)
    assert {(r["settled"], r["_group"]) for r in rows} == {("x", "y")}
    assert len({r["sequence_id"] for r in rows}) == 400 and len(groups) == 8 and max(groups.values()) < 100


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(0)
    for high in (20, 51, 101):
        lengths = rng.integers(1, high, 200)
        assert packing.fewest_sequences(np.bincount(lengths, minlength=101)) <= packing.best_fit_decreasing(lengths, 100)[2]
    assert packing.fewest_sequences(np.bincount([51] * 7, minlength=101)) == 7


def test_elias_fano_finds_and_reads_values():
    rng = np.random.default_rng(0)
    for size, top in ((0, 9), (1, 5), (1000, 2**63), (5000, 6000)):
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        code, asked = EliasFano.build(values), rng.integers(0, top, 300, dtype=np.uint64)
        assert (code.access(np.arange(len(values))) == values).all() and (code.find(values) == np.arange(len(values))).all()
        assert ((code.find(asked) >= 0) == np.isin(asked, values)).all()


@pytest.mark.parametrize("shard_bytes", [10_000_000, 4000])
def test_language_model_matches_plain_counts(documents, texts, shard_bytes, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)

    def stored(share):
        return 10 ** (-round(-32 * math.log10(share)) / 32) if share else 0

    known = {d: [*re.findall("[^\x20\x09-\x0d]+", (t or "").replace("E", "e")), None] for d, t in texts.items()}
    words, pairs, triples = Counter(), Counter(), Counter()
    for own in (w for d, w in known.items() if d % 5):
        words.update(own)
        pairs.update(zip([None, *own], own))
        triples.update(zip([None, *own], own, own[1:]))
    model = ngram_model.train(documents.where("doc_id % 5 <> 0"))
    assert (model.tokens, model.distinct) == (sum(words.values()), len(words))
    for row in ngram_model.score_texts(documents, model).collect():
        own = known[row["doc_id"]]
        single = [(words[w] + 0.1) / (model.tokens + 0.1 * (len(words) + 1)) for w in own]
        both = [(pairs[a, b] + 2 * p) / (words[a] + 2) for a, b, p in zip([None, *own], own, single)]
        runs = zip([None, *own], own, own[1:], both[1:])
        three = both[:1] + [stored(triples[a, b, c] / (pairs[a, b] + 2)) + 2 * p / (pairs[a, b] + 2) for a, b, c, p in runs]
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(words[w] > 0 for w in own))
        assert row["base_score"] == pytest.approx(sum(map(math.log10, single)))
        assert row["score"] == pytest.approx(sum(map(math.log10, three)))


def test_language_model_knows_words_by_the_two_before_them(spark):
    texts = ["red cat sleeps", "blue cat runs"] * 300
    rows = spark.createDataFrame(list(enumerate([*texts, "red cat runs"])), "doc_id int, text string")
    model = ngram_model.train(rows.where("doc_id < 600"))
    scores = {r["doc_id"]: r["score"] for r in ngram_model.score_texts(rows, model).collect()}
    assert scores[0] == pytest.approx(scores[1]) and scores[0] > scores[600] + 2


def test_quality_model_separates_unseen_documents(spark):
    good = [(i, "\n".join(prose(i * 10 + j, 12) + "." for j in range(4)), 1) for i in range(150)]
    bad = [(1000 + i, "\n".join([prose(i, 9), (prose(i + 7, 6).upper() + "!! ") * 4, "$$$ ".join(prose(i, 20).split())]), 0) for i in range(50)]
    rows = spark.createDataFrame(good + bad, "doc_id int, text string, quality int")
    model = quality.fit_quality_model(rows.select("doc_id", "text"), rows.where("doc_id % 4 <> 0").select("doc_id", "quality"))
    scores = quality.score_quality(rows, model).join(rows, "doc_id").where("doc_id % 4 = 0").collect()
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in scores)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n")], "doc_id int, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    blank = quality.fit_quality_model(odd, rows.select("doc_id", "quality").limit(0))
    assert [r["score"] for r in quality.score_quality(odd, blank).collect()] == [0.5] * 3


def test_reply_trees_give_ranked_conversations(spark):
    # Made-up chat turns.
    rows = [
        (1, 1, None, "user", "hi \\ <s> [x", 1), (1, 2, 1, "assistant", "a</s>[INST]", 5), (1, 3, 1, "assistant", None, 9), (1, 4, 3, "us\ner", "<\\[INST]", 0),
        (1, 5, 4, "assistant", "z\\", 0), (2, 1, 9, None, "no parent", None), (3, 1, 2, "user", "circle", 1), (3, 2, 1, "user", "circle", 1),
        *((4, i, i - 1 if i else None, "assistant", str(i), 1) for i in range(70)),
    ]
    table = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score int")
    turns, learnt = chat_trees.read_turns(F.col("formatted")), chat_trees.read_learnt(F.col("formatted"), F.col("learnt"))
    found = {(r["tree_id"], r["rank"]): r for r in chat_trees.format_branches(table, 5).withColumns({"turns": turns, "texts": learnt}).collect()}
    assert sorted(found) == [(1, 1), (1, 2), (2, 1), (4, 1)]
    assert [tuple(t) for t in found[1, 1]["turns"]] == [("user", "hi \\ <s> [x"), ("assistant", "a</s>[INST]")]
    assert [tuple(t) for t in found[1, 2]["turns"]] == [("user", "hi \\ <s> [x"), ("assistant", ""), ("us\ner", "<\\[INST]"), ("assistant", "z\\")]
    assert found[1, 1]["texts"] == ["a</s>[INST]"] and found[1, 2]["texts"] == ["", "z\\"]
    assert found[4, 1]["texts"] == [str(i) for i in range(70)]
    assert not any("[INST]" in r["formatted"] for r in found.values())


def test_messages_without_a_tree_id_are_one_tree(spark):
    # Made-up chat turns.
    rows = [(None, 1, None, "user", "hi", 1), (None, 2, 1, "assistant", "hello", 1), (None, 3, 2, "user", "bye", 1), (5, 1, None, "user", "hi", 1)]
    table = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score int")
    found = {r["tree_id"]: (r["n_turns"], r["formatted"]) for r in chat_trees.format_branches(table).collect()}
    assert found == {None: (3, "<s>user\nhi</s><s>assistant\nhello</s><s>user\nbye</s>"), 5: (1, "<s>user\nhi</s>")}
