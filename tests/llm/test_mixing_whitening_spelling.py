"""Source mixes, whitened embeddings and spelling variants against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import mixing, spelling, whitening
from tests.llm.conftest import prose


def filled(sizes, weights, share, most):
    """Targets by sharing out again and again what full sources can't give."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    for _ in sizes:
        rest = share * sum(sizes.values()) - sum(target[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        target |= {s: rest * weights[s] / weight for s in sizes if s not in full}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over}
        full |= over
        if not over:
            break
    return target


@pytest.fixture(scope="module")
def sourced(spark):
    """Documents of uneven sources, one of them null, with repeated rows, null ids and a clashing column."""
    rng, rows = random.Random(3), []
    for i in range(400):
        source = rng.choice(["web", "web", "web", "web", "book", "Code", "é", None, "news", "a"])
        rows.append((i if i % 50 else None, rng.choice([None, "", " \n "]) if i % 40 == 7 else prose(i, rng.randint(1, 90)), source, i))
    rows += [rows[3]] * 20 + [(1000, prose(5, 9000), "book", 1), (1001, " ", "blank", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(5)


def test_mix_meets_the_targets(sourced):
    rows = mixing.mix_sources(sourced).collect()
    first = [r for r in rows if r["round"] == 0]
    assert len(first) == sourced.count()
    assert all(r["size"] == len((r["text"] or "").split()) for r in first)
    sizes, taken = {}, {}
    for r in first:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    names = sorted((s for s in sizes if s is not None)) + [None]
    targets = filled(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for r in first:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    assert sum(r["words"] for r in rows) == sum(taken.values())


def test_positions_follow_the_schedules(sourced):
    schedules = ((6.0, 1.0, 4.0), (0.0, 3.0), (1.0, 1.0))
    rows = mixing.mix_sources(sourced, schedules).collect()
    positions = [r["position"] for r in rows]
    placed = [p for p in positions if p is not None]
    assert placed == sorted(placed) and positions[len(placed) :] == [None] * (len(rows) - len(placed))
    names = sorted({r["source"] for r in rows} - {None}) + [None]
    for i, name in enumerate(names):
        schedule, before = schedules[i % 3], 0
        knots = np.linspace(0, 1, len(schedule))
        grid = np.linspace(0, 1, 20_001)
        weight = np.interp(grid, knots, schedule)
        demand = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)])
        for r in rows:
            if r["source"] == name and r["position"] is not None:
                share = np.interp(r["position"], grid, demand / demand[-1])
                assert share == pytest.approx(before / round(r["target"]), abs=1e-4)
                before += r["words"]


def test_mix_is_the_same_for_other_partitions_and_empty_tables(sourced):
    again = [mixing.mix_sources(d).select("doc_id", "size", "round", "words", "position").collect() for d in (sourced, sourced.repartition(2))]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(again[0], key=key) == sorted(again[1], key=key)
    assert mixing.mix_sources(sourced.limit(0)).count() == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors[:, 5] = 0.25  # Nothing varies here, so five components are left.
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(300, vectors[0].tolist(), None)]
    bad = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows += [(-1, v, "bad") for v in bad]
    table = whitening.fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>, near string").repartition(3), offset=100_000)
    fitted = whitening.fit_whitening(table)
    found = whitening.whiten(table, fitted).orderBy("vec_id").collect()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(int) + 100_000
    assert [r["vec_id"] for r in found] == list(range(301))
    sums = x.sum(0)
    assert [int(r["deviation"]) for r in found] == ((len(x) * x - sums) ** 2).sum(1).tolist()
    centred = x - sums / len(x)
    variance, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, :0:-1] / np.sqrt(variance[:0:-1])
    got = np.array([r["whitened"] for r in found])
    assert got.shape == (301, 5)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(got.T @ got / len(x), np.eye(5), atol=1e-9) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, variance[:0:-1] / variance.sum())


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    same = whitening.fixed_point(table)
    assert [r["whitened"] for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[], []]
    assert whitening.fit_whitening(whitening.fixed_point(table.limit(0))) is None


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


@pytest.mark.parametrize("block_words", [5000, 3])
def test_variants_match_all_pairs(spark, block_words):
    rng, counts = random.Random(8), {}
    for base in ["abababab", "straße-no", "aaaaaaaa", "überholen", "telephone", "international"]:
        for _ in range(40):
            word = list(base.replace("-", ""))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word))
                word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "b"])
            counts["".join(word)] = rng.choice([1, 2, 2, 3, 25, 300])
    counts |= {"x" * 3000: 2, "x" * 3001: 40, "short": 9}
    table = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 5)], "word string, n int")
    found = spelling.group_variants(table.select("word", F.explode(F.sequence(F.lit(1), "n"))), block_words=block_words).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in kept if one_edit(w, o)] for w in kept}
    form = {w: min(near[w], key=lambda o: (-kept[o], o), default=None) for w in kept}
    form = {w: f if f and kept[f] >= 10 * kept[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert {tuple(r) for r in found} == {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert len(found) == len(kept)


def test_words_in_texts(documents, texts):
    found = sorted((r["doc_id"], r["word"]) for r in spelling.words_in(documents.select("doc_id", "text")).collect())
    fold = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    assert found == sorted((i, fold(w)) for i, t in texts.items() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert spelling.group_variants(spelling.words_in(documents.limit(0))).count() == 0
