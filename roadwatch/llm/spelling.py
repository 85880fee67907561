"""Group spelling variants: words one edit apart, each pointing to its commonest neighbour.

Two words one edit apart agree in their first half or in their last half, so
they meet in a block of words that share one of the two (words turned round
where it is the last half). The words of a block form a sorted list. Every word
is compared with the whole list at once, letter by letter: words that begin
alike, as the lengths of common prefixes of neighbours in the list tell, share one row of
the edit matrix, of which only the three cells around the diagonal can hold
less than two edits. A range of the list whose common prefix is already more than
one edit away is left out with all its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.scratch import free_name, materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Blocks with more words than this are split by further letters.
BLOCK_WORDS = 5_000
#: Words that one comparison with a list takes at a time, to bound its memory.
SLICE_WORDS = 20_000
FAR = 2


def words_in(documents: DataFrame, shortest: int = 1, word: str = "word") -> DataFrame:
    """One row for every word of at least ``shortest`` letters in the texts, A-Z in lower case.

    A word is a maximal run of Latin letters. The text gives way to ``word``;
    the other columns stay. Null texts have no words.
    """
    other = [c for c in documents.columns if c not in ("text", word)]
    run = free_name(documents, "run")
    runs = documents.select(*other, F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))).alias(run))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(run) == F.char_length(run)
    return runs.select(*other, F.when(plain, F.lower(run)).otherwise(F.translate(run, capitals, capitals.lower())).alias(word))


def _halve(blocks: DataFrame) -> DataFrame:
    """Put each word in two smaller blocks: by the next half of its open letters, and by the last half of them."""
    left = F.col("longest") - F.col("shared")
    begin = F.substring("spelled", F.lit(1), F.col("shared"))
    turned = F.concat(begin, F.reverse(F.substring("spelled", F.col("shared") + 1, F.length("spelled"))))

    def half(step: str, more: Column, spelled: Column) -> Column:
        return F.struct(F.concat("steps", F.lit(step)).alias("steps"), (F.col("shared") + more).cast("int").alias("shared"), spelled.alias("spelled"))

    halves = F.array(half("a", F.ceil(left / 2), F.col("spelled")), half("b", F.floor(left / 2), turned))
    return blocks.select("word", "n", "longest", F.inline(halves))


def _block() -> list[Column]:
    return [F.col("longest"), F.col("steps"), F.substring("spelled", F.lit(1), F.col("shared"))]


def word_blocks(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks in which every two words that are one edit apart meet.

    ``longest`` is the length of the longer word of the pairs that a block is
    for: a word is in blocks for its own length and the next. ``spelled`` is the
    word, turned round in part, such that the block's words share their first
    ``shared`` letters. Crowded blocks are halved until at most one letter is open.
    """
    length = F.length("word")
    whole = [F.lit("").alias("steps"), F.lit(0).alias("shared"), F.col("word").alias("spelled")]
    start = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"), *whole)
    blocks = materialize(_halve(start), "word-blocks")
    done = []
    while True:
        keys = [c.alias(f"key{i}") for i, c in enumerate(_block())]
        crowded = blocks.where("longest - shared > 1").groupBy(*keys).count().where(F.col("count") > block_words).drop("count")
        crowded = materialize(crowded, "crowded-blocks")
        if crowded.isEmpty():
            break
        same = [F.col(f"key{i}") == c for i, c in enumerate(_block())]
        done.append(blocks.join(crowded, same, "left_anti"))
        blocks = materialize(_halve(blocks.join(crowded, same, "left_semi")), "word-blocks")
    for part in done:
        blocks = blocks.unionByName(part)
    return blocks


class WordList:
    """The sorted words of some blocks, by their open letters."""

    def __init__(self, table: pa.Table):
        spelled, shared = table["spelled"].to_pylist(), table["shared"].to_numpy().astype(np.int64)
        length = np.array([len(s) for s in spelled], np.int64)
        self.letters = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
        self.begin = np.cumsum(length) - length + shared
        self.length = length - shared
        alike = np.ones(len(table), bool)
        alike[0] = False
        for column in ("longest", "steps"):
            codes = pc.dictionary_encode(table[column].combine_chunks()).indices.to_numpy()
            alike[1:] &= codes[1:] == codes[:-1]
        # Letters in common with the word before, less the shared ones: -1 where a block begins.
        common, begin = np.zeros(len(table), np.int64), np.cumsum(length) - length
        rows, at = np.flatnonzero(alike), 0
        while len(rows):
            rows = rows[(length[rows] > at) & (length[rows - 1] > at)]
            rows = rows[self.letters[begin[rows] + at] == self.letters[begin[rows - 1] + at]]
            at += 1
            common[rows] = at
        self.prefix = np.where(alike & (common >= shared), common - shared, -1)

    def near(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs one edit apart of a word from ``first`` up to ``last`` and a later word of its block.

        ``node`` counts the ranges of words that agree in ``depth`` letters;
        ``cells`` are the edits between these letters and as many letters of the word, one less and one more.
        """
        starts = np.flatnonzero(self.prefix < 0)
        word = np.arange(first, last)
        node = np.searchsorted(starts, word, "right") - 1
        cells = np.stack([np.full(len(word), FAR), np.zeros(len(word), int), np.where(self.length[word] > 0, 1, FAR)])
        found, depth = [], 0
        while len(word):
            below = np.flatnonzero(self.prefix <= depth)
            ends = np.append(below[1:], len(self.prefix))
            child = np.searchsorted(below, starts[node])
            count = np.searchsorted(below, np.append(starts, len(self.prefix))[node + 1]) - child
            source = np.repeat(np.arange(len(word)), count)
            child = np.arange(len(source)) + np.repeat(child - np.cumsum(count) + count, count)
            later = ends[child] > word[source] + 1
            source, child = source[later], child[later]
            word, cells, other = word[source], cells[:, source], below[child]
            ended = self.length[other] == depth
            cell = self.length[word] - depth + 1
            hit = np.flatnonzero(ended & (cell >= 0) & (cell <= 2) & (other > word))
            hit = hit[cells[cell[hit], hit] == 1]
            found.append((word[hit], other[hit]))
            word, cells, child, other = word[~ended], cells[:, ~ended], child[~ended], other[~ended]
            cells = self._next_row(word, other, cells, depth)
            going = cells.min(0) < FAR
            word, node, cells = word[going], child[going], cells[:, going]
            starts, depth = below, depth + 1
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (word, word)

    def _next_row(self, word: np.ndarray, other: np.ndarray, cells: np.ndarray, depth: int) -> np.ndarray:
        """The next row of the edit matrix, around its diagonal, after the next letter of ``other``."""
        letter = self.letters[self.begin[other] + depth]
        last = len(self.letters) - 1

        def differs(at: int) -> np.ndarray:
            return self.letters[np.clip(self.begin[word] + at, 0, last)] != letter

        less, same, more = cells
        length = self.length[word]
        less = np.where(length >= depth, np.minimum(same + 1, less + differs(depth - 1)), FAR)
        same = np.where(length > depth, np.minimum(np.minimum(more, less) + 1, same + differs(depth)), FAR)
        more = np.where(length > depth + 1, np.minimum(same + 1, more + differs(depth + 1)), FAR)
        return np.minimum(np.stack([less, same, more]), FAR)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between near words of sorted blocks, in both directions; a block may span batches."""
    kept: list[pa.RecordBatch] = []
    for batch in chain((b for b in batches if len(b)), [None]):
        if batch is not None:
            kept.append(batch)
        if not kept or batch is not None and sum(map(len, kept)) < SLICE_WORDS:
            continue
        table = pa.Table.from_batches(kept)
        words = WordList(table)
        # The last block may go on in the next batch.
        whole = len(table) if batch is None else int(np.flatnonzero(words.prefix < 0)[-1])
        kept = table.slice(whole).to_batches()
        for first in range(0, whole, SLICE_WORDS):
            one, other = words.near(first, min(whole, first + SLICE_WORDS))
            length, longest = pc.utf8_length(table["word"]).to_numpy(), table["longest"].to_numpy()
            fits = np.maximum(length[one], length[other]) == longest[one]
            one, other = np.concatenate([one[fits], other[fits]]), np.concatenate([other[fits], one[fits]])
            columns = [table["word"].take(pa.array(one)), table["word"].take(pa.array(other)), table["n"].take(pa.array(other))]
            yield from pa.table(columns, ["word", "near", "near_n"]).to_batches()


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, near, near_n``: every two distinct words that one inserted, deleted or replaced letter separates, both ways.

    ``words`` has one row for each distinct ``word``, with its count ``n``.
    """
    blocks = word_blocks(words, block_words)
    dealt = blocks.repartition(*_block()).sortWithinPartitions("longest", "steps", "spelled")
    # Words with repeated letters can meet in two blocks.
    return dealt.mapInArrow(_compare, "word string, near string, near_n long").distinct()


def group_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Point every word to the commoner word that it is probably a misspelling of.

    ``words`` has a column ``word`` with one row for each occurrence. Words of
    fewer than ``shortest`` letters or ``least`` occurrences, and null, are left
    out. Returns, for each distinct word,

    * ``n``: its occurrences, ``n_near``: how many words are one edit away;
    * ``form``: of those the commonest (of equally common ones the first in
      code-point order), if it is at least ``ratio`` times as common; else null;
      ``form_n``: its occurrences;
    * ``root``: where following the forms ends; the word itself without a form.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = materialize(counts, "words")
    best = near_words(counts, block_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    grouped = materialize(
        counts.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.form")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    return grouped.join(_roots(grouped), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(grouped: DataFrame) -> DataFrame:
    """Where following the forms ends. Counts grow with each form, so chains are short; every turn doubles the steps taken."""
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        roots = materialize(roots, "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
