"""Groups spelling variants: words that differ by one letter, led by the one that is by far the most frequent.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Their lengths then differ by at most one,
and the squared distance of their letter counts is at most two. Words are therefore dealt into blocks by length and by the number of their
letters in each of a few groups of letters. Inside a block, matrix products of letter counts give
all squared distances at once, and only pairs at most two apart are compared letter by letter.

A word also goes to the blocks that it would be in without one letter. Near words of different length then meet in the
block of the shorter one, and near words of equal length in the one that both reach without the replaced letter: each pair in one block only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import kept

#: Groups of letters that blocks tell apart, columns of the letter counts, and words in each factor of a product.
_GROUPS, _COLUMNS, _TILE = 12, 32, 2048


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 1) -> DataFrame:
    """``key, word``: every run of at least ``least`` letters from A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least},}})"), F.lit(1))
    return docs.select(key, F.explode(runs).alias("run")).select(
        key, F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    )


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, filled up with zeros, and the words' lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), int(sizes.max(initial=0)) + 1), np.uint32)
    letters[np.arange(letters.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return letters, sizes


def _counts(letters: np.ndarray, columns: int) -> np.ndarray:
    """How many letters of each word fall in each column; letters are dealt to the columns in turn."""
    row, place = np.nonzero(letters)
    cell = row * columns + letters[row, place] % columns
    return np.bincount(cell, minlength=len(letters) * columns).reshape(len(letters), columns)


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own block (``left_out`` -1) and in those that it reaches without a letter of group ``left_out``."""
    weights = np.random.default_rng(1).integers(1 << 62, size=_GROUPS)
    for batch in batches:
        counts = _counts(_letters(batch.column("word").to_pylist())[0], _GROUPS)
        own = counts @ weights
        row, group = np.nonzero(counts)
        rows, left_out = np.r_[np.arange(len(own)), row], np.r_[np.full(len(own), -1), group]
        blocks = np.r_[own, own[row] - weights[group]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks), pa.array(left_out, pa.int32()), *(batch.column(c).take(pa.array(rows)) for c in ("word", "n"))],
            ["block", "left_out", "word", "n"],
        )


def near_pairs(words: list[str], left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of near words of one block, as two arrays of indices."""
    letters, sizes = _letters(words)
    counts = _counts(letters, _COLUMNS).astype(np.float32)
    half = (counts**2).sum(1, keepdims=True) / 2
    one, two = np.hstack([counts, -half, np.ones_like(half)]), np.hstack([counts, np.ones_like(half), -half])
    found = [(np.zeros(0, np.int64),) * 2]
    for i in range(0, len(words), _TILE):
        for j in range(i, len(words), _TILE):
            # minus half of each squared distance
            a, b = np.nonzero(one[i : i + _TILE] @ two[j : j + _TILE].T >= -1)
            a, b = a + i, b + j
            # words that leave out a letter of the same group are both in another block too, where this pair is counted
            wanted = (a < b) & ((left_out[a] != left_out[b]) | (left_out[a] < 0))
            a, b = a[wanted], b[wanted]
            near = _is_near(letters, sizes, a, b)
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _is_near(letters: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter turns each word ``a`` into its word ``b``."""
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    short, long = letters[a], letters[b]
    differ = short != long
    replaced = (sizes[a] == sizes[b]) & (differ.sum(1) == 1)
    # from the first different letter on, the longer word goes on one letter later
    after = np.logical_or.accumulate(differ, 1)[:, :-1]
    inserted = (sizes[a] + 1 == sizes[b]) & ~(after & (short[:, :-1] != long[:, 1:])).any(1)
    return replaced | inserted


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and word its near words there: how many (``n_near``), and the most frequent (``best``)."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        block = rows["block"].to_numpy()
        edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]).tolist() if len(block) else [0]
        yield from _blocks(rows, edges)
        rest = rows.slice(edges[-1])  # may go on in the next batch
    if rest is not None and len(rest):
        yield from _blocks(rest, [0, len(rest)])


def _blocks(rows: pa.Table, edges: list[int]) -> Iterator[pa.RecordBatch]:
    words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    left_out = rows["left_out"].to_numpy()
    found = [(np.zeros(0, np.int64),) * 2]
    for begin, end in zip(edges, edges[1:]):
        if end - begin > 1:
            a, b = near_pairs(words[begin:end].tolist(), left_out[begin:end])
            found += [(a + begin, b + begin), (b + begin, a + begin)]
    word, near = (np.concatenate(side) for side in zip(*found))
    if not len(word):
        return
    order = np.lexsort((words[near].astype(str), -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    yield pa.RecordBatch.from_arrays(
        [pa.array(words[word[first]], pa.string()), pa.array(np.diff(np.r_[first, len(word)])), pa.array(words[near[first]], pa.string()), pa.array(n[near[first]])],
        ["word", "n_near", "best", "best_n"],
    )


def variants(runs: DataFrame, least_length: int = 7, least_n: int = 2, times: int = 10) -> DataFrame:
    """Per distinct ``word`` of ``runs`` its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``runs`` holds a row per occurrence. Words shorter than ``least_length`` or rarer than ``least_n`` are left out, as is NULL.
    ``form`` is the most frequent of the ``n_near`` near words, the smallest by code points among equals, if it occurs at
    least ``times`` as often; else NULL. ``root`` is where the way from form to form ends, and the word itself if it has none.
    """
    listed = kept(
        runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n), "words"
    )
    dealt = listed.mapInArrow(_dealt, "block long, left_out int, word string, n long")
    compared = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_compared, "word string, n_near long, best string, best_n long")
    near = compared.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("first")
    )
    led = -F.col("first.less") >= times * F.col("n")
    formed = kept(listed.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("first.best")).alias("form"), F.when(led, -F.col("first.less")).alias("form_n"),
    ), "forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(formed: DataFrame) -> DataFrame:
    """Where the way from form to form ends, for every word with a form. Each pass doubles the steps taken."""
    ways = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = kept(ways.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        ways = longer.drop("moved")
