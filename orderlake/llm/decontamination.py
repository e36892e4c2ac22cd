"""Finds and removes passages of benchmark items in training documents.

The items' word windows are broadcast as a hash set and every document's windows
are looked up in it; each hit is then compared word by word. Items are taken in
blocks whose number of windows is bounded, so the broadcast never grows with the
benchmark: a larger benchmark means more passes over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm import tokens
from orderlake.llm.storage import kept, renamed_back, without

FOUND = ("n_words", "hit_runs", "hit_items")
_RUNS = pa.list_(pa.list_(pa.int64()))
_ITEMS = pa.list_(pa.string())


@dataclass
class WindowSet:
    """Windows of a block of items: sorted hashes, and the words and items behind each."""

    sizes: list[int]
    hashes: np.ndarray
    sieve: np.ndarray
    holders: dict[int, dict[bytes, list[str]]]

    @staticmethod
    def of(items: list[tuple[str, str]], size: int) -> WindowSet:
        holders: dict[int, dict[bytes, list[str]]] = {}
        sizes = set()
        for name, text in items:
            data, bounds = tokens.flat(pa.array([text], pa.string()))
            data = tokens.LOWER[data]
            words = tokens.words(data, bounds, tokens.ALPHANUMERIC)
            n = min(size, len(words.hash))
            if not n:
                continue
            sizes.add(n)
            spelled = [data[a:b].tobytes() for a, b in zip(words.start, words.end)]
            for at, key in enumerate(words.windows(n)[: len(spelled) - n + 1].tolist()):
                names = holders.setdefault(key, {}).setdefault(b" ".join(spelled[at : at + n]), [])
                if name not in names[-1:]:
                    names.append(name)
        hashes = np.array(sorted(holders), np.uint64)
        sieve = np.zeros(1 << 22, bool)
        sieve[hashes >> np.uint64(42)] = True
        return WindowSet(sorted(sizes), hashes, sieve, holders)

    def hits(self, data: np.ndarray, words: tokens.Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) of each window in the set."""
        for size in self.sizes:
            windows = words.windows(size)
            at = np.flatnonzero(self.sieve[windows >> np.uint64(42)] & words.complete(size))
            at = at[np.isin(windows[at], self.hashes)]
            for i, key in zip(at.tolist(), windows[at].tolist()):
                spelled = b" ".join(data[a:b].tobytes() for a, b in zip(words.start[i : i + size], words.end[i : i + size]))
                if names := self.holders[key].get(spelled):
                    yield i, size, names


def _merged(runs: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _scan(batch: pa.RecordBatch, text: str, known: WindowSet) -> list[pa.Array]:
    """The ``FOUND`` columns of a batch, adding to those that an earlier pass left in it."""
    data, bounds = tokens.flat(batch.column(text))
    data = tokens.LOWER[data]
    words = tokens.words(data, bounds, tokens.ALPHANUMERIC)
    old = batch.schema.get_field_index("hit_runs") >= 0
    runs = batch.column("hit_runs").to_pylist() if old else [[] for _ in range(batch.num_rows)]
    items = batch.column("hit_items").to_pylist() if old else [[] for _ in range(batch.num_rows)]
    touched = set()
    for i, size, names in known.hits(data, words):
        d = int(np.searchsorted(words.first, i, "right")) - 1
        at = i - int(words.first[d])
        runs[d].append((at, at + size))
        items[d].extend(names)
        touched.add(d)
    for d in touched:
        runs[d], items[d] = _merged(runs[d]), sorted(set(items[d]))
    return [pa.array(np.diff(words.first), pa.int64()), pa.array(runs, _RUNS), pa.array(items, _ITEMS)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = 13, block: int = 1_000_000) -> DataFrame:
    """``docs`` with its number of words, the word ranges that benchmark windows cover, and the items they are from.

    Words are runs of ASCII digits, letters and characters beyond ASCII, without
    regard to the case of A-Z. A window is ``size`` words of an item, or all words of a shorter
    one. Items without a word and NULL texts match nothing. ``hit_runs`` are
    [first, end) word numbers. ``block`` bounds the windows broadcast at a time.
    """
    docs = without(docs, *FOUND)
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text")
    )
    most = items.agg(F.sum(F.length("text"))).first()[0] or 0  # an item has no more windows than characters
    passes = max(1, math.ceil(most / 2 / block))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == number).collect()
        known = spark.sparkContext.broadcast(WindowSet.of([tuple(r) for r in part], size))
        names = [c for c in docs.columns if c not in FOUND]

        def scan(batches: Iterator[pa.RecordBatch], known=known, names=names) -> Iterator[pa.RecordBatch]:
            for batch in tokens.slices(batches, text):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), *_scan(batch, text, known.value)], [*names, *FOUND]
                )

        schema = docs.select(*names).schema.add("n_words", "long")
        schema = schema.add("hit_runs", T.ArrayType(T.ArrayType(T.LongType()))).add("hit_items", T.ArrayType(T.StringType()))
        docs = docs.mapInArrow(scan, schema)
        if number + 1 < passes:
            docs = kept(docs, "passages")
    return docs


def n_hit() -> F.Column:
    """Number of a document's words inside benchmark windows."""
    return F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])


def is_contaminated(min_percent: int = 5) -> F.Column:
    """True if at least ``min_percent`` percent of a document's words are inside benchmark windows."""
    return (n_hit() > 0) & (100 * n_hit() >= min_percent * F.col("n_words"))


def remove_documents(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5, **options) -> DataFrame:
    """``docs`` without the contaminated documents; all columns are kept, whatever their names."""
    return renamed_back(
        docs, FOUND, lambda rows: find_passages(rows, benchmark, **options).where(~is_contaminated(min_percent))
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its texts; the rest of a text stays as it is."""
    found = find_passages(docs, benchmark, text=text, **options)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, text):
            data, bounds = tokens.flat(batch.column(text))
            words = tokens.words(tokens.LOWER[data], bounds, tokens.ALPHANUMERIC)
            texts = batch.column(text).to_pylist()
            for d, runs in enumerate(batch.column("hit_runs").to_pylist()):
                at, rest = bounds[d], []
                for a, b in runs:
                    rest.append(data[at : words.start[words.first[d] + a]].tobytes())
                    at = words.end[words.first[d] + b - 1]
                if runs:
                    texts[d] = b"".join([*rest, data[at : bounds[d + 1]].tobytes()]).decode()
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return found.mapInArrow(cut, found.schema).drop(*FOUND)
