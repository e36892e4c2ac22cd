"""Exact Jaccard self-join of documents on their word shingles.

Most texts are unlike all others: more of their shingles occur in no other set than a similar set could lack. Counting these in a fixed part
of the shingles' domain is enough to rule such sets out, also if they share long passages with many others.

Candidates among the rest come from partition-and-enumerate signatures. Sets are dealt into bands of similar size; two sets
of a band that are similar enough differ in at most ``k`` shingles. The shingles' domain is cut into so many partitions that two such
sets differ in at most one shingle in one of them. Each partition is cut into three parts, and each choice of two of them is signed: a single
different shingle leaves one choice equal. Small sets have one partition and more parts. No similar pair is missed, and a signature holds so many shingles
that unrelated texts rarely share one.

Sets that signatures connect form a family. Every pair of a family is then compared, once and by whole sets, with
products of their incidence matrices. A large family is cut into tiles, and each pair of tiles is a task's work of bounded size, which
returns the number of each set's links and a tree of those that hang together, never the pairs. Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm import tokens
from orderlake.llm.components import components
from orderlake.llm.storage import kept, numbered_rows

#: Most sets and shingles in a tile, columns of a matrix, and sets from which on a shingle is worth a column.
_TILE_SETS, _TILE_SHINGLES, _COLUMNS, _DENSE = 2048, 4_000_000, 4096, 16

_SALT = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=None)
def bands(percent: int, most: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size of each band, and the most shingles in which two similar sets differ if one is in the band
    and the other is there or larger."""
    low, differ = [1], []
    while low[-1] < most:
        end = max(low[-1], low[-1] * 10_000 // percent**2)
        largest = end * 100 // percent
        differ.append((100 - percent) * (end + largest) // (100 + percent))
        low.append(end + 1)
    return np.array(low[:-1]), np.array(differ)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text has its whole sequence as one."""
    data, bounds = tokens.flat(column)
    words = tokens.words(tokens.LOWER[data], bounds)
    windows, first = words.windows(size), words.first
    for at, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if 0 < end - at < size:
            yield tokens.Words(words.start, words.end, words.hash[at:end], first).windows(end - at)[:1]
        else:
            yield np.unique(windows[at : max(at, end - size + 1)])


@lru_cache(maxsize=None)
def _scheme(k: int) -> tuple[int, int, np.ndarray]:
    """For sets that differ in at most ``k`` shingles: the partitions, how many of them may be ignored, and the choices of parts."""
    if k <= 5:  # a single partition, in which up to k parts differ
        partitions, ignored, parts, chosen = 1, 0, k + 3, 3
    else:
        ignored, parts, chosen = 1 + k // 24, 3, 2
        partitions = k // 2 + 1 + ignored
    choices = np.zeros((parts, comb(parts, chosen)), np.uint64)
    for i, some in enumerate(combinations(range(parts), chosen)):
        choices[list(some), i] = 1
    return partitions, ignored, choices


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of which a set shares one at least with every set at least ``percent`` percent similar to it.

    A choice of parts without a shingle says nothing and isn't signed. Similar sets agree on more partitions than may be ignored; a set
    that has empty choices in more than these also signs smaller partitions whole, all but the emptiest.
    """
    low, differ = bands(percent)
    n = len(shingles)
    band = int(np.searchsorted(low, n, "right")) - 1
    smaller = -(-n * percent // 100)  # size of the smallest similar set
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(tokens.mix(shingles ^ _SALT), out=total[1:])

    def cut(cells: int) -> tuple[np.ndarray, np.ndarray]:
        """The content and size of equal cells of the domain."""
        cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        edge = np.searchsorted(cell, np.arange(cells + 1, dtype=np.uint64))
        return total[edge[1:]] - total[edge[:-1]], np.diff(edge)

    def named(content: np.ndarray, kind: int) -> np.ndarray:
        return tokens.mix(content + tokens.mix(np.arange(len(content), dtype=np.uint64) + np.uint64(kind << 40)))

    out = []
    for b in range(int(np.searchsorted(low, smaller, "right")) - 1, band + 1):
        k = int(differ[b])
        partitions, ignored, choices = _scheme(k)
        content, size = cut(partitions * len(choices))
        filled = size.reshape(partitions, -1) @ choices.astype(np.int64) > 0
        out.append(named((content.reshape(partitions, -1) @ choices).ravel(), 2 * b)[filled.ravel()])
        if (~filled.all(1)).sum() > ignored:
            spare = (k + 3) // 4
            content, size = cut(k + 1 + spare)
            out.append(named(content, 2 * b + 1)[np.argsort(size, kind="stable")[spare:]])
    return np.concatenate(out)


def sampled(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The shingles in a fixed part of the domain, twice as large as the share that similar sets may lack."""
    return shingles[: np.searchsorted(shingles, np.uint64(min((1 << 64) - 1, (100 - percent) * 2 * (1 << 64) // 100)))]


def _measured(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``row, key, n_shingles, n_sampled`` of each document and the hash of its whole set, NULL if that is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text"):
            sizes, parts, sets = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                parts.append(len(sampled(shingles, percent)))
                sets.append(_name(shingles) if len(shingles) else None)
            counts = [pa.array(c, pa.int64()) for c in (sizes, parts, sets)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("key"), *counts], ["row", "key", "n_shingles", "n_sampled", "set"])

    schema = docs.select("row", "key").schema
    for name in ("n_shingles", "n_sampled", "set"):
        schema = schema.add(name, "long")
    return docs.mapInArrow(measure, schema)


def _name(shingles: np.ndarray) -> int:
    """A hash that names a whole set."""
    whole = np.add.reduce(tokens.mix(shingles), keepdims=True) + np.uint64(len(shingles))
    return int(tokens.mix(whole).view(np.int64)[0])


def _shared(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``short, n_shared``: how many of a set's sampled shingles other sets have too, or more if it has copies; no row if none.

    A shingle that several sets of a slice have is counted there and leaves it once, for the other slices, so that a very common one is no burden.
    Shingles go with 48 bits and sets with the upper 32 of their names (``short``), as nearly all disk space is for these. Shingles or
    sets that then look alike raise the number, but for a shingle that only two such sets have.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in tokens.slices(batches, "text"):
            names, parts = [], [np.zeros(0, np.uint64)]
            for shingles in shingle_sets(batch.column("text"), size):
                if len(shingles) and (name := _name(shingles)) not in seen:
                    seen.add(name)
                    names.append(name)
                    parts.append(sampled(shingles, percent))
            data, own = np.concatenate(parts), np.repeat(np.arange(len(names)), [len(p) for p in parts[1:]])
            order = np.argsort(data)
            data, own = data[order].view(np.int64), own[order]
            first = np.flatnonzero(np.r_[True, data[1:] != data[:-1]][: len(data)])
            times = np.diff(np.r_[first, len(data)])
            names = np.array(names, np.int64)
            short = (names >> 32).astype(np.int32)
            n = np.bincount(own[np.repeat(times > 1, times)], minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[data[first], names[n > 0]] >> 16), pa.array(np.r_[np.where(times > 1, np.int32(0), short[own[first]]), short[n > 0]]),
                 pa.array(np.r_[np.zeros(len(first), np.int64), n[n > 0]])],
                ["shingle", "short", "n"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = own_last = hub = None  # the row before, and the first set of its shingle
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle, own, n = (c.to_numpy() for c in batch.columns)
            first = np.flatnonzero(np.r_[shingle[0] != last, shingle[1:] != shingle[:-1]])
            hubs = np.repeat(np.r_[own[:1] if hub is None else hub, own[first]], np.diff(np.r_[0, first, len(own)]))
            before = np.r_[own[:1] if own_last is None else own_last, own[:-1]]
            other = (own != hubs) & (own != before)  # rows are sorted: each set once
            found = np.r_[own[other], hubs[other & (before == hubs)], own[n > 0]]
            times = np.r_[np.ones(len(found) - (n > 0).sum(), np.int64), n[n > 0]]
            last, own_last, hub = shingle[-1], own[-1], hubs[-1]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["short", "n"])

    dealt = docs.select("text").mapInArrow(spread, "shingle long, short int, n long").repartition("shingle")
    found = dealt.sortWithinPartitions("shingle", "short").mapInArrow(compare, "short int, n long")
    return found.groupBy("short").agg(F.sum("n").alias("n_shared"))


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``signature, set`` of the set of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text"):
            sets = [s for s in shingle_sets(batch.column("text"), size) if len(s)]
            if sets:
                signs = [signatures(s, percent) for s in sets]
                repeated = np.repeat(np.array([_name(s) for s in sets]), [len(s) for s in signs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signs).view(np.int64)), pa.array(repeated)], ["signature", "set"]
                )

    return docs.select("text").mapInArrow(sign, "signature long, set long")


def _candidates(signed: DataFrame) -> DataFrame:
    """``a, b``: each set with the smallest one that shares a signature with it."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = hub = None  # the group at hand, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            sign, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            first = np.flatnonzero(np.r_[True, sign[1:] != sign[:-1]])
            hubs = own[first]  # rows are sorted
            if sign[0] == last:
                hubs[0] = hub
            of = np.repeat(hubs, np.diff(np.r_[first, len(sign)]))
            last, hub = sign[-1], of[-1]
            pairs = pa.table({"a": own[own != of], "b": of[own != of]}).group_by(["a", "b"]).aggregate([])
            yield from pairs.combine_chunks().to_batches()

    return signed.repartition("signature").sortWithinPartitions("signature", "set").mapInArrow(group, "a long, b long").distinct()


def _tiles(families: DataFrame, members: DataFrame) -> DataFrame:
    """The work on each family: ``row, set, copies, family, x, y, tile``, a row for each pair of tiles that a set is in."""
    sets = families.join(members, "set")
    sizes = sets.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    tiles = F.greatest(F.ceil(F.col("n") / _TILE_SETS), F.ceil(F.col("shingles") / _TILE_SHINGLES))
    cut = sets.join(sizes.where("n > 1").select("family", tiles.cast("int").alias("tiles")), "family")
    tile = F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return cut.select("row", "set", "copies", "family", tile.alias("tile"), other.alias("other")).select(
        "row", "set", "copies", "family", "tile", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y")
    )


def common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each of ``two``."""
    data = np.concatenate([*one, *two])
    row = np.repeat(np.arange(len(one) + len(two)), [len(s) for s in (*one, *two)])
    order = np.argsort(data, kind="stable")
    row, data = row[order], data[order]
    first = np.flatnonzero(np.r_[True, data[1:] != data[:-1]])
    times = np.diff(np.r_[first, len(data)])
    out = np.zeros((len(one), len(two)), np.float32)
    # shingles of few sets: neighbours in the sorted list, at each distance
    rare = np.repeat((times > 1) & (times < _DENSE), times)
    r, d = row[rare], data[rare]
    cells = [np.zeros(0, np.int64)]
    for k in range(1, _DENSE - 1):
        same = (d[k:] == d[:-k]) & (r[:-k] < len(one)) & (r[k:] >= len(one))
        cells.append(r[:-k][same] * len(two) + r[k:][same] - len(one))
    which, n = np.unique(np.concatenate(cells), return_counts=True)
    out.ravel()[which] = n
    # shingles of many sets: a column each
    often = np.flatnonzero(times >= _DENSE)
    for at in range(0, len(often), _COLUMNS):
        some = often[at : at + _COLUMNS]
        matrix = np.zeros((len(one) + len(two), len(some)), np.float32)
        entry = np.repeat(first[some] - np.cumsum(times[some]) + times[some], times[some]) + np.arange(times[some].sum())
        matrix[row[entry], np.repeat(np.arange(len(some)), times[some])] = 1
        out += matrix[: len(one)] @ matrix[len(one) :].T
    return out


def links(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set of ``one`` is at least ``percent`` percent similar to each of ``two``."""
    both = common(one, two).astype(np.int64)
    sizes = [np.array([len(s) for s in side]) for side in (one, two)]
    return (100 + percent) * both >= percent * (sizes[0][:, None] + sizes[1])


def _linked(work: DataFrame, percent: int) -> DataFrame:
    """Per set and pair of tiles: ``n_links`` to documents of other sets, and ``low``, the smallest set that it hangs together with there."""

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        own, copies = group["set"].to_numpy(), group["copies"].to_numpy()
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        x, y = key[1].as_py(), key[2].as_py()
        one = np.flatnonzero(group["tile"].to_numpy() == x)
        two = np.flatnonzero(group["tile"].to_numpy() == y)
        linked = links([shingles[i] for i in one], [shingles[i] for i in two], percent)
        if x == y:
            np.fill_diagonal(linked, False)
        n = np.zeros(len(own), np.int64)
        n[one] = linked @ copies[two]
        if x != y:
            n[two] = copies[one] @ linked
        a, b = np.nonzero(linked)
        a, b, low = one[a], two[b], own.copy()
        while True:  # until linked sets agree
            before = low.copy()
            least = np.minimum(low[a], low[b])
            np.minimum.at(low, a, least)
            np.minimum.at(low, b, least)
            if (low == before).all():
                break
        return pa.table({"set": own, "low": low, "n_links": n})

    return work.groupBy("family", "x", "y").applyInArrow(compare, "set long, low long, n_links long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``component_id`` (the smallest key it reaches over similar documents) and ``n_links``.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` percent of their union in common. ``n_links`` counts the documents linked with this one. Words end at ASCII
    white space, and A-Z count as a-z. A text of fewer words is one shingle; a NULL or
    wordless text has none and is linked with nothing. Every row is a document, whether its key is NULL or repeated; NULL is larger than any key.
    ``docs`` is read several times and must give the same rows in the same order each time, as a stored table does.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    measured = kept(_measured(texts, size, percent), "measured")
    members = measured.where("set is not null").groupBy("set").agg(
        F.min("row").alias("row"), F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("n_sampled").alias("n_sampled"),
    )
    lone = F.col("n_sampled") - F.coalesce("n_shared", F.lit(0)) - 1  # one may be shared with a set of the same short name
    shared = members.withColumn("short", F.shiftright("set", 32).cast("int")).join(_shared(texts, size, percent), "short", "left")
    possible = kept(shared.where(100 * lone <= (100 - percent) * F.col("n_shingles")).select("row"), "possible")
    alike = numbered_rows(texts, possible, "row")
    families = components(_candidates(_signed(alike, size, percent))).select(F.col("node").alias("set"), F.col("component").alias("family"))
    work = kept(_tiles(families, members.drop("key", "n_sampled")), "work")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary())], ["row", "shingles"])

    shingles = numbered_rows(texts.select("row", "text"), work.select("row"), "row").mapInArrow(collect, "row long, shingles binary")
    found = kept(_linked(work.join(shingles, "row"), percent), "links")
    classes = kept(components(found.select(F.col("set").alias("a"), F.col("low").alias("b"))), "classes")

    # from sets to documents: a component is named by its smallest document
    counts = found.groupBy("set").agg(F.sum("n_links").alias("others"))
    named = members.join(classes.withColumnRenamed("node", "set"), "set", "left").join(counts, "set", "left").select(
        "set", "key", F.coalesce("component", "set").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(names, "component").select("set", "component_id", "n_links")
    return measured.join(named, "set", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.isnull("set"), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
