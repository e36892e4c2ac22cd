"""Finds long passages that occur more than once in a corpus, and removes them.

Sorting every suffix of a large corpus is out of reach, so the suffixes are sampled:
each stretch of ``least`` bytes has an anchor, its 32-byte string with the smallest hash.
Equal stretches have equal anchors in the same place, so repeats are looked for
among the occurrences of one anchor only, and anchors that occur once drop out early.

The texts from an anchor on, sorted, are an enhanced suffix array. A stack scan of its
common-prefix lengths gives the tree of intervals: each is a set of occurrences that go on
alike to the right. Inside an interval the same scan runs over the texts to the left. A set that
agrees to both sides and differs in the next byte on either is a maximal repeat.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import tokens
from orderlake.llm.storage import kept

_ANCHOR = 32
_MOST_BITS = 28  # of the table of anchors that occur more than once: 32 MB
_BITS_EACH = 64  # so few single anchors pass with their surroundings, which take far more room than the table


def anchors(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first start and last start of each run of ``least``-byte stretches with the same anchor."""
    parts = []
    for at in range(0, max(len(data) - least + 1, 0), 4 << 20):
        part = data[at : at + (4 << 20) + least - 1]
        value = tokens.mix(part.astype(np.uint64) + np.uint64(1))
        size = 1
        while size < _ANCHOR:  # hashes of 2, 4, ... bytes from those of half as many
            value = value[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + value[size:]
            size *= 2
        value = tokens.mix(value)
        lowest = (value & ~np.uint64((1 << 24) - 1)) | np.arange(len(value), dtype=np.uint64)
        size, span = 1, least - _ANCHOR + 1
        while 2 * size <= span:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        count = len(part) - least + 1
        place = (np.minimum(lowest[:count], lowest[span - size : span - size + count]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.arange(at, at + count)
        whole = start + least <= bounds[np.searchsorted(bounds, start, "right")]
        start, place = start[whole], place[whole]
        new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(start) > 1)]) if len(start) else np.zeros(0, np.int64)
        last = np.r_[new[1:], len(start)] - 1 if len(new) else new
        # mixed once more, as the smallest hashes all begin alike
        parts.append((place[new] + at, tokens.mix(value[place[new]]), start[new], start[last]))
    return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def intervals(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """Common-prefix intervals of sorted ``texts`` of at least ``least`` bytes: length, begin, end and where its parts begin."""
    lengths = [_common(a, b) for a, b in zip(texts, texts[1:])]
    stack: list[tuple[int, int, list[int]]] = []
    for i, length in enumerate([*lengths, -1], 1):
        begin = i - 1
        while stack and stack[-1][0] > length:
            size, begin, cuts = stack.pop()
            if size >= least:
                yield size, begin, i, cuts
        if length < 0:
            break
        if stack and stack[-1][0] == length:
            stack[-1][2].append(i)
        else:
            stack.append((length, begin, [i]))


def maximal_repeats(occurrences: list[tuple[bytes, bytes]], least: int) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats of ``least`` bytes or more around an anchor.

    ``occurrences`` hold the distinct texts before it (reversed) and from it on. Yields how
    far a repeat reaches to the left and to the right, and the numbers of all occurrences that have it.
    """
    order = sorted(range(len(occurrences)), key=lambda i: occurrences[i][1])
    most = max((len(o[0]) for o in occurrences), default=0)
    for right, begin, end, cuts in intervals([occurrences[i][1] for i in order], max(1, least - most)):
        inside = sorted(range(begin, end), key=lambda i: occurrences[order[i]][0])
        parts = [bisect_right(cuts, i) for i in inside]
        for left, a, b, _ in intervals([occurrences[order[i]][0] for i in inside], max(0, least - right)):
            if len(set(parts[a:b])) > 1:  # else a longer repeat to the right has them all
                yield left, right, [order[i] for i in inside[a:b]]


def _anchored(docs: DataFrame, text: str, least: int) -> DataFrame:
    """Hashes of all anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, text):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(*tokens.flat(batch.column(text)), least)[1].view(np.int64))], ["anchor"])

    return docs.select(text).mapInArrow(find, "anchor long")


def _table(repeated: DataFrame) -> np.ndarray:
    """A bit for each value of the anchors' first bits, set if an anchor with it occurs more than once.

    Its size is bounded. When it gets crowded, more single anchors pass, which costs time but changes no result.
    """
    bits = min(_MOST_BITS, max(16, (_BITS_EACH * repeated.count()).bit_length()))
    place = F.shiftrightunsigned("anchor", 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = repeated.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(1 << bits - 6, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool) if bits <= 24 else out.view(np.uint8)


def _is_set(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    if table.dtype == bool:
        return table[values >> np.uint64(64 - (len(table).bit_length() - 1))]
    place = values >> np.uint64(64 - (len(table).bit_length() + 2))
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def occurrences(docs: DataFrame, text: str, least: int) -> DataFrame:
    """``id, places, anchor, before, after`` of anchors that occur more than once.

    ``before`` (reversed) and ``after`` hold what the anchor's stretches reach. Places of a document
    at which all of this is equal, as in a line repeated many times, are in one row.
    """
    repeated = kept(_anchored(docs, text, least).groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    table = docs.sparkSession.sparkContext.broadcast(_table(repeated))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, text):
            data, bounds = tokens.flat(batch.column(text))
            place, value, first, last = anchors(data, bounds, least)
            of = np.searchsorted(bounds, place, "right") - 1
            use = np.flatnonzero(_is_set(table.value, value))
            raw = data.tobytes()
            before = [raw[a:b][::-1] for a, b in zip(first[use].tolist(), place[use].tolist())]
            after = [raw[a : b + least] for a, b in zip(place[use].tolist(), last[use].tolist())]
            own: dict[tuple, list[int]] = {}
            at = (place[use] - bounds[of[use]]).tolist()
            for where, *variant in zip(at, of[use].tolist(), value[use].view(np.int64).tolist(), before, after):
                own.setdefault(tuple(variant), []).append(where)
            rows, anchor, before, after = zip(*own) if own else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(own.values(), pa.list_(pa.int64())), pa.array(anchor, pa.int64()),
                 pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                ["id", "places", "anchor", "before", "after"],
            )

    return docs.select("id", text).mapInArrow(cut, "id string, places array<long>, anchor long, before binary, after binary")


def _reach(found: DataFrame, least: int) -> DataFrame:
    """``anchor, variant, left, right``: how far the repeats of each distinct text around an anchor reach."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, variants in zip(batch.column("anchor").to_pylist(), batch.column("variants").to_pylist()):
                reach = {}
                for left, right, members in maximal_repeats([(v["before"], v["after"]) for v in variants], least):
                    for i in members:
                        a, b = reach.get(i, (0, 0))
                        reach[i] = (max(a, left), max(b, right))
                rows += [(anchor, variants[i]["variant"], a, b) for i, (a, b) in reach.items()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "variant", "left", "right"])

    sets = found.groupBy("anchor").agg(F.collect_set(F.struct("variant", "before", "after")).alias("variants"))
    several = sets.where(F.size("variants") > 1).mapInArrow(scan, "anchor long, variant long, left long, right long")
    equal = (
        found.select("anchor", "variant", F.length("before").cast("long").alias("left"), F.length("after").cast("long").alias("right"), F.size("places").alias("n"))
        .groupBy("anchor", "variant", "left", "right").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    )
    return several.union(equal).groupBy("anchor", "variant").agg(F.max("left").alias("left"), F.max("right").alias("right"))


def _with_id(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Adds an ``id`` that rows share only if they are equal; equal rows have equal repeats."""
    return docs.withColumn("id", F.concat_ws(":", F.col(key).cast("string"), F.hex(F.xxhash64(text))))


def repeat_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 200) -> DataFrame:
    """All maximal repeats around each anchor: ``repeat``, ``length`` and every occurrence's ``key`` and ``start`` byte.

    A repeat longer than about twice ``least`` appears as several that overlap. Equal
    surroundings of an anchor are one variant, whose occurrences are all returned.
    """
    found = kept(_variants(occurrences(_with_id(docs, key, text), text, least)), "occurrences")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, variants in zip(batch.column("anchor").to_pylist(), batch.column("variants").to_pylist()):
                groups = maximal_repeats([(v["before"], v["after"]) for v in variants], least)
                rows += [(anchor, variants[i]["variant"], n, a, b) for n, (a, b, members) in enumerate(groups) for i in members]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "variant", "number", "left", "right"])

    sets = found.groupBy("anchor").agg(F.collect_set(F.struct("variant", "before", "after")).alias("variants"))
    groups = sets.mapInArrow(scan, "anchor long, variant long, number long, left long, right long")
    equal = (
        found.groupBy("anchor", "variant").agg(F.sum(F.size("places")).alias("n"), F.max(F.length("before")).alias("left"), F.max(F.length("after")).alias("right"))
        .where("n > 1").select("anchor", "variant", (-F.col("variant") - 1).alias("number"), "left", "right")
    )
    return found.select("id", F.explode("places").alias("place"), "anchor", "variant").join(groups.union(equal), ["anchor", "variant"]).select(
        F.struct("anchor", "number").alias("repeat"), (F.col("left") + F.col("right")).alias("length"),
        F.nullif(F.regexp_extract("id", "^(?:(.*):)?", 1), F.lit("")).alias(key), (F.col("place") - F.col("left")).alias("start"),
    )


def _variants(found: DataFrame) -> DataFrame:
    return found.withColumn("variant", F.xxhash64("before", "after"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 200) -> DataFrame:
    """``docs`` with ``rest`` (binary: the text without every byte in a string of ``least`` bytes that also occurs
    elsewhere), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) in place of its text.

    Overlapping occurrences count, also inside one document. All occurrences go. NULL is an empty text.
    """
    docs = _with_id(docs, key, text)
    found = kept(_variants(occurrences(docs, text, least)), "occurrences")
    places = found.select("id", "places", "anchor", "variant").join(_reach(found, least), ["anchor", "variant"])
    spans = places.withColumn("place", F.explode("places")).groupBy("id").agg(
        F.sort_array(F.collect_set(F.array(F.col("place") - F.col("left"), F.col("place") + F.col("right")))).alias("spans")
    )
    names = [c for c in docs.columns if c not in ("id", text)]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, text):
            data, bounds = tokens.flat(batch.column(text))
            rest, counts = [], []
            for at, end, spans in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column("spans").to_pylist()):
                own, runs = data[at:end], []
                for a, b in spans or []:
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                kept_bytes, last = [], 0
                for a, b in runs:
                    kept_bytes.append(own[last:a].tobytes())
                    last = b
                rest.append(b"".join([*kept_bytes, own[last:].tobytes()]))
                counts.append((len(own), len(own) - len(rest[-1]), len(runs)))
            columns = [pa.array(rest, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns], [*names, "rest", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select(*names).schema.add("rest", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return docs.join(spans, "id", "left").mapInArrow(remove, schema)


