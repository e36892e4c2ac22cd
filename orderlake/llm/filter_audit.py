"""How text filters interact: what each of them removes after, before and without the others.

Whether a text is a copy depends on all documents, the rest on the text alone. The documents therefore pass as a stream
of available files. A state for each distinct text holds the document with the smallest id so far. When a
smaller one arrives, the filters that the former had failed are taken back from the counters of its part and counted
again with the copy filter among them. The counters hold one row for each part, combination of failed filters and
pair of labels, whatever the size of the corpus, and give the outcome of every order of the filters.

The states of some hundred texts, chosen by their digests, are stored and called together, as a call costs much more than a text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlake.llm import tokens
from orderlake.llm.storage import new_folder
from orderlake.operators.joins import broadcast_if_small

#: The bit of each filter in ``failed``; E, the copy filter, depends on the other documents.
BITS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
_COPY = BITS["E"]
_CELL = ["part", "failed", "good", "toxic"]
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))
_COUNTS = "part string, failed int, good boolean, toxic boolean, n long"


def failed_by_text(texts: pa.Array) -> np.ndarray:
    """The bits of the filters that each text fails by itself; NULL counts as empty.

    A: fewer than 100 words. B: fewer than 80 distinct words in 100. C: more than 10 percent of its characters are A-Z.
    D: it holds any of ``#$%&*|``.
    """
    data, bounds = tokens.flat(texts)
    words = tokens.words(data, bounds)
    n = np.diff(words.first)
    _, again = tokens.repeated(tokens.per_document(words.hash, words.document()))
    distinct = n - tokens.sums(again, words.first)
    capitals = tokens.sums((data >= 0x41) & (data <= 0x5A), bounds)
    characters = tokens.sums((data & 0xC0) != 0x80, bounds)
    tests = {
        "A": n < 100,
        "B": 100 * distinct < 80 * n,
        "C": 100 * capitals > 10 * characters,
        "D": tokens.sums(_SYMBOL[data], bounds) > 0,
    }
    return sum(test * BITS[name] for name, test in tests.items())


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.slices(batches, "text"):
        failed = pa.array(failed_by_text(batch.column("text")), pa.int32())
        yield batch.drop_columns("text").append_column("failed", failed)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a batch with the same text, part and labels as one row, so that a text with very many copies sends few."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["state", "digest", *_CELL]).aggregate([("id", "min"), ("id", "count")])
        yield from rows.rename_columns(["state", "digest", *_CELL, "id", "n"]).combine_chunks().to_batches()


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the arrived documents change in the counters, and the first document of each text as new state."""
    new = pd.concat(frames)[["digest", "id", *_CELL, "n"]]
    old = pickle.loads(state.get[0]) if state.exists else new[:0]
    both = pd.concat([old.assign(n=0), new]).sort_values("id", kind="stable")
    first = ~both.duplicated("digest")
    state.update((pickle.dumps(both[first]),))
    gone, come = both[~first & (both.n == 0)], both[first & (both.n > 0)]
    yield pd.concat([
        new.assign(failed=new.failed | _COPY),  # all count as copies at first
        come.assign(n=1), come.assign(n=-1, failed=come.failed | _COPY),
        gone.assign(n=-1), gone.assign(n=1, failed=gone.failed | _COPY),
    ])[[*_CELL, "n"]]


def count_failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "lang", states: int = 200) -> DataFrame:
    """Counts the documents of a stream by ``part``, ``failed`` filters and labels, as ``n``.

    ``docs`` is a streaming DataFrame; the call ends when all its available files are counted. Each micro-batch stores its changes under its own
    number, so one that runs again after a failure replaces them. ``labels`` holds ``quality`` and ``toxic`` by ``key``.

    NULL texts count as empty and NULL parts as the empty string. Keys are integers. Of rows with the same text and key only one is the first,
    and a NULL key comes after all others. Labels without a key, and columns not named here, are not read. ``states`` is the number of
    stored states; let it grow with the corpus, so that each holds some hundred texts.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "audit")
    known = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.unhex(F.sha2(whole, 256)).alias("digest"), whole.alias("text"),
    ).mapInArrow(_measured, "id long, part string, digest binary, failed int")
    labelled = rows.join(broadcast_if_small(known), "id", "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(states)).alias("state"), "digest", "part", "failed",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"),
    )
    changes = (
        labelled.mapInArrow(_combined, "state long, digest binary, part string, failed int, good boolean, toxic boolean, id long, n long")
        .groupBy("state")
        .applyInPandasWithState(_changes, _COUNTS, "texts binary", "append", GroupStateTimeout.NoTimeout)
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy(*_CELL).agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/{number}")

    query = (
        changes.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    stored = spark.read.schema(_COUNTS).option("recursiveFileLookup", "true").parquet(folder + "/changes")
    return stored.groupBy(*_CELL).agg(F.sum("n").alias("n")).where("n <> 0")


def audit(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters, per part; see the columns.

    ``kept`` documents are left after the step and ``removed`` go in it; ``redundant`` ones fail its filter but went before, and
    ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are the removed with these labels. ``shapley`` is what the filter removes over all orders.
    """
    orders = [
        ("".join(order), step, BITS[name], sum(BITS[earlier] for earlier in order[: step - 1]))
        for order in permutations(BITS) for step, name in enumerate(order, 1)
    ]
    steps = F.broadcast(counts.sparkSession.createDataFrame(orders, "filter_order string, step int, bit int, before int"))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    there = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(test: Column) -> Column:
        return F.sum(F.when(test, F.col("n")).otherwise(0))

    report = counts.join(steps, F.lit(True)).groupBy("part", "filter_order", "step", "bit").agg(
        total(there & ~fails).alias("kept"),
        total(there & fails).alias("removed"),
        total(~there & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(there & fails & F.col("good")).alias("good_lost"),
        total(there & fails & F.col("toxic")).alias("toxic_lost"),
    )
    shares = report.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "bit"]).drop("bit")
