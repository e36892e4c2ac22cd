"""Mixes sources to target weights, cutting each source at its exact budget.

Documents are ordered by a hash of their key inside their source. Running totals
come from two levels: sums of hash ranges, then sums inside each range. A source
with a third of all documents is thus spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import kept
from orderlake.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in one hash range of a source, about.
_RANGE = 1 << 14


def n_words(text: str = "text") -> Column:
    """Words of a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, most_epochs: int = 3) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: all sizes together, shared by weight.

    No target exceeds ``most_epochs`` times its source's size; what is above goes to the other
    sources by weight. A share per unit of weight solves this: with the sources in
    order of the share at which they fill up, it is the largest that results from filling the first 0, 1, 2, ... of them.
    The windows here run over one row per source.
    """
    limit = F.col("source_size") * most_epochs
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("share", share).withColumn("share", F.max("share").over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("share") * F.col("weight"))).drop("share")
    )


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gives the sources, in order of their names with NULL last, the ``weights`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def tempered_weights(sources: DataFrame, power: float = 0.7) -> DataFrame:
    """Weighs sources by a power of their size, which brings them closer together than they are."""
    return sources.withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)).cast("double"), F.lit(power)))


def taken(sizes: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to ``sizes`` (``key``, ``source``, ``size``).

    A source is taken whole as often as its target allows, then in hash order up to the
    target; the last document is taken in part. Equal rows may be exchanged, which changes no result.
    """
    bits = max(0, math.ceil(math.log2(max(1, sizes.count() / _RANGE))))
    order = F.xxhash64(key)
    rows = sizes.withColumn("order", order).withColumn(
        "range", F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0).cast("long")
    ).withColumn("of", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    ranges = rows.groupBy("of", "range").agg(F.sum("size").alias("range_size"))
    upto = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("of", "range", F.coalesce(F.sum("range_size").over(upto), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("of", "range").orderBy("order", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    plan = sources.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of"), "source_size", "target")
    rows = rows.join(ranges, ["of", "range"]).join(plan, "of")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("earlier") - F.col("inside")
    part = F.least(F.col("size"), F.greatest(rest, F.lit(0)))
    return rows.withColumn("taken", (whole * F.col("size") + part).cast("long")).drop("of", "range", "order", "earlier", "inside")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weigh=repeating_weights,
        most_epochs: int = 3) -> DataFrame:
    """Per document its ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken`` of it.

    ``weigh`` adds ``weight`` to the table of sources (``source``, ``source_size``). Documents without a source are a source of
    their own. Words taken repeatedly count each time.
    """
    sizes = kept(docs.select(F.col(key), F.col(source).cast("string").alias("source"), n_words(text).alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return taken(sizes, kept(targets(weigh(sources), most_epochs), "targets"), key)


def mixed_documents(docs: DataFrame, plan: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as often as ``plan`` (from ``mix``; one row per key) takes them; one taken in part ends after its last word taken."""
    plan = kept(plan.where("taken > 0").select(F.col(key), F.col("size").alias("_size"), F.col("taken").alias("_taken")), "mix")
    rows = docs.join(broadcast_if_small(plan, 1_000_000), key)
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    left = (F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each ends with a word
    cut = F.when(left >= F.col("_size"), F.col(text)).otherwise(F.array_join(F.slice(pieces, F.lit(1), left), ""))
    return rows.withColumn(text, cut).select(*docs.columns)
