"""Quality rules for documents and for the hosts they come from.

Each document is judged by length and repetition rules. Hosts are then judged by
how often their documents fail: the failures are counted per host, each host's
rate is shrunk towards the rate of all hosts by a beta prior that is itself
estimated from the hosts, and a host whose shrunk rate stays high loses all its
documents. Shrinking keeps hosts with few documents from being judged by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import tokens
from orderlake.llm.storage import kept, without

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BYTE = np.arange(256)
_CHARACTER = (_BYTE & 0xC0) != 0x80  # first bytes of UTF-8 characters


def text_measures(column: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    data, bounds = tokens.flat(column)
    words = tokens.words(data, bounds)
    document = words.document()
    n_words = np.diff(words.first)

    # words in three-word windows that the same text holds at least twice
    whole = np.flatnonzero(words.complete(3))
    twice, _ = tokens.repeated(tokens.per_document(words.windows(3)[whole], document[whole]))
    covered = np.zeros(len(document) + 2, bool)
    for k in range(3):
        covered[whole[twice] + k] = True

    lines = tokens.words(data, bounds, tokens.NOT_NEWLINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_document = lines.document()
    _, again = tokens.repeated(tokens.per_document(lines.hash[filled], line_document[filled]))
    return [
        n_words,
        tokens.sums((tokens.NOT_SPACE & _CHARACTER)[data], bounds),
        tokens.sums(_SYMBOL[data], bounds),
        np.bincount(line_document[filled][again], minlength=len(n_words)),
        tokens.sums(covered, words.first),
    ]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the text's ``MEASURES``."""
    docs = without(docs, *MEASURES)
    rest = [c for c in docs.columns if c != text]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, text):
            columns = [batch.column(c) for c in rest]
            columns += [pa.array(m, pa.int64()) for m in text_measures(batch.column(text))]
            yield pa.RecordBatch.from_arrays(columns, [*rest, *MEASURES])

    schema = docs.select(*rest).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.mapInArrow(measure, schema)


def host_verdicts(judged: DataFrame, host: str, failed: str, max_rate: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is kept.

    The prior's mean is the failure rate of all documents. Its weight, in documents,
    follows from how much more the hosts' rates differ than chance would make them.
    """
    hosts = (
        judged.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("host_docs"), F.count_if(F.col(failed)).alias("host_failures"))
    )
    docs, failures = F.col("host_docs"), F.col("host_failures")
    k, n, squares, bad, spread = hosts.agg(
        F.count(F.lit(1)), F.sum(docs), F.sum(docs.cast("double") * docs), F.sum(failures),
        F.sum(failures.cast("double") * failures / docs),
    ).first()
    mean = bad / n if n else 0.0
    chance = mean * (1 - mean)
    within = n - squares / n if n else 0.0
    between = (spread - n * mean * mean - (k - 1) * chance) / within if within > 0 else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (failures + F.lit(mean * weight)) / (docs + F.lit(weight))
    return hosts.withColumn("host_rate", rate).withColumn("host_kept", F.col("host_rate") <= F.lit(max_rate))


def judge(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 50,
          max_repeated: int = 50, max_host_rate: float = 0.5) -> DataFrame:
    """``docs`` without its text, with its measures, ``base_failed``, the host's figures and ``kept``.

    A document fails with fewer than ``min_words`` words, or if over ``max_repeated``
    percent of them lie in repeated three-word windows. A NULL text counts as empty
    and fails. A document without a host is judged by its own text alone.
    """
    docs = without(docs, "base_failed", "kept", "host_docs", "host_failures", "host_rate", "host_kept")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = kept(measured(docs, text).withColumn("base_failed", failed), "quality")
    hosts = host_verdicts(judged, host, "base_failed", max_host_rate)
    return judged.join(hosts, host, "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("host_kept"), F.lit(True))
    )
