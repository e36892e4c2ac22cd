"""Byte-level BPE encoding that encodes every distinct word of a corpus once, and decoding.

``encode`` works in three steps:

1. It splits all texts into words and counts the distinct ones in a shuffle. Each that occurs more than once is encoded, and stored.
2. The most frequent words, a list of bounded size, are broadcast with their ids. Every block of documents sends its other words
   to the stored table of words, and the ids that come back are stored in a folder for that block.
3. It reads the documents again and puts their ids together from the broadcast list and the block's folder. A word that is in
   neither occurs only once, and is encoded there.

Common words thus never meet in one task, and documents are not shuffled at all, only words are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
import tiktoken
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.storage import file_system, kept, without
from orderlake.llm.tokens import slices
from orderlake.session import new_run_folder

#: How byte-level vocabularies of this kind split a text into words; each word is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words that are broadcast, and the most characters of each.
FREQUENT, LONGEST = 1 << 18, 40
#: Documents of a block have the same number without these last bits.
_BLOCK_BITS = 15

_WORDS = regex.compile(PATTERN)
#: A word always begins at a space before something else, so the parts between such places can be split one by one.
_BORDERS, _SPACES = re.compile(r"(?= \S)"), re.compile(r" (?!\S)")
#: Bytes of text that a task splits at a time.
_SLICE = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file: a line for each, its bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct parts of the texts, the number of each part that occurs, and where each text's begin and end in these.

    A part stands without the space that it begins with, or after an added one if it begins otherwise. Texts in
    which a space comes before other white space are put last; the fourth array holds the new order.
    """
    texts = texts.fill_null("")
    odd = np.array([bool(_SPACES.search(text)) for text in texts.to_pylist()], bool)
    plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    first = np.zeros(len(plain.values), bool)
    first[plain.offsets.to_numpy()[:-1]] = True
    begins = pc.binary_join_element_wise("", pc.list_element(plain, 0), " ") if len(plain) else pa.array([], pa.string())
    others = pa.array([[" " + part for part in _BORDERS.split(text)] for text in texts.filter(pa.array(odd)).to_pylist()], pa.list_(pa.string()))
    values = pc.replace_with_mask(plain.values, pa.array(first), begins)
    both = pa.concat_arrays([values, others.values]).dictionary_encode()
    bounds = np.r_[plain.offsets.to_numpy(), others.offsets.to_numpy()[1:] + len(values)]
    return both.dictionary, both.indices.to_numpy(), bounds, np.argsort(odd, kind="stable")


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` of each given length, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _words(parts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of these parts, and where each part's begin and how many it has."""
    plain, first = pc.utf8_is_alpha(parts), pc.starts_with(parts, " ")
    mixed = pc.invert(pc.or_(plain, first))
    # a part of letters is one word; in the joined mixed ones, only the first word of each begins with a space
    whole, joined = (pc.binary_join_element_wise("", parts.filter(kind), " ") for kind in (plain, mixed))
    inner = pa.array(_WORDS.findall("".join(joined.to_pylist())), pa.string())
    lists = [_WORDS.findall(part[1:]) for part in parts.filter(first).to_pylist()]
    kinds = np.where(plain, 0, np.where(mixed, 1, 2))
    sizes = np.ones(len(parts), np.int64)
    sizes[kinds == 1] = np.diff(np.r_[np.flatnonzero(pc.starts_with(inner, " ")), len(inner)])
    sizes[kinds == 2] = list(map(len, lists))
    order, begins = np.argsort(kinds, kind="stable"), np.empty(len(parts), np.int64)
    begins[order] = np.cumsum(sizes[order]) - sizes[order]
    return pa.concat_arrays([whole, inner, pa.array(chain.from_iterable(lists), pa.string())]), begins, sizes


@lru_cache(maxsize=2)
def _encoding(tokens: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=dict(tokens), special_tokens={})


def _packed_ids(words: pa.Array, tokens: Broadcast) -> pa.Array:
    encoding = _encoding(tokens.value)
    return pa.array([np.array(encoding.encode_ordinary(word), "<u4").tobytes() for word in words.to_pylist()], pa.binary())


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct ``word`` of the texts and how often it occurs (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, _SLICE):
            parts, which, *_ = _parts(batch.column(text))
            words, begins, sizes = _words(parts)
            times = np.empty(len(words), np.int64)
            times[_spread(begins, sizes)] = np.repeat(np.bincount(which, minlength=len(parts)), sizes)
            distinct = words.dictionary_encode()
            n = np.bincount(distinct.indices, times, len(distinct.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([distinct.dictionary, pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``words`` with the packed ids of each ``word``."""
    tokens = words.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("ids", _packed_ids(batch.column("word"), tokens))

    return words.mapInArrow(encoded, T.StructType([*words.schema.fields, T.StructField("ids", T.BinaryType())]))


def _stored_words(folder: str, block: int) -> tuple[pa.Array, pa.Array]:
    """The words that are stored for a block of documents, and their ids."""
    where, inner = file_system(folder)
    files = where.get_file_info(fs.FileSelector(f"{inner}/block={block}", allow_not_found=True))
    words, ids = [pa.array([], pa.string())], [pa.array([], pa.binary())]
    for file in files:
        if file.base_name.endswith(".parquet"):
            with where.open_input_file(file.path) as source:
                table = pq.ParquetFile(source).read(["word", "ids"])
            words += table["word"].chunks
            ids += table["ids"].chunks
    return pa.concat_arrays(words), pa.concat_arrays(ids)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
           frequent: int = FREQUENT, decoded: bool = False) -> DataFrame:
    """Per document its ``key`` and ``ids``: the token ids of its text as packed little-endian 32-bit integers.

    The ids equal those of the tiktoken library without special tokens. A NULL or empty text has no ids, keys may be
    NULL or repeat, and every row gets its own result. Other columns are not read. ``docs`` is read three times. If its rows come
    in another order then, some words are encoded again, with the same ids. At most ``frequent`` words are broadcast. With
    ``decoded`` the result has ``data`` too, as ``decode`` gives it, without a second pass through Python.
    """
    spark = docs.sparkSession
    words = kept(encode_words(word_counts(docs, text).where("n > 1"), ranks), "words")
    common = (
        words.where(F.length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(frequent)
        .select("word", "ids").toArrow()
    )
    listed, listed_ids = (
        spark.sparkContext.broadcast(pa.concat_arrays([pa.array([], kind), *common[name].cast(kind).chunks]))
        for name, kind in (("word", pa.string()), ("ids", pa.binary()))
    )
    tokens = spark.sparkContext.broadcast(tuple(ranks.items()))
    block = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    numbered = docs.select(block.alias("block"), F.col(key).alias("key"), F.col(text).alias("text"))

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
        """Each batch with the numbers of all its words, where each text's begin and end, and the words beyond the frequent ones."""
        for batch in slices(batches, "text", _SLICE):
            parts, which, bounds, order = _parts(batch.column("text"))
            words, begins, sizes = _words(parts)
            distinct = words.dictionary_encode()
            known = pc.index_in(distinct.dictionary, value_set=listed.value)
            other = known.is_null().to_numpy(zero_copy_only=False)
            number = np.where(other, len(listed.value) + np.cumsum(other) - 1, known.fill_null(0).to_numpy())
            flat = number[distinct.indices.to_numpy()]
            of_part = sizes[which]
            ends = np.r_[0, np.cumsum(of_part)][bounds]
            yield batch.take(pa.array(order)), flat[_spread(begins[which], of_part)], ends, distinct.dictionary.filter(pa.array(other))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, names in numbers(batches):
            yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("block")[0], len(names)), names], ["block", "word"])

    folder = new_run_folder(spark, "block-words")
    (
        numbered.mapInArrow(others, "block long, word string").join(words.select("word", "ids"), "word")
        .repartition("block").write.partitionBy("block").parquet(folder)
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch, found, ends, names in numbers(batches):
            if batch.column("block")[0] != block:
                block = batch.column("block")[0]
                stored, stored_ids = _stored_words(folder, block.as_py())
            at = pc.index_in(names, value_set=stored)
            single = at.is_null()
            own_ids = pc.replace_with_mask(stored_ids.take(at), single, _packed_ids(names.filter(single), tokens))
            ids = pa.concat_arrays([listed_ids.value, own_ids, pa.array([bytes(4)], pa.binary())])  # the last keeps it from being empty
            sizes = pc.binary_length(ids).to_numpy() // 4
            begins, of_word = np.cumsum(sizes) - sizes, sizes[found]
            flat = np.frombuffer(ids.buffers()[2], "<u4")[_spread(begins[found], of_word)]
            bounds = np.r_[0, np.cumsum(of_word)][ends].tolist()
            out = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(out, pa.binary())], [key, "ids"])

    fields = [T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.BinaryType())]
    if not decoded:
        return numbered.mapInArrow(encoded, T.StructType(fields))
    decoder = _decoder(spark.sparkContext.broadcast({i: token for token, i in ranks.items()}), "ids")
    return numbered.mapInArrow(lambda batches: decoder(encoded(batches)), T.StructType([*fields, T.StructField("data", T.BinaryType())]))


def _decoder(table: Broadcast, ids: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``data``, the bytes of the packed ``ids``, to record batches."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = table.value.__getitem__
        for batch in batches:
            found = [None if v is None else b"".join(map(bytes_of, np.frombuffer(v, "<u4").tolist())) for v in batch.column(ids).to_pylist()]
            yield batch.append_column("data", pa.array(found, pa.binary()))

    return decoded


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with ``data``, the bytes that its packed ``ids`` stand for; NULL ids give NULL.

    The table of all tokens' bytes has a fixed size and is broadcast. An id that it lacks raises an error.
    """
    encoded = without(encoded, "data")
    table = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})
    return encoded.mapInArrow(_decoder(table, ids), T.StructType([*encoded.schema.fields, T.StructField("data", T.BinaryType())]))
