"""Token files: the ids of many documents in one array, with Elias-Fano coded document boundaries.

A file holds the ids of its documents one after another, little-endian and as
narrow as the vocabulary allows, then the documents' ends and keys as Elias-Fano
sequences, then a fixed trailer that tells where these begin. A reader thus finds any
document's ids with two lookups and one read. Files follow each other in
ascending order of the keys.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm import tokens
from orderlake.llm.elias_fano import EliasFano, encode
from orderlake.llm.storage import file_system, kept, new_folder

_MAGIC = b"IDSEF001"
_TRAILER = "<BQQQQ8s"  # bytes of an id, ids, documents without a key, begin and length of the ends, magic
#: Words after which a task's process begins to forget those that didn't occur again.
_REMEMBERED = 250_000
#: How a tokenizer must split texts so that it can be asked word by word: no token then crosses white space.
_WORDWISE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Printable ASCII and Latin letters need no other preparation than lower case, unless that lies outside this range.
_LATIN = [c for c in map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x250)]) if len(c.lower()) == 1 and c.lower() < "\u0250"]
_LATIN_WORD = f"^[{''.join(map(re.escape, _LATIN))}]*$"
_LETTERS = "^[a-z\u00df-\u00f6\u00f8-\u024f]+$"
#: The same split for lower-case words of these characters, each with a line end after it.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u024f]+|[0-9]|\n|[^a-z0-9\u00df-\u00f6\u00f8-\u024f\n]+")


class Encoder:
    """Turns texts into packed ids.

    If the tokenizer works word by word, each distinct word of the texts is looked at once, and the ids of its pieces are
    remembered. Most distinct pieces of a large corpus occur once, so those that don't occur again while ``remembered``
    others come are forgotten.
    """

    def __init__(self, path: str, end_id: int, remembered: int = _REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = self.packed([end_id])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        split = json.dumps(_WORDWISE) in (parts := self.tokenizer.to_str())
        self.wordwise = split and all(f'"type":"{kind}"' in parts for kind in ("NFC", "Lowercase", "ByteLevel", "BPE"))
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.to_bytes = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in _LATIN if not c.isascii()}
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id; None counts as empty."""
        if not self.wordwise:
            found = self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
            return [self.packed(f.ids) + self.end for f in found]
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        lines = pc.replace_substring(pa.array([t or "" for t in texts], pa.large_string()), "\n", " ")
        split = pc.split_pattern(lines, " ")
        words = split.values.dictionary_encode()
        ids = pa.concat_arrays([self.words(words.dictionary), pa.array([self.end], pa.large_binary())])
        ends = split.offsets.to_numpy()[1:]
        which = np.insert(words.indices.to_numpy(), ends, len(ids) - 1)  # the end id follows each text's last word
        coded = ids.take(pa.array(which))
        _, offsets, data = coded.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.r_[0, ends + np.arange(1, len(ends) + 1)]].tolist()
        data = memoryview(data)
        return [bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])]

    def words(self, words: pa.Array) -> pa.Array:
        """The ids of each of these distinct words."""
        latin = pc.match_substring_regex(words, _LATIN_WORD)
        for special in self.special:
            latin = pc.and_not(latin, pc.match_substring(words, special))
        lower = pc.utf8_lower(words.filter(latin))
        single = pc.match_substring_regex(lower, _LETTERS)
        pieces = _PIECES.findall("\n".join([*lower.filter(pc.invert(single)).to_numpy(zero_copy_only=False), ""]))
        several = self.recalled(pieces, self.pieces)
        sizes = np.fromiter(map(len, several), np.int64, len(several))
        bounds = np.r_[0, np.cumsum(sizes)[sizes == 0]]  # only line ends have no ids
        kinds = np.full(len(words), 2)
        kinds[latin.to_numpy(zero_copy_only=False)] = single.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([
            pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(several))]),
            pa.array(self.recalled(lower.filter(single).to_numpy(zero_copy_only=False).tolist(), self.pieces), pa.large_binary()),
            pa.array(self.recalled(words.filter(pc.invert(latin)).to_numpy(zero_copy_only=False).tolist(), self.others), pa.large_binary()),
        ]).take(pa.array(np.argsort(np.argsort(kinds, kind="stable"))))

    def recalled(self, words: list[str], encode: Callable[[list[str]], Iterable[list[int]]]) -> list[bytes]:
        """The ids of each word, from ``encode`` for those that aren't remembered."""
        new = []
        for word in set(words).difference(self.known):
            if (packed := self.older.get(word)) is None:
                new.append(word)
            else:
                self.known[word] = packed
        ids, ends = [], [0]
        for found in encode(new):
            ids += found
            ends.append(len(ids) * self.dtype.itemsize)
        packed = self.packed(ids)
        self.known.update(zip(new, (packed[a:b] for a, b in pairwise(ends))))
        return list(map(self.known.__getitem__, words))

    def pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        """The ids of pieces that the tokenizer would not split further; a line end has none."""
        split = self.tokenizer.model.tokenize
        for piece in pieces:
            plain = piece if piece.isascii() else piece.translate(self.to_bytes)
            yield [] if piece == "\n" else [t.id for t in split(plain)]

    def others(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of words that need the whole tokenizer."""
        return (found.ids for found in self.tokenizer.encode_batch(words, add_special_tokens=False))


@lru_cache(maxsize=2)
def _encoder(path: str, end_id: int) -> Encoder:
    """The encoder that a task's process keeps for its next tasks."""
    return Encoder(path, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Writes the documents in ascending order of ``key`` (an integer) and returns one row per file.

    The rows (``file``, ``number``, ``ids``, ``start`` = ids in all files before) name the files that
    count: one that a failed task leaves is in no row. A NULL text has the end id alone; NULL keys come first.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, inner = file_system(folder)
        encoder = _encoder(tokenizer, end_id)
        number = TaskContext.get().partitionId()
        name = f"ids-{number:06d}-{uuid.uuid4().hex[:8]}.bin"
        keys, sizes = [], []
        with where.open_output_stream(f"{inner}/{name}") as out:
            for batch in tokens.slices(batches, "text"):
                coded = encoder(batch.column("text").to_pylist())
                keys.append(batch.column("key"))
                sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)) // encoder.dtype.itemsize)
                out.write(b"".join(coded))
            if not keys:
                return
            column = pa.chunked_array(keys)
            ends = np.cumsum(np.concatenate(sizes))
            coded_ends, coded_keys = encode(ends), encode(column.drop_null().to_numpy())
            begin = int(ends[-1]) * encoder.dtype.itemsize
            out.write(coded_ends + coded_keys)
            out.write(struct.pack(_TRAILER, encoder.dtype.itemsize, int(ends[-1]), column.null_count, begin, len(coded_ends), _MAGIC))
        yield pa.RecordBatch.from_pylist([{"file": name, "number": number, "ids": int(ends[-1])}])

    ordered = docs.repartitionByRange("key").sortWithinPartitions("key")
    files = kept(ordered.mapInArrow(write, "file string, number long, ids long"), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file only
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


@dataclass
class TokenFile:
    """One token file, opened at its end."""

    source: pa.NativeFile

    def __post_init__(self) -> None:
        end = self.source.size() - struct.calcsize(_TRAILER)
        self.width, self.ids, self.unkeyed, self.begin, length, magic = struct.unpack(
            _TRAILER, self.source.read_at(struct.calcsize(_TRAILER), end)
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        index = self.source.read_at(end - self.begin, self.begin)
        self.ends, self.keys = EliasFano(index[:length]), EliasFano(index[length:])

    def __len__(self) -> int:
        return len(self.ends)

    def key(self, i: int) -> int | None:
        return None if i < self.unkeyed else self.keys[i - self.unkeyed]

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's document ``i``."""
        return self.between(self.ends[i - 1] if i else 0, self.ends[i])

    def between(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def read_token_files(files: DataFrame, folder: str, block: int = 1 << 20) -> DataFrame:
    """One row per document of the files: ``key``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, inner = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with where.open_input_file(f"{inner}/{row['file']}") as source:
                    yield from documents(TokenFile(source), row["start"])

    def documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        ends = np.concatenate([[0], file.ends.all()])
        keys = [None] * file.unkeyed + file.keys.all().tolist()
        at = 0
        while at < len(file):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + block, "right")) - 1)
            ids = file.between(int(ends[at]), int(ends[to])).astype("<u4")
            cut = (ends[at : to + 1] - ends[at]).tolist()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cut, cut[1:])]
            columns = [pa.array(keys[at:to], pa.int64()), pa.array(ends[at:to] + start), pa.array(np.diff(ends[at : to + 1])), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids_crc32"])
            at = to

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes token files to a new shared folder and returns the documents as read back from them."""
    folder = new_folder(docs.sparkSession, "ids")
    files = write_token_files(docs, folder, tokenizer, end_id, key, text)
    return read_token_files(files, folder).withColumnRenamed("key", key)
