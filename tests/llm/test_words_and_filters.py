"""Byte-pair encoding, spelling variants and the filter audit against the tokenizer and brute force, on made-up texts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from orderlake.llm import byte_pairs, filter_audit, spelling
from orderlake.llm.storage import new_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: Invented texts with every kind of white space, other scripts, emoji, contractions and odd characters.
TEXTS = [
    "It's  the\n\n same  old   story, isn't it?", " leading and trailing ", "  ", " \n x", "x \n", "\t a b  c d", "a\x1cb \x1cc", "", None,
    "Ünïcödé 漢字 кириллица 12345 ½ ²", "👩‍👩‍👧 é <|endoftext|>", "word " * 3000 + "end", "a" * 5000, "it's it's 'S 's", "the same text", "the same text",
]


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark):
    ranks = byte_pairs.read_ranks(RANKS)
    tokenizer = byte_pairs._encoding(tuple(ranks.items()))
    rows = [(None if i % 7 == 3 else i // 2, text, 1, "x") for i, text in enumerate(TEXTS)]  # missing and repeated keys
    docs = spark.createDataFrame(rows, "id long, body string, row int, ids string")
    for frequent in (3, 1 << 18):  # most words sent to the stored table, and none
        found = byte_pairs.decode(byte_pairs.encode(docs, ranks, "id", "body", frequent), ranks).collect()
        got = Counter((r.id, np.frombuffer(r.ids, "<u4").tobytes(), bytes(r.data)) for r in found)
        assert got == Counter(
            (key, np.array(tokenizer.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode()) for key, text, *_ in rows
        )
    both = byte_pairs.encode(docs, ranks, "id", "body", decoded=True)
    assert both.exceptAll(byte_pairs.decode(both, ranks)).isEmpty() and both.columns == ["id", "ids", "data"]
    assert byte_pairs.encode(docs.where("false"), ranks, "id", "body").count() == 0


def test_words_are_those_of_the_pattern():
    rng = np.random.default_rng(5)
    signs = list("aeté漢1½,'s!\u0301👩  \n\t\r\x1c\x85\xa0\u3000")  # made-up texts of letters, marks and white space
    texts = ["".join(rng.choice(signs, rng.integers(0, 12))) for _ in range(5000)]
    parts, which, bounds, order = byte_pairs._parts(pa.array(texts))
    words, begins, sizes = byte_pairs._words(parts)
    found = words.take(pa.array(byte_pairs._spread(begins[which], sizes[which]))).to_pylist()
    ends = np.r_[0, np.cumsum(sizes[which])][bounds].tolist()
    assert [found[a:b] for a, b in zip(ends, ends[1:])] == [regex.findall(byte_pairs.PATTERN, texts[i]) for i in order]


def test_encoding_shuffles_words_but_no_documents(spark, monkeypatch):
    ranks = byte_pairs.read_ranks(RANKS)
    monkeypatch.setattr(byte_pairs, "_BLOCK_BITS", 1)  # several blocks in each partition
    docs = spark.createDataFrame([(i, f"word{i % 7} word{i % 5} only{i}x") for i in range(40)], "doc_id long, text string").coalesce(2)
    found = byte_pairs.encode(docs, ranks, frequent=2, decoded=True)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.doc_id, r.data.decode()) for r in found.collect()} == {tuple(r) for r in docs.collect()}


def edits(word: str) -> set[str]:
    """Every word over the test's letters that one edit makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    letters = "abcé"
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def test_variants_match_all_edits(spark):
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("abcé"), rng.integers(4, 7))): int(10 ** rng.uniform(0, 2.5)) for _ in range(400)}
    counts |= {"aaaaaaa": 2, "aaaaaaab": 20, "aaaaaaabb": 200}
    runs = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    words = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    near = {w: edits(w) & words.keys() for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = {tuple(r) for r in spelling.variants(runs, least_length=4).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(form.get(f) for f in form.values())  # some words are two steps from their root
    assert spelling.variants(runs.where("false")).count() == 0


def test_near_pairs_of_a_block_beyond_one_tile():
    a, b = spelling.near_pairs([f"{i:04}" for i in range(3000)], np.arange(3000))
    assert len(a) == 3000 * (2 + 9 + 9 + 9) // 2 and (a < b).all()


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Çà va-BIEN x2y ÉTÉ漢été"), (2, None), (None, "ab")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.letter_runs(docs).collect()} == {
        (1, "Çà"), (1, "va"), (1, "bien"), (1, "x"), (1, "y"), (1, "ÉtÉ"), (1, "été"), (None, "ab")
    }


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
    }
    return {name for name, test in tests.items() if test}


@pytest.fixture(scope="module")
def audited() -> list[tuple]:
    """Invented documents, a third of them copies of one text; ids fall as well as rise from file to file."""
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long.upper(), "$ " * 150, "short", "", None, long + " é#", "SHORT É"]
    rng = np.random.default_rng(4)
    keys = rng.permutation(90).tolist()
    return [(k, long if i % 3 == 0 else texts[i % len(texts)], [None, "en", "fr"][k % 3], "extra") for i, k in enumerate(keys)]


def test_audit_matches_every_order_applied_in_turn(spark, audited):
    folder = new_folder(spark, "made-up")
    for i in range(3):
        spark.createDataFrame(audited[30 * i : 30 * i + 30], "doc_id long, text string, lang string, part string").coalesce(1).write.mode("append").parquet(folder)
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0)) for k in range(0, 90, 3)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema("doc_id long, text string, lang string, part string").option("maxFilesPerTrigger", 1).parquet(folder)
    got = filter_audit.audit(filter_audit.count_failures(stream, labels, states=5)).collect()

    first = {}
    for key, text, *_ in audited:
        first[text or ""] = min(key, first.get(text or "", key))
    rows = defaultdict(list)
    for key, text, lang, _ in audited:
        fails = failed(text or "") | ({"E"} if first[text or ""] < key else set())
        rows[lang or ""].append((fails, key % 3 == 0 and key % 2 == 1, key % 3 == 0 and key % 5 == 0))
    expected, shares = {}, Counter()
    for part, all_rows in rows.items():
        for order in permutations("ABCDE"):
            left = all_rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shares[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in r[0] for r in all_rows) - len(gone), sum(r[0] == {name} for r in all_rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone),
                )
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == expected
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def test_audit_of_no_documents_is_empty(spark):
    folder = new_folder(spark, "made-up")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.mode("append").parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema("doc_id long, text string, lang string").parquet(folder)
    assert filter_audit.audit(filter_audit.count_failures(stream, labels)).count() == 0
