"""The corpus jobs against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from orderlake.llm import (
    corpus_queries, decontamination, language, licenses, mixing, quality, repeats, similarity_join, token_files, tokens, url_filter, warc,
)
from orderlake.llm.elias_fano import EliasFano, encode
from orderlake.llm.storage import arrow_name, kept, new_folder, numbered_rows

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, edited copies, repeated lines, a very long text, and odd ones; all invented for the tests."""
    base = prose(1, 300)
    words = base.split(" ")
    edited = " ".join([*words[:150], "changed", *words[151:]])
    out = [base, base, edited, prose(2, 300), "x y", "x y", "", None, " \n\t", "\n".join(["the same line here"] * 40), "é ü ß " * 30]
    out += [prose(3, 100) + " " + " ".join(words[:80]), prose(4, 30_000), "one", "DOES IT KEEP Case", "does it keep case"]
    return [(i, t, None, None if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(out)]


def word_list(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def all_pairs(texts: list[tuple], size: int, percent: int) -> dict[int, tuple]:
    """Brute force: per document its number of shingles, its class and its links."""
    sets = {}
    for i, text, *_ in texts:
        w = word_list(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = {a: [b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    label = {i: i for i in sets}
    while (new := {a: min([label[a], *(label[b] for b in links[a])]) for a in sets}) != label:
        label = new
    return {i: (len(sets[i]), label[i], len(links[i])) for i in sets}


def edited(text: str, rng: np.random.Generator, n: int) -> str:
    """``text`` with ``n`` words changed."""
    words = text.split(" ")
    for i in rng.choice(len(words), n, replace=False):
        words[i] = f"new{rng.integers(1 << 30)}"
    return " ".join(words)


def test_similar_documents_match_all_pairs(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    got = {r[0]: tuple(r)[1:] for r in similarity_join.similar_documents(docs, size=4, percent=85).collect()}
    assert got == all_pairs(texts, 4, 85)
    assert similarity_join.similar_documents(docs.where("false")).count() == 0


def test_large_families_are_compared_in_tiles(spark, monkeypatch):
    """Invented copies with 1 to 10 changed words of 120: some pairs are similar enough, most are just below, many are equal."""
    monkeypatch.setattr(similarity_join, "_TILE_SETS", 30)
    rng = np.random.default_rng(8)
    base, short = prose(31, 120), prose(32, 12)
    rows = [(i, edited(base, rng, 1 + i % 10)) for i in range(150)] + [(200 + i, edited(short, rng, i % 2)) for i in range(40)]
    got = {r[0]: tuple(r)[1:] for r in similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = all_pairs(rows, 5, 80)
    assert got == expected
    assert 1 < len({c for _, c, _ in expected.values()}) and max(n for *_, n in expected.values()) > 30


def test_similar_documents_without_ids_or_with_repeated_ones(spark):
    one, two = prose(41, 50), prose(42, 50)
    rows = [(None, one), (None, one + " end"), (5, one), (5, two), (None, two + " end"), (None, prose(43, 50))]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.n_links) for r in found) == Counter(
        [(None, 5, 2), (None, 5, 2), (5, 5, 2), (5, 5, 1), (None, 5, 1), (None, None, 0)]
    )


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    """Invented texts around one common passage; only the edited copies among them can be similar to another."""
    signed = []
    sign = similarity_join._signed
    monkeypatch.setattr(similarity_join, "_signed", lambda docs, *how: signed.append(docs.count()) or sign(docs, *how))
    rng, passage = np.random.default_rng(9), prose(51, 60)
    rows = [(i, f"{prose(100 + i, 70)} {passage} {prose(300 + i, 70)}") for i in range(60)]
    rows += [(100 + i, edited(rows[i][1], rng, 2)) for i in range(5)] + [(200 + i, rows[i][1]) for i in range(3, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5, "doc_id")
    got = {r[0]: tuple(r)[1:] for r in similarity_join.similar_documents(docs).collect()}
    assert got == all_pairs(rows, 5, 80)
    assert 10 <= signed[0] <= 20


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        for n in [*range(1, 70), 200, 1500]:
            whole = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            signed = set(similarity_join.signatures(whole, percent).tolist())
            for cut in range(n * (100 - percent) // 100 + 1):
                for added in {0, cut // 2, cut}:
                    part = np.unique(np.r_[rng.permutation(whole)[cut:], rng.integers(0, 1 << 63, added, dtype=np.uint64)])
                    if 100 * (n - cut) >= percent * (n + added):
                        assert signed & set(similarity_join.signatures(part, percent).tolist())


def test_work_folders_of_any_storage_resolve():
    names = {"s3a://b/x/y": "s3://b/x/y", "s3n://b/x": "s3://b/x", "hdfs://n:8020/x": "hdfs://n:8020/x", "/tmp/x": "/tmp/x", "file:/tmp/x": "file:///tmp/x"}
    assert {name: arrow_name(name) for name in names} == names


def test_repeats_match_all_windows(spark, texts):
    got = {r.doc_id: (r.n_removed, bytes(r.rest)) for r in repeats.remove_repeats(spark.createDataFrame(texts, DOCS)).collect()}
    data = {i: (t or "").encode() for i, t, *_ in texts}
    seen = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert got[i] == (gone.sum(), bytes(np.frombuffer(t, np.uint8)[~gone]))


def test_few_single_anchors_pass_the_table(spark):
    rng = np.random.default_rng(6)
    repeated, single = rng.integers(-(1 << 63), 1 << 63, (2, 30_000))
    table = repeats._table(spark.createDataFrame([(int(a),) for a in repeated], "anchor long"))
    assert repeats._is_set(table, repeated.view(np.uint64)).all()
    assert repeats._is_set(table, single.view(np.uint64)).mean() < 0.02


def test_maximal_repeats_report_all_occurrences():
    around = [(b"xa", b"repeatQ"), (b"ya", b"repeatR"), (b"zb", b"repeatQ")]
    found = {(left, right, tuple(sorted(members))) for left, right, members in repeats.maximal_repeats(around, 6)}
    assert found == {(0, 6, (0, 1, 2)), (0, 7, (0, 2))}


def test_measures_and_host_rates(spark, texts):
    measured = quality.text_measures(pa.array([t[1] for t in texts]))
    for k, (_, text, *_) in enumerate(texts):
        w = word_list(text)
        three = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        inside = {i + j for i in range(len(w) - 2) for j in range(3) if three[tuple(w[i : i + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if word_list(x)]
        expected = [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)]
        assert [int(m[k]) for m in measured] == expected
    good, bad = prose(7, 60), "too short"
    rows = [(i, good if i % 4 else bad, None, "mixed") for i in range(40)] + [(99, good, None, "bad")]
    rows += [(100 + i, bad, None, "bad") for i in range(60)] + [(200, good, None, None)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept[1] and kept[200] and not kept[0] and not kept[99]


def test_benchmark_passages_are_found_and_cut(spark):
    item, short = prose(11, 30), "just three words"
    rows = [(1, prose(12, 50) + "\n" + item.upper() + "! " + prose(13, 50)), (2, "so: Just, three words."), (3, None), (4, " ".join(item.split()[:12]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", item), ("a", item), ("c", short), ("d", None), ("e", "?")], "item_id string, text string")
    for block in (1_000_000, 100):  # one pass and several
        found = decontamination.find_passages(docs, benchmark, block=block).withColumn("n_hit", decontamination.n_hit())
        assert [(r.n_words, r.n_hit, r.hit_items) for r in found.orderBy("doc_id").collect()] == [
            (130, 30, ["a", "b"]), (4, 3, ["c"]), (0, 0, []), (12, 0, [])
        ]
    cut = decontamination.remove_passages(docs, benchmark).orderBy("doc_id").collect()
    assert cut[0].text == prose(12, 50) + "\n! " + prose(13, 50)
    assert cut[2].text is None


def test_elias_fano_round_trip():
    for values in ([], [5], [-3, -3, 0, 7, 1 << 40], list(range(0, 9000, 3)), [0] * 700 + [1 << 62]):
        coded = EliasFano(encode(np.array(values, np.int64)))
        assert coded.all().tolist() == values == [coded[i] for i in range(len(coded))]


def test_token_files_give_back_the_tokenizers_ids(spark, texts):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        rows = [*texts, (98, "It's NAÏVE <|endoftext|> a\x1cb 漢字 Ça×2", None, None)]
        got = token_files.tokenize(spark.createDataFrame(rows, DOCS), path, end_id=2).orderBy("doc_id").collect()
        tokenizer, start = Tokenizer.from_file(path), 0
        for row, (key, text, *_) in zip(got, rows, strict=True):
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)


def test_words_with_any_latin_letter_get_the_tokenizers_ids():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert encoder.wordwise
    made_up = [w for c in map(chr, range(0x21, 0x250)) for w in (f"{c}liyev", f"al{c}yev", f"ALI{c}", c)]
    expected = [encoder.packed([*e.ids, 2]) for e in encoder.tokenizer.encode_batch(made_up, add_special_tokens=False)]
    assert [w for w, got, ids in zip(made_up, encoder(made_up), expected, strict=True) if got != ids] == []


def test_spellings_of_a_word_share_their_pieces():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    made_up = ["Straße straße, STRAßE. it's", None, "\n(Straße) it's,  IT'S", ""]
    expected = encoder.tokenizer.encode_batch([text or "" for text in made_up], add_special_tokens=False)
    assert encoder(made_up) == [encoder.packed([*e.ids, 2]) for e in expected]
    assert encoder.known.keys() - {"\n"} == {"straße", "it", "'s", ",", ".", "(", ")"}  # not every spelling


def test_words_that_do_not_occur_again_are_forgotten():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, remembered=100)
    for seed in range(20):
        made_up = ["again and again " + prose(seed, 60)]
        expected = encoder.tokenizer.encode(made_up[0], add_special_tokens=False).ids
        assert encoder(made_up) == [encoder.packed([*expected, 2])]
        assert "again" in encoder.known
    assert len(encoder.known) + len(encoder.older) < 500  # of 1200 words


def test_numbered_rows_are_chosen_by_bitmaps(spark):
    rows = kept(spark.range(0, 100_000, 1, 3).select(F.monotonically_increasing_id().alias("row"), "id"), "rows")
    some = rows.where("id % 7 = 0 or id between 33000 and 34000").select("row")
    expected = [i for i in range(100_000) if i % 7 == 0 or 33000 <= i <= 34000]
    for most in (20_000, 1):
        assert [r.id for r in numbered_rows(rows, some.union(some), "row", most).select("id").orderBy("id").collect()] == expected
    assert numbered_rows(rows, some.limit(0), "row").count() == 0


def test_archives_read_back_through_the_index(spark):
    page = "<p>" + "é" * 600
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "x\r\ny", page)]
    folder = new_folder(spark, "warc")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(warc.with_revisits(pages), folder)
    got = {r.key: r for r in warc.read_records(index, folder).collect()}
    for key, _, html in rows:
        body = (html or "").encode()
        revisit = key in (1, 2)
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (got[key].record_type, got[key].refers_to) == (("revisit", 6) if revisit else ("response", None))
        assert got[key].payload == (None if revisit else body)
    assert warc.read_records(index.where("key = 3"), folder).count() == 1


def test_filter_cascade_is_exact(spark):
    universe = spark.range(5000).selectExpr("concat('h', id) as key")
    listed = universe.where("key like '%7'")
    levels = url_filter.cascade(universe, listed)
    found = universe.where(url_filter.is_listed(levels, "key"))
    assert len(levels) > 1
    assert found.exceptAll(listed).count() == 0 == listed.exceptAll(found).count()
    nothing = url_filter.cascade(universe, listed.where("false"))
    assert universe.where(url_filter.is_listed(nothing, "key")).count() == 0


def test_url_rules(spark):
    urls = {
        "http://Example.COM/en/1": "example.com/en/", "https://www.example.com/en/x?y": "www.example.com/en/", "http://a.com/q": "com/",
        "http://a.net/es/": "net/es/", "http://net/fr/1": "net/fr/", "http://subnet/fr/": None, "no url": None, "http://com": None,
    }
    pages = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    got = url_filter.judge_urls(pages, corpus_queries.URL_RULES, spark.createDataFrame([("subnet",)], "key string")).collect()
    assert {r.url: r.rule for r in got} == {**urls, None: None}
    assert [r.verdict for r in got if r.url == "http://subnet/fr/"] == ["block"]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), None, None if i % 10 == 0 else "big" if i % 3 else "small") for i in range(600)] + [(601, None, None, "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mix(docs)
    totals = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size")).collect()
    for r in totals:
        assert abs(r.taken - r.target) <= 1 and r.taken <= 3 * r.size
    assert abs(sum(r.target for r in totals) - sum(r["size"] for r in totals)) < 1
    made = mixing.mixed_documents(docs, plan).groupBy("doc_id").agg(F.sum(mixing.n_words()).alias("n"))
    assert made.join(plan.where("taken > 0"), "doc_id", "full").where("not n <=> taken").count() == 0


def test_license_notices(spark):
    rows = [(1, prose(1, 90) + "\nReleased under the MIT License. " + prose(2, 9)), (2, "licensed under the GNU General Public License, version 3"),
            (3, None), (4, "MIT"), (5, prose(3, 50)), (6, dict(licenses.TEMPLATES[3:4])["MIT"].upper())]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), licenses.templates(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "GPL-3.0"), (6, "MIT")}


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcdeé", "bb": "nopqrs"}
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        name = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(rng.choice(list(alphabets[name]), 4)) for _ in range(rng.integers(3, 90))), name, None))
    docs = spark.createDataFrame([*rows, (300, None, "aa", None), (301, "12 !", None, None), (302, "", None, None)], DOCS)
    network = language.train(docs, use=F.col("doc_id") % 4 != 2)
    got = {r.doc_id: r for r in language.identify(docs, network).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([got[i].lang_pred == name for i, _, name, _ in held_out]) > 0.95
    assert {got[i].lang_pred for i in (300, 301, 302)} == {"und"}
    assert language.train(docs.where("false")) is None


def test_windows_of_words_stay_in_their_text():
    words = tokens.words(*tokens.flat(pa.array(["a b", None, "c", "", "a b"])))
    assert words.first.tolist() == [0, 2, 2, 3, 3, 5]
    assert words.complete(2).tolist() == [True, False, False, True, False]
    assert words.windows(2)[0] == words.windows(2)[3]


def test_standard_headers_and_full_texts_name_their_license(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; "
    gnu += "either version {} of the License, or (at your option) any later version."
    headers = {
        "GPL-2.0": gnu.format("General", "2"), "GPL-3.0": gnu.format("General", "3"), "AGPL-3.0": gnu.format("Affero General", "3"),
        "LGPL-2.0": gnu.format("Library General", "2"), "LGPL-2.1": gnu.format("Lesser General", "2.1"), "LGPL-3.0": gnu.format("Lesser General", "3"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    }
    known = licenses.templates(spark)
    texts = [*headers.items(), *((r.license, r.text) for r in known.collect() if len(r.text) > 600)]
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "Apache-2.0"} <= {name for name, _ in texts[len(headers):]}
    docs = spark.createDataFrame([(i, f"{prose(i, 40)} {text} {prose(-i + 99, 40)}") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.scan(docs, known).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(texts)}
