"""The corpus jobs with their production settings, as functions of (spark, folder of the exported tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    byte_pairs, decontamination, filter_audit, language, licenses, mixing, quality, repeats, similarity_join, token_files,
    url_filter, warc,
)
from orderlake.llm.storage import new_folder

#: What a URL's host and path decide before the blocklist is asked.
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
#: Parts of host names that put a host on the blocklist.
BLOCKED_TERMS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether its own rules and its host's record keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    judged = quality.judge(docs)
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "source", "host_rate")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and benchmark items inside 13-word benchmark windows."""
    found = decontamination.find_passages(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's links to documents that share 85 percent of their four-word shingles, and the class that these form."""
    return similarity_join.similar_documents(table(spark, folder, "documents"), size=4, percent=85)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, then returns each record as read back through the index."""
    archive = new_folder(spark, "warc")
    index = warc.write_archives(warc.with_revisits(table(spark, folder, "pages")), archive)
    records = warc.read_records(index, archive, payloads=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_store(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes every document's token ids to files and returns where each document lies in them.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.tokenize(table(spark, folder, "documents"), path, end_id=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by URL rules and host blocklist."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_with_terms(pages, BLOCKED_TERMS)).drop("url")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every license whose notice or text a document holds."""
    return licenses.scan(table(spark, folder, "documents"), licenses.templates(spark))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.train(docs, use=~held_out)
    return language.identify(docs.drop("lang"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur more than once."""
    left = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def byte_pair_ids(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document's token ids, as their number and digest, and the digest of what they decode to.

    ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    tokens = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode(table(spark, folder, "documents"), tokens, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """What five text filters remove in every order, per language; the files of documents pass in ``batches`` parts."""
    stored = table(spark, folder, "documents")
    stream = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", -(-len(stored.inputFiles()) // batches))
    # a pattern, as streams take no plain path of a single file
    docs, labels = stream.parquet(f"{folder}/[d]ocuments.parquet"), table(spark, folder, "labels")
    counts = filter_audit.count_failures(docs, labels, states=200 + stored.count() // 500)
    return filter_audit.audit(counts)
