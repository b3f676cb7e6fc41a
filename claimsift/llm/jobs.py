"""Corpus jobs over a folder of tables: each reads its tables, applies one operator and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.config import new_run_dir
from claimsift.llm import decontaminate, fill_middle, jaccard_join, line_dedup, packing, secrets, token_files, top_k, toxicity, url_filter, warc
from claimsift.llm.graph import saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the id, from which no label is ever learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.Model | None:
    return toxicity.learn(documents, table(spark, folder, "labels").where(~held_out()))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    hits = decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.hit_words")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return jaccard_join.near_duplicate_groups(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, scored by a model that has seen no label of the held-out fifth."""
    documents = table(spark, folder, "documents")
    scored = toxicity.score(documents.select("doc_id", "text"), toxicity_model(spark, documents, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.abusive", "toxicity.quoted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier one, and how many lines each lost."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"), removed="lines_removed")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archive records, read them back and report each page's payload and record."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(\d+)$", 1).try_cast("long")  # null for a page without an id
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "target_uri", "error")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by kind, with a checksum of the pattern matches."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "named")), 256).alias("base_sha256"), joined("secrets").alias("spans"))


#: Hosts and paths that pages may or may not come from.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether the URL rules let it pass."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token id files, read them back and report each document's place and checksum."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(table(spark, folder, "documents"), path, vocabulary())
    tokens = token_files.read_token_files(spark, path)
    return tokens.select(F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with checksums of the new text and of the one restored from it."""
    documents = fill_middle.rearrange(table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_middle.restored("rearranged.text", "rearranged.form")
    return documents.select("doc_id", F.col("rearranged.units").alias("n"), "rearranged.form", "rearranged.prefix_chars", "rearranged.middle_chars",
                            F.col("rearranged.sha256").alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner products."""
    vectors = saved(top_k.quantized(table(spark, folder, "embeddings")), "vectors")
    return top_k.top_k(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
