"""The operators with their production parameters, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    decontamination,
    filter_audit,
    mixture,
    nearest,
    ngram_join,
    repeats,
    secret_scan,
    shared_lines,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from tillscope.session import scratch_path, table_path

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Documents longer than this do not fit one training sequence.
SEQUENCE_TOKENS = 1024

#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a test item, and the items concerned."""
    found = decontamination.find_test_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the url rules for every page."""
    listed = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document in a byte-level vocabulary of 50,000 pieces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixture.mix_sources(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, their digest, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    of = lambda kind: F.filter("secret_spans", lambda s: s["kind_no"] == secret_scan.KINDS.index(kind))
    known = F.filter("secret_spans", lambda s: s["kind_no"] < secret_scan.KINDS.index("entropy"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secret_spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list the captures found in the archives, in the order of their urls.

    The pages carry no capture time, so all get the same.
    """
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path, "page_id", "url", "html", F.lit("2024-01-01").cast("timestamp"))
    captures = warc.capture_histories(warc.read_runs(spark, path))
    return captures.select(
        F.col("capture_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
        "range_no",
        "position",
    )


def held_out(document_id: str = "doc_id") -> Column:
    """A fixed third of all documents, whose labels no model learns from."""
    return F.crc32(F.col(document_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.train_on_labels(documents, _table(spark, tables_dir, "labels").filter(~held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "sentences",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus repeats."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word shingles."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), n=4, percent=85)


def lines_in_one_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when lines of three or more documents stay in the last of them only."""
    kept = shared_lines.drop_shared_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in all orders of applying them."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
