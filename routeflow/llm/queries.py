"""Corpus queries: each reads ``<data_dir>/<table>.parquet`` and runs one operator on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm import embedding_links, language, ngram_join, packing, quality_model, quality_rules, secret_scan, segment_sampling, token_counts, toxicity
from routeflow.session import scratch_dir
from routeflow.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(parts: int) -> Column:
    """A fixed share of the documents by checksum of their id, to hold rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    entries = quality_rules.ledger(quality_rules.measure(read(spark, data_dir, "documents")))
    base = quality_rules.policy_mask(1)
    return quality_rules.apply_policy(entries).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failure_bits").bitwiseAND(F.lit(base)) != 0).alias("base_failed"), "kept", "failure_bits",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, their digest, and all spans."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), token_counts.tokenizer_file(BYTE_BPE))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.where(fold(4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_model.fit(docs, labels.where(fold(5) != 0), metadata=("n_chars",))
    return quality_model.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with the labelled ones that speak for it; a quarter is held out of training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    index = toxicity.fit(docs, labels.where(fold(4) != 2))
    voters = F.transform("evidence", lambda e: F.concat_ws(":", e["id"], F.round(e["cosine"], 3), e["label"]))
    return toxicity.score(docs, index).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.array_join(voters, ",").alias("evidence"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings; the smallest id of a group is kept."""
    found = embedding_links.near_duplicates(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), token_counts.tokenizer_file(BYTE_BPE), end_token=2)
    path = scratch_dir(spark, "pieces")
    pieces.write.parquet(path)
    return packing.pack(spark.read.parquet(path))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"), words=3, percent=90)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document, with the digest of the text they decode to."""
    model = token_counts.tokenizer_file(PIECES)
    found = segment_sampling.sample_segmentations(read(spark, data_dir, "documents"), model)
    return segment_sampling.decode_segmentations(found, model).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
