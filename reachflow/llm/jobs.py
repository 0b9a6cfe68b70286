"""Corpus jobs over a folder of parquet tables: ``job(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.llm import (
    bpe,
    decontamination,
    language_model,
    near_duplicates,
    packing,
    piece_counts,
    quality_classifier,
    quality_rules,
    ranked_search,
    url_filter,
    vector_codes,
    warc,
)

#: (rule, action) of hosts and paths.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Hosts with one of these words are blocked unless a list is given.
BLOCKED_WORDS = ("spam", "pills", "casino", "porn", "warez", "adult", "-bets", "ads-")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold of each document, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, source_dir, "documents"))


def judge_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the rules' verdict for every document."""
    return quality_rules.quality_verdicts(_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(f"verdict.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "verdict.base_failed",
        "verdict.kept",
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one stays."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which."""
    docs, benchmark = _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    items = F.col("overlap.items")
    return decontamination.benchmark_matches(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def judge_urls(spark: SparkSession, source_dir: str, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Rule and verdict for the URL of every page.

    Where no rule fits, pages of ``blocked_hosts`` (column ``host``) are
    blocked; without such a list, those of hosts with a telling name.
    """
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    if blocked_hosts is None:
        hosts = url_filter.with_host_and_path(pages).select("host").distinct()
        blocked_hosts = hosts.where(F.col("host").rlike("|".join(BLOCKED_WORDS)))
    return url_filter.url_verdicts(pages, rules, blocked_hosts).select("page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as a WARC record and report what the archives hold."""
    return warc.archived_pages(_table(spark, source_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = _fold(3) == 1
    model = quality_classifier.fit_rules(docs, labels.where(~held_out))
    return quality_classifier.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "quality.score", "quality.predicted"
    )


def count_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return piece_counts.piece_counts(_table(spark, source_dir, "documents"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under models of four fifths of the corpus."""
    docs = _table(spark, source_dir, "documents")
    held_out = _fold(5) == 1
    scores = language_model.language_scores(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = _table(spark, source_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("coded"))
    decimals = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimals.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def compress_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every vector, and the errors summed over its label."""
    codes = vector_codes.vector_codes(_table(spark, source_dir, "embeddings")).select(
        "row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error", "codebooks_sha256"
    )
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by its words."""
    return ranked_search.best_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
