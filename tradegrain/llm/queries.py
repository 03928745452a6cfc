"""Corpus jobs configured with production parameters, reading their tables from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrain.llm import (
    decontamination,
    jaccard_join,
    language_model,
    mixing,
    packing,
    quality_rules,
    sharding,
)
from tradegrain.llm.compression_classifier import CompressionClassifier
from tradegrain.llm.secret_scan import SecretScanner, find_frequent_words
from tradegrain.llm.tokens import Vocabulary, count_tokens
from tradegrain.sources.tables import read_parquet, table_location

TOKEN_LIMIT = 512
MIN_GOOD_SCORE = 0.3
SHARD_WEIGHTS = (1.0,) * 8
MIXTURE = mixing.Mixture(mixing.cycled_weights((3, 1, 2)), budget=1.5, max_epochs=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_parquet(spark, table_location(data_dir, name))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. A null id belongs to no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), training=~in_fold(7, 2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(read_corpus_table(spark, data_dir), Vocabulary.from_file())
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_whole",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, plus its assignment if one more shard were added."""
    content = "binary(coalesce(text, ''))"
    entries = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        f"octet_length({content}) + 1L AS size",
        f"crc32({content}) AS text_crc32",
    )
    shard_after_resize = sharding.rendezvous_shard(
        F.col("doc_id"), (*SHARD_WEIGHTS, 1.0)
    )
    return sharding.assign_shards(entries, SHARD_WEIGHTS).select(
        *entries.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def secret_candidates(
    spark: SparkSession, data_dir: str, findings: DataFrame | None = None
) -> DataFrame:
    """Find candidate secrets and score them with a forest trained on labelled findings, by default from `data_dir`."""
    docs = read_corpus_table(spark, data_dir)
    findings = (
        read_corpus_table(spark, data_dir, "findings") if findings is None else findings
    )
    return SecretScanner.fit(findings, find_frequent_words(docs)).scan(
        docs, path="source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-rule statistics, pass/fail result and cleaned text size in bytes."""
    results = quality_rules.evaluate_documents(read_corpus_table(spark, data_dir))
    return results.withColumn(
        "clean_bytes", F.octet_length("clean_text").cast("long")
    ).drop("clean_text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = (
        CompressionClassifier.fit(docs, labels)
        .score(docs)
        .withColumn("held_out", held_out)
    )
    return scores.selectExpr(
        "doc_id",
        "held_out",
        "score",
        f"int(score >= {MIN_GOOD_SCORE}D) AS predicted",
        "margin",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report its closest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )
    closest = "get(matches, int(array_position(matches.similarity, array_max(matches.similarity))) - 1) AS closest"
    summary = contamination.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        closest,
    )
    return summary.select("doc_id", "contaminated", "n_items", "closest.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return packing.pack_documents(
        read_corpus_table(spark, data_dir), Vocabulary.from_file()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and the number of documents it links to."""
    return jaccard_join.cluster_near_duplicates(read_corpus_table(spark, data_dir))
