"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns.
Handling of nulls, duplicates, long texts and empty input is defined by the job that each stage calls.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrain.llm.decontamination import drop_contaminated
from tradegrain.llm.jaccard_join import drop_near_duplicates
from tradegrain.llm.mixing import mix_documents
from tradegrain.llm.packing import pack_documents, write_sequences
from tradegrain.llm.quality_rules import clean_documents
from tradegrain.llm.queries import MIXTURE, read_corpus_table
from tradegrain.llm.tokens import Vocabulary
from tradegrain.session import build_session
from tradegrain.sources.scratch import materialize, scratch_scope


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, and recompute `n_chars` if present."""
    cleaned = clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, dropping or repeating documents as needed."""
    return mix_documents(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences."""
    return pack_documents(docs, Vocabulary.from_file())


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return packed sequences for the documents in `sf_dir`. Results are materialized between stages."""
    *upstream_stages, (_, last_stage) = STAGES
    return last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `stages` and return the materialized result. Each intermediate result is deleted once the next is written."""
    if not stages:
        return read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, last_stage) = stages
    with scratch_scope(spark) as materialize_result:
        return materialize_result(
            last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed sequences")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        write_sequences(run(spark, args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
