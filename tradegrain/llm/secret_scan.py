"""Secret scanning with a random forest to filter out false positives.

Patterns alone cannot tell a key from a commit hash, a long word or a placeholder. Every long token and assigned
value is therefore a candidate, and a random forest trained on labelled findings classifies it by length, character
transitions, dictionary coverage, surrounding words and document path.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrain.errors import InputError
from tradegrain.llm.draws import bounded_sample
from tradegrain.llm.secret_candidates import (
    CANDIDATES_SCHEMA,
    ShapeFeatureExtractor,
    find_candidates,
)
from tradegrain.llm.text import (
    Batches,
    doc_id,
    map_texts,
    apply_text_udf,
    slice_by_bytes,
)
from tradegrain.sources.files import create_text_atomically, read_text
from tradegrain.sources.scratch import materialize, scratch_scope

# Maximum number of labelled findings used for training.
MAX_FINDINGS = 10_000
DICTIONARY_WORDS = 20_000

_MAX_CONTEXT_WORDS = 128
_COUNTING_SLICE_BYTES = 8 * 2**20


def find_frequent_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Build a dictionary of the most frequent words of 4 to 15 letters (a-z) across all documents."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
                word_counts = (
                    pc.ascii_split_whitespace(pc.ascii_lower(batch["text"][rows]))
                    .flatten()
                    .value_counts()
                )
                words, counts = word_counts.flatten()
                is_eligible = pc.match_substring_regex(words, "^[a-z]{4,15}$")
                yield pa.record_batch({"word": words, "n": counts}).filter(is_eligible)

    return _collect_top_words(map_texts(docs, count_words, "word string, n long"), size)


@dataclass(frozen=True)
class SecretScanner:
    dictionary: Sequence[str]
    forest: PipelineModel

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = MAX_FINDINGS,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on a sample of findings with `path`, `value`, the `before` and `after` context, and `is_secret`.

        Unlabelled findings are ignored, and other nulls are treated as empty strings. Both classes must be present.
        """
        labelled = findings.select(
            "path",
            "value",
            "before",
            "after",
            F.col("is_secret").cast("double").alias("label"),
        )
        with scratch_scope(findings.sparkSession):
            sample = bounded_sample(
                labelled.filter("label IS NOT NULL"), max_findings, seed
            )
            examples = materialize(
                _with_candidate_features(sample, dictionary).select(
                    "label", "shape", "clues"
                )
            )
            if examples.select("label").distinct().count() < 2:
                raise InputError(
                    "a secret scanner needs findings that are secrets and findings that are not"
                )
            vocab = _collect_top_words(
                examples.selectExpr("explode(clues) AS word", "1 AS n"),
                _MAX_CONTEXT_WORDS,
            ) or [""]
            stages = [
                CountVectorizerModel.from_vocabulary(
                    vocab, "clues", "known_clues", binary=True
                ),
                VectorAssembler(
                    inputCols=["shape", "known_clues"], outputCol="features"
                ),
                RandomForestClassifier(
                    numTrees=40,
                    maxDepth=12,
                    featureSubsetStrategy="onethird",
                    seed=seed,
                ),
            ]
            return cls(dictionary, Pipeline(stages=stages).fit(examples))

    def scan(
        self, docs: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per candidate: `doc_id`, `start` and `length` in characters, `probability` and `is_secret`.

        `path` names the column holding each document's source path. Candidate values are omitted so that the result
        is safe to share. No shuffle is required.

        Null or empty texts have no candidates, and long texts are not truncated. A null path adds no path features.
        `threshold` is inclusive. Duplicate rows produce duplicate candidates. Other columns are ignored. Empty input
        produces an empty result.
        """
        path_col = (F.col(path) if path else F.lit(None)).cast("string").alias("path")
        matches = docs.select(
            doc_id(),
            path_col,
            apply_text_udf(find_candidates, CANDIDATES_SCHEMA).alias("found"),
        )
        candidates = _with_candidate_features(
            matches.selectExpr("doc_id", "path", "inline(found)"), self.dictionary
        )
        scored = self.forest.transform(candidates).withColumn(
            "probability", vector_to_array("probability")[1]
        )
        is_secret = (F.col("probability") >= threshold).alias("is_secret")
        return scored.select(
            "doc_id",
            "start",
            F.length("value").alias("length"),
            "probability",
            is_secret,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.forest.save(f"{folder}/forest")
        create_text_atomically(
            spark, f"{folder}/dictionary.txt", "\n".join(self.dictionary)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretScanner":
        return cls(
            read_text(spark, f"{folder}/dictionary.txt").split(),
            PipelineModel.load(f"{folder}/forest"),
        )


def _collect_top_words(counts: DataFrame, size: int) -> list[str]:
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(size)
    )
    # Sorting the single partition left by the limit merges the per-task top-k on an executor instead of the driver.
    return top_words.sortWithinPartitions("word").toArrow()["word"].to_pylist()


def _with_candidate_features(
    candidates: DataFrame, dictionary: Sequence[str]
) -> DataFrame:
    """Add `shape`, the value's feature vector, and `clues`, the nearest context and path words prefixed by source."""

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = ShapeFeatureExtractor(dictionary)
        for values in batches:
            encoded = values.fill_null("").dictionary_encode()
            features = pa.array(
                map(extractor.measure, encoded.dictionary.to_pylist()),
                pa.list_(pa.float64()),
            )
            yield features.take(encoded.indices)

    shape = array_to_vector(F.arrow_udf(extract_features, "array<double>")("value"))
    shape_col = shape.alias(
        "shape",
        metadata={"ml_attr": {"num_attrs": len(ShapeFeatureExtractor([]).measure(""))}},
    )
    before = F.slice(F.reverse(_words("before")), 1, 3)
    after = F.slice(_words("after"), 1, 2)
    context_words = F.concat(
        _prefix_words(before, "<"),
        _prefix_words(after, ">"),
        _prefix_words(_words("path"), "/"),
    )
    return candidates.select("*", shape_col, context_words.alias("clues"))


def _words(column: str) -> Column:
    """Extract words from prose and from identifiers such as apiKey or API_KEY."""
    return F.regexp_extract_all(
        F.coalesce(column, F.lit("")), F.lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0
    )


def _prefix_words(words: Column, prefix: str) -> Column:
    return F.transform(words, lambda word: F.concat(F.lit(prefix), F.lower(word)))
