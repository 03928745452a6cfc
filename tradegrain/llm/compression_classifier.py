"""Score text quality with two zstandard dictionaries, one trained on good text and one on bad text.

A text compresses better with a dictionary trained on similar text. Its margin is the difference between the two
compressed sizes per input byte, and Platt scaling converts the margin to a probability (Platt, "Probabilistic
outputs for support vector machines", 1999). The calibration curve is fitted on out-of-fold features, because a
dictionary compresses its own training data better than unseen text.

Highly repetitive text gains nothing from either dictionary, so a margin near 0 does not mean the same for it as
for prose. The compression ratio is therefore included as a second feature.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.llm.draws import bounded_sample, uniform
from tradegrain.llm.text import (
    TextFunction,
    doc_id,
    apply_text_udf_with_setup,
    sanitized_text_column,
)
from tradegrain.sources.scratch import materialize, scratch_scope

# Training limits: labelled documents per fit and text chunks per dictionary.
MAX_LABELS = 20_000
MAX_CHUNKS = 16_000
CHUNK_BYTES = 256

DICTIONARY_BYTES = 2**17
_COMPRESSION_LEVEL = 3
_FOLDS = 5


@dataclass(frozen=True)
class CompressionClassifier:
    """A text quality classifier with two dictionaries of at most `DICTIONARY_BYTES` each.

    `curve` holds the calibration coefficients: margin weight, ratio weight and intercept.
    """

    good: bytes
    bad: bytes
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = MAX_LABELS,
        seed: int = 0,
    ) -> "CompressionClassifier":
        """Fit the classifier on a sample of `labels` (`doc_id`, and `label`: 1 for good, 0 for bad).

        Null or invalid labels are ignored, and repeated labels are deduplicated. If either class has no text,
        both dictionaries are empty. With no labels, every score is 0.5.
        """
        valid_labels = (
            labels.select(doc_id(), F.col("label").cast("int"))
            .filter("label IN (0, 1)")
            .distinct()
        )
        with scratch_scope(docs.sparkSession):
            sampled_labels = F.broadcast(bounded_sample(valid_labels, max_labels, seed))
            labelled = docs.select(doc_id(), sanitized_text_column()).join(
                sampled_labels, "doc_id"
            )
            # Assign folds by text so duplicates stay in the same fold.
            examples = materialize(
                labelled.withColumn(
                    "fold", (_FOLDS * uniform(seed, "text")).cast("int")
                )
            )
            samples = [
                _sample_chunks(examples.filter(f"label = {label}"), seed)
                for label in (1, 0)
            ]

            def compute_fold_features(fold: int) -> DataFrame:
                fold_model = cls(
                    *_build_dictionaries(
                        [sample.filter(pc.field("fold") != fold) for sample in samples]
                    )
                )
                return fold_model._measured(
                    examples.filter(f"fold = {fold}"), "doc_id", "label"
                )

            out_of_fold_features = materialize(
                reduce(DataFrame.union, map(compute_fold_features, range(_FOLDS)))
            )
            calibration = bounded_sample(
                out_of_fold_features, max_labels, seed
            ).toArrow()
        features = np.column_stack(
            [calibration["margin"], calibration["ratio"], np.ones(calibration.num_rows)]
        )
        return cls(
            *_build_dictionaries(samples),
            _fit_calibration_curve(features, calibration["label"].to_numpy()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `margin`, `ratio` and `score` (probability of good text), without a shuffle.

        Null or empty text has margin 0 and ratio 1. Long texts are not truncated, and identical texts get
        identical scores. Other columns are ignored. Empty input gives an empty result.
        """
        margin_weight, ratio_weight, intercept = self.curve
        log_odds = (
            margin_weight * F.col("margin") + ratio_weight * F.col("ratio") + intercept
        )
        return self._measured(docs, doc_id()).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )

    def _measured(
        self, docs: DataFrame, *passthrough_columns: Column | str
    ) -> DataFrame:
        dictionaries = self.good, self.bad

        def build_feature_fn() -> TextFunction:
            compressors = list(map(_create_compressor, dictionaries))

            def compute_features(texts: pa.Array) -> pa.Array:
                contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
                good_len, bad_len = (
                    np.array([len(c.compress(content)) for content in contents])
                    for c in compressors
                )
                raw_len = np.maximum(list(map(len, contents)), 1)
                features = {
                    "margin": (bad_len - good_len) / raw_len,
                    "ratio": np.minimum((good_len + bad_len) / (2 * raw_len), 1),
                }
                return pa.record_batch(features).to_struct_array()

            return compute_features

        features = apply_text_udf_with_setup(
            build_feature_fn, "struct<margin double, ratio double>"
        ).alias("sizes")
        return (
            docs.select(*passthrough_columns, features)
            .select("*", "sizes.*")
            .drop("sizes")
        )


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_dict_id=False,
        write_content_size=False,
    )


def _sample_chunks(examples: DataFrame, seed: int) -> pa.Table:
    contents = examples.filter("text <> ''").selectExpr(
        "doc_id", "fold", "binary(text) AS content"
    )
    starts = contents.selectExpr(
        "*", f"explode(sequence(1, length(content), {CHUNK_BYTES})) AS start"
    )
    chunks = starts.selectExpr(
        "doc_id", "fold", "start", f"substring(content, start, {CHUNK_BYTES}) AS chunk"
    )
    return bounded_sample(chunks, MAX_CHUNKS, seed).toArrow()


def _build_dictionaries(samples: list[pa.Table]) -> list[bytes]:
    """Build one compression dictionary per class.

    Both are sized for the class with less data, because a larger dictionary would compress any text better.
    """
    class_chunks = [sample["chunk"].to_pylist() for sample in samples]
    size = min(
        DICTIONARY_BYTES, *(sum(map(len, chunks)) // 4 for chunks in class_chunks)
    )
    if size < 16 * CHUNK_BYTES:
        return [b"".join(chunks)[: 4 * size] for chunks in class_chunks]
    return [
        zstandard.train_dictionary(
            size, chunks, k=256, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
        for chunks in class_chunks
    ]


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method. Label smoothing keeps weights finite for separable classes."""
    num_good = labels.sum()
    num_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(100):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (predicted * (1 - predicted)) @ features + 1e-9 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())
