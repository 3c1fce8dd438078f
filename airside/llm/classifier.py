"""A linear softmax classifier over averaged subword embeddings (Joulin et al., "Bag of tricks for efficient text
classification", 2017). Training uses stochastic gradient descent on a bounded sample; inference runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, xxhash64

from airside.llm.expressions import text_or_empty
from airside.llm.subwords import Subwords
from airside.llm.words import apply_text_udf, slice_by_bytes
from airside.operators.skew import with_group_totals
from airside.sources.scratch import steps

# Each character produces several n-grams, so these slices are smaller than those used for word-level processing.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``max_rows`` untruncated texts and ``max_bytes`` in total.

    Small samples are trained for more than ``epochs`` epochs, to reach about ``min_steps`` updates.
    """

    max_rows: int = 10_000
    max_bytes: int = 12 << 20
    dimensions: int = 16
    epochs: int = 3
    min_steps: int = 5000
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling plus length-based shrinkage, which halves the logits at ``half_trust_words`` words."""

    temperature: float = 1.0
    half_trust_words: float = 0.0

    def probabilities(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the calibrated class probabilities for each text."""
        length_weight = n_words / np.maximum(n_words + self.half_trust_words, 1)
        return _softmax(logits * (length_weight / self.temperature)[:, None])


@dataclass(frozen=True)
class Classifier:
    """A trained text classifier. ``embeddings`` has shape (dimensions, buckets), regardless of corpus size."""

    classes: list
    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration = Calibration()

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and word counts for one or more in-memory texts."""
        chunks = slice_by_bytes(pa.array(texts, pa.string()), _SLICE_BYTES)
        mean_embeddings, n_words = zip(
            *[self.subwords.averages(chunk, self.embeddings) for chunk in chunks]
        )
        return np.concatenate(mean_embeddings) @ self.output, np.concatenate(n_words)

    def probabilities(self, spark: SparkSession) -> Column:
        """Return an array column of class probabilities for ``text``. They are uniform if the text has no words."""
        broadcast_embeddings = spark.sparkContext.broadcast(self.embeddings)
        subwords = self.subwords
        output_weights = self.output
        calibration = self.calibration

        def predict_batch(texts: pa.Array) -> list:
            mean_embeddings, n_words = subwords.averages(
                texts, broadcast_embeddings.value
            )
            return [
                list(
                    calibration.probabilities(mean_embeddings @ output_weights, n_words)
                )
            ]

        return apply_text_udf(
            predict_batch, "probabilities array<double>", _SLICE_BYTES
        )["probabilities"]


def sampling_columns(config: TrainingConfig) -> list[Column]:
    """Return the seeded hash (``lot``) and byte length (``size``) columns used in place of the text for sampling."""
    text = text_or_empty()
    return [
        xxhash64(lit(config.seed), text).alias("lot"),
        octet_length(text).alias("size"),
    ]


def draw_sample(
    labelled_df: DataFrame,
    docs_df: DataFrame,
    config: TrainingConfig,
    balanced: bool = False,
) -> list[tuple[str, object]]:
    """Sample distinct (text, label) pairs by hash from ``labelled_df``, looking up the texts in ``docs_df``.

    ``labelled_df`` must contain the `sampling_columns` and a ``label``. Row and byte limits are applied before any
    text is collected. Texts larger than an eighth of the byte budget are skipped and duplicates count once, so
    neither can dominate the sample. The sample follows the label distribution of the corpus, unless ``balanced`` is
    set, in which case each label gets roughly the same number of examples, subject to availability.
    """
    eligible_df = labelled_df.filter(
        col("label").isNotNull() & (col("size") <= config.max_bytes // 8)
    )
    with steps() as materialize:
        candidates_df, sort_key = eligible_df.select(
            "lot", "size", "label"
        ).distinct(), col("lot")
        if balanced:
            candidates_df = with_group_totals(
                materialize(candidates_df).rows, "label", "lot", peers=count("*")
            )
            # Hashes are uniformly distributed, so this approximates the rank within each label without a sort.
            sort_key = (col("lot") / 2.0**64 + 0.5) * col("peers")
        sample = (
            candidates_df.withColumn("turn", sort_key)
            .orderBy("turn", "lot", "label")
            .take(config.max_rows)
        )
    sample = sample[
        : np.searchsorted(
            np.cumsum([row.size for row in sample]), config.max_bytes, "right"
        )
    ]
    hashes_df = docs_df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array([row.lot for row in sample], pa.int64())})
    )
    texts_df = docs_df.select(
        *sampling_columns(config), text_or_empty().alias("text")
    ).join(broadcast(hashes_df), "lot", "left_semi")
    text_by_hash = dict(texts_df.select("lot", "text").distinct().collect())
    return [(text_by_hash[row.lot], row.label) for row in sample]


def fit(
    examples: Sequence[tuple[str, object]],
    classes: list,
    subwords: Subwords,
    config: TrainingConfig,
) -> Classifier:
    """Jointly train embeddings and output weights with per-example SGD, decaying the learning rate linearly to zero."""
    texts = pa.array([text for text, _ in examples], pa.string())
    bags = [
        bag
        for chunk in slice_by_bytes(texts, _SLICE_BYTES)
        for bag in subwords.bags(chunk)
    ]
    train_data = [
        (*bag, classes.index(label))
        for bag, (_, label) in zip(bags, examples)
        if len(bag[0])
    ]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((subwords.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(classes))
    ).astype(np.float32)
    n_epochs = max(config.epochs, config.min_steps // max(len(train_data), 1))
    order = np.concatenate([rng.permutation(len(train_data)) for _ in range(n_epochs)])
    for lr, index in zip(
        np.linspace(config.learning_rate, 0, len(order), endpoint=False).tolist(), order
    ):
        features, weights, label = train_data[index]
        vectors = embeddings.take(features, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(mean_embedding @ output_weights)
        error[label] -= 1
        # Normalize the update so that the step size of the mean embedding is independent of the number of features.
        embeddings[features] = vectors - np.outer(
            lr * weights / (weights @ weights), output_weights @ error
        )
        output_weights -= np.outer(
            lr * mean_embedding / (config.dimensions + mean_embedding @ mean_embedding),
            error,
        )

    # Project onto the column space of the output weights. This preserves logits and shrinks models with few classes.
    basis, output_weights = np.linalg.qr(output_weights)
    return Classifier(
        classes, subwords, np.ascontiguousarray((embeddings @ basis).T), output_weights
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
