"""Language identification with calibrated scores and rejection of low-confidence predictions."""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, lit, when

from airside.llm.classifier import (
    Calibration,
    Classifier,
    TrainingConfig,
    draw_sample,
    fit,
    sampling_columns,
)
from airside.llm.expressions import text_or_empty
from airside.llm.subwords import Subwords
from airside.operators.skew import unique_column_name

UNDETERMINED = "und"
SUBWORDS = Subwords(char_ngrams=(2, 3, 4), fold_case=True, word_order=False)

_LETTER = r"\p{L}"
_CALIBRATIONS = [
    Calibration(2 ** (step / 2), n_words)
    for step in range(-6, 7)
    for n_words in (0, 1, 2, 4, 8, 16)
]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and the minimum score at which its predictions are accepted."""

    classifier: Classifier
    threshold: float


def train_language_model(
    docs_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    min_score: float = 0.8,
    min_precision: float = 0.99,
) -> LanguageModel:
    """Train on a sample, capped by ``config``, of the rows that have a ``lang`` and at least one letter in ``text``.

    The sample is balanced across languages, so rare ones are learned regardless of corpus size. Every fifth example of
    each language is held out. This validation set selects the calibration, then the lowest threshold of at least
    ``min_score`` at which accepted predictions reach ``min_precision``. With no examples, the model predicts ``und``.
    """
    labelled_df = docs_df.filter(col("text").rlike(_LETTER)).select(
        *sampling_columns(config), col("lang").alias("label")
    )
    language_counts = Counter()
    train_examples = []
    val_examples = []
    for text, language in draw_sample(labelled_df, docs_df, config, balanced=True):
        language_counts[language] += 1
        (train_examples if language_counts[language] % 5 else val_examples).append(
            (text, language)
        )
    classifier = fit(
        train_examples, sorted(language_counts) or [UNDETERMINED], SUBWORDS, config
    )
    if not val_examples:
        return LanguageModel(classifier, min_score)

    logits, n_words = classifier.logits([text for text, _ in val_examples])
    labels = np.array(
        [classifier.classes.index(language) for _, language in val_examples]
    )
    calibration = min(
        _CALIBRATIONS,
        key=lambda candidate: _smoothed_log_loss(
            candidate.probabilities(logits, n_words), labels
        ),
    )
    scores = calibration.probabilities(logits, n_words).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    threshold = _lowest_threshold(scores, is_correct, min_score, min_precision)
    return LanguageModel(replace(classifier, calibration=calibration), threshold)


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and whether the prediction is ``accepted``.

    Predictions depend only on the full text, so identical texts get identical results. Ties between languages are
    broken alphabetically. A null text, or one with no letters, is labelled ``und`` with a score of 0 and is not
    accepted. An empty DataFrame returns no rows.
    """
    probs_col = unique_column_name(docs_df, "probabilities")
    top_language = lit(model.classifier.classes)[
        array_position(probs_col, array_max(probs_col)) - 1
    ]
    return (
        docs_df.withColumn(
            probs_col, model.classifier.probabilities(docs_df.sparkSession)
        )
        .withColumn(
            "lang_pred",
            when(text_or_empty().rlike(_LETTER), top_language).otherwise(UNDETERMINED),
        )
        .withColumn(
            "score",
            when(col("lang_pred") != UNDETERMINED, array_max(probs_col)).otherwise(0.0),
        )
        .withColumn("accepted", col("score") >= model.threshold)
        .drop(probs_col)
    )


def _smoothed_log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Compute log loss with one randomly labelled pseudo-example, which prevents overconfidence at perfect accuracy."""
    log_probs = np.log(np.maximum(probabilities, 1e-300))
    return -log_probs[np.arange(len(labels)), labels].sum() - log_probs.mean()


def _lowest_threshold(
    scores: np.ndarray, is_correct: np.ndarray, min_score: float, min_precision: float
) -> float:
    def meets_min_precision(threshold: float) -> bool:
        accepted = is_correct[scores >= threshold]
        return accepted.sum() >= min_precision * len(accepted)

    candidate_thresholds = np.nextafter(
        np.sort(scores[~is_correct & (scores >= min_score)]), np.inf
    )
    return float(next(filter(meets_min_precision, [min_score, *candidate_thresholds])))
