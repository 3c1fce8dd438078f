"""Text quality scoring using subword embeddings trained on labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airside.llm.classifier import (
    Classifier,
    TrainingConfig,
    draw_sample,
    fit,
    sampling_columns,
)
from airside.llm.expressions import WHITESPACE_TOKEN_PATTERN
from airside.llm.subwords import Subwords

# Unlike in language identification, case and word order matter here: they help distinguish junk from prose.
SUBWORDS = Subwords(char_ngrams=(1, 3), fold_case=False, word_order=True)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on a sample of the documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    ``config`` limits the sample size. Other labels, null ids and labels without a matching document are ignored.
    Duplicate examples count once, and a text with both labels is used for both classes. With no training examples,
    the model scores every non-blank text 0.5.
    """
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").alias("label"))
        .distinct()
    )
    labelled = docs.select("doc_id", *sampling_columns(config)).join(targets, "doc_id")
    return fit(draw_sample(labelled, docs, config), [0, 1], SUBWORDS, config)


def with_quality_score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the predicted probability that the quality label is 1.

    The score depends only on the full text, so identical texts get identical scores. Null or blank texts have no
    training value and score 0. Empty input returns no rows.
    """
    has_words = col("text").rlike(WHITESPACE_TOKEN_PATTERN)
    return docs.withColumn(
        "score",
        when(has_words, model.probabilities(docs.sparkSession)[1]).otherwise(0.0),
    )
