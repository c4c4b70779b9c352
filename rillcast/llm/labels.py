"""Holdout folds and size-limited training samples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.llm.expressions import text_or_empty
from rillcast.llm.steps import stored


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``n_folds``, is ``fold``. A null doc_id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def stratified_sample(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Return (doc_id, text, label, weight) for at most ``rows_per_class`` documents per label, sampled by hash.

    ``labels`` has doc_id and label (0 or 1). ``weight`` is the number of labelled documents each row represents. Other
    labels and null ids are ignored. A duplicate doc_id yields one row, with its maximum label and text.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    valid_labels = stored(valid_labels, "labels")
    class_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        rows = (
            valid_labels.filter(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows_per_class)
        )
        return rows.withColumn(
            "weight", F.lit(max(1.0, class_counts.get(label, 0) / rows_per_class))
        )

    texts = docs.select("doc_id", "text").join(
        F.broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label", "weight").agg(
        F.max(text_or_empty()).alias("text")
    )
    return stored(sample, "sample")
