"""Labelled training documents for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 1.
    """
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` rows from ``clean_labels``, deterministically by id hash."""
    return (
        clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )


def get_sampled_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Filter documents to a ``sample_labels`` sample, with a broadcast semi join to avoid a shuffle."""
    return documents.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
