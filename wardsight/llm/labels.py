"""Labelled documents for training the model-based filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 20_000


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third split held out from all training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for at most ``max_examples`` ids, sampled by hash.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels. Only the sampled ids are broadcast, and
    no text is shuffled.
    """
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("lowest"), F.max(label_col).alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select("doc_id", (F.col("highest") == 1).alias("label"))
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
