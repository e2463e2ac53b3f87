"""Shared inputs for the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.llm.labels import is_held_out
from wardsight.llm.token_ids import Vocabulary, get_tokenizer_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels used to train filters, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def get_packing_vocabulary() -> Vocabulary:
    """Return the vocabulary used for the packed training sequences."""
    return Vocabulary(get_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True)
