"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables used to train the filters. Every stage except the last preserves its input columns. The cheap filters
run first to reduce the input to the two deduplication stages, which require shuffles.

The first stage drops null or empty texts, and the third removes duplicate rows. Nulls in other columns and texts of
any length need no special handling. An empty table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.llm.jaccard_join import drop_near_duplicates
from wardsight.llm.packing import pack_documents
from wardsight.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardsight.llm.repeated_spans import PASSAGE_WORDS, remove_repeated_spans
from wardsight.llm.tables import (
    get_packing_vocabulary,
    read_table,
    read_training_labels,
)
from wardsight.llm.toxicity import train_toxicity_model, score_toxicity
from wardsight.sources.workspace import work_folder


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a ``document`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass both the fixed thresholds and the learned quality rules."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return (
        apply_quality_rules(_with_document_struct(docs), rules)
        .filter("kept")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents whose toxicity score is below the threshold."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return (
        score_toxicity(_with_document_struct(docs), model)
        .filter(~F.col("is_toxic"))
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. All documents are kept, even if their text becomes empty."""
    input_df = _with_document_struct(docs).withColumn(
        "document", F.col("document").withField("text", F.lit(""))
    )
    text = F.col("kept_text")
    document = (
        F.col("document")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    deduplicated_df = remove_repeated_spans(input_df, min_words=PASSAGE_WORDS)
    return deduplicated_df.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token IDs and positions in the training sequences."""
    return pack_documents(docs, get_packing_vocabulary())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a new work directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
