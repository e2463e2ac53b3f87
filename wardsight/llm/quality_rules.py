"""Explainable quality filter: two fixed thresholds followed by a decision list learned from labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.decision_list import Rule, first_matching_rule, learn_rules
from wardsight.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from wardsight.llm.text_statistics import build_statistic_columns, with_text_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _fails_base_limits() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn an ordered list of rules that match documents with ``quality`` 0 in ``labels``.

    Training uses the statistics of at most ``max_examples`` labelled documents that pass the base limits. Null and
    conflicting labels are ignored. Returns no rules unless both classes are present.
    """
    counts_df = with_text_counts(
        sample_labelled_documents(documents, labels, "quality", max_examples)
    )
    features_df = (
        counts_df.where(~_fails_base_limits())
        .withColumns(build_statistic_columns())
        .select("doc_id", "label", *build_statistic_columns())
    )
    examples = (
        features_df.orderBy(F.xxhash64("doc_id"), *features_df.columns)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    return learn_rules(examples[list(build_statistic_columns())], ~examples["label"])


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the full-text counts, ``base_failed``, ``rejected_by`` (the first matching rule) and ``kept``.

    The base limits require at least ``MIN_WORDS`` words, at most ``MAX_REPEAT_PERCENT`` percent of them repeated, so
    null and empty texts fail. A document is kept if it passes these limits and no rule matches. Rows are evaluated
    independently, without a shuffle: duplicate rows are preserved and ids may be null. Existing columns with the
    output names are overwritten.
    """
    rejection_columns = {
        "base_failed": _fails_base_limits(),
        "rejected_by": first_matching_rule(rules, build_statistic_columns()),
    }
    evaluated_df = with_text_counts(documents).withColumns(rejection_columns)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
