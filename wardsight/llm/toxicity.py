"""Toxicity scoring based on clauses matched by a weighted pattern grammar.

A lexicon maps words to classes, and the grammar assigns each clause a weight. Labels are used to extend the lexicon
with insults in any language in the corpus, and to fit the calibration curve from a text's weight to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsight.llm.batches import (
    Columns,
    map_batches,
    iter_slices,
    with_computed_columns,
)
from wardsight.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from wardsight.llm.staging import staging
from wardsight.llm.toxic_grammar import (
    SYMBOLS,
    TRIGGER_CLASSES,
    WORD_CLASSES,
    compute_clause_weight,
)
from wardsight.llm.words import Words, factorize_pairs
from wardsight.operators.joins import union_by_name

THRESHOLD = 0.7
STEM_CHARS = 5

# Minimum thresholds for learning a word or stem as an insult, however low the toxic base rate is.
_MIN_TOXIC_DOC_FREQ = 4
_MIN_TOXIC_SHARE = 0.75
# Maximum expected number of harmless words selected by chance at each document frequency.
_MAX_EXPECTED_FALSE_POSITIVES = 0.1

# Strength of the regularization toward the default calibration coefficients.
_PRIOR_PRECISION = 0.1
_NEWTON_STEPS = 50


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and single punctuation marks, using ``¶`` for line breaks."""
    words = Words.of(pc.replace_substring(texts, "\n", " ¶ "))
    normalized = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
    return words.replaced_by(
        Words.of(
            pc.replace_substring_regex(normalized, r"[^\pL\pM\pN']|^'|'$", r" \0 ")
        )
    )


def _matches_any_symbol(classes: np.ndarray, *symbols: str) -> np.ndarray:
    return np.isin(SYMBOLS, symbols)[classes]


def _find_unclosed_quotes(
    classes: np.ndarray, paragraph_offsets: np.ndarray
) -> np.ndarray:
    """Return the position of the last quotation mark in each paragraph with an odd number of them.

    Such a mark (an inch sign, for example) does not open a quotation.
    """
    quote_positions = np.flatnonzero(_matches_any_symbol(classes, "quote"))
    offsets = np.searchsorted(quote_positions, paragraph_offsets)
    return quote_positions[offsets[1:][np.diff(offsets) % 2 == 1] - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned lexicon additions and calibration coefficients. The defaults work without labelled data.

    Attributes:
        insults: insults added to the built-in lexicon.
        stems: prefixes of ``STEM_CHARS`` characters that classify an out-of-lexicon word as an insult.
        coefficients: logistic coefficients for the intercept, a text's weight and its weight per hundred words.
    """

    insults: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-4.0, 6.0, 0.5)

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, pa.Array]:
        classes = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        classes |= {
            word: "insult"
            for word in self.insults
            if classes.get(word, "slight") == "slight"
        }
        return pa.array(list(classes)), pa.array(
            [SYMBOLS.index(symbol) for symbol in classes.values()], pa.uint8()
        )

    def _classes(self, vocabulary: pa.Array) -> np.ndarray:
        words, classes = self._lexicon
        lexicon_classes = (
            classes.take(pc.index_in(vocabulary, words)).fill_null(0).to_numpy()
        )
        stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_CHARS)
        has_stem = pc.is_in(stems, pa.array(list(self.stems), pa.string())).to_numpy(
            zero_copy_only=False
        )
        return np.where(
            has_stem & (lexicon_classes == 0), SYMBOLS.index("insult"), lexicon_classes
        )

    def match(self, texts: pa.Array) -> Columns:
        """Return the word count, matched clause count and total clause weight for each text."""
        tokens = _tokenize(texts)
        classes = self._classes(tokens.vocabulary)[tokens.ids]
        clause_offsets = np.union1d(
            tokens.bounds,
            np.flatnonzero(_matches_any_symbol(classes, "stop", "paragraph")) + 1,
        )
        paragraph_offsets = np.union1d(
            tokens.bounds, np.flatnonzero(_matches_any_symbol(classes, "paragraph")) + 1
        )
        classes[_find_unclosed_quotes(classes, paragraph_offsets)] = SYMBOLS.index(
            "word"
        )
        # Skip clauses without a trigger word, since the grammar cannot match them.
        candidates = np.unique(
            np.searchsorted(
                clause_offsets,
                np.flatnonzero(_matches_any_symbol(classes, *TRIGGER_CLASSES)),
                "right",
            )
        )
        starts = clause_offsets[candidates - 1]
        ends = clause_offsets[candidates]

        # A quotation may have been opened in an earlier clause of the paragraph.
        quote_positions = np.flatnonzero(_matches_any_symbol(classes, "quote"))
        paragraph_starts = paragraph_offsets[
            np.searchsorted(paragraph_offsets, starts, "right") - 1
        ]
        open_quotes = (
            np.searchsorted(quote_positions, starts)
            - np.searchsorted(quote_positions, paragraph_starts)
        ) % 2
        weights = np.array(
            [
                compute_clause_weight(
                    ["quote"] * is_open
                    + [SYMBOLS[index] for index in classes[start:end].tolist()]
                )
                for is_open, start, end in zip(open_quotes.tolist(), starts, ends)
            ],
            float,
        )
        text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
        is_word = pc.utf8_is_alnum(
            pc.utf8_slice_codeunits(tokens.vocabulary, 0, 1)
        ).to_numpy(zero_copy_only=False)
        return {
            "n_words": tokens.totals(is_word[tokens.ids]),
            "toxic_clauses": np.bincount(
                text_indices[weights > 0], minlength=len(texts)
            ),
            "toxic_weight": np.bincount(text_indices, weights, len(texts)),
        }


def _with_matches(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    schema = "n_words long, toxic_clauses long, toxic_weight double"
    return with_computed_columns(
        documents, F.make_valid_utf8("text"), model.match, schema
    )


def _build_feature_columns() -> list[Column]:
    weight = F.col("toxic_weight")
    return [
        F.lit(1.0),
        F.log1p(weight),
        F.log1p(100 * weight / (F.col("n_words") + 20)),
    ]


def _count_clean_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each word's document frequency within each batch slice."""
    for tokens in (
        _tokenize(batch["text"][rows])
        for batch in batches
        for rows in iter_slices(batch["text"])
    ):
        first_occurrences = np.unique(
            factorize_pairs(tokens.owners, tokens.ids), return_index=True
        )[1]
        yield {
            "word": tokens.vocabulary,
            "clean": np.bincount(
                tokens.ids[first_occurrences], minlength=len(tokens.vocabulary)
            ),
        }


def _extract_toxic_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word occurrence with its document ID and the hash of the trigram ending at it."""
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        tokens = _tokenize(batch_slice["text"])
        doc_ids = batch_slice["doc_id"].take(tokens.owners)
        words = tokens.vocabulary.take(tokens.ids)
        yield {"doc_id": doc_ids, "word": words, "phrase": tokens.gram_hashes(3)}


def _count_doc_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each word.

    Near-duplicate toxic texts (those sharing most of their trigrams) count as one document. Otherwise every word of
    a frequently copied text would look like an insult.
    """
    clean_counts = map_batches(
        examples.filter(~F.col("label")),
        _count_clean_doc_frequencies,
        "word string, clean long",
    )
    occurrences = map_batches(
        examples.filter("label"),
        _extract_toxic_occurrences,
        "doc_id long, word string, phrase long",
    ).distinct()
    with_phrase_counts = occurrences.withColumn(
        "texts", F.count("*").over(Window.partitionBy("phrase"))
    )
    doc_weights = with_phrase_counts.groupBy("doc_id").agg(
        (1 / F.median("texts")).alias("toxic")
    )
    toxic_counts = (
        occurrences.select("doc_id", "word")
        .distinct()
        .join(F.broadcast(doc_weights), "doc_id")
    )
    return _sum_counts_by_word(
        union_by_name([clean_counts, toxic_counts]).filter(
            F.col("word").rlike(r"\p{L}")
        ),
        F.col("word"),
    )


def _sum_counts_by_word(counts: DataFrame, word: Column) -> DataFrame:
    sums = (
        F.round(F.zeroifnull(F.sum(name))).alias(name) for name in ("clean", "toxic")
    )
    return counts.groupBy(word.alias("word")).agg(*sums)


def _select_significant_words(doc_frequencies: DataFrame, limit: int) -> frozenset[str]:
    """Select words that are significantly overrepresented in toxic texts, using a Chernoff bound."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = F.col("toxic") + F.col("clean")
    n_recurring_words, base_rate = doc_frequencies.agg(
        F.count_if(total > 1), F.try_divide(F.sum(toxic), F.sum(total))
    ).first()
    if not n_recurring_words or not 0 < base_rate < 1:
        return frozenset()
    toxic_share = F.try_divide(toxic, total)
    log_likelihood_ratio = toxic * F.log(toxic_share / base_rate) + F.zeroifnull(
        clean * F.log((1 - toxic_share) / (1 - base_rate))
    )
    # Correct for multiple comparisons: by Zipf's law, about this many words have the same document frequency.
    n_comparisons = 2 * n_recurring_words / (total + 1) ** 2
    is_mostly_toxic = (toxic >= _MIN_TOXIC_DOC_FREQ) & (
        toxic_share >= max(_MIN_TOXIC_SHARE, base_rate)
    )
    is_significant = is_mostly_toxic & (
        log_likelihood_ratio > F.log(n_comparisons / _MAX_EXPECTED_FALSE_POSITIVES)
    )
    return frozenset(
        row.word
        for row in doc_frequencies.filter(is_significant)
        .orderBy(log_likelihood_ratio.desc(), "word")
        .head(limit)
    )


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method, regularized toward the default coefficients."""
    prior_mean = np.array(ToxicityModel.coefficients)
    if len(np.unique(is_toxic)) < 2:
        return ToxicityModel.coefficients
    coefficients = np.zeros_like(prior_mean)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (is_toxic - probabilities) - _PRIOR_PRECISION * (
            coefficients - prior_mean
        )
        neg_hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_PRECISION * np.eye(len(prior_mean))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn insults and calibration from at most ``max_examples`` documents with ``toxic`` 0 or 1 in ``labels``.

    Null and conflicting labels are ignored. Returns the default model unless both classes have examples.
    """
    with staging(documents.sparkSession) as stages:
        sample = sample_labelled_documents(documents, labels, "toxic", max_examples)
        examples = stages.store(sample.withColumn("text", F.make_valid_utf8("text")))
        doc_frequencies = stages.store(_count_doc_frequencies(examples))
        insults = _select_significant_words(doc_frequencies, max_examples)
        # Word forms too rare to be significant individually may be significant when grouped by stem.
        stem_frequencies = _sum_counts_by_word(
            doc_frequencies.filter(~F.col("word").isin(list(insults))),
            F.left("word", F.lit(STEM_CHARS)),
        )
        model = ToxicityModel(
            insults, _select_significant_words(stem_frequencies, max_examples)
        )
        featurized = _with_matches(examples, model).select(
            "doc_id", "label", F.array(*_build_feature_columns()).alias("features")
        )
        training_rows = featurized.orderBy("doc_id", "features").head(max_examples)
    coefficients = _fit_calibration_curve(
        np.array([row.features for row in training_rows]),
        np.array([row.label for row in training_rows]),
    )
    return replace(model, coefficients=coefficients)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_toxic`` (``score >= threshold``), based only on each document's full text.

    Also adds ``n_words``, ``toxic_clauses`` and ``toxic_weight`` to explain the score. Null or empty text scores the
    same as text with no matches. Rows are scored independently: duplicates are preserved, IDs may be null and no
    shuffle is needed. Existing columns with the same names as the added ones are overwritten.
    """
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(
            model.coefficients, _build_feature_columns(), strict=True
        )
    )
    scored = _with_matches(documents, model).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return scored.withColumn("is_toxic", F.col("score") >= threshold)
