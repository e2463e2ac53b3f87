"""Named queries that run the operators on a directory of Parquet tables with production parameters.

Queries that can be expressed in plain SQL are followed by an equivalent ``*_SQL`` constant in the DuckDB dialect.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.llm.backoff_scoring import score_documents
from wardsight.llm.embedding_join import mark_near_duplicate_vectors
from wardsight.llm.html_extraction import extract_main_text
from wardsight.llm.jaccard_join import near_duplicate_components
from wardsight.llm.labels import is_held_out
from wardsight.llm.licence_scan import scan_licences
from wardsight.llm.packing import pack_documents
from wardsight.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardsight.llm.repeated_spans import PASSAGE_WORDS, remove_repeated_spans
from wardsight.llm.segmentation import encode_n_best
from wardsight.llm.tables import (
    get_packing_vocabulary,
    read_table,
    read_training_labels,
)
from wardsight.llm.token_ids import get_tokenizer_path
from wardsight.llm.toxicity import train_toxicity_model, score_toxicity

_WORDS = rf"""split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents
)"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.8 over five-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM split WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, size AS n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes.

    ``n_passages`` and ``n_passage_words`` count the repeated passages of over 50 words and the words in them,
    including passages with too few bytes to be removed.
    """
    deduplicated_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), mark_words=PASSAGE_WORDS
    )
    n_removed_bytes, n_passage_words = (
        F.aggregate(
            span_column,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        for span_column in ("repeated_spans", "repeated_words")
    )
    return deduplicated_df.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        n_removed_bytes.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.size("repeated_words").cast("long").alias("n_passages"),
        n_passage_words.alias("n_passage_words"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third is held out to evaluate the model on unseen documents."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents,
        train_toxicity_model(documents, read_training_labels(spark, data_dir)),
    )
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "toxic_clauses"
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely SentencePiece encodings of each document, each with a round-trip check."""
    return encode_n_best(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label by cosine similarity of at least 0.98."""
    clustered_df = mark_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached(vec_id, one) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links, min(one) AS component_id,
       min(one) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the sentences that matched them."""
    scanned_df = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", "licence", "licence_family", "licences", "licence_sentences"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, its text counts and the learned rule that rejects it, if any."""
    documents = read_table(spark, data_dir, "documents")
    evaluated_df = apply_quality_rules(
        documents, learn_quality_rules(documents, read_training_labels(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model. Gibberish scores low and duplicates score high."""
    return score_documents(read_table(spark, data_dir, "documents"))


BACKOFF_SCORES_SQL = f"""
WITH {_WORDS},
grams AS (
    SELECT doc_id, place, word AS one, lag(word) OVER text || ' ' || word AS two,
           lag(word, 2) OVER text || ' ' || lag(word) OVER text || ' ' || word AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM grams
),
scored AS (
    SELECT doc_id, sign(c1) + sign(c2) + sign(c3) AS matched,
           (least(place, 3) - matched) * log10(0.4) + log10(CASE matched
               WHEN 3 THEN c3 / lag(c2) OVER text WHEN 2 THEN c2 / lag(c1) OVER text WHEN 1 THEN c1 / c0
               ELSE 1 / (c0 + 1) END) AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity,
       [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1), count(*) FILTER (matched = 2),
        count(*) FILTER (matched = 3)] AS words_by_order
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"), get_packing_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
