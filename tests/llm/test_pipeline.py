import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, write_parquet_file
from wardsight.llm.tables import get_packing_vocabulary
from wardsight.llm.token_ids import with_token_ids

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        write_parquet_file(
            tmp_path / "documents.parquet", records, StructType.fromDDL(DOCUMENT_SCHEMA)
        )
        write_parquet_file(
            tmp_path / "labels.parquet",
            [],
            StructType.fromDDL("doc_id long, quality int, toxic int"),
        )
        return str(tmp_path)

    return write_corpus


def test_stages_produce_expected_rows_and_preserve_columns(spark, corpus):
    passage, text = prose(0, 100), prose(1, 300)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, text),
        (11, replace_random_words(text, 0, 2)),
        (12, text),
        (None, prose(2, 50)),
    ]
    # The insult is synthetic test data for the toxicity filter.
    rows += [
        (13, prose(3, 50)),
        (13, prose(3, 50)),
        (14, f"{prose(4, 50)}. You idiot."),
        (15, prose(5, 50_000)),
    ]
    rows += [(16, f"{prose(6, 80)}<{passage}"), (17, f"{passage}>{prose(7, 80)}")]
    sf_dir = corpus(rows)
    docs = with_extra_columns(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        "kept",
        "score",
        "document",
        "kept_text",
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        docs = spark.read.parquet(f"{sf_dir}/{name}")
        assert docs.columns == columns
        ids_by_stage.append(
            [row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()]
        )
    assert ids_by_stage[:2] == [
        [None, 10, 11, 12, 13, 13, 14, 15, 16, 17],
        [None, 10, 11, 12, 13, 13, 15, 16, 17],
    ]
    assert ids_by_stage[2] == ids_by_stage[3] == [None, 10, 13, 15, 16, 17]
    expected = [
        (remaining, len(remaining), "clutter")
        for remaining in (f"{prose(6, 80)}<", f">{prose(7, 80)}")
    ]
    assert_rows(
        docs.filter("doc_id > 15").select("text", "n_chars", "kept_text"), expected
    )

    tokens_by_doc = {}
    for chunk in corpus_pipeline.pack(spark, docs, sf_dir).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] = tokens_by_doc.get(chunk.doc_id, b"") + chunk.ids
    assert tokens_by_doc == dict(
        with_token_ids(docs, get_packing_vocabulary()).select("doc_id", "ids").collect()
    )


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus([(1, "too short")]))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_removes_repeated_passage_of_over_fifty_short_words(spark):
    passage = f"{prose(0, 50)} né"
    short_passage = prose(1, 50)
    assert len(passage.encode()) < 400
    texts = [
        f" ä  {passage} b",
        f"{passage.replace(' ', chr(10))}\tc",
        f"d {short_passage} e",
        f"f {short_passage} g",
        "",
        None,
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, 0) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        enumerate([" ä   b", "\tc", *texts[2:]]),
    )
