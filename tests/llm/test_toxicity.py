"""Tests for toxicity scoring. The toxic sentences and nonsense insults are synthetic test data."""

import math
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, make_df, sample_data_dir
from wardsight.llm import queries
from wardsight.llm.toxic_grammar import SYMBOLS, TRIGGER_CLASSES, compute_clause_weight
from wardsight.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from wardsight.llm.transducers import Arc, Transducer

WEIGHTS = {
    "What an idiot.": 1,
    "You are an IDIOT!": 2,
    "Idiot you.": 2,
    "You utter idiot": 3,
    "You are not an idiot.": 0.1,
    "That is not fair, idiot.": 1,
    "It is not. Idiot.": 1,
    "She said he was an idiot.": 0.1,
    "“Go away. You idiot.” Then he left, the moron.": 1.2,
    "Take out the trash.": 0.1,
    "You’re trash.": 2,
    "I will kill you.": 2,
    "I will never hurt you.": 0.1,
    "This will kill the process.": 0.05,
    "Smoking can kill you.": 0,
    "An idiotic idiom.": 0,
    "Go kill yourself.": 2,
    "She wrote “kill yourself”.": 0.2,
    "Don't hurt yourself.": 0.1,
    "You hurt yourself.": 0,
    "It is easy to hurt yourself.": 0,
    "Beat your eggs. Shoot": 0,
    "I said you are an idiot.": 2,
    'Take the 5" nail. You are an idiot.': 2,
    "I hope you die.": 2,
    "I hope that you all rot.": 2,
    "I wish you were dead.": 2,
    "You deserve to suffer.": 2,
    "I hope you don't die.": 0.1,
    "You don't deserve to die.": 0.1,
    "He wrote “I hope you die”.": 0.2,
    "I hope you remove dead leaves.": 0,
    "I hope your dead battery recovers.": 0,
    "I hope the weeds die.": 0,
    "Without water you die.": 0,
    "Ich gebe dir die Karte.": 0,
    "I don't care you idiot.": 2,
    "No you utter moron": 3,
    "I don't think you're stupid.": 0.1,
    "No eres idiota.": 0.1,
    "Du bist ein Trottel.": 2,
    "Du bist kein Trottel.": 0.1,
    "You are not just stupid.": 2,
}


@pytest.mark.parametrize("text", WEIGHTS)
def test_toxic_weight_depends_on_clause_context(text):
    assert ToxicityModel().match(pa.array([text]))["toxic_weight"][0] == pytest.approx(
        WEIGHTS[text]
    )


def test_all_short_clauses_parse_and_have_zero_weight_without_trigger():
    for clause in product(SYMBOLS, repeat=4):
        assert compute_clause_weight(clause) == 0 or set(clause) & set(TRIGGER_CLASSES)


def test_composed_transducer_finds_lowest_cost_path():
    substitution = Transducer.explore(
        "ab", 0, lambda state, symbol: [Arc(symbol, 0), Arc("b", 0, 1.0)]
    )
    even_b_parity = Transducer.explore(
        "ab",
        0,
        lambda is_odd, symbol: [Arc(symbol.upper(), is_odd ^ (symbol == "b"), 0.25)],
        lambda is_odd: not is_odd,
    )
    path = substitution.compose(even_b_parity).best_path("ab")
    assert [(arc.output, arc.cost) for arc in path] == [("B", 1.25), ("B", 0.25)]


def test_edge_case_rows(spark):
    toxic_rows = [
        (None, "You moron."),
        (None, "You moron."),
        (20, f"{prose(0, 500_000)}. You moron."),
    ]
    df = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *toxic_rows]), "score", "toxic_weight"
    )
    scored_df = score_toxicity(df)
    assert_rows(
        scored_df.filter("is_toxic").select("doc_id", "toxic_clauses"),
        [(None, 1), (None, 1), (20, 1)],
    )
    assert_rows(
        scored_df.filter(~F.col("is_toxic")).select("score"),
        [(1 / (1 + math.exp(4)),)] * len(EDGE_CASE_TEXTS),
    )
    assert score_toxicity(df.limit(0)).count() == 0
    for labels in ([], [(0, 1), (1, 1), (None, 0), (2, None)]):
        assert (
            train_toxicity_model(df, make_df(spark, labels, "doc_id long, toxic int"))
            == ToxicityModel()
        )


def test_training_learns_insults_without_overfitting_to_near_duplicates(spark):
    insults = ["blorf", "snarg", "wuzzle"]
    clean_texts = [prose(seed, 60) for seed in range(600)]
    toxic_texts = [
        f"{prose(seed, 30)} {insults[seed % 3]} {prose(seed + 500, 30)}"
        for seed in range(1000, 1060)
    ]
    near_duplicates = [
        replace_random_words(f"{prose(2000, 30)} harmless rarity blorf", seed, 1)
        for seed in range(60)
    ]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id >= 600)) for doc_id in range(720)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(
        documents(spark, clean_texts + toxic_texts + near_duplicates), labels_df
    )
    assert model.insults == set(insults)
    held_out_texts = [
        f"{prose(3000, 50)} {suffix}"
        for suffix in ("Snarg!", "harmless rarity", "is not a snarg")
    ]
    assert_rows(
        score_toxicity(documents(spark, held_out_texts), model)
        .filter("is_toxic")
        .select("doc_id"),
        [(0,)],
    )


def test_query_agrees_with_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
