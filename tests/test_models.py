"""Compare statistical models with brute-force references, and predictive models with baselines on held-out patients."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    make_df,
    physical_plan,
    query_duckdb,
    sample_data_dir,
    read_parquet_rows,
    make_visit,
)
from wardsight import schemas
from wardsight.jobs import modelling
from wardsight.models import factor_model, field_ranking, prediction, resampling
from wardsight.models.families import LOGISTIC, MULTIPLICATIVE
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.plans import models
from wardsight.plans import sql_parts as sql
from wardsight.sources.tables import read_input, read_layers
from wardsight.sources.workspace import materialize

COUNTS = list(schemas.COUNT_COLUMNS)
CELLS = [
    ("a", "x", 40, 10),
    ("a", None, 30, 3),
    ("b", "x", 50, 21),
    ("b", None, 35, 9),
    (None, "x", 2, 1),
]


def reference_enriched_encounters(data_dir):
    """Return a pandas DataFrame of encounters with all model inputs, computed in DuckDB."""
    query = f"""
        SELECT *, {sql.admission_label("admission_type_id")} AS admission_type,
               coalesce(readmitted = '<30', false) AS came_back, coalesce(patient_nbr % 5 = 0, false) AS held_out,
               department <> 'Unknown' AND count(*) OVER (PARTITION BY department) >= 200 AS is_judged
        FROM {sql.ENRICHED}
    """
    columns, rows = query_duckdb(data_dir, query)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels, bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_odds_ratios_match_dense_visit_level_fit(spark, any_data):
    visits = reference_enriched_encounters(any_data).assign(
        medical_specialty=lambda pdf: pdf.department, intercept=None
    )
    reference_levels = {
        "intercept": "",
        "medical_specialty": "Cardiology",
        "age": "[50-60)",
        "insulin": "No",
    }
    levels = [
        (factor, level)
        for factor in reference_levels
        for level in visits[factor].unique()
    ]
    one_hot = np.array(
        [visits[factor].to_numpy() == level for factor, level in levels], float
    ).T
    design, coefficients = one_hot * [
        level != reference_levels[factor] for factor, level in levels
    ], np.zeros(len(levels))
    for _ in range(15):
        risk = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * risk * (1 - risk)) @ design + np.eye(len(levels))
        coefficients -= np.linalg.solve(
            hessian, design.T @ (risk - visits.came_back.to_numpy()) + coefficients
        )

    level_counts = one_hot.sum(axis=0).astype(int).tolist()
    expected = [
        (*level, count, odds_ratio)
        for level, count, odds_ratio in zip(levels, level_counts, np.exp(coefficients))
    ]
    assert_rows(models.readmission_odds_ratios(spark, any_data), expected)


def test_adjusted_stays_match_visit_level_iterative_proportional_fitting(
    spark, any_data
):
    visits = (
        reference_enriched_encounters(any_data).query("is_judged and stay > 0").copy()
    )
    factors = pd.DataFrame(1.0, visits.index, ["department", "age", "admission_type"])
    for name in list(factors) * 40:
        visits["fitted"] = factors.prod(axis=1)
        marginals = visits.groupby(name, dropna=False)[["stay", "fitted"]].transform(
            "sum"
        )
        factors[name] *= marginals.stay / marginals.fitted
    visits["adjusted"] = (
        factors.department * (factors.age * factors.admission_type).mean()
    )

    expected = [
        (name, len(group), group.stay.mean(), group.adjusted.mean())
        for name, group in visits.groupby("department")
    ]
    assert_rows(models.case_mix_adjusted_stay(spark, any_data), expected)


def fit_cells(spark, *args):
    cells_df = make_df(
        spark, CELLS, "ward string, band string, visits long, outcome long"
    ).coalesce(1)
    levels_df = factor_model.fit_factors(cells_df, ["ward", "band"], *args)
    # Plan size estimates that compound across iterations reach so many digits that query planning hangs.
    assert not re.search(
        r"sizeInBytes=[\d.]+E\+\d{3}", physical_plan(levels_df, "cost")
    )
    return levels_df.collect()


def test_odds_for_non_core_levels_match_dense_fit(spark, monkeypatch):
    dense_fit = fit_cells(spark, LOGISTIC, 1.0, {"ward": "a", "band": "absent"})
    monkeypatch.setattr(factor_model, "CORE_LEVELS", 1)
    assert_rows(
        fit_cells(spark, LOGISTIC, 1.0, {"ward": "a", "band": "absent"}),
        dense_fit,
        tolerance=1e-7,
    )


def test_fit_with_non_core_levels_matches_marginal_totals(spark, monkeypatch):
    monkeypatch.setattr(factor_model, "CORE_LEVELS", 1)
    levels = fit_cells(spark, MULTIPLICATIVE)
    factors = {(row.factor, row.level): np.exp(row.coefficient) for row in levels}
    cells = [
        ({("intercept", None), ("ward", ward), ("band", band)}, visits)
        for ward, band, visits, _ in CELLS
    ]
    for row in levels:
        fitted_total = sum(
            visits * np.prod([factors[key] for key in keys])
            for keys, visits in cells
            if row[:2] in keys
        )
        assert fitted_total == pytest.approx(row.outcome, rel=1e-7)


def test_fit_converges_with_two_high_cardinality_factors(spark):
    rng = np.random.default_rng(0)
    wards, bands = (
        np.where(rng.random(60_000) < 0.7, *rng.integers([9, 3100], size=(60_000, 2)).T)
        for _ in "ab"
    )
    visits = (
        pd.DataFrame({"ward": wards, "band": bands})
        .astype(str)
        .assign(outcome=rng.random(60_000) < 0.2)
    )
    cells = (
        visits.groupby(["ward", "band"])
        .outcome.agg(visits="size", outcome="sum")
        .reset_index()
    )
    levels = factor_model.fit_factors(
        spark.createDataFrame(cells), ["ward", "band"], LOGISTIC, 1.0
    ).toPandas()

    coefficients = {
        factor: group.set_index("level").coefficient
        for factor, group in levels.groupby("factor")
    }
    log_odds = (
        coefficients["intercept"].item()
        + cells.ward.map(coefficients["ward"])
        + cells.band.map(coefficients["band"])
    )
    residuals = cells.visits / (1 + np.exp(-log_odds)) - cells.outcome
    for factor in ("ward", "band"):
        gradient = residuals.groupby(cells[factor]).sum() + coefficients[factor]
        assert len(coefficients[factor]) > 3000 and (gradient.abs() < 1e-6).all()


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(factor_model, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="didn't converge"):
        fit_cells(spark, LOGISTIC, 1.0)


def test_score_intervals_match_visit_level_bootstrap(spark, any_data):
    rng = np.random.default_rng(1)
    departments = dict(
        list(
            reference_enriched_encounters(any_data)
            .query("is_judged")
            .groupby("department")
        )
    )
    stays, rates = np.empty((2, len(departments), 1500))
    for index, visits in enumerate(departments.values()):
        sample_indices = rng.integers(len(visits), size=(1500, len(visits)))
        stays[index] = np.nanmean(visits.stay.to_numpy()[sample_indices], axis=1)
        rates[index] = visits.came_back.to_numpy()[sample_indices].mean(axis=1)
    scores = 100 - 50 * sum(
        (metric - metric.min(axis=0)) / np.ptp(metric, axis=0)
        for metric in (stays, rates)
    )

    actual = {
        row.medical_specialty: row
        for row in models.efficiency_score_uncertainty(spark, any_data).collect()
    }
    assert actual.keys() == departments.keys()
    for name, low, high in zip(departments, *np.percentile(scores, [5, 95], axis=1)):
        assert 0 <= actual[name].score_low <= actual[name].score_high <= 100
        assert actual[name][-2:] == pytest.approx(
            (low, high), abs=max((high - low) / 4, 1)
        )


@pytest.mark.usefixtures("many_partitions")
def test_score_intervals_do_not_depend_on_partitioning(spark, awkward_data):
    encounters_df = read_input(spark, awkward_data, "encounters")
    first_df, second_df = (
        resampling.bootstrap_score_intervals(
            aggregate_visit_counts(encounters_df.repartition(n)), resamples=50
        )
        for n in (1, 3)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_risk_model_outperforms_inpatient_count_baseline(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    scores = modelling.run_risk_job(
        *read_layers(spark, data_dir), str(tmp_path)
    ).toPandas()
    visits = reference_enriched_encounters(data_dir)
    assert len(scores) == len(visits) and scores.risk.between(0, 1).all()

    holdout_scores = scores[scores.held_out].dropna(subset="readmitted_30")
    holdout = visits[visits.held_out].dropna(subset="readmitted")
    auc = area_under_roc(holdout_scores.risk, holdout_scores.readmitted_30)
    assert (
        auc
        >= area_under_roc(holdout.number_inpatient.fillna(0), holdout.came_back) + 0.01
    )
    assert holdout_scores.risk.mean() == pytest.approx(
        holdout.came_back.mean(), abs=0.03
    )
    (metrics,) = read_parquet_rows(tmp_path / "quality")
    assert (metrics["held_out_rows"], metrics["area_under_roc"]) == (
        len(holdout),
        pytest.approx(auc, abs=1e-3),
    )


def test_stay_model_outperforms_department_mean_baseline(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    predictions = modelling.run_stay_job(
        *read_layers(spark, data_dir), str(tmp_path)
    ).toPandas()
    visits = reference_enriched_encounters(data_dir)
    assert (
        len(predictions) == len(visits)
        and predictions.expected_days.between(1, 14).all()
    )

    (_, training), (_, holdout) = visits[visits.stay.between(1, 14)].groupby("held_out")
    baseline = holdout.department.map(
        training.groupby("department").stay.mean()
    ).fillna(training.stay.mean())
    holdout_predictions = predictions[
        predictions.held_out & predictions.stay_days.between(1, 14)
    ]
    mse = (
        (holdout_predictions.stay_days - holdout_predictions.expected_days) ** 2
    ).mean()
    assert mse <= 0.9 * ((holdout.stay - baseline) ** 2).mean()
    assert read_parquet_rows(tmp_path / "quality")[0][
        "mean_squared_error"
    ] == pytest.approx(mse)


@pytest.mark.parametrize(
    ("train", "predict", "label", "wrong_label", "limits"),
    [
        (
            prediction.train_risk_model,
            prediction.predict_risk,
            "readmitted_30",
            True,
            (0, 1),
        ),
        (
            prediction.train_stay_model,
            prediction.predict_stay,
            "stay_days",
            14.0,
            (1, 14),
        ),
    ],
    ids=["risk", "stay"],
)
class TestLearnedModels:
    @pytest.fixture(scope="class")
    @staticmethod
    def inputs(spark, awkward_data):
        return materialize(
            prediction.build_model_inputs(*read_layers(spark, awkward_data))
        )

    def test_holdout_labels_do_not_leak_into_predictions(
        self, inputs, train, predict, label, wrong_label, limits
    ):
        relabeled_df = inputs.withColumn(
            label, F.when(F.col("held_out"), wrong_label).otherwise(F.col(label))
        )
        predictions = predict(train(inputs), inputs).drop(label).collect()
        assert all(limits[0] <= row[-1] <= limits[1] for row in predictions)
        assert_rows(
            predict(train(relabeled_df), relabeled_df).drop(label),
            predictions,
            tolerance=1e-6,
        )

    def test_predictions_stay_in_range_with_constant_label_or_no_training_rows(
        self, inputs, train, predict, label, wrong_label, limits
    ):
        for training_df in (
            inputs.withColumn(label, F.lit(wrong_label)),
            inputs.where("held_out"),
        ):
            assert all(
                limits[0] <= row[-1] <= limits[1]
                for row in predict(train(training_df), inputs).collect()
            )


def test_stay_model_learns_linear_relationship_when_other_features_are_constant(spark):
    visits = [
        make_visit(stay=str(2.1 + i % 7), num_procedures=i % 7) for i in range(3001)
    ]
    inputs_df = prediction.build_model_inputs(
        make_df(spark, visits, schemas.CLEANED), make_df(spark, [], schemas.RAW)
    )
    predictions = (
        prediction.predict_stay(prediction.train_stay_model(inputs_df), inputs_df)
        .distinct()
        .collect()
    )
    assert [row.expected_days for row in predictions] == pytest.approx(
        [row.stay_days for row in predictions], abs=0.02
    )


def test_models_retain_effects_of_thousands_of_small_departments(spark):
    base_df = spark.range(100_000).selectExpr(
        "id AS patient_nbr",
        "id div 40 AS ward",
        "int(pmod(hash(id), 5)) AS num_procedures",
        "rand(1) AS chance",
    )
    encounters_df = base_df.selectExpr(
        "*",
        "string(ward) AS medical_specialty",
        "string(1 + ward % 9 + num_procedures) AS time_in_hospital",
        "num_procedures AS number_inpatient",
        "if(chance < 0.03 * (ward % 9) + 0.02 * num_procedures, '<30', 'NO') AS readmitted",
    )
    inputs_df = materialize(
        prediction.build_model_inputs(
            encounters_df.to(schemas.CLEANED), make_df(spark, [], schemas.RAW)
        )
    )
    (_, training), (_, holdout) = (
        inputs_df.toPandas().set_index("patient_nbr").groupby("held_out")
    )

    weights_df = prediction.train_stay_model(inputs_df)
    assert weights_df.where("term = 'medical_specialty'").count() == 2500
    predicted_days = (
        prediction.predict_stay(weights_df, inputs_df)
        .toPandas()
        .set_index("patient_nbr")
        .expected_days
    )
    baseline = holdout.medical_specialty.map(
        training.groupby("medical_specialty").stay_days.mean()
    )
    assert ((holdout.stay_days - predicted_days[holdout.index]) ** 2).mean() <= 0.9 * (
        (holdout.stay_days - baseline) ** 2
    ).mean()

    risk = (
        prediction.predict_risk(prediction.train_risk_model(inputs_df), inputs_df)
        .toPandas()
        .set_index("patient_nbr")
        .risk
    )
    baseline_auc = area_under_roc(holdout.number_inpatient, holdout.readmitted_30)
    assert (
        area_under_roc(risk[holdout.index], holdout.readmitted_30)
        >= baseline_auc + 0.01
    )


def test_segments_have_lower_inertia_than_medication_quintiles(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    patients = modelling.run_segmentation_job(
        read_input(spark, data_dir, "encounters"), str(tmp_path)
    ).toPandas()
    assignments = patients.sort_values("patient_nbr").segment.to_numpy()
    visits = reference_enriched_encounters(data_dir)
    profiles = visits[COUNTS].fillna(0).clip(lower=0).groupby(visits.patient_nbr).mean()
    features = ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()

    def compute_inertia(clusters):
        return sum(
            ((features[cluster] - features[cluster].mean(axis=0)) ** 2).sum()
            for cluster in clusters
        )

    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).mean() >= 0.95
    medication_quintiles = np.array_split(
        np.argsort(profiles.num_medications.to_numpy(), kind="stable"), 5
    )
    assert compute_inertia(
        assignments == segment_id for segment_id in range(5)
    ) <= 0.9 * compute_inertia(medication_quintiles)
    segment_sizes = {
        row["segment"]: row["patients"]
        for row in read_parquet_rows(tmp_path / "segments")
    }
    assert segment_sizes == dict(enumerate(np.bincount(assignments)))


@pytest.mark.parametrize(
    ("counts", "segments"), [([None, -1, 0], 1), ([None, -1, 0, 7, 7], 2)]
)
def test_identical_profiles_share_a_segment(spark, tmp_path, counts, segments):
    visits = [
        make_visit(patient_nbr=patient_id, num_procedures=count)
        for patient_id, count in enumerate(counts)
    ]
    encounters_df = make_df(
        spark, [*visits, make_visit(patient_nbr=None)], schemas.CLEANED
    )
    patients = modelling.run_segmentation_job(encounters_df, str(tmp_path)).collect()
    assert len(patients) == len(counts)
    assert len({row.segment for row in patients}) == segments
    assert len({(row.num_procedures, row.segment) for row in patients}) == segments


def test_predictive_field_ranks_above_id_and_noise_fields(spark):
    rng = np.random.default_rng(0)
    rows = [
        {
            "encounter_id": encounter_id,
            "race": race,
            "gender": gender,
            "readmitted": "<30" if is_readmitted else "NO",
        }
        for encounter_id, (race, gender) in enumerate(
            rng.choice(["a", "b", None], (3000, 2))
        )
        for is_readmitted in [rng.random() < (0.5 if race == "a" else 0.1)]
    ]
    raw_df = make_df(
        spark, [*rows, {"encounter_id": -1, "race": "no outcome"}], schemas.RAW
    )
    top_field, *other_fields = field_ranking.rank_fields(
        raw_df, ["encounter_id", "gender", "race", "num_procedures"]
    ).collect()

    def entropy(p):
        return -(p * np.log2(p) + (1 - p) * np.log2(1 - p))

    assert (
        top_field.place,
        top_field.column_name,
        top_field.riskiest_value,
        top_field.distinct_values,
    ) == (1, "race", "a", 2)
    assert top_field.gain_bits == pytest.approx(
        entropy(0.7 / 3) - entropy(0.5) / 3 - entropy(0.1) * 2 / 3, rel=0.2
    )
    assert len(other_fields) == 3 and all(
        abs(row.gain_bits) < 0.002 for row in other_fields
    )
