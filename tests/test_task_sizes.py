"""Test that operations with per-row in-memory state scale by adding partitions, keeping task size bounded."""

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from tests.support import assert_rows, raw_row, write_parquet_file
from wardsight import schemas
from wardsight.jobs import cleaned_layer, full_refresh, modelling
from wardsight.operators import profiling
from wardsight.session import get_parallelism, temporary_settings
from wardsight.sources.raw_layer import RawFormat, RawLayer

ROWS_PER_TASK = 100


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """Yield a raw DataFrame sized for four tasks per core, with unique encounter and patient IDs."""
    monkeypatch.setattr(
        "wardsight.sources.tables.ROWS_PER_TASK", ROWS_PER_TASK, raising=False
    )
    for start_id in range(0, 4 * get_parallelism(spark) * ROWS_PER_TASK, ROWS_PER_TASK):
        rows = [
            raw_row(
                key,
                patient_nbr=key,
                num_medications=key % 23,
                readmitted="NO" if key % 3 else "<30",
            )
            for key in range(start_id, start_id + ROWS_PER_TASK)
        ]
        write_parquet_file(tmp_path / "raw" / f"{start_id}.parquet", rows, schemas.RAW)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        yield spark.read.parquet(str(tmp_path / "raw"))


def largest_task(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def training_tasks(monkeypatch):
    """Record the row count of the largest input partition for each ``Estimator.fit`` call."""
    max_partition_sizes = []
    original_fit = Estimator.fit

    def fit_spy(estimator, rows, *args):
        max_partition_sizes.append(largest_task(rows))
        return original_fit(estimator, rows, *args)

    monkeypatch.setattr(Estimator, "fit", fit_spy)
    return max_partition_sizes


def test_segmentation_training_limits_task_size(spark, table, training_tasks, tmp_path):
    original_conf = spark.conf.getAll
    patients_df = modelling.run_segmentation_job(table, str(tmp_path / "segments"))
    assert patients_df.count() == table.count()
    assert max(training_tasks) <= 2.5 * ROWS_PER_TASK
    assert spark.conf.getAll == original_conf


def test_top_values_limits_task_size(table):
    row_count = table.count()
    result_df = profiling.top_values(
        table.withColumn("task", F.spark_partition_id()), ["encounter_id", "task"], 3
    )
    assert (
        result_df.filter("column_name = 'task'").agg(F.max("value_count")).first()[0]
        <= 2 * ROWS_PER_TASK
    )
    first_ids = sorted(map(str, range(row_count)))[:3]
    expected = [
        ("encounter_id", rank, value, 1, 1 / row_count)
        for rank, value in enumerate(first_ids, 1)
    ]
    assert_rows(result_df.filter("column_name = 'encounter_id'"), expected)


@pytest.mark.parametrize("job", [modelling.run_risk_job, modelling.run_stay_job])
def test_prediction_model_training_limits_task_size(
    table, training_tasks, tmp_path, job
):
    scored_df = job(
        table.select(*schemas.CLEANED_COLUMNS), table, str(tmp_path / "model")
    )
    assert scored_df.count() == table.count()
    assert max(training_tasks) <= 2.5 * ROWS_PER_TASK


def test_column_profile_limits_task_size(table):
    profile_df = profiling.column_profile(
        table.withColumn("task", F.spark_partition_id()), ["patient_nbr", "age", "task"]
    )
    distinct_counts = dict(profile_df.select("column_name", "distinct_count").collect())
    assert table.count() / distinct_counts.pop("task") <= 2 * ROWS_PER_TASK
    assert distinct_counts == {"patient_nbr": table.count(), "age": 0}


def test_column_pruning_limits_task_size(spark, table, tmp_path):
    df = table.withColumn("task", F.spark_partition_id())
    folder = str(tmp_path / "kept")
    decisions_df = cleaned_layer.prune_columns_by_profile(
        df, folder, ["encounter_id", "age", "task"]
    )
    decisions_by_column = {row.column_name: row for row in decisions_df.collect()}
    assert (
        table.count() / decisions_by_column["task"].distinct_count <= 2 * ROWS_PER_TASK
    )
    assert (
        decisions_by_column["encounter_id"].kept,
        decisions_by_column["age"].kept,
    ) == (True, False)
    assert spark.read.parquet(folder).count() == table.count()


def test_full_refresh_join_limits_task_size(
    spark, table, layers, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_write = full_refresh.write_readmission_tables

    def write_spy(encounters_df, raw_df, *args):
        max_partition_sizes.extend(map(largest_task, (encounters_df, raw_df)))
        return original_write(encounters_df, raw_df, *args)

    monkeypatch.setattr(full_refresh, "write_readmission_tables", write_spy)
    full_refresh.run_full_refresh(
        spark, RawLayer(str(tmp_path / "raw"), RawFormat.PARQUET), layers
    )
    assert max(max_partition_sizes) <= 2 * ROWS_PER_TASK
