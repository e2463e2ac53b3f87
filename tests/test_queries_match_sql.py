"""Compare each query that has a SQL equivalent with that SQL, run by DuckDB on the same files."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, get_file_mtimes, sample_data_dir
from wardsight.plans.index import discover_queries

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data, empty_data):
    """Return a future per selected comparison. They run concurrently because one small query leaves cores idle."""
    data_dirs = {"awkward": awkward_data, "empty": empty_data}

    def compare(tables, name):
        data_dir = data_dirs.get(tables) or sample_data_dir("sf0.01")
        assert_matches_sql(
            QUERIES[name].run(spark, data_dir), data_dir, QUERIES[name].sql
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_models_accept_empty_tables(spark, empty_data, name):
    expected_counts = {
        "approx_column_cardinality": 50,
        "approx_numeric_percentiles": 48,
        "readmission_odds_ratios": 1,
    }
    assert len(QUERIES[name].run(spark, empty_data).collect()) == expected_counts.get(
        name, 0
    )


@pytest.mark.usefixtures("large_table_paths", "many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "age_readmission_ranking",
        "department_kpis_by_setting",
        "department_return_flows",
        "duplicate_encounter_ids",
        "enrich_encounters",
        "follow_up_worklist",
        "incremental_department_refresh",
        "infer_csv_column_types",
        "ingest_raw_csv",
        "medicine_combination_risks",
        "merge_encounter_corrections",
        "quarantine_bad_encounters",
        "readmission_by_hospital",
        "readmission_outcome_audit",
        "stay_distribution_by_department",
        "stream_load_on_notice",
        "volume_by_code_mapping",
    ],
)
def test_large_table_code_paths_match_sql(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_data), awkward_data, QUERIES[name].sql
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_raw_csv",
        "full_refresh_job",
        "rollback_curated_version",
        "stream_apply_corrections",
    ],
)
def test_query_supports_shared_folder_on_hadoop_filesystem(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "wardsight.sources.workspace.shared_folder",
        lambda _: f"viewfs://{mount_table}/shared",
    )
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_data), awkward_data, QUERIES[name].sql
    )
    assert get_file_mtimes(tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "age_readmission_ranking",
        "department_return_flows",
        "duplicate_encounter_ids",
        "stay_distribution_by_department",
    ],
)
def test_query_recovers_from_lost_shuffle_output_and_cache(spark, awkward_data, name):
    result_df = QUERIES[name].run(spark, awkward_data)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result_df, awkward_data, QUERIES[name].sql)
