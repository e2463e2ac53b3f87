"""Ingestion, schema drift detection, type inference and completeness checks for landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.jobs.ingest import ingest_uploads
from wardsight.operators import uploads
from wardsight.operators.joins import union_by_name
from wardsight.plans import sql_parts as sql
from wardsight.schemas import SOURCE_COLUMNS
from wardsight.sources.landed import export_uploads, repartition_lines
from wardsight.sources.raw_layer import RawLayer
from wardsight.sources.tables import read_input
from wardsight.sources.workspace import work_folder

_SHOWN_FIELDS = (
    "medical_specialty",
    "time_in_hospital",
    "admission_type_id",
    "age",
    "insulin",
    "readmitted",
)

_PARSED_LINES = rf"""
WITH split AS (
    SELECT upload_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)
           END AS fields
    FROM upload_lines
), headers AS (
    SELECT upload_id, fields AS header FROM split WHERE line_no = 1
), parsed AS (
    SELECT *, fields[list_position(header, 'encounter_id')] AS id_text,
           CASE WHEN {sql.parse_number("id_text")} IS NOT NULL THEN TRY_CAST(split_part(id_text, '.', 1) AS BIGINT) END AS id,
           CASE WHEN fields IS NULL OR header IS NULL OR len(fields) <> len(header) THEN 'malformed'
                WHEN id IS NULL THEN 'bad_id' ELSE 'loaded' END AS status
    FROM split LEFT JOIN headers USING (upload_id) WHERE line_no <> 1
)"""


def ingest_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads and return each line's status, along with the main fields of loaded records."""
    folder = work_folder(spark, "ingest")
    export_uploads(read_input(spark, data_dir, "upload_lines"), f"{folder}/landed")
    raw = RawLayer(f"{folder}/raw")
    loaded, rejected = ingest_uploads(
        spark, f"{folder}/landed", raw, f"{folder}/quarantine", line_end="\n"
    )
    lines = union_by_name(
        [loaded.withColumn("status", F.lit(uploads.LOADED)), rejected]
    )
    return lines.select(
        "upload_id", "line_no", "status", "encounter_id", *_SHOWN_FIELDS
    )


def _loaded_field_sql(name: str) -> str:
    return f"CASE WHEN status = 'loaded' THEN nullif(fields[list_position(header, '{name}')], '') END AS {name}"


INGEST_RAW_CSV_SQL = f"""{_PARSED_LINES}
SELECT upload_id, line_no, status, CASE WHEN status = 'loaded' THEN id END AS encounter_id,
       {", ".join(map(_loaded_field_sql, _SHOWN_FIELDS))}
FROM parsed
"""


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each CSV column and count the values that force it to string."""
    return uploads.infer_column_types(
        repartition_lines(read_input(spark, data_dir, "upload_lines"))
    )


INFER_CSV_COLUMN_TYPES_SQL = f"""{_PARSED_LINES}, named AS (
    SELECT upload_id, column_name, nullif(fields[list_position(header, column_name)], '') AS field
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM parsed WHERE status = 'loaded')
)
SELECT column_name, count(DISTINCT upload_id) AS upload_count, count(field) AS filled_count,
       count(field) - count({sql.parse_number("field")}) AS text_count,
       CASE WHEN text_count > 0 OR filled_count = 0 THEN 'string'
            WHEN bool_or(field LIKE '%.%') OR count(TRY_CAST(field AS BIGINT)) < filled_count THEN 'double'
            WHEN count(TRY_CAST(field AS INTEGER)) < filled_count THEN 'bigint'
            ELSE 'int' END AS inferred_type
FROM named GROUP BY column_name
"""


def detect_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, missing and reordered columns in each landed file, relative to the raw table's schema."""
    raw_columns = spark.read.parquet(f"{data_dir}/raw_encounters.parquet").columns
    return uploads.detect_header_changes(
        read_input(spark, data_dir, "upload_lines"), raw_columns[: len(SOURCE_COLUMNS)]
    )


DETECT_SCHEMA_CHANGES_SQL = f"""{_PARSED_LINES}, placed AS (
    SELECT upload_id, column_name, list_position(expected, column_name) AS expected_position,
           list_position(header, column_name) AS found_position
    FROM (
        SELECT *, unnest(list_distinct(list_concat(expected, header))) AS column_name
        FROM (SELECT DISTINCT upload_id, {list(SOURCE_COLUMNS)} AS expected FROM upload_lines)
        LEFT JOIN headers USING (upload_id)
    )
)
SELECT upload_id, column_name,
       CASE WHEN expected_position IS NULL THEN 'added' WHEN found_position IS NULL THEN 'missing'
            WHEN rank() OVER (shared ORDER BY expected_position) <> rank() OVER (shared ORDER BY found_position)
            THEN 'moved' END AS change_kind,
       expected_position, found_position
FROM placed
WINDOW shared AS (PARTITION BY upload_id, expected_position + found_position IS NOT NULL)
QUALIFY change_kind IS NOT NULL
"""


def upload_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload arrived with the row count declared in its notice."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("upload_notices", "raw_encounters", "upload_lines")
    )
    return uploads.check_upload_completeness(*tables)


UPLOAD_COMPLETENESS_CHECK_SQL = """
WITH announced AS (
    SELECT upload_id, count(*) OVER (PARTITION BY upload_id) AS notices, declared_rows FROM upload_notices
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY notified_at DESC, declared_rows DESC NULLS LAST) = 1
), arrived AS (
    SELECT upload_id, count(*) FILTER (is_record) AS records
    FROM (
        SELECT upload_id, true AS is_record FROM raw_encounters
        UNION ALL SELECT upload_id, line_no <> 1 FROM upload_lines
    )
    GROUP BY upload_id
)
SELECT upload_id, coalesce(notices, 0) AS notice_count, declared_rows, coalesce(records, 0) AS found_rows,
       CASE WHEN notices IS NULL THEN 'unannounced' WHEN records IS NULL THEN 'not_arrived'
            WHEN declared_rows IS NULL THEN 'undeclared' WHEN records < declared_rows THEN 'short'
            WHEN records > declared_rows THEN 'surplus' ELSE 'complete' END AS status
FROM announced FULL JOIN arrived USING (upload_id)
"""
