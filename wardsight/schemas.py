"""Column lists and declared schemas of the raw, cleaned, control and curated tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_COLUMNS = ("encounter_id", "patient_nbr")

CODE_COLUMNS = ("admission_type_id", "discharge_disposition_id", "admission_source_id")

COUNT_COLUMNS = (
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)

MEDICINE_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# The 50 columns of a hospital's CSV export, in file order.
SOURCE_COLUMNS = (
    *ID_COLUMNS,
    "race",
    "gender",
    "age",
    "weight",
    *CODE_COLUMNS,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "diag_1",
    "diag_2",
    "diag_3",
    "number_diagnoses",
    "max_glu_serum",
    "a1c_result",
    *MEDICINE_COLUMNS,
    "med_change",
    "diabetes_med",
    "readmitted",
)

# The 15 operational columns that the cleaned layer keeps.
CLEANED_COLUMNS = (
    *ID_COLUMNS,
    *CODE_COLUMNS,
    "time_in_hospital",
    "medical_specialty",
    *COUNT_COLUMNS,
    "readmitted",
)

# The columns that the KPIs are computed from. A correction carries new values for all of them.
KPI_COLUMNS = (
    "medical_specialty",
    "time_in_hospital",
    "admission_type_id",
    "readmitted",
)


def struct_of(**types: DataType) -> StructType:
    """A schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _source_types(columns: tuple[str, ...]) -> dict[str, DataType]:
    """Stays and codes remain text until a KPI reads them, so that unreadable values can be reported."""
    numeric = dict.fromkeys(ID_COLUMNS, LongType()) | dict.fromkeys(
        COUNT_COLUMNS, IntegerType()
    )
    return {name: numeric.get(name, StringType()) for name in columns}


SOURCE = struct_of(**_source_types(SOURCE_COLUMNS))

RAW = struct_of(
    **_source_types(SOURCE_COLUMNS),
    discharged_at=TimestampNTZType(),
    upload_id=LongType(),
    landed_at=TimestampNTZType(),
)

CLEANED = struct_of(**_source_types(CLEANED_COLUMNS))

CORRECTIONS = struct_of(
    correction_id=LongType(),
    encounter_id=LongType(),
    **_source_types(KPI_COLUMNS),
    withdrawn=BooleanType(),
    changed_at=TimestampNTZType(),
    landed_at=TimestampNTZType(),
)

UPLOAD_LINES = struct_of(
    upload_id=LongType(), line_no=LongType(), line_text=StringType()
)

UPLOAD_NOTICES = struct_of(
    upload_id=LongType(),
    notified_at=TimestampNTZType(),
    declared_rows=LongType(),
    file_path=StringType(),
)

UPLOAD_HOSPITALS = struct_of(upload_id=LongType(), hospital_id=LongType())

HOSPITALS = struct_of(hospital_id=LongType(), hospital_name=StringType())

CODE_LABELS = struct_of(
    code_column=StringType(),
    mapping_version=IntegerType(),
    code_value=LongType(),
    code_label=StringType(),
)

KPI_SETTINGS = struct_of(
    setting_name=StringType(),
    min_department_visits=LongType(),
    min_report_visits=LongType(),
    benchmark_rate_pct=DoubleType(),
    stay_weight=DoubleType(),
    high_cut=DoubleType(),
    medium_cut=DoubleType(),
)

QUALITY_RULES = struct_of(
    rule_name=StringType(),
    column_name=StringType(),
    fault_kind=StringType(),
    max_share=DoubleType(),
    blocking=BooleanType(),
)

INPUT_TABLES = {
    "raw_encounters": RAW,
    "encounters": CLEANED,
    "encounter_corrections": CORRECTIONS,
    "upload_lines": UPLOAD_LINES,
    "upload_notices": UPLOAD_NOTICES,
    "upload_hospitals": UPLOAD_HOSPITALS,
    "hospitals": HOSPITALS,
    "code_labels": CODE_LABELS,
    "kpi_settings": KPI_SETTINGS,
    "quality_rules": QUALITY_RULES,
}

CLEANED_TABLE = "encounters"

STAY_TABLE = "avg_length_of_stay_by_department"
ADMISSION_TABLE = "patient_volume_by_admission_type"
DEPARTMENT_TABLE = "readmission_by_department"
RISK_TABLE = "readmission_risk_profile"
AGE_TABLE = "readmission_by_age"

_READMISSION_MEASURES = {
    "readmit_30_day_count": LongType(),
    "any_readmit_count": LongType(),
    "readmit_30_day_rate_pct": DoubleType(),
    "any_readmit_rate_pct": DoubleType(),
}

# The curated tables, in the order in which a refresh writes them.
CURATED_TABLES = {
    STAY_TABLE: struct_of(
        medical_specialty=StringType(),
        avg_length_of_stay_days=DoubleType(),
        total_visits=LongType(),
    ),
    ADMISSION_TABLE: struct_of(
        admission_type_bucketed=StringType(), total_visits=LongType()
    ),
    DEPARTMENT_TABLE: struct_of(
        medical_specialty=StringType(),
        total_visits=LongType(),
        avg_los_days=DoubleType(),
        **_READMISSION_MEASURES,
        efficiency_score=DoubleType(),
    ),
    RISK_TABLE: struct_of(
        age=StringType(),
        insulin=StringType(),
        total_patients=LongType(),
        **_READMISSION_MEASURES,
    ),
    AGE_TABLE: struct_of(
        age=StringType(),
        total_patients=LongType(),
        readmit_30_day_count=LongType(),
        readmit_30_day_rate_pct=DoubleType(),
    ),
}
