"""SQL fragments shared across queries. They favour readability over performance."""

from collections.abc import Iterable

from wardsight.settings import ADMISSION_LABELS


def parse_number(expr: str) -> str:
    """Return SQL that parses a string in plain decimal notation as a double, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST({expr} AS DOUBLE) END"


def parse_code(expr: str) -> str:
    """Return SQL that truncates a numeric string toward zero to an int, or null if invalid or out of range."""
    return f"TRY_CAST(trunc({parse_number(expr)}) AS INTEGER)"


def admission_label(expr: str) -> str:
    """Return SQL that maps an admission type code string to its label, or null if unmapped."""
    cases = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in ADMISSION_LABELS.items()
    )
    return f"CASE {parse_code(expr)} {cases} END"


def round_half_up(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double's shortest decimal representation half away from zero.

    DuckDB's built-in ``round`` operates on the binary value instead.
    """
    return f"CAST(CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), {decimals}) AS VARCHAR) AS DOUBLE)"


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to one decimal place."""
    return round_half_up(f"{numerator} / {denominator} * 100", 1)


def efficiency_score(stay_weight: str = "0.5e0", window: str = "") -> str:
    """Return SQL for the efficiency score, with its inputs min-max scaled over ``window``."""
    scaled_los, scaled_rate = (
        f"({name} - min({name}) OVER ({window})) / nullif(max({name}) OVER ({window}) - min({name}) OVER ({window}), 0)"
        for name in ("avg_los_days", "readmit_30_day_rate_pct")
    )
    return round_half_up(
        f"(1 - ({scaled_los} * {stay_weight} + {scaled_rate} * (1 - {stay_weight}))) * 100",
        1,
    )


def band(
    score: str = "efficiency_score",
    high_threshold: str = "80",
    medium_threshold: str = "50",
) -> str:
    """Return SQL that maps a score to its efficiency band."""
    return (
        f"CASE WHEN {score} >= {high_threshold} THEN 'High Efficiency' "
        f"WHEN {score} >= {medium_threshold} THEN 'Medium Efficiency' ELSE 'Low Efficiency' END"
    )


def excess_readmissions(benchmark: str = "7.9e0") -> str:
    """Return SQL for a department's readmissions in excess of a benchmark rate."""
    excess = round_half_up(
        f"(readmit_30_day_rate_pct - {benchmark}) / 100 * total_visits", 0
    )
    return f"CASE WHEN readmit_30_day_rate_pct > {benchmark} THEN {excess} ELSE 0e0 END"


def union_all(statements: Iterable[str]) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


DEPARTMENT = "CASE WHEN coalesce(medical_specialty, '?') = '?' THEN 'Unknown' ELSE trim(medical_specialty, ' ') END"
EARLY_READMITS = "count(*) FILTER (readmitted = '<30')"
ALL_READMITS = "count(*) FILTER (readmitted <> 'NO')"


def visits(source: str = "encounters") -> str:
    """Return a subquery that adds ``department`` and ``stay`` columns to ``source``."""
    return f"(SELECT *, {DEPARTMENT} AS department, {parse_number('time_in_hospital')} AS stay FROM {source})"


def latest_records(*columns: str) -> str:
    """Return a subquery that selects ``columns`` from the latest raw record for each encounter.

    Ties on ``landed_at`` are broken by ``columns`` in descending order.
    """
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in ("landed_at", *columns))
    return f"""(
    SELECT encounter_id, {", ".join(columns)} FROM raw_encounters
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY {order_by}) = 1
)"""


ENRICHED = f"""(
    SELECT v.*, trim(r.age, ' ') AS age, coalesce(trim(r.insulin, ' '), 'Unknown') AS insulin,
           r.encounter_id IS NOT NULL AS matched
    FROM {visits()} v LEFT JOIN {latest_records("age", "insulin")} r ON v.encounter_id = r.encounter_id
)"""


def department_metrics(
    source: str = "encounters", min_visits: int = 200, keys: str = ""
) -> str:
    """Return a subquery that aggregates metrics per known department.

    ``keys`` lists additional grouping columns, each followed by a comma.
    """
    return f"""(
    SELECT {keys} department AS medical_specialty, count(*) AS total_visits, {round_half_up("avg(stay)", 2)} AS avg_los_days,
           {EARLY_READMITS} AS readmit_30_day_count, {ALL_READMITS} AS any_readmit_count,
           {rate(EARLY_READMITS, "count(*)")} AS readmit_30_day_rate_pct,
           {rate(ALL_READMITS, "count(*)")} AS any_readmit_rate_pct
    FROM {visits(source)} WHERE department <> 'Unknown'
    GROUP BY {keys} department HAVING count(*) >= {min_visits}
)"""


def scorecard(source: str = "encounters") -> str:
    """Return a query that builds the curated department table from ``source``."""
    return f"SELECT *, {efficiency_score()} AS efficiency_score FROM {department_metrics(source)}"
