"""Small input tables with edge-case values, duplicates and hot keys. All data is synthetic."""

import random
from datetime import datetime, timedelta

from wardsight.schemas import (
    CLEANED_COLUMNS,
    CODE_COLUMNS,
    COUNT_COLUMNS,
    KPI_COLUMNS,
    SOURCE_COLUMNS,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?",
    " ? ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "Unknown",
    " Unknown",
    "Other",
    "NULL",
    "\\N",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash",
    "end\\",
    '\\"',
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "#hash",
    "Unité",
    "Unité",
    "\U0001f3e5",
    "Ａ",
    "note " * 2000,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "?",
    "1.0",
    "03",
    "+3",
    " 2 ",
    "4.5",
    "2.7",
    "2,5",
    "n/a",
    "3 days",
    "0",
    "-3",
    "-0.5",
    "120",
    "1e1",
    "3d",
    "NaN",
    ".5",
    "5.",
    "\t3",
    "3\n",
    "٣",
    "4294967297",
]
HOT_ID, HOT_PATIENT, HOT_UPLOAD = 7, 999, 1

_DEPARTMENTS = (
    ["Cardiology"] * 3
    + ["Nephrology", " Nephrology "] * 2
    + ["InternalMedicine"] * 4
    + ["", "?"] * 2
)
_DIAGNOSES = ["038.9", "38.9", "250", " 250.83 ", "V08", "v8.1", "E849", "?"]
_COMMON_MEDICATIONS = ("metformin", "glyburide", "glyburide_metformin")
_DOSES = ["No", "Steady", "Steady", " Up", "Down"]
_OUTCOMES = ["NO"] * 8 + [">30"] * 4 + ["<30"] * 3 + [None, "NO ", "?", "<30 "]


class _TestDataGenerator(random.Random):
    def mostly(self, typical_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.12 else typical_values)

    def moment(self) -> datetime:
        boundaries = [
            datetime(2024, 4, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(2025, 1, 1),
            datetime(2025, 2, 1),
        ]
        return self.mostly(
            [datetime(2024, 1, 1) + timedelta(seconds=self.uniform(0, 150 * 86400))],
            boundaries,
        )

    def kpi_values(self) -> dict:
        return {
            "medical_specialty": self.mostly(_DEPARTMENTS, EDGE_CASE_TEXTS),
            "time_in_hospital": self.mostly(list("1223334457"), EDGE_CASE_NUMBERS),
            "admission_type_id": self.mostly(list("111223899"), EDGE_CASE_NUMBERS),
            "readmitted": self.choice(_OUTCOMES),
        }

    def raw_row(self, encounter_id: int) -> dict:
        landed_at = self.moment()
        delay = timedelta(
            days=self.choice([1, 5, 14, 14, 20]), microseconds=self.choice([0, 1])
        )
        return {
            **dict.fromkeys(SOURCE_COLUMNS, "No"),
            **{
                name: self.mostly(list("123"), EDGE_CASE_NUMBERS)
                for name in CODE_COLUMNS
            },
            **{
                name: self.mostly(range(9), [None, None, -1, 2**31 - 1])
                for name in COUNT_COLUMNS
            },
            **self.kpi_values(),
            "encounter_id": encounter_id,
            "patient_nbr": self.mostly(
                [HOT_PATIENT, self.randrange(600), -self.randrange(600)], [None]
            ),
            "age": self.mostly(
                ["[50-60)", " [50-60)", "[20-30)", None], EDGE_CASE_TEXTS[:8]
            ),
            "insulin": self.mostly(
                ["Up", "Down ", "No", "No"], ["up", *EDGE_CASE_TEXTS[:6]]
            ),
            "number_outpatient": 3,
            "weight": None,
            "diag_3": self.choice(EDGE_CASE_TEXTS[:-1]),
            "discharged_at": self.mostly([landed_at - delay], [None]),
            "upload_id": self.choice(
                [HOT_UPLOAD, self.randrange(2, 30), self.randrange(2, 30)]
            ),
            "landed_at": landed_at,
        }

    def correction(self, correction_id: int) -> dict:
        return self.kpi_values() | {
            "correction_id": correction_id,
            "encounter_id": self.choice(
                [HOT_ID, self.randrange(100), self.randrange(3000)]
            ),
            "withdrawn": self.random() < 0.3,
            "changed_at": datetime(2024, 1, self.randrange(1, 4)),
            "landed_at": self.moment(),
        }


def _malformed_upload_lines() -> list[tuple]:
    """Return the lines of deliberately malformed CSV files."""
    files = {
        101: [
            ",".join(SOURCE_COLUMNS),
            ",".join(map(str, range(50))),
            ",".join(SOURCE_COLUMNS),
            "",
            "1,2",
        ],
        102: [
            '"age",encounter_id,age,"ward ""note""",copay',
            '[0-10),1,ignored,"a, ""b""",3',
            '"", 2.9 ,x,back\\,2147483648',
            '" ",9223372036854775807.5,,,-4',
            "a,9223372036854775808,,,",
            "a,,,,",
            'a"b,3,,,',
            '"a"b,3,,,',
            '"a,3,,,',
            ' "a",3,,,',
            'cr\rinside,"-0.5",,"' + 'long "" text, ' * 5000 + '",+7',
            "a,4,,,,",
        ],
        103: ['encounter_id,"age', "1,a"],
        104: ["encounter_id"],
        105: ["Encounter_ID,age", "1,a"],
        106: ["", "", "1"],
        107: [
            "encounter_id,fee,huge,,empty",
            "1,1.50,99999999999999999999,x,",
            "2,2,1, ,",
        ],
        HOT_UPLOAD: [
            "patient_nbr,encounter_id,insulin",
            *(f"5,{i},Up" for i in range(200)),
        ],
    }
    lines = [
        (upload_id, line_no, text)
        for upload_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    without_header = [(108, 2, "encounter_id"), (108, 3, "1")]
    with_gaps = [
        (109, 0, "4"),
        (109, 1, "encounter_id"),
        (109, 5, "5"),
        (109, 6, "x"),
        (109, 2**40, "6"),
    ]
    return lines + without_header + with_gaps


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = _TestDataGenerator(seed)
    raw_rows = [
        rng.raw_row(rng.mostly([i], [HOT_ID, i // 2, 2**62 + i])) for i in range(2800)
    ]
    raw_rows += [raw_rows[0]] * 150
    raw_rows += [
        rng.raw_row(i) | {"upload_id": 40, "readmitted": " " if i else "NO"}
        for i in range(10)
    ]
    overrides = [
        {"encounter_id": None},
        {"encounter_id": -5},
        {"readmitted": "<30"},
        dict.fromkeys(KPI_COLUMNS),
    ]
    encounters = [
        {name: row[name] for name in CLEANED_COLUMNS} | rng.mostly([{}], overrides)
        for row in raw_rows[40:]
    ]
    corrections = [rng.correction(i) for i in range(400)]
    notices = [
        (
            rng.choice([HOT_UPLOAD, rng.randrange(20), rng.randrange(100, 112)]),
            rng.moment(),
            row_count,
            "made/up.csv",
        )
        for row_count in [None, 0, 1, 2, 70] * 12
    ]
    checks = [
        (column, check_type)
        for column in (
            "encounter_id",
            "admission_type_id",
            "medical_specialty",
            "num_procedures",
            "Readmitted",
            "age",
        )
        for check_type in (
            "nulls",
            "placeholders",
            "negatives",
            "repeats",
            "unmatched",
            "Nulls",
        )
    ]
    for row in raw_rows:
        row["diag_1"] = rng.mostly(_DIAGNOSES, EDGE_CASE_NUMBERS)
        row |= {
            name: rng.mostly(_DOSES, ["steady", *EDGE_CASE_TEXTS[:6]])
            for name in _COMMON_MEDICATIONS
        }
    return {
        "raw_encounters": raw_rows,
        "encounters": encounters,
        "encounter_corrections": corrections + corrections[:60],
        "upload_lines": rng.sample(lines := _malformed_upload_lines(), len(lines)),
        "upload_notices": notices + notices[:9],
        "upload_hospitals": [
            (upload, [None, 1, 2, 3, 404][upload % 5])
            for upload in (*range(25), HOT_UPLOAD)
        ],
        "hospitals": [
            (1, ' St. "Mary", Unité '),
            (2, None),
            (3, ""),
            (4, "Sent nothing"),
        ],
        "code_labels": [
            ("admission_type_id", 1, 1, "Other"),
            ("admission_type_id", 1, 2, "Soon"),
            ("admission_type_id", 1, 3, "Soon"),
            ("admission_type_id", 2, 1, None),
            ("admission_type_id", 2, 4294967297, "Too large"),
            ("admission_source_id", 1, 1, ""),
            ("payer_code", 1, 1, "Ignored"),
        ],
        "kpi_settings": [
            ("standard", 200, 500, 7.9, 0.5, 80.0, 50.0),
            ("", 0, 0, 0.0, 0.3, 10.0, 60.0),
            ("a/b=c %*", 10, 5, 15.0, 1.0, 100.0, 50.0),
            ("007", 700, 1, 1.0, 0.0, 80.0, 50.0),
            ("nobody", 10**12, 0, 7.9, 0.5, 80.0, 50.0),
        ],
        "quality_rules": [
            (f"{column} {check_type}", column, check_type, 0.02, False)
            for column, check_type in checks
        ],
    }
