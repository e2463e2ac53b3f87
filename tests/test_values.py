"""Test scalar value parsing against pure-Python reference implementations."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_NUMBERS
from tests.support import make_df
from wardsight.functions import periods, values
from wardsight.functions.csv_fields import split_fields

BOUNDARY_VALUES = [
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
    "9223372036854775807",
    "9223372036854775808",
    "0" * 30 + "7",
]


def evaluate(spark, texts, *expressions):
    """Evaluate the expressions on a column named ``text`` and return the results keyed by input string."""
    rows = (
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in rows}


def reference_parse_number(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None, None, None
    integer_part = int(Decimal(text))
    return float(text), *(
        integer_part if -(2**bits) <= integer_part < 2**bits else None
        for bits in (31, 63)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789.+- e\t", max_size=6), min_size=100, max_size=200))
@example(EDGE_CASE_NUMBERS + BOUNDARY_VALUES + [chr(code) for code in range(128)])
def test_numeric_parsers_accept_only_plain_decimals(spark, texts):
    actual = evaluate(
        spark,
        texts,
        values.parse_double("text"),
        values.parse_integer("text"),
        values.parse_integer("text", "long"),
    )
    assert actual == {text: reference_parse_number(text) for text in texts}


def test_department_maps_only_null_and_exact_placeholder_to_unknown(spark):
    expected = {
        None: "Unknown",
        "?": "Unknown",
        " ? ": "?",
        "  ": "",
        " Surgery ": "Surgery",
        "\tsurgery": "\tsurgery",
    }
    assert evaluate(spark, expected, values.department("text")) == expected


def test_admission_label_is_null_for_unmapped_codes(spark):
    expected = {
        "1": "Emergency",
        " 02": "Urgent",
        "3.9": "Elective",
        "8": "Unknown",
        "9": None,
        "?": None,
        None: None,
    }
    assert evaluate(spark, expected, values.admission_label("text")) == expected


def test_readmission_flags_do_not_normalize_input(spark):
    expected = {
        "<30": (True, True),
        ">30": (False, True),
        "NO": (False, False),
        "NO ": (False, True),
        "?": (False, True),
        None: (False, False),
    }
    assert (
        evaluate(
            spark,
            expected,
            values.is_readmitted_within_30_days("text"),
            values.is_readmitted("text"),
        )
        == expected
    )


def test_record_digest_distinguishes_similar_records(spark):
    records = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","b', None),
        ("a", "b"),
    ]
    digests_df = make_df(spark, records, "x string, y string").select(
        values.record_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(records)


def reference_split_fields(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif (state == "closed") != (character == '"'):
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in product('a,"\\', repeat=length)
    ]
    assert evaluate(spark, lines, split_fields(F.col("text"))) == {
        line: reference_split_fields(line) for line in lines
    }


def test_periods_ignore_session_time_zone(spark):
    timestamps_df = make_df(
        spark,
        [(datetime(2024, 3, 31, 23, 59, 59),), (datetime(2024, 4, 1),)],
        "at timestamp_ntz",
    )
    period_starts = (periods.period_start("at", period) for period in ("week", "month"))
    assert timestamps_df.select(
        *period_starts, periods.next_quarter_start("at")
    ).collect() == [
        (date(2024, 3, 25), date(2024, 3, 1), date(2024, 4, 1)),
        (date(2024, 4, 1), date(2024, 4, 1), date(2024, 7, 1)),
    ]
