"""Tests for field check and type conversion parameters on standalone DataFrames."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from nightaudit.functions import checks, numbers, temporal
from nightaudit.operators import records
from nightaudit.operators.field_checks import ObjectValidator, convert_temporal_columns
from nightaudit.schemas import RESERVATION_FILES
from tests.support import brute_force, samples
from tests.support.compare import collect_tuples

CASES = [
    (checks.StringCheck("x", allow_blank=True), {'" "': " ", "null": "wrong_type"}),
    (
        checks.StringCheck("x", allowed=("a", "it's")),
        {'"it\'s"': "it's", '"A"': "not_allowed"},
    ),
    (
        checks.IntegerCheck("x", minimum=-1, maximum=3),
        {"-1.9": -1, '"3"': 3, "-2": "out_of_range", "4": "out_of_range"},
    ),
    (
        checks.NumberCheck("x", minimum=0, maximum=1.5, allow_whole=False),
        {"1.5": Decimal("1.50"), "1.501": "out_of_range", "-0.001": "out_of_range"}
        | {'"1.0"': "not_allowed", "1.001": Decimal("1.00"), "1e400": "out_of_range"},
    ),
    (
        checks.DateCheck("x", forms=("%d.%m.%Y",), maximum=date(2026, 5, 1)),
        {'"1.5.2026"': date(2026, 5, 1), '"02.05.2026"': "out_of_range"}
        | {
            '"1x5x2026"': "bad_format",
            '"29.02.2026"': "bad_format",
            '"2026-05-01"': "bad_format",
        },
    ),
    (
        checks.TimestampCheck(
            "x",
            forms=("%d.%m.%Y %H:%M:%S", "%Y/%m 100%%"),
            minimum=datetime(2026, 3, 29, 2, 30),
        ),
        {'"29.03.2026 02:30:00"': datetime(2026, 3, 29, 2, 30)}
        | {
            '"29.03.2026 02:29:59"': "out_of_range",
            '"2026/4 100%"': datetime(2026, 4, 1),
        },
    ),
]


@pytest.mark.parametrize(("check", "outcomes"), CASES)
def test_field_check_respects_parameters(spark, check, outcomes):
    json_strings = F.lit([f'{{"x": {value}}}' for value in outcomes])
    df = (
        spark.range(1)
        .select(F.posexplode(json_strings))
        .withColumn("raw", F.parse_json("col"))
    )
    report = ObjectValidator(check).report(df, "raw", ["pos"])
    actual = [code or value for _, _, code, value in collect_tuples(report)]
    assert actual == list(outcomes.values())


def test_checks_support_typed_columns_with_arbitrary_names(spark):
    df = spark.sql(
        "select date'2026-05-01' as `the.day`, timestamp_ntz'2026-03-29 02:30:00' as at, 2.5 as n"
    )
    validator = ObjectValidator(
        checks.DateCheck("the.day", forms=("%d.%m.%Y",)),
        checks.TimestampCheck("at"),
        checks.BooleanCheck("n"),
        checks.StringCheck("absent", optional=True),
    )
    variant_df = df.select(F.to_variant_object(F.struct("*")).alias("raw"))
    values, errors = validator.apply(variant_df, "raw", "checked").first().checked
    assert tuple(values) == (date(2026, 5, 1), datetime(2026, 3, 29, 2, 30), None, None)
    assert errors == [("n", "wrong_type")]


def test_temporal_conversion_widens_truncates_and_preserves_nulls(spark):
    df = spark.sql(
        """select date'2026-05-01' as day, timestamp_ntz'2026-05-01 23:59:59' as at,
                  '01.05.2026' as good, 'soon' as bad, string(null) as absent"""
    )
    date_formats = dict.fromkeys(["at", "good", "bad", "absent"], "%d.%m.%Y")
    converted_df = convert_temporal_columns(
        df, dates=date_formats, timestamps={"day": ""}
    )
    may_1 = date(2026, 5, 1)
    assert collect_tuples(converted_df) == [
        (datetime(2026, 5, 1), may_1, may_1, None, None)
    ]

    strict_df = convert_temporal_columns(df, dates=date_formats, strict=True)
    assert collect_tuples(strict_df, "good", "absent") == [(may_1, None)]
    with pytest.raises(
        SparkRuntimeException, match="bad is not in the form %d.%m.%Y: soon"
    ):
        strict_df.collect()


def test_rejects_unknown_format_directives(spark):
    with pytest.raises(ValueError, match="%z"):
        temporal.parse_timestamp("text", "%Y %z")


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(-9, 10**6)), min_size=50
    )
)
@example([(230000, 4000), (-57500, 1000), (-1, 1000), (5, 0), (10**13 - 1, 2 * 10**13)])
@example([(-(10**20) - 5 * 10**8, 10**9), (10**20 + 5 * 10**8 - 1, -(10**9))])
def test_ratios_round_exactly_and_half_away_from_zero(spark, pairs):
    def compute_expected_ratio(cents: int, divisor: int) -> str:
        if not divisor:
            return "None"
        rounded_cents = int(abs(Fraction(cents, divisor)) + Fraction(1, 2))
        return str((-rounded_cents if cents * divisor < 0 else rounded_cents) / 100)

    rows = [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs]
    df = spark.createDataFrame(rows, "amount decimal(38,2), divisor bigint").coalesce(1)
    rounded = df.select(
        numbers.rounded_ratio(F.col("amount"), F.col("divisor"), 2)
    ).collect()
    assert [str(value) for (value,) in rounded] == [
        compute_expected_ratio(*pair) for pair in pairs
    ]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(st.text(), inner, max_size=4),
    max_leaves=8,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=25, max_size=40))
def test_fingerprint_matches_canonical_json_hash(spark, values):
    file_row = samples.make_file_row(1, samples.make_document(*values))
    files_df = samples.make_df(spark, RESERVATION_FILES, [file_row])
    hashed_df = records.fingerprint_records(
        records.scan_records(files_df, with_text=True)
    )
    expected = list(enumerate(map(brute_force.fingerprint, values)))
    assert collect_tuples(hashed_df, "record_pos", "fingerprint") == expected
