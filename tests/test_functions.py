import itertools
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.functions import formats, parsing, rules
from holdfast.functions.arithmetic import change, growth, ratio
from holdfast.functions.dates import (
    as_date,
    first_seen_on,
    month_end,
    month_number,
    whole_days,
)
from tests.builders import day, create_df, parse_timestamp


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each test case and returns a dict of inputs to results."""

    def evaluate_cases(column_fn, dtypes: str, cases) -> dict:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = create_df(
            spark,
            ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes.split())),
            *rows,
        )
        results = df.select(column_fn(*map(col, df.columns))).collect()
        return {case: row[0] for case, row in zip(cases, results)}

    return evaluate_cases


@pytest.mark.parametrize("ansi", [True, False])
class TestParsing:
    @pytest.fixture(autouse=True)
    def ansi_mode(self, configure, ansi):
        configure({"spark.sql.ansi.enabled": ansi})

    def test_parses_valid_numbers_and_returns_null_otherwise(self, evaluate):
        valid_cases = {" 6\t": 6.0, "+3": 3.0, "-.85": -0.85, "5.": 5.0, "1E2": 100.0}
        cases = valid_cases | dict.fromkeys(
            [
                "",
                ".",
                "2d",
                "1f",
                "1,200",
                "0x1p3",
                "NaN",
                "Infinity",
                "1e999",
                "٣",
                None,
            ]
        )
        assert evaluate(parsing.parse_number, "string", cases) == cases

    def test_parses_timestamps_without_timezone_conversion(self, evaluate):
        cases = {
            "2023-04-09": parse_timestamp("2023-04-09"),
            "\xa02023-04-09 14:05 ": parse_timestamp("2023-04-09 14:05"),
            "2023-04-09T14:05:09+05:30": parse_timestamp("2023-04-09 14:05:09"),
            "2023-03-12 02:30Z": parse_timestamp("2023-03-12 02:30"),
            "4/9/2023 4:05": parse_timestamp("2023-04-09 04:05"),
        }
        cases |= dict.fromkeys(
            [
                "2023-02-29",
                "2023-04-09 24:00",
                "2023-04-09 10:00:60",
                "2023",
                "4/9/2023",
                "now",
                "",
            ]
        )
        assert evaluate(parsing.parse_timestamp, "string", cases) == cases

    def test_parses_dates_from_string_prefix(self, evaluate):
        cases = {
            " 2024-02-29T23:00Z": day("2024-02-29"),
            "2023-02-29": None,
            "on 2024-01-01": None,
            "": None,
        }
        assert evaluate(parsing.parse_date, "string", cases) == cases


def test_clean_id_strips_only_one_float_suffix(evaluate):
    cases = {
        "\xa012.0\t": "12",
        "10.05": "10.05",
        "1.0.0": "1.0",
        "007": "007",
        ".0": None,
        " ": None,
        None: None,
    }
    assert evaluate(parsing.clean_id, "string", cases) == cases


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(
            b"".join
        ),
        min_size=20,
    )
)
def test_decode_utf8_drops_invalid_bytes_like_python(spark, blobs):
    decoded = (
        create_df(spark, "data binary", *zip(blobs))
        .select(parsing.decode_utf8(col("data")))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        blob.decode(errors="ignore") for blob in blobs
    ]


def test_whole_days_counts_complete_days_regardless_of_dst(evaluate):
    cases = {
        (parse_timestamp("2023-01-30 10:00"), parse_timestamp("2023-01-31")): 0,
        (parse_timestamp("2023-03-11 12:00"), parse_timestamp("2023-03-12 12:00")): 1,
        (parse_timestamp("2023-03-12 02:30"), parse_timestamp("2023-03-13 02:45")): 1,
    }
    assert evaluate(whole_days, "timestamp_ntz timestamp_ntz", cases) == cases


def test_sale_after_midnight_on_month_end_is_assigned_to_next_snapshot(evaluate):
    cases = {
        parse_timestamp("2024-01-31"): day("2024-01-31"),
        parse_timestamp("2024-01-31 00:00:00.000001"): day("2024-02-29"),
        parse_timestamp("1969-12-30 23:00"): day("1969-12-31"),
        parse_timestamp("1969-11-30 01:00"): day("1969-12-31"),
    }
    assert (
        evaluate(
            lambda ts: month_end(month_number(first_seen_on(ts))),
            "timestamp_ntz",
            cases,
        )
        == cases
    )


def test_invalid_date_error_includes_argument_name():
    with pytest.raises(ValueError, match="Invalid cutoff: '2024-13-01'"):
        as_date("2024-13-01", "cutoff")


def test_ratio_growth_and_change_handle_nulls_and_zero(evaluate):
    pairs = [(6, 4), (None, 4), (6, None), (6, 0), (None, None)]
    assert list(evaluate(ratio, "int int", pairs).values()) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert list(evaluate(growth, "int int", pairs).values()) == [
        0.5,
        -1.0,
        None,
        None,
        None,
    ]
    assert list(evaluate(change, "int int", pairs).values()) == [2, -4, 6, 6, None]


def test_compact_money(evaluate):
    expected_by_amount = {
        "122.5": "$123",
        "999.5": "$1,000",
        "-0.4": "$0",
        "-1250": "$-1.3K",
        "999950": "$1,000.0K",
        "1224999.99": "$1.22M",
        "1225000": "$1.23M",
        "1234565000000": "$1,234.57B",
    }
    cases = {Decimal(amount): text for amount, text in expected_by_amount.items()} | {
        None: None
    }
    assert evaluate(formats.compact_money, "decimal(31,2)", cases) == cases


def test_whole_money_and_percent_tolerate_floating_point_error(evaluate):
    money_cases = {
        1234.5: "$1,235",
        12.4999999999: "$13",
        -12.5: "-$13",
        -0.4: "$0",
        None: None,
    }
    assert evaluate(formats.whole_money, "double", money_cases) == money_cases
    percent_cases = {0.6125: "61.3%", 0.0285: "2.9%", 1.0: "100.0%", None: None}
    assert evaluate(formats.percent, "double", percent_cases) == percent_cases


def test_risk_bucket_and_bare_score_bucket_differ_at_boundaries(evaluate):
    probabilities = [-1.0, 0.49, 0.5, 0.8, 0.81, 2.5]
    risk_buckets = evaluate(rules.risk_bucket, "double", probabilities)
    bare_score_buckets = evaluate(rules.bare_score_bucket, "double", probabilities)
    assert list(risk_buckets.values()) == [
        "Low",
        "Low",
        "Medium",
        "High",
        "High",
        "High",
    ]
    assert list(bare_score_buckets.values()) == [
        None,
        "Low",
        "Low",
        "Medium",
        "High",
        None,
    ]


def test_decision_threshold_prefers_recognized_tier_over_segment(evaluate):
    cases = {
        ("Lost", " HIGH value"): 0.3,
        ("Champions", "midmarket"): 0.5,
        ("Lost", "Very High"): 0.7,
        ("\tloyal ", None): 0.3,
        (None, None): 0.5,
    }
    assert evaluate(rules.decision_threshold, "string string", cases) == cases


def test_every_rfm_score_combination_maps_to_a_segment(evaluate):
    segments = evaluate(
        rules.rfm_segment, "int int int", list(itertools.product(range(1, 6), repeat=3))
    )
    assert {
        name: list(segments.values()).count(name) for name in segments.values()
    } == {
        "Champions": 8,
        "Loyal": 12,
        "New Customers": 10,
        "Potential Loyalist": 20,
        "Promising": 10,
        "Needs Attention": 15,
        "About To Sleep": 6,
        "At Risk": 38,
        "Lost": 6,
    }
    assert (segments[1, 1, 4], segments[2, 2, 3], segments[1, 2, 3]) == (
        "At Risk",
        "About To Sleep",
        "Lost",
    )
