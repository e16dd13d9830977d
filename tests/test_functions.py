"""Tests for text parsing functions, using known cases and plain Python references."""

import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidymill.functions import csv_text, dates, numbers, text
from tidymill.plans.shaping import constant_frame

hypothesis_settings = settings(max_examples=8, deadline=None, database=None)


def apply(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in constant_frame(spark, zip(values), f"v {data_type}")
        .select(function(F.col("v")))
        .collect()
    ]


def assert_function_results(spark, function, expected):
    assert dict(zip(expected, apply(spark, function, expected))) == expected


def with_string_cast(function, **options):
    return lambda value: function(value, **options).cast("string")


def test_trim_strips_only_spaces_and_c0_control_characters(spark):
    assert_function_results(
        spark,
        text.trimmed,
        {
            "\t a b \n": "a b",
            "\x00a\x1f": "a",
            "\xa0a\x7f": "\xa0a\x7f",
            "é": "é",
            " ": "",
            None: None,
        },
    )
    assert_function_results(
        spark, text.label, {" A ": "A", "!": "!", "\t": None, "": None, None: None}
    )


def test_header_cleaning_is_consistent_for_rows_and_schemas(spark):
    expected = {
        " Units Sold (pcs) ": "Units_Sold",
        "Month Number（月）(n)": "Month_Number",
        "Net  Sales": "Net__Sales",
        "(a\nb)": "",
    }
    assert_function_results(spark, text.cleaned_name, expected)
    assert {header: text.clean_schema_name(header) for header in expected} == expected


def test_tokens_drops_only_trailing_empty_strings(spark):
    assert_function_results(
        spark,
        text.tokens,
        {
            "a  b": ["a", "", "b"],
            " a": ["", "a"],
            "a  ": ["a"],
            "": [""],
            "  ": None,
            "a\tb": ["a\tb"],
        },
    )


def test_parses_signed_money(spark):
    valid_cases = {
        " $2,750.50 ": "2750.50",
        "$ 12": "12.00",
        " $-  ": "0.00",
        "$(1,200.25)": "-1200.25",
        "($5)": "-5.00",
    }
    edge_cases = {
        "-$12.50": "-12.50",
        "1.005": "1.01",
        "(1.005)": "-1.01",
        "-0.004": "0.00",
        "999999999999.995": "1000000000000.00",
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "$",
            "$(5",
            "n/a",
            "1e3",
            "( 5)",
            "1234567890123",
            "1.1234567",
            "１２",
        ]
    )
    assert_function_results(
        spark, with_string_cast(numbers.money), valid_cases | edge_cases | invalid_cases
    )


def test_unsigned_money_parses_parentheses_as_positive_and_minus_as_zero(spark):
    assert_function_results(
        spark,
        with_string_cast(numbers.money, signed=False),
        {"$(1,200.25)": "1200.25", "-$12.50": "0.00", "$-": "0.00", "-x": None},
    )


def test_float32_option_matches_legacy_rounding(spark):
    assert_function_results(
        spark,
        with_string_cast(numbers.money, float32=True),
        {"$1,234,567.89": "1234567.88", "1.005": "1.00", "x": None},
    )
    assert apply(
        spark,
        lambda v: numbers.two_decimals(v, float32=True),
        [1234567.89, None],
        "double",
    ) == ["1234567.88", None]


def test_number_parsing_rejects_currency_formatting(spark):
    assert_function_results(
        spark,
        numbers.number,
        {
            " -2.5\n": Decimal("-2.5"),
            "1,200": None,
            "$3": None,
            "NaN": None,
            ".5": None,
        },
    )


@hypothesis_settings
@given(
    st.lists(st.decimals("-999999999999.99", "999999999999.99", places=2), min_size=20)
)
def test_money_round_trips_through_accounting_and_plain_formats(spark, amounts):
    accounting_strings = [
        f"$({-amount:,})" if amount < 0 else f" ${amount:,} " for amount in amounts
    ]
    assert (
        apply(
            spark,
            lambda v: numbers.money(numbers.two_decimals(numbers.money(v))),
            accounting_strings,
        )
        == amounts
    )


def test_exact_ratio_ordering_and_ties_match_fractions(spark):
    large_value = 10**24
    cent_pairs = [
        (1, 3),
        (2, 6),
        (-1, 3),
        (1, -3),
        (0, 5),
        (large_value, large_value + 1),
        (large_value + 1, large_value + 2),
        (-large_value, large_value + 1),
        (10**17, 1),
    ]
    rows = [
        (i, Decimal(p).scaleb(-2), Decimal(c).scaleb(-2))
        for i, (p, c) in enumerate(cent_pairs)
    ]
    df = constant_frame(spark, rows, "i int, p decimal(28,2), c decimal(28,2)")
    sort_keys = [row[0] for row in df.select(numbers.exact_ratio("p", "c")).collect()]
    fractions = [Fraction(*pair) for pair in cent_pairs]
    assert [sorted(sort_keys).index(key) for key in sort_keys] == [
        sorted(fractions).index(fraction) for fraction in fractions
    ]


def test_exact_ratio_formatting_rounds_half_away_from_zero(spark):
    rows = [
        (1005, 1000),
        (-1005, 1000),
        (10**15 * 1005 - 1, 10**18),
        (-1, 1000),
        (1, 0),
        (None, 1),
    ]
    formatted_df = constant_frame(spark, rows, "p long, c long").select(
        numbers.two_decimals(numbers.exact_ratio("p", "c")[0])
    )
    assert [row[0] for row in formatted_df.collect()] == [
        "1.01",
        "-1.01",
        "1.00",
        "0.00",
        None,
        None,
    ]


def test_parses_dates_and_months(spark):
    assert_function_results(
        spark, dates.dashed_date, {" 2014/1/5 ": "2014-1-5", "soon/ish": "soon-ish"}
    )
    assert_function_results(
        spark,
        dates.calendar_day,
        {
            " 2024/2/29": date(2024, 2, 29),
            "2023/2/29": None,
            "1899-1-1": None,
            "2022-3-7 9:00": None,
        },
    )
    assert_function_results(
        spark,
        lambda v: dates.raw_month_key(F.lit(" 2014"), v),
        {"1": "2014-1", "01": "2014-01", " ": "2014", None: "2014"},
    )
    assert_function_results(
        spark,
        lambda v: dates.format_month(dates.calendar_month(F.lit("2022"), v)),
        {" 3": "2022-03", "12": "2022-12", "13": None},
    )
    assert_function_results(
        spark,
        lambda v: dates.format_month(dates.parse_month_prefix(v)),
        {" 0007-04-x": "0007-04", "2023-4-05": None, "2023-04": None},
    )
    with pytest.raises(ValueError):
        dates.month_index("2023-13")


@hypothesis_settings
@given(
    st.lists(st.lists(st.text('ab ,"\\\r\né'), min_size=1, max_size=5), min_size=8),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_text_round_trips(spark, records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)

    def parse_csv(value):
        return F.transform(
            F.array_prepend(
                csv_text.data_records(value), csv_text.header_record(value)
            ),
            csv_text.fields,
        )

    assert apply(spark, parse_csv, [line_terminator + buffer.getvalue()]) == [records]


def test_parses_very_long_csv_fields_and_records(spark):
    long_field = 'a "b",\n' * 200_000
    record = '"' + long_field.replace('"', '""') + '"' + ",x" * 50_000
    assert apply(
        spark, lambda v: csv_text.fields(csv_text.header_record(v)), [record]
    ) == [[long_field] + ["x"] * 50_000]
