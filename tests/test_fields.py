from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from touchline.functions import fields
from touchline.functions.calendar import utc_day_start, utc_year
from touchline.functions.scores import valuation
from touchline.sources.lookups import CodeLists


@pytest.fixture
def check(spark):
    def assert_expression_results(
        expression, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        results = input_df.select(expression(F.col("x"))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_expression_results


def test_parses_player_name_nation_and_league(check):
    check(
        fields.player_name,
        {"Ana Tor \\Ana-Tor\\x": "Ana Tor ", "Ana": "Ana", "\\x": ""},
    )
    check(
        fields.nation_token,
        {"ba ABL": "ABL", "ABL": "ABL", " a \t b c": "b", " ABL ": " ABL ", None: None},
    )
    check(
        fields.league, {"or North League": "North League", " Top": "Top", "a  b": " b"}
    )


def test_parses_numbers_strictly(check):
    check(
        fields.integer,
        {
            "25": 25,
            "007": 7,
            "25-114": None,
            "+1": None,
            "1\n": None,
            "1234567890": None,
            "": None,
        },
    )
    check(
        fields.number,
        {
            "-1.50": -1.5,
            "+3": 3.0,
            "1,204": None,
            "NaN": None,
            ".5": None,
            "1e3": None,
            " 1": None,
        },
    )


def test_parses_validates_and_formats_euro_amounts(check):
    check(
        fields.euros,
        {
            "€1.25m": 1_250_000,
            "€8.20m": 8_199_999,
            "€ 500Th.": 500_000,
            "-": None,
            "": None,
        },
    )
    check(
        fields.is_malformed_money,
        {"€1,50m": True, "Loan fee:€1.20m": True, "€m": True, "?": False, "€2m": False},
    )
    check(fields.euro_text, {1234567.99: "€1,234,567", 0.4: "€0"}, "double")


def test_parses_birth_year_and_age(check):
    check(
        fields.birth_year,
        {
            "Jun 8, 1997 (27)": 1997,
            "Jun 8, 1997": None,
            "- (-)": None,
            "1997 (27)": 1997,
        },
    )
    check(
        fields.birth_age,
        {
            "Jun 8, 1997 (27)": 27,
            "Jun 8, 1997 (†27)": 27,
            "Jun 8, 1997": None,
            "- (-)": None,
        },
    )


def test_valuation_is_discontinuous_where_value_equals_price(check):
    expected_by_price = {75: 1.0, 100: -0.25, 10: 1.0, 0: 1.0, -1: -1.0, None: None}
    check(lambda price: valuation(F.lit(75.0), price), expected_by_price, "long")


def test_ascii_folding_preserves_case_and_whitespace(check):
    codes = CodeLists({"ascii": {"é": "e", "ß": "ss", "́": "", "Ø": "O"}})
    check(codes.folded, {"Øé éß 😀": "Oe ess 😀", "": "", None: None})


def test_calendar_functions_use_utc(check):
    year_end = datetime(2024, 12, 31, 23, 30, tzinfo=UTC)
    check(utc_year, {year_end: 2024}, "timestamp")
    check(utc_day_start, {year_end: datetime(2024, 12, 31, tzinfo=UTC)}, "timestamp")
