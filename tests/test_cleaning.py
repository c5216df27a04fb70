"""Tests for parsing and cleaning raw strings. The corrupt values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from tallyhouse.functions.parsing import parse_as
from tallyhouse.operators.cleaning import clean_lines, split_valid_invalid
from tests.building import create_input_df, collect_sorted_rows

PARSING_CASES = {
    "int": {" +007\t": 7, "-2147483648": -(2**31)}
    | dict.fromkeys(["", " ", "3.0", "1,200", "1e2", "１２", "2147483648"])
    | dict.fromkeys(["1 2", "\x011", "1\xa0"]),
    "bigint": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "double": {" 1.5 ": 1.5, ".5": 0.5, "5.": 5.0, "-2E+2": -200.0}
    | dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1e999", "$4", "1d", "0x1p3", "1.2.3", "1e"]
    ),
    "date": {"2/24/2003 0:00": date(2003, 2, 24), "02/04/2003 13:05": date(2003, 2, 4)}
    # 2:30 on 3/10/2024 falls in the session time zone's DST gap but must still parse.
    | {"3/10/2024 2:30": date(2024, 3, 10), "2/29/2024 23:59": date(2024, 2, 29)}
    | dict.fromkeys(
        ["2/30/2003 0:00", "13/1/2003 0:00", "1/1/2003 24:00", "1/1/2003 0:0"]
    )
    | dict.fromkeys(
        ["1/1/03 0:00", "1/1/2003", "2003-01-01", "1/1/2003 0:00:00", "1/0/2003 0:00"]
    )
    | dict.fromkeys([" 1/1/2003 0:00", "1/1/2003 0:00\n", "1/1/0000 0:00"]),
    "string": {"": None, " ": " ", "NA": "NA", "NULL": "NULL"},
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parses_strings_strictly(spark, kind):
    texts_df = spark.range(1).select(
        explode(lit(list(PARSING_CASES[kind]))).alias("text")
    )
    assert (
        dict(texts_df.select("text", parse_as(col("text"), kind)).collect())
        == PARSING_CASES[kind]
    )


def test_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="no reader"):
        parse_as(lit("1"), "boolean")


def test_cleaning_fills_nulls_only_in_numeric_columns(spark):
    raw_df = create_input_df(
        spark, "bronze_lines", [{"sales": "n/a", "orderdate": "soon", "status": ""}]
    )
    cleaned = collect_sorted_rows(
        clean_lines(raw_df), "sales", "msrp", "orderdate", "status"
    )
    assert cleaned == [(0.0, 0, None, None)]


def test_only_non_null_values_can_be_invalid(spark):
    rows = [
        {},
        {"sales": " 1 ", "city": ""},
        {"msrp": "", "ordernumber": "x", "sales": "2"},
    ]
    valid_df, invalid_df = split_valid_invalid(
        create_input_df(spark, "bronze_lines", rows)
    )
    assert valid_df.count() == 2
    assert collect_sorted_rows(invalid_df, "bad_columns", "sales") == [
        ("ordernumber,msrp", "2")
    ]
