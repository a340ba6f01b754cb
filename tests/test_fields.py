"""Test field parsers against explicit cases and plain Python. Malformed inputs are synthetic."""

import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from legwork.functions import fields
from legwork.functions.routes import is_valid_airport_code, leg_direction, round_trip_id
from legwork.period import Quarter
from tests.support import make_dataframe

batch_test_settings = settings(
    max_examples=6, deadline=None, database=None, phases=[Phase.generate]
)


def apply_parser(spark, parser, texts) -> dict:
    df = make_dataframe(spark, [(text,) for text in texts], "`odd.name` string")
    return dict(df.select("*", parser("odd.name")).collect())


PARSER_CASES = {
    fields.text: {
        None: None,
        "": None,
        "NA": None,
        "#N/A N/A": None,
        "-1.#QNAN": None,
        " NA": " NA",
        "na": "na",
        " ": " ",
        "x": "x",
    },
    fields.code: {
        None: "NAN",
        "": "NAN",
        "null": "NAN",
        " null ": "NULL",
        "abc": "ABC",
        "\xa0abc\t": "ABC",
        "\u3000a b\u2028": "A B",
        "öru": "ÖRU",
        "  ": "",
        "~a~": "~A~",
        "\u200babc": "\u200bABC",
    },
    fields.number: {
        "1": 1.0,
        "+0.9": 0.9,
        ".5": 0.5,
        "5.": 5.0,
        "1.1e3": 1100.0,
        " \t-3 ": -3.0,
        "1E-2": 0.01,
        "1e308": 1e308,
        "1e999": None,
        "1,204": None,
        "$ 90": None,
        "81%": None,
        "1d": None,
        "2f": None,
        "0x1p3": None,
        "NaN": None,
        "inf": None,
        "Infinity": None,
        "1\n": None,
        "\xa01": None,
        "１": None,
        "1 2": None,
        "-": None,
        ".": None,
        "e5": None,
        "": None,
        None: None,
    },
    fields.whole_number: {
        "2019": 2019,
        "2019.0": 2019,
        "01": 1,
        "1.1e3": 1100,
        "1.5": None,
        "FY19": None,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        " +9007199254740993 ": 2**53 + 1,
        "9223372036854775808": None,
        "1e30": None,
        None: None,
    },
    fields.indicator: {
        "1": 1,
        "1.9": 1,
        "2": 2,
        "-1": -1,
        "-0.5": 0,
        "yes": 0,
        "1e30": 0,
        "1e999": 0,
        None: 0,
    },
    fields.flag: {
        "0": 0,
        "1": 1,
        " 1.0": 1,
        "2": 1,
        "0.7": 0,
        "-1": 0,
        "Y": 0,
        "NaN": 0,
        "1e999": 0,
        None: 0,
    },
    fields.boolean: {
        "0": False,
        "1.0": True,
        "-0": False,
        "TRUE": True,
        "False": False,
        "2": None,
        "yes": None,
    },
    fields.date_time: {
        "2019-01-05": datetime(2019, 1, 5),
        "2019-1-5": datetime(2019, 1, 5),
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        "2020-02-29": datetime(2020, 2, 29),
        "2019-02-29": None,
        "2019-13-01": None,
        "2019-01-05 24:00:00": None,
        "2019-01-05 1:00:00": None,
        "2019-01-05 10:00:60": None,
        "2019-01-05T10:00:00": None,
        "2019-01-05\n": None,
        " 2019-01-05": None,
        "2019-01": None,
        "0000-01-01": None,
        "3/2/19": None,
        None: None,
    },
}


@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, parser):
    assert apply_parser(spark, parser, PARSER_CASES[parser]) == PARSER_CASES[parser]


def test_slash_dates_are_parsed_when_enabled(spark):
    cases = {
        "3/2/19": datetime(2019, 3, 2),
        "12/31/99": datetime(2099, 12, 31),
        "2019-03-02": datetime(2019, 3, 2),
        "2/30/19": None,
        "3/2/2019": None,
        "3/2/19 ": None,
    }
    date_formats = (fields.ISO_DATE, fields.SLASH_DATE)
    assert (
        apply_parser(spark, lambda name: fields.date_time(name, date_formats), cases)
        == cases
    )


@batch_test_settings
@given(
    st.lists(
        st.text("0123456789012.+-eE \t\ndfxp", max_size=6), min_size=300, unique=True
    )
)
def test_number_parser_matches_python_reference(spark, texts):
    def parse_number(text):
        is_decimal = re.fullmatch(
            r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert apply_parser(spark, fields.number, texts) == {
        text: parse_number(text) for text in texts
    }


@batch_test_settings
@given(
    st.lists(st.text("aNAnß~!é \t\r\xa0\u2003", max_size=5), min_size=200, unique=True)
)
def test_code_parser_matches_python_reference(spark, texts):
    expected = {
        t: "NAN" if t in fields.MISSING_MARKERS else t.strip().upper() for t in texts
    }
    assert apply_parser(spark, fields.code, texts) == expected


def test_format_decimal_uses_shortest_form_without_exponent(spark):
    values = [
        1.21,
        85.0,
        -0.1,
        1e7,
        12345678.5,
        1.05e10,
        -2.5e21,
        -0.0001,
        -1.25e-7,
        0.001,
    ]
    values += [
        0.0,
        2e23,
        1e23,
        0.1 + 0.2,
        1 / 3,
        2.82879384806159e17,
        1.7976931348623157e308,
    ]
    df = make_dataframe(spark, [(value,) for value in values], "value double")
    for value, text in df.select("value", fields.format_decimal("value")).collect():
        fixed_point = format(Decimal(repr(value)), "f")
        assert text == (fixed_point if "." in fixed_point else fixed_point + ".0")


def test_route_keys(spark):
    airport_pairs = [
        ("BBB", "AAA"),
        ("AAA", "BBB"),
        ("AAA", "AAA"),
        ("ÖRU", "ZZZ"),
        ("NAN", None),
    ]
    df = make_dataframe(spark, airport_pairs, "origin string, dest string")
    assert df.select(
        round_trip_id(), leg_direction(), is_valid_airport_code("origin")
    ).collect() == [
        ("AAA-BBB", "BBB>AAA", True),
        ("AAA-BBB", "AAA>BBB", True),
        ("AAA-AAA", "AAA>AAA", True),
        ("ZZZ-ÖRU", "ÖRU>ZZZ", False),
        (None, None, False),
    ]


def test_quarter_parsing():
    quarter = Quarter.parse("2018-Q4")
    assert (str(quarter), str(quarter.start), str(quarter.end)) == (
        "2018-Q4",
        "2018-10-01",
        "2019-01-01",
    )
    for label in ("2019-Q5", "2019", "Q1"):
        with pytest.raises(ValueError):
            Quarter.parse(label)
