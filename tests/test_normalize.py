"""Tests for match key normalization and display formatting."""

import pytest
from pyspark.sql import functions as F

from firmlink.functions import display, normalize
from firmlink.scratch import create_small_df

CASES = {
    normalize.name_key: {
        "The Zorva Co., Inc.": "zorva",
        "Zorva Co Ltd LLC": "zorva co",
        "Zorva L.L.C.": "zorva l l c",
        "The Company": "company",
        "The Co Inc": "co",
        "the the end": "the end",
        "Theory Incubator": "theory incubator",
        "Café O'Neil\n": "caf o neil",
        "İLK Corp": "ilk",
        "!!!": "",
        None: "",
    },
    normalize.address_key: {
        "9 Elm Street, Suite #4": "9 elm st ste 4",
        "9 Street Street": "9 st street",
        "9 North Broadway": "9 north broadway",
        "1\tDrive\nNORTHWEST": "1 dr nw",
        None: "",
    },
    normalize.street_number_key: {
        "12b elm st": "12",
        "007 elm": "007",
        "po box 7": None,
        "": None,
    },
    normalize.city_key: {
        "\u00a0São  Paulo ": "são  paulo",
        "\tAlder": "\talder",
        "ΟΔΟΣ": "οδοσ",
        "\u2003": None,
    },
    normalize.state_key: {" qa\u3000": "QA", "ß": "ẞ", "": None},
    normalize.zip_key: {
        "02134-0001": "02134",
        "2134": "2134",
        "n/a": None,
        "١٢٣": None,
        None: None,
    },
    normalize.phone_key: {
        "+1 (212) 155-0147": "2121550147",
        "212-155-0147 x12": "2155014712",
        "47": "47",
        "-": None,
    },
    normalize.domain_key: {
        "HTTPS://WWW.Zorva.example/a?b#c": "zorva.example",
        "shop.zorva.example:8080/x": "shop.zorva.example:8080",
        "www.www.zorva.example/a\nb": "www.zorva.example",
        "n/a": "n",
        "http://": None,
        None: None,
    },
    normalize.collapse_spaces: {" a   b\u00a0": "a b", "a\t\tb": "a\t\tb", None: ""},
    display.format_phone: {
        "212.155.0147": "(212) 155-0147",
        "(212) 155-0147": "(212) 155-0147",
        "1-212-155-0147": "1-212-155-0147",
        "": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(spark, function):
    input_df = create_small_df(
        spark, [(text,) for text in CASES[function]], "text string"
    )
    assert (
        dict(input_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )


def test_supports_custom_suffixes_and_abbreviations(spark):
    name = normalize.name_key(F.lit("Zorva Inc GmbH"), suffixes=["gmbh"])
    address = normalize.address_key(
        F.lit("4 Elm Street Court"), abbreviations={"court": "ct"}
    )
    assert spark.range(1).select(name, address).first() == (
        "zorva inc",
        "4 elm street ct",
    )


def test_record_keys_are_zero_padded_without_truncation(spark):
    row_nums_df = create_small_df(
        spark, [(7,), (99,), (100,), (1000,)], "row_num bigint"
    )
    keys_df = row_nums_df.select(display.record_key(F.lit("a"), F.col("row_num")))
    assert [key for (key,) in keys_df.collect()] == [
        "a-007",
        "a-099",
        "a-100",
        "a-1000",
    ]


def test_join_address_lines_skips_null_and_empty_lines(spark):
    lines_df = create_small_df(
        spark,
        [(" 9  Elm", "", "Floor 2 "), (None, None, None)],
        "a string, b string, c string",
    )
    addresses_df = lines_df.select(display.join_address_lines(*map(F.col, "abc")))
    assert [address for (address,) in addresses_df.collect()] == ["9  Elm Floor 2", ""]
