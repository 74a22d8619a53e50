"""Tests for column expressions, focusing on inputs where they differ from the Spark built-ins."""

import hashlib
import re
from datetime import date
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelmart.functions import parsing, text
from reelmart.functions.keys import fingerprint, surrogate_key
from reelmart.session import create_report_df


def evaluate(spark, column_fn, inputs):
    df = create_report_df(spark, [(value,) for value in inputs], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_evaluates_to(spark, column_fn, cases):
    assert evaluate(spark, column_fn, cases) == cases


def test_parse_long_date_ignores_padding_and_case(spark):
    variants = [
        "March 7, 2019",
        "march 07, 2019",
        "\tMARCH  7,\n2019\n",
        "\u00a0\t March 7, 2019\u3000",
    ]
    assert_evaluates_to(
        spark, parsing.parse_long_date, dict.fromkeys(variants, date(2019, 3, 7))
    )
    assert_evaluates_to(
        spark, parsing.parse_long_date, {"February 29, 2020": date(2020, 2, 29)}
    )


def test_parse_long_date_returns_null_for_unsupported_formats_and_invalid_dates(spark):
    unsupported_formats = [
        "Mar 7, 2019",
        "March 7,2019",
        "March 7 2019",
        "March 7, 19",
        "March\u00a07, 2019",
        "2019-03-07",
    ]
    invalid_dates = [
        "February 29, 2019",
        "March 0, 2019",
        "March 007, 2019",
        "March 7, 0000",
        "Smarch 7, 2019",
    ]
    edge_cases = ["March 7, 2019 (est.)", "", None]
    assert_evaluates_to(
        spark,
        parsing.parse_long_date,
        dict.fromkeys(unsupported_formats + invalid_dates + edge_cases),
    )


def test_parse_minutes(spark):
    valid_cases = {
        "94 min": 94,
        " 94 min\t": 94,
        "0 min": 0,
        "-5 min": -5,
        "+007 min": 7,
        "9 min4 min": 94,
    }
    invalid_inputs = [
        "94min",
        "94 Min",
        "94 mins",
        "7.5 min",
        "1e2 min",
        "2147483648 min",
        "٩ min",
        "94",
        None,
    ]
    assert_evaluates_to(
        spark, parsing.parse_minutes, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_seasons(spark):
    valid_cases = {
        "1 Season": 1,
        "3 Seasons": 3,
        "2 Seasons (45 min each)": 2,
        "\t4 Seasons": 4,
    }
    invalid_inputs = [" 1 Season", "3 seasons", "Limited Season", "2Seasons", None]
    assert_evaluates_to(
        spark, parsing.parse_seasons, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_whole_number_preserves_precision(spark):
    cases = dict.fromkeys(
        [
            "2019",
            " 2019\n",
            "+2019",
            "2019.",
            "2019.00",
            "2.019e3",
            "20190E-1",
            ".2019e+4",
        ],
        2019,
    )
    cases |= {
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "0e99999999999": 0,
    }
    cases |= dict.fromkeys(
        [
            "9223372036854775808",
            "2019.0000000000000001",
            "1e30",
            "1e-99999999999",
            "1e2147483647",
        ]
    )
    cases |= dict.fromkeys(
        [
            "soon",
            "2019.5",
            "2,019",
            "2019d",
            "0x10",
            "NaN",
            "Infinity",
            ".",
            "e3",
            "-",
            "",
            None,
        ]
    )
    assert_evaluates_to(spark, parsing.parse_whole_number, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parse_whole_number_matches_exact_arithmetic(spark, rng):
    def reference_parse(value):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value):
            return None
        number = Fraction(value)
        return (
            int(number)
            if number.denominator == 1 and -(2**63) <= number < 2**63
            else None
        )

    values = [
        "".join(rng.choices("0001129..e-+ ", k=rng.randint(1, 6))) for _ in range(400)
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_whole_number,
        {value: reference_parse(value) for value in values},
    )


def test_fold_case_maps_each_character_to_a_single_character(spark):
    equivalent_pairs = [
        ("Straße", "STRAẞE"),
        ("Жук é", "жУК É"),
        ("ﬁne 🎬", "ﬁNE 🎬"),
        ("ᾳ", "ᾼ"),
        ("οδός", "ΟΔΌΣ"),
    ]
    distinct_pairs = [
        ("Straße", "STRASSE"),
        ("ﬁne", "FINE"),
        ("é", "e"),
        ("Echo", "Echo "),
    ]
    folded = evaluate(
        spark,
        text.fold_case,
        [value for pair in equivalent_pairs + distinct_pairs for value in pair],
    )

    assert all(folded[a] == folded[b] for a, b in equivalent_pairs)
    assert all(folded[a] != folded[b] for a, b in distinct_pairs)
    assert all(len(value) == len(key) for value, key in folded.items())


def test_list_parsing_trims_spaces_but_not_tabs(spark):
    delimited = "\u00a0Bo ,\u3000Ann  Lee ,,Bo,\tCy, "
    assert_evaluates_to(
        spark,
        text.list_pieces,
        {delimited: ["Bo", "Ann  Lee", "", "Bo", "\tCy", ""], "": [""], None: None},
    )
    assert_evaluates_to(
        spark,
        text.list_values,
        {delimited: ["Bo", "Ann  Lee", "\tCy"], ", ": [], None: None},
    )
    assert_evaluates_to(
        spark, text.first_list_value, {", Peru, Chad": "Peru", " ": None, None: None}
    )


def test_smallest_piece_sorts_empty_strings_first(spark):
    cases = {
        "Peru, Chad": "Chad",
        "🎬,～": "～",
        "Peru,\n": "\n",
        "Peru,": "",
        "Peru, ,Chad": "",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.smallest_piece, cases)


def test_surrogate_keys_are_deterministic_and_distinguish_null_from_empty(spark):
    keys = evaluate(spark, surrogate_key, ["s1", "", None])
    composite_keys = evaluate(
        spark, lambda value: surrogate_key(value, lit(2019)), ["Жук"]
    )

    assert keys["s1"] == "8ddf878039b70767c4a5bcf4f0c4f65e"
    assert keys[None] not in (None, keys[""])
    assert composite_keys["Жук"] == hashlib.md5("Жук-2019".encode()).hexdigest()


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs_df = create_report_df(
        spark,
        [("a-b", "c"), ("a", "b-c"), ("a", None), (None, "a"), ("a", "")],
        "x string, y string",
    )
    assert pairs_df.select(fingerprint("x", "y")).distinct().count() == 5
