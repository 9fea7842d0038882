"""Tests for column expressions, focusing on inputs that Spark's built-in functions would mishandle."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from stallsight.functions import text, vectors
from stallsight.functions.seeded import uniform
from stallsight.workspace import create_local_df

INF, NAN = float("inf"), float("nan")


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_local_df(
            spark, enumerate(values), f"place int, value {data_type}"
        ).repartition(2)
        return [
            result
            for _, result in sorted(
                df.select("place", function(col("value"))).collect()
            )
        ]

    return evaluate


def test_parse_price(apply):
    valid = {
        "£1,200.00": 1200,
        "  12 ": 12,
        "12£": 12,
        "-5": -5,
        "+7": 7,
        ".5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "1e+3": 1000,
        "1e-400": 0,
        "12\r": 12,
        "\t9\n": 9,
        "£ 3": 3,
        "inf": INF,
        "+Inf": INF,
        "INFINITY": INF,
        "-Infinity": -INF,
    }
    invalid = [
        None,
        "",
        "£",
        "1d",
        "5f",
        "1D",
        "3.0L",
        "nan",
        "£nan",
        "1e400",
        "1_000",
        "$5",
        "abc",
        ".",
        "--5",
        "True",
        "\xa012",
        "1e",
        "1 2",
        "0x10",
        "0x1p3",
        "١٢",
        "infinit",
        "5\x00",
    ]
    assert apply(text.parse_price, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_label(apply):
    valid = {
        "7": 7,
        " +7 ": 7,
        "-0": 0,
        "007.0\r": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid = [None, "", "2.5", "7.", "7.00", "1e1", "sofa", "2147483648", "٣", "\xa07"]
    assert apply(text.parse_label, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_null_markers_are_matched_exactly(apply):
    assert apply(text.is_missing, [None, *text.NULL_MARKERS]) == [True] * 20
    assert apply(text.is_missing, [" NA", "na", "NONE", " ", "N/A\r"]) == [False] * 5


def test_root_category(apply):
    cases = {
        "\tHome \xa0/ x": "Home",
        "/x": "",
        " ": "",
        "A  b": "A  b",
        "\u3000Café\u2028/a/b": "Café",
        "\u200bx": "\u200bx",
    }
    assert apply(text.root_category, list(cases)) == list(cases.values())


def test_tokens(apply):
    cases = {
        None: [],
        "?! \U0001f600": [],
        "It's a_B 2×3 CAFÉ": ["it", "s", "a", "b", "2", "3", "café"],
        "cafe\u0301s ½": ["cafe", "s", "½"],
        "İZ ΟΔΟΣ.Α": ["İZ".lower(), "οδος", "α"],
    }
    assert apply(text.tokens, list(cases)) == list(cases.values())


def test_plain_image_id_strips_only_a_complete_tuple_wrapper(apply):
    cases = {
        "('a',)": "a",
        "('',)": "",
        "('('a',)',)": "('a',)",
        "('a\nb',)": "a\nb",
        "('a',)\n": "('a',)\n",
        "(',)": "(',)",
        " a": " a",
    }
    assert apply(text.plain_image_id, list(cases)) == list(cases.values())


def test_four_decimals_matches_python_formatting(apply):
    rng = random.Random(0)
    midpoints = [odd / 20000 for odd in range(1, 4000, 2)]
    numbers = [
        0.0,
        0.03125,
        0.09375,
        12345.5,
        1e-9,
        *midpoints,
        *(rng.random() for _ in range(500)),
    ]
    assert apply(text.four_decimals, numbers, "double") == [
        f"{number:.4f}" for number in numbers
    ]


def test_all_finite_validates_without_higher_order_functions(spark, apply):
    values = [
        [1e308, -1e308, 5e-324],
        [],
        None,
        [0.0, None],
        [None, NAN],
        [NAN],
        [1.0, INF],
        [-INF],
    ]
    assert (
        apply(vectors.all_finite, values, "array<double>") == [True, True] + [False] * 6
    )
    df = spark.range(1).selectExpr("array(rand()) as vector")
    plan = df.select(vectors.all_finite(df.vector))._jdf.queryExecution().executedPlan()
    assert "lambdafunction" not in plan.toString()


def test_vector_validation_errors(apply):
    values = [
        [1.0, -3e38],
        None,
        [],
        [1.0],
        [1.0, None],
        [None, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    expected = [None, "no_vector", "wrong_length", "wrong_length"] + ["not_finite"] * 5
    assert (
        apply(
            lambda column: vectors.vector_validation_error(column, 2),
            values,
            "array<float>",
        )
        == expected
    )


def test_cross_entropy_is_shift_invariant(apply):
    losses = apply(
        lambda scores: vectors.cross_entropy(scores, lit(1)),
        [[1.0, 0.0], [901.0, 900.0], [-900.0, 900.0]],
        "array<float>",
    )
    assert losses == [pytest.approx(math.log(1 + math.e))] * 2 + [0.0]


def test_random_values_are_uniform_and_depend_on_the_seed(apply):
    keys = [str(number) for number in range(2000)]
    first, second = (
        apply(lambda key, seed=seed: uniform(seed, key), keys) for seed in (1, 2)
    )
    assert all(0 <= value < 1 for value in first)
    assert sum(value < 0.25 for value in first) == pytest.approx(500, abs=70)
    assert not set(first) & set(second)
