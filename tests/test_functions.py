"""Tests for column expressions on known values and edge cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fitloom.functions import losses, numeric, sql_text, text


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_losses_match_known_values(evaluate):
    one_hot_logits = F.lit([1.0] + [0.0] * 9)
    results = evaluate(
        losses.log_loss(F.lit(0.0), F.lit(1)),
        losses.log_loss(F.lit(1000.0), F.lit(0)),
        losses.softmax_loss(F.lit([3.0] * 10), F.lit(4)),
        losses.softmax_loss(one_hot_logits, F.lit(0)),
        losses.softmax_loss(F.lit([1e300, -1e300]), F.lit(1)),
        losses.probability_loss(F.lit(0.0)),
        losses.probability_loss(F.lit(0.0), floor=0.0),
    )
    assert results == pytest.approx(
        [0.693147, 1000, 2.302585, 1.461150, 2e300, 23.025851, math.inf], rel=1e-6
    )


def test_numeric_functions_handle_ties_and_extreme_values(evaluate):
    assert evaluate(
        numeric.argmax(F.lit([0.2, 0.4, 0.4])),
        numeric.softmax(F.lit([5000.0, 5000.0, -5000.0])),
        numeric.sigmoid(F.lit(-5000.0)),
        numeric.above_threshold(F.lit(0.5)),
        numeric.one_hot(F.lit(None), 2),
        numeric.integer_divide(F.lit(2**62 + 3), 2),
    ) == [1, [0.5, 0.5, 0.0], 0.0, 0, [0.0, 0.0], 2**61 + 1]


def test_sql_literals_round_trip(evaluate):
    numbers = [None, 0.1, -1e-7, 5e-324, 1.7976931348623157e308, math.inf, -math.inf]
    strings = ["it's", "back\\slash", ""]
    literals = [*map(sql_text.number, numbers), *map(sql_text.string, strings)]
    assert evaluate(*map(F.expr, literals)) == numbers + strings


def test_trim_fields_matches_split_and_strip(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices(f"{text.WHITE_SPACE},,a\n", k=rng.randrange(12)))
        for _ in range(3000)
    ]
    lines.append("a" + " " * 200_000 + "b")

    trimmed = (
        spark.createDataFrame(lines, "string")
        .select("value", text.trim_fields(F.col("value")))
        .collect()
    )
    for line, result in trimmed:
        assert result == ",".join(
            field.strip(text.WHITE_SPACE) for field in line.split(",")
        )
