import math
import random

import pytest
from pyspark.sql.functions import lit, transform

from bonebed.functions import csv_text, geo, labels, numbers
from bonebed.functions.predicates import is_distinct_from
from tests.samples import csv_line


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, dtype):
        return [
            row[0]
            for row in spark.createDataFrame(zip(values), f"v {dtype}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_bins_are_left_open_and_right_closed(evaluate):
    ages = [
        66.0,
        math.nextafter(66, 99),
        71.0,
        math.nextafter(71, 99),
        251.0,
        251.1,
        1e300,
        None,
    ]
    assert evaluate(numbers.Bins(66, 251, 5).of("v"), ages, "double") == [
        None,
        66,
        66,
        71,
        246,
        None,
        None,
        None,
    ]


def test_classify_uses_inclusive_thresholds_and_default_for_null(evaluate):
    label = numbers.classify("v", {"high": 10, "middle": 5}, "low")
    assert evaluate(label, [10.0, 9.9, 5.0, 4.9, None], "double") == [
        "high",
        "middle",
        "middle",
        "low",
        "low",
    ]


def test_rounding(evaluate):
    assert evaluate(
        numbers.floor_to("v", 5), [-1e-320, -5.0, 4.99, 90.0, 1e300], "double"
    ) == [-5, -5, 0, 90, None]
    assert evaluate(
        numbers.round_half_even("v", 2), [0.125, 0.375, 1.015], "double"
    ) == [0.12, 0.38, 1.01]
    assert evaluate(numbers.percent(lit(1), "v"), [0, 8], "int") == [None, 12.5]


def test_is_distinct_from_is_null_safe(evaluate):
    assert evaluate(
        is_distinct_from("v", "Aves"), ["Aves", "aves", None], "string"
    ) == [False, True, True]


def test_is_placeholder_requires_full_match(evaluate):
    values = [
        "NO_X_SPECIFIED",
        "NO_\n_SPECIFIED",
        "NO_X_SPECIFIED\n",
        " NO_X_SPECIFIED",
        "NO_SPECIFIED",
    ]
    assert evaluate(labels.is_placeholder("v"), values, "string") == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_split_and_unquote_round_trip_csv_fields(evaluate):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"\n\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['x",' * 100_000, ""])
    fields = transform(
        csv_text.split_record("v"), lambda field: csv_text.unquote_field(field)
    )
    assert evaluate(fields, map(csv_line, records), "string") == records


def test_parses_only_well_formed_finite_numbers(evaluate):
    values = ["+7", "-.5e1", " 7", "7d", "Infinity", "1e999", str(2**63)]
    assert evaluate(csv_text.parse_as_type("v", "bigint"), values, "string") == [
        7,
        *[None] * 6,
    ]
    assert evaluate(csv_text.parse_as_type("v", "double"), values, "string") == [
        7.0,
        -5.0,
        *[None] * 4,
        2.0**63,
    ]


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    pairs = spark.createDataFrame(
        [(0.0, 179.5, 0.0, -179.5), (89.5, 0.0, 89.5, 180.0)], ["a", "b", "c", "d"]
    )
    vectors = pairs.select(
        geo.unit_vector("a", "b").alias("one"), geo.unit_vector("c", "d").alias("other")
    )
    distances = [
        row[0]
        for row in vectors.select(geo.great_circle_metres("one", "other")).collect()
    ]
    assert distances == pytest.approx([math.radians(1) * geo.EARTH_RADIUS_M] * 2)
