"""Edge case tests for casts, timestamp parsing, rounding and clinical rules."""

import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.helpers import create_observations_df
from tests.odd_tables import make_observation
from wardlake.functions.numbers import rounded_mean, rounded_ratio
from wardlake.functions.sql import aggregate
from wardlake.functions.times import parse_iso_time
from wardlake.operators.events import infer_field_types, parse_known_events
from wardlake.operators.silver import (
    cast_integers,
    cast_measurements,
    add_missing_derived_columns,
    to_silver,
)
from wardlake.session import create_local_dataframe

# Deliberately dirty inputs, as (JSON value, expected double, expected integer).
CASTS = [
    ("3.7", 3.7, 3),
    ("-3.7", -3.7, -3),
    ("12345678.5", 12345678.5, 12345678),
    ("1e3", 1000.0, None),
    ("3000000000", 3e9, None),
    ("true", None, 1),
    ('"true"', None, None),
    ('"+1"', 1.0, 1),
    ('"-.5"', -0.5, 0),
    ('"5."', 5.0, 5),
    ('"1e-05"', 1e-05, None),
    ('"-Infinity"', -math.inf, None),
    ('"98.6F"', None, None),
    ('"0x1p3"', None, None),
    ('""', None, None),
    ('{"age": 1}', None, None),
    ("null", None, None),
]


def lines(spark, *texts):
    return create_local_dataframe(spark, [(text,) for text in texts], "raw_line string")


def test_json_values_are_cast_leniently(spark):
    raw_df = lines(
        spark,
        *(
            f'{{"sim_patient_id": "", "heart_rate": {value}, "age": {value}}}'
            for value, _, _ in CASTS
        ),
    )
    assert to_silver(parse_known_events(raw_df)).select(
        "heart_rate", "age"
    ).collect() == [case[1:] for case in CASTS]


def test_non_json_columns_use_same_cast_rules(spark):
    schema = "age string, los_hours string, nurse_alert boolean, cycle bigint, lactate string, other string"
    df = create_local_dataframe(
        spark, [("3.7", "1e3", True, 3_000_000_000, "36,8", "x")], schema
    )
    assert cast_measurements(cast_integers(df)).first() == (3, None, 1, None, None, "x")


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    raw_df = lines(
        spark,
        '{"age": "x", "age": 2, "AGE": 3.0, "id": 99999999999999999999}',
        "{'age': 1}",
        '{"age": 1},',
    )
    assert cast_integers(parse_known_events(raw_df, ["age"])).collect() == [(2,)]
    field_types_df = infer_field_types(raw_df).select(
        "field_name", "merged_type", "absent_lines", "text_values"
    )
    assert sorted(field_types_df.collect()) == [
        ("AGE", "double", 0, 0),
        ("age", "long", 0, 0),
        ("id", "long", 0, 0),
    ]


def test_json_array_fragments_are_not_parsed_as_events(spark):
    raw_df = lines(
        spark,
        '{"age": 1},{"age": 2}]',
        '{"age": 3},null]',
        '{"age": 4}]',
        '\ufeff{"age": 5}',
    )
    assert cast_integers(parse_known_events(raw_df, ["age"])).collect() == [(5,)]
    assert infer_field_types(raw_df).select("integer_values").collect() == [(1,)]


def test_parses_iso_timestamps(spark):
    epoch_seconds = {
        "1970-01-01T00:00:01Z": 1,
        "1970-01-01T00:00:01": 1,
        "1970-01-01 00:01": 60,
        "1970-01-01T00:00-02:00": 7200,
        "1970-01-01T02:00:00.5+0100": 3600.5,
        "1970-01-02": 86400,
        "1970-01-32T00:00:00Z": None,
        "1970": None,
        "10:00:00": None,
        "17/01/2024 08:15": None,
    }
    df = create_local_dataframe(
        spark, [(text,) for text in epoch_seconds], "text string"
    )
    assert (
        dict(df.selectExpr("text", f"double({parse_iso_time('text')})").collect())
        == epoch_seconds
    )


def test_rounded_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [
            Decimal(rng.randrange(-(10**7), 10**7)) / 10**4
            for _ in range(rng.choice([2, 4, 6]))
        ]
        for _ in range(2000)
    ]
    df = create_local_dataframe(
        spark,
        [(key, float(value)) for key, group in enumerate(groups) for value in group],
        "k int, v double",
    )
    means = dict(
        aggregate(df.repartition(3), ["k"], mean=rounded_mean("v", 4)).collect()
    )
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for group in groups
    ]
    assert means == dict(enumerate(map(float, expected)))


def test_means_are_exact_with_high_precision_large_sums_and_extreme_values(spark):
    groups = [
        [0.4748512, 0.47485214, 0.47484666],
        [1e303],
        [1.7e308, 1.7e308],
        [1e303, 3.0, -1e303],
        [math.nan, None],
    ]
    df = create_local_dataframe(
        spark,
        [(key, value) for key, group in enumerate(groups) for value in group],
        "k int, v double",
    )
    means = aggregate(df, ["k"], mean=rounded_mean("v", 4)).orderBy("k").collect()
    assert [row.mean for row in means] == [0.4749, 1e303, 1.7e308, 1.0, None]

    for num_partitions in (1, 4):
        large_df = spark.range(0, 20_000, 1, num_partitions).selectExpr(
            "IF(id % 2 = 0, 12e7D + 49e-6, 12e7D + 51e-6) AS v"
        )
        assert large_df.selectExpr(rounded_mean("v", 4)).first() == (120_000_000.0001,)


def test_means_are_exact_with_mixed_decimal_scales(spark):
    rng = Random(2)

    def generate_decimal() -> Decimal:
        return Decimal(rng.randrange(-(10**9), 10**9)).scaleb(
            -rng.choice([0, 2, 3, 6, 7, 12])
        )

    groups = [
        [generate_decimal() for _ in range(rng.randint(1, 5))] for _ in range(500)
    ]
    ties = [
        ["999999.999999", "1000000.000101"],
        ["-0.000099", "-0.00000050", "-0.0000505"],
        ["2.5", "-2.4999"],
    ]
    groups += [list(map(Decimal, tie)) for tie in ties]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    df = create_local_dataframe(spark, rows, "k int, v double")
    means = dict(
        aggregate(df.repartition(3), ["k"], mean=rounded_mean("v", 4)).collect()
    )
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for group in groups
    ]
    assert means == dict(enumerate(map(float, expected)))
    assert df.where("false").selectExpr(rounded_mean("v", 4)).first() == (None,)


def test_ratios_round_half_up(spark):
    ratios = (
        spark.range(1, 2000, 2)
        .selectExpr("id", rounded_ratio("id", "20000", 4))
        .collect()
    )
    assert all(ratio == (count + 1) // 2 / 10000 for count, ratio in ratios)


@pytest.mark.parametrize(
    ("values", "flag", "band"),
    [
        (
            {
                "heart_rate": 120,
                "respiratory_rate": 24,
                "spo2_pct": 92,
                "temperature_c": 38,
                "systolic_bp": 90,
            },
            0,
            "LOW",
        ),
        ({"heart_rate": 120.1, "sepsis_risk_score": 0.7}, 1, "HIGH"),
        (
            {"heart_rate": None, "systolic_bp": 89.9, "sepsis_risk_score": 0.4},
            1,
            "MEDIUM",
        ),
        ({"spo2_pct": math.nan, "sepsis_risk_score": 0.3999}, 0, "LOW"),
        ({"temperature_c": math.nan, "sepsis_risk_score": math.nan}, 1, "HIGH"),
    ],
)
def test_derives_abnormal_vitals_flag_and_sepsis_risk_category(
    spark, values, flag, band
):
    row = add_missing_derived_columns(
        create_observations_df(spark, [make_observation(0, **values)])
    ).first()
    assert (row.abnormal_vitals_flag, row.sepsis_risk_category) == (flag, band)
