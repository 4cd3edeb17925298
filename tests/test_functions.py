import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from orderscope.functions.geo import great_circle_km
from orderscope.functions.numbers import percent, ratio, round_half_up
from orderscope.functions.student_t import critical_value, two_sided_p_value
from orderscope.functions.times import calendar_days_between, seconds_between
from tests.support import create_df


def half_up(value: Fraction, places: int) -> float:
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return float(exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_ratios_round_half_away_from_zero_exactly(spark):
    pairs = [
        (n, d)
        for n in (-201, -1, 0, 1, 201, 801, 10**13 + 5)
        for d in (-8, 3, 200, 1000)
    ]
    # Just below the rounding midpoint, where double rounding would incorrectly round up.
    pairs.append((4_999_999_999, 10**12))
    result_df = create_df(spark, "n long, d long", pairs).select(
        "n", "d", ratio("n", "d"), percent(col("n") % 10**9, "d", 4)
    )
    for n, d, quotient, percentage in result_df.collect():
        assert quotient == half_up(Fraction(n, d), 2)
        assert percentage == half_up(Fraction(100 * int(math.fmod(n, 10**9)), d), 4)


def test_ratio_returns_null_for_zero_divisor_or_null_input(spark):
    df = create_df(spark, "n long, d long", [(1, 0), (1, None), (None, 1)])
    assert df.select(ratio("n", "d")).collect() == [(None,)] * 3


def test_round_half_up_tolerates_floating_point_error_near_midpoint(spark):
    values = [(1.005,), (math.nextafter(4.125, 0),), (-2.675,), (4.12499,)]
    result_df = create_df(spark, "x double", values).select(round_half_up("x"))
    assert [value for (value,) in result_df.collect()] == [1.01, 4.13, -2.68, 4.12]


def test_durations_ignore_daylight_saving_time(spark):
    start = datetime(2023, 3, 11, 23, 30)
    end = datetime(2023, 3, 12, 2, 30, 0, 500_000)
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [(start, end)])
    result = df.select(
        seconds_between("a", "b"), calendar_days_between("a", "b")
    ).first()
    assert result == (3 * 3600 + 0.5, 1)


def test_great_circle_distances(spark):
    points = [
        (0.0, 0.0, 0.0, 90.0),
        (-23.55, -46.63, -23.55, -46.63),
        (12.0, 5.0, -12.0, -175.0),
    ]
    df = create_df(
        spark, "a double, b double, c double, d double", [*points, (None, 0, 0, 0)]
    )
    quarter_circle, same_point, antipodal, missing = df.select(
        great_circle_km(*"abcd")
    ).collect()
    assert quarter_circle[0] == pytest.approx(math.pi * 6371 / 2)
    assert antipodal[0] == pytest.approx(math.pi * 6371)
    assert (same_point[0], missing[0]) == (0.0, None)


# Degrees of freedom and the 97.5% quantile of Student's t, from published statistical tables.
T_CRITICAL_VALUES = [
    (1, 12.706205),
    (2, 4.302653),
    (10, 2.228139),
    (120, 1.979930),
    (10**10, 1.959964),
]


def test_student_t_matches_published_tables(spark):
    dof, t = col("degrees"), col("t")
    result_df = create_df(spark, "degrees long, t double", T_CRITICAL_VALUES).select(
        t, two_sided_p_value(-t, dof), critical_value(0.95, dof)
    )
    for expected, p_value, actual in result_df.collect():
        assert p_value == pytest.approx(0.05, rel=1e-5)
        assert actual == pytest.approx(expected, rel=1e-5)


def test_student_t_handles_extreme_tails_and_zero_degrees_of_freedom(spark):
    cases = [(1, 1e9), (5, 0.0), (1000, 500.0), (0, 1.0), (5, None)]
    df = create_df(spark, "degrees long, t double", cases)
    result_df = df.select(two_sided_p_value(col("t"), col("degrees")))
    p_values = [p_value for (p_value,) in result_df.collect()]
    assert p_values == [pytest.approx(2 / math.pi / 1e9), 1.0, 0.0, None, None]
