"""Student's t-distribution functions, intended for the single result row of each statistical test.

Spark has no built-in equivalent but bundles Apache Commons Math, which `java_method` can call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, java_method, lit, sequence, when

MIN_P_VALUE = 1e-300

_BETA_CLASS = "org.apache.commons.math3.special.Beta"
_MAX_CRITICAL_VALUE = 2.0**30
_BISECTION_STEPS = 80


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return P(|T| >= |t|) for `dof` degrees of freedom.

    The result is null unless `dof` is positive. Values below `MIN_P_VALUE` are reported as 0.
    """
    raw_p_value = java_method(
        lit(_BETA_CLASS),
        lit("regularizedBeta"),
        dof / (dof + t * t),
        dof / 2,
        lit(0.5),
    ).cast("double")
    p_value = when(raw_p_value < MIN_P_VALUE, 0.0).otherwise(raw_p_value)
    return when(t.isNotNull() & (dof > 0), p_value)


def critical_value(confidence: float, dof: Column) -> Column:
    """Find the two-sided critical t value for the given confidence level by bisection."""

    def bisect(low: Column, step: Column) -> Column:
        midpoint = low + _MAX_CRITICAL_VALUE * F.pow(0.5, step)
        return when(
            two_sided_p_value(midpoint, dof) > 1 - confidence, midpoint
        ).otherwise(low)

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return when(dof > 0, aggregate(steps, lit(0.0), bisect))
