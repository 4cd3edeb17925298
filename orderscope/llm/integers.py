"""Integer quantisation of vectors and 64-bit overflow detection for exact scores."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, raise_error, transform, when

from orderscope.llm.tiles import is_finite_vector

# Values of larger magnitude saturate to plus or minus this sentinel.
OVERFLOW_SENTINEL = 2**63 - 1


def quantise_vector(vector: Column | str, scale: float) -> Column:
    """Multiply each component by `scale` and round down. Return null unless all are finite."""
    scaled = transform(
        vector, lambda x: fitting(floor(x.cast("double") * scale), "component")
    )
    return when(is_finite_vector(vector), scaled)


def saturate_to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast exact scores to int64, clamping out-of-range values to +/-`OVERFLOW_SENTINEL`."""
    return (
        scores.clip(-OVERFLOW_SENTINEL, OVERFLOW_SENTINEL)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def fitting(value: Column, value_name: str = "score") -> Column:
    """Wrap `value` in a check that raises at execution time if it has overflowed."""
    in_range = (value > -OVERFLOW_SENTINEL) & (value < OVERFLOW_SENTINEL)
    return when(
        ~in_range, raise_error(f"A {value_name} does not fit in 64 bits")
    ).otherwise(value)
