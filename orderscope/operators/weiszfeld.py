"""Weiszfeld's algorithm for geometric medians, vectorized over many groups of points.

2D points are represented as complex numbers. This code runs inside Spark tasks.
"""

import numpy as np

# A center has converged once its total distance is provably within this fraction of the minimum.
TOLERANCE = 5e-4

# Distances are clamped to this fraction of the group's extent in weights, to avoid division by zero.
MIN_DISTANCE = 1e-12


def weiszfeld_step(
    count, total, weight, unit_vector_sum, offset, nearest
) -> tuple[np.ndarray, np.ndarray]:
    """Return a convergence flag and the next step for each center.

    Relative to the center, the arguments are the number of points, the sums of their distances,
    inverse distances, unit vectors and vectors, and the vector to the nearest point. That point
    is handled exactly, because the standard iteration stalls near a data point, and the median of
    a small group often coincides with one.
    """
    nearest_weight = 1 / np.maximum(np.abs(nearest), MIN_DISTANCE)
    unit_vector_sum = unit_vector_sum - nearest * nearest_weight
    weight = np.maximum(weight - nearest_weight, MIN_DISTANCE)

    # Any vectors of at most unit length that sum to zero give a lower bound on the minimum. Use
    # the mean-centered unit vectors, with the nearest point's vector opposing the others.
    opposing = -unit_vector_sum / np.maximum(np.abs(unit_vector_sum), 1)
    mean_residual = (unit_vector_sum + opposing) / count
    gap = (
        np.abs(nearest)
        - (opposing.conj() * nearest - mean_residual.conj() * offset).real
    )
    lower_bound = (total - gap) / (1 + np.abs(mean_residual))
    converged = total <= (1 + TOLERANCE) * lower_bound

    displacement = unit_vector_sum / weight - nearest
    return converged, nearest + displacement * (
        1 - 1 / np.maximum(weight * np.abs(displacement), 1)
    )


def solve_medians(
    points: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the geometric median and total distance of each contiguous group of `sizes` points."""
    # Normalize each group to the origin and unit extent, so its location and scale do not matter.
    starts = np.cumsum(sizes) - sizes
    translated = points - np.repeat(points[starts], sizes)
    extents = np.maximum.reduceat(np.abs(translated), starts)
    extents[extents == 0] = 1
    centers = points[starts] + extents * _iterate_to_convergence(
        translated / np.repeat(extents, sizes), sizes
    )
    return centers, np.add.reduceat(np.abs(points - np.repeat(centers, sizes)), starts)


def _iterate_to_convergence(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Iterate until every center has converged, with no iteration limit.

    Every step from a non-optimal center lowers the total distance. A center that stops improving
    has therefore reached the minimum to within double precision, and is also treated as converged.
    """
    centers = np.add.reduceat(points, np.cumsum(sizes) - sizes) / sizes
    active_groups = np.arange(len(sizes))
    totals = np.full(len(sizes), np.inf)
    while len(active_groups):
        starts = np.cumsum(sizes) - sizes
        vectors = points - np.repeat(centers[active_groups], sizes)
        distances = np.abs(vectors)
        weights = 1 / np.maximum(distances, MIN_DISTANCE)
        terms = (distances, weights, vectors * weights, vectors)
        sums = [np.add.reduceat(term, starts) for term in terms]
        min_distances = np.repeat(np.minimum.reduceat(distances, starts), sizes)
        nearest_indices = np.flatnonzero(distances == min_distances)
        converged, steps = weiszfeld_step(
            sizes,
            *sums,
            vectors[nearest_indices[np.searchsorted(nearest_indices, starts)]]
        )
        is_active = ~converged & (sums[0] < totals)
        points = points[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        active_groups = active_groups[is_active]
        totals = sums[0][is_active]
        centers[active_groups] += steps[is_active]
    return centers
