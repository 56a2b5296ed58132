"""Grouped ordinary least squares regression."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import sum_of
from loadloom.functions.aggregates import has_multiple_values

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], label: str, features: Mapping[str, str]
) -> DataFrame:
    """Regress ``label`` on an intercept and ``features`` (column to coefficient name) per key.

    Returns ``n``, ``intercept``, the coefficients and ``r2``; all but ``n`` are null where the
    solution is not unique. The input must have no missing values. One aggregation reduces each
    group to a single row holding its covariance matrix, followed by Gauss-Jordan elimination.
    """
    variables = [*features, label]
    indices, y = range(len(variables)), len(features)
    system = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
        *(
            F.when(has_multiple_values(v), F.var_pop(v)).alias(f"variance_{i}")
            for i, v in enumerate(variables)
        ),
        *(
            F.covar_pop(variables[i], variables[j]).alias(f"cell_{i}_{j}")
            for i, j in combinations_with_replacement(indices, 2)
        ),
    )
    system = system.withColumns(
        {f"cell_{i}_{j}": _cell(j, i) for i in indices for j in range(i)}
    )
    for pivot in range(y):
        system = _eliminate_column(system, pivot, len(variables))

    intercept = F.col(f"mean_{y}") - sum_of(
        _cell(i, y) * F.col(f"mean_{i}") for i in range(y)
    )
    return system.select(
        *keys,
        "n",
        intercept.alias("intercept"),
        *(_cell(i, y).alias(name) for i, name in enumerate(features.values())),
        (1 - F.try_divide(_cell(y, y), f"variance_{y}")).alias("r2"),
    )


def _cell(row: int, column: int) -> Column:
    return F.col(f"cell_{row}_{column}")


def _eliminate_column(system: DataFrame, pivot: int, size: int) -> DataFrame:
    """Run one Gauss-Jordan elimination step. A near-zero pivot makes all later columns null."""
    diagonal = _cell(pivot, pivot)
    divisor = F.when(
        diagonal > COLLINEARITY_TOLERANCE * F.col(f"variance_{pivot}"), diagonal
    )
    remaining = range(pivot + 1, size)
    scaled = system.withColumns(
        {f"cell_{pivot}_{j}": _cell(pivot, j) / divisor for j in remaining}
    )
    return scaled.withColumns(
        {
            f"cell_{i}_{j}": _cell(i, j) - _cell(i, pivot) * _cell(pivot, j)
            for i, j in product(range(size), remaining)
            if i != pivot
        }
    )
