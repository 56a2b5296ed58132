"""Select, validate and derive columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str = "table"
) -> DataFrame:
    """Return ``df``, or fail fast with an error listing all missing columns."""
    available = df.columns
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {missing}; found {available}"
        )
    return df


def conform_columns(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    optional: Collection[str] = (),
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select, order and rename columns by ``column_mapping`` (old to new), then add ``constants``.

    Columns listed as ``optional`` are kept if present; all others are required.
    """
    require_columns(df, [old for old in column_mapping if old not in optional])
    renamed_cols = [
        df[old].alias(new) for old, new in column_mapping.items() if old in df.columns
    ]
    constant_cols = [
        F.lit(value).alias(name) for name, value in (constants or {}).items()
    ]
    return df.select(*renamed_cols, *constant_cols)


def select_features(
    df: DataFrame, label: str, patterns: Sequence[str], exclude: Collection[str] = ()
) -> list[str]:
    """Return the feature columns matching ``patterns``, in pattern order and excluding the label.

    A pattern ending in ``*`` matches all columns with that prefix, sorted by name.
    """
    available = sorted(require_columns(df, [label]).columns)
    matches = (
        name
        for pattern in patterns
        for name in available
        if name == pattern or (pattern.endswith("*") and name.startswith(pattern[:-1]))
    )
    features = [
        name for name in dict.fromkeys(matches) if name != label and name not in exclude
    ]
    if not features:
        raise MissingColumnsError(
            f"none of the features {list(patterns)} is among {available}"
        )
    return features


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that uses it. A single-row generator blocks this predicate pushdown.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_evaluated", F.explode(F.array(struct_col)))
        .withColumns({name: F.col("_evaluated")[name] for name in columns})
        .drop("_evaluated")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
