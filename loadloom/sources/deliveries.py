"""Incremental processing of a growing table in batches (deliveries) of ascending ID."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column

DEFAULT_DELIVERY_COUNT = 3


@dataclass(frozen=True)
class Delivery:
    """A batch of rows and the high-water mark reached once it is applied."""

    rows: DataFrame
    last_id: int


def split_into_deliveries(
    df: DataFrame,
    id_column: ColumnOrName,
    n_deliveries: int = DEFAULT_DELIVERY_COUNT,
    after: int | None = None,
) -> list[Delivery]:
    """Split the rows with IDs greater than ``after`` into ``n_deliveries`` similarly sized batches.

    Returns fewer deliveries if there are too few distinct IDs, and none if there are no rows.
    """
    id_expr = as_column(id_column)

    def filter_after(lower_bound: int | None) -> DataFrame:
        return df if lower_bound is None else df.filter(id_expr > lower_bound)

    probabilities = [n / n_deliveries for n in range(1, n_deliveries + 1)]
    quantiles, max_id = (
        filter_after(after)
        .agg(F.percentile_approx(id_expr, probabilities, 100), F.max(id_expr))
        .first()
    )
    if max_id is None:
        return []
    upper_bounds = [*sorted({q for q in quantiles[:-1] if q < max_id}), max_id]
    return [
        Delivery(filter_after(low).filter(id_expr <= high), high)
        for low, high in zip([after, *upper_bounds], upper_bounds, strict=False)
    ]
