"""Salted joins and connected components for data with heavily skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.workspace import materialize

NUM_SALTS = 1024


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per ``key_col`` using a salted join; see `salted_left_join`."""
    salted = _with_salt(df, value_col)
    minima = salted.groupBy(key_col).agg(
        F.min(value_col).alias(output_col), F.collect_set("salt").alias("salt")
    )
    return salted.join(
        minima.withColumn("salt", F.explode("salt")), [key_col, "salt"]
    ).drop("salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join a lookup table with one row per key, salting ``df`` by ``salt_by`` to reduce skew.

    Lookup rows are replicated only for the salts their key uses, so rare keys add no extra cost.
    """
    salted = _with_salt(df, salt_by)
    salts = salted.groupBy(join_key).agg(F.collect_set("salt").alias("salt"))
    replicated_lookup = lookup.join(salts, join_key).withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(replicated_lookup, [join_key, "salt"], "left").drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum, given edges where ``root`` < ``node``.

    Returns one row per non-root node in the graph. Alternates the large-star and small-star steps
    of Kiveris et al. (2014); the number of iterations grows logarithmically with path length. Each
    iteration is checkpointed.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("root").alias("centre"), F.col("node").alias("neighbour")),
        F.struct(F.col("node").alias("centre"), F.col("root").alias("neighbour")),
    )
    return (
        with_group_minimum(
            edges.select(F.inline(both_directions)), "centre", "neighbour", "least"
        )
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_group_minimum(edges, "node", "root", "least").select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    counts = endpoints.groupBy("end").agg(
        F.sum("has_root").alias("roots"), F.count("*").alias("links")
    )
    return counts.filter("roots > 0 AND links > 1").count() == 0


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
