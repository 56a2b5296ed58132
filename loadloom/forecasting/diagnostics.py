"""Feature diagnostics to run before spending time on model training."""

import math
from datetime import datetime
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.model import feature_array
from loadloom.forecasting.rows import FEATURES, LABEL, TEST_START, HoldOut
from loadloom.forecasting.training import read_usable_rows
from loadloom.functions.aggregates import has_multiple_values
from loadloom.operators.reshape import join_summary
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.workspace import materialize, create_small_dataframe


def feature_redundancy(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    threshold: float = 0.95,
) -> DataFrame:
    """Compute pairwise feature correlations on the training set and flag ``redundant`` pairs.

    Importance is split across highly correlated features, which understates each one's value.
    Pairs that include a constant feature are omitted because their correlation is undefined.
    """
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    pairs = []
    if holdout.n_train > 1:
        vectors_df = holdout.train.select(
            array_to_vector(feature_array(FEATURES)).alias("features")
        )
        corr_matrix = (
            Correlation.corr(vectors_df, "features").first()[0].toArray().tolist()
        )
        pairs = [
            (feature_a, feature_b, holdout.n_train, corr_matrix[i][j])
            for (i, feature_a), (j, feature_b) in combinations(enumerate(FEATURES), 2)
            if not math.isnan(corr_matrix[i][j])
        ]
    corr_df = create_small_dataframe(
        spark, pairs, "feature string, other string, n bigint, r double"
    )
    return corr_df.withColumn("redundant", F.abs("r") >= threshold)


def feature_drift(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Measure load and feature drift between the training and test sets for each area.

    ``shift`` is the difference in means divided by the training standard deviation. ``n_outside``
    counts test values outside the training range, where tree models cannot extrapolate.
    """
    df = materialize(read_usable_rows(spark, source_dir, period, test_start))
    columns = [LABEL, *FEATURES]
    stat_exprs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("train_mean"),
            F.when(has_multiple_values(name), F.stddev_samp(name)).alias("std"),
            F.min(name).cast("double").alias("low"),
            F.max(name).cast("double").alias("high"),
        )
        for name in columns
    )
    train_stats_df = (
        df.filter("split = 'train'")
        .groupBy("area")
        .agg(F.count("*").alias("n_train"), F.array(*stat_exprs).alias("known"))
    )
    test_df = df.filter("split = 'test'").select(
        "area", feature_array(columns).alias("value")
    )
    return (
        join_summary(test_df, train_stats_df, ["area"])
        .select("area", "n_train", F.inline(F.arrays_zip("known", "value")))
        .select("area", "n_train", "known.*", "value")
        .groupBy("area", "feature")
        .agg(
            F.max("n_train").alias("n_train"),
            F.count("*").alias("n_test"),
            F.max("train_mean").alias("train_mean"),
            F.avg("value").alias("test_mean"),
            ((F.avg("value") - F.max("train_mean")) / F.max("std")).alias("shift"),
            F.count_if(~F.col("value").between(F.col("low"), F.col("high"))).alias(
                "n_outside"
            ),
        )
    )
