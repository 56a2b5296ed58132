"""What-if analysis of load under different weather, daylight and calendar conditions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.model import DEFAULT_BOOSTING, BoostingParams, LoadModel
from loadloom.forecasting.rows import LABEL, LAG_VARIANTS, HoldOut
from loadloom.forecasting.training import read_usable_rows
from loadloom.functions import any_of
from loadloom.functions.times import HOUR_SECONDS
from loadloom.operators.reshape import join_summary
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.sources.sinks import write_parquet
from loadloom.workspace import get_job_dir, scratch_table, create_small_dataframe

# Maps feature names to expressions that override their observed values.
Scenario = Mapping[str, Column]

_SUNDAY = 6
_SCHEMA = "area string, month int, scenario string, n bigint, base_mw double, change_mw double"


def load_scenarios(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    degrees: float = 5.0,
    daylight_hours: float = 1.0,
) -> DataFrame:
    """Estimate load sensitivity to temperature, day length and non-working days per area and month.

    Feature importances give neither the direction of an effect nor its size in MW. This job uses
    the model without lags, since observed lags would anchor each prediction to the actual load.
    The effects are learned associations and are not necessarily causal.

    The model is not being evaluated, so all usable rows are used for both training and scoring.
    Areas without a positive mean load cannot be normalized and are written to ``skipped_areas``.
    """
    hourly_df = scratch_table(
        read_usable_rows(spark, source_dir, period, period.stop), "hours"
    )
    mean_load_df = hourly_df.groupBy("area").agg(F.avg(LABEL).alias("mean_mw"))
    job_dir = get_job_dir(spark, output_dir, "load_scenarios")
    write_parquet(mean_load_df.filter("mean_mw <= 0"), f"{job_dir}/skipped_areas")
    holdout = HoldOut.of(
        with_relative_load(hourly_df, mean_load_df.filter("mean_mw > 0"))
    )
    if not holdout.n_train:
        return create_small_dataframe(spark, [], _SCHEMA)
    scenarios = {
        "colder": {"temp_c": F.col("temp_c") - degrees},
        "warmer": {"temp_c": F.col("temp_c") + degrees},
        "shorter_day": _extend_daylight(-daylight_hours),
        "longer_day": _extend_daylight(daylight_hours),
        "sunday": {"weekday": F.lit(_SUNDAY), "is_weekend": F.lit(1)},
        "holiday": {"is_holiday": F.lit(1)},
    }
    model = LoadModel.fit(holdout, LAG_VARIANTS["no_lags"], boosting)
    return scenario_effects(model, holdout.train, scenarios)


def with_relative_load(hourly_df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Normalize load by each area's ``mean_mw``, for the areas in ``sizes``.

    A model without lags has no signal for an area's scale and would otherwise attribute it to
    weather and daylight.
    """
    return join_summary(hourly_df, sizes, ["area"]).withColumn(
        LABEL, F.col(LABEL) / F.col("mean_mw")
    )


def _extend_daylight(hours: float) -> Scenario:
    return {
        "daylight_hours": F.col("daylight_hours") + hours,
        "daylight_seconds": F.col("daylight_seconds") + hours * HOUR_SECONDS,
    }


def scenario_effects(
    model: LoadModel, df: DataFrame, scenarios: Mapping[str, Scenario]
) -> DataFrame:
    """Compute the mean baseline prediction and mean change per area, month and scenario.

    ``model`` and ``df`` must use load normalized by `with_relative_load`. Only the ``n`` rows that
    a scenario changes are aggregated, so actual holidays do not dilute the holiday effect. All
    scenarios are scored in a single pass.
    """
    mean_load = F.col("mean_mw")
    scored_df = model.predict(df, "base").withColumn(
        "base_mw", F.col("base") * mean_load
    )
    for name, overrides in scenarios.items():
        is_changed = any_of(
            value != F.col(feature) for feature, value in overrides.items()
        )
        change = F.when(is_changed, (F.col(name) - F.col("base")) * mean_load)
        scored_df = model.predict(scored_df, name, overrides).withColumn(name, change)
    means = (F.avg(name).alias(name) for name in ("base_mw", "change_mw"))
    return (
        scored_df.unpivot(
            ["area", "month", "base_mw"], list(scenarios), "scenario", "change_mw"
        )
        .filter("change_mw IS NOT NULL")
        .groupBy("area", "month", "scenario")
        .agg(F.count("*").alias("n"), *means)
    )
