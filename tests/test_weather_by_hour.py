"""Tests for deduplicating weather readings and aggregating across stations in one shuffle."""

import re

import pytest

from loadloom.forecasting import experiments, forecasts
from loadloom.jobs import JOBS
from loadloom.operators.cleaning import keep_first
from loadloom.series import weather
from tests.support import assert_same_table, get_physical_plan


def test_skewed_hour_is_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(weather, "_TASK_READINGS", 100)
    df = spark.range(900).selectExpr(
        "'AA' AS area",
        "id % 2 AS city",
        "timestamp_seconds(least(id, 500)) AS timestamp",
        "id",
    )
    deduplicated = weather.keep_first_by_hour(df, weather.STATION_HOUR, "id")
    assert re.search(r"Exchange .*\n.*partial_min_by", get_physical_plan(deduplicated))
    assert_same_table(deduplicated, keep_first(df, weather.STATION_HOUR, "id"))


@pytest.mark.parametrize(
    ("name", "module", "builder"),
    [
        ("model_vs_provider", forecasts, "build_features"),
        ("temperature_detail_ablation", experiments, "build_detailed_features"),
        ("province_temperature_model", forecasts, "build_detailed_features"),
    ],
)
def test_single_weather_shuffle_produces_identical_model_features(
    spark, awkward_dir, monkeypatch, name, module, builder
):
    original_builder = getattr(module, builder)

    def compare_and_stop(*args):
        df = original_builder(*args)
        assert not re.search("Exchange .*city", get_physical_plan(df))
        assert (
            len(
                re.findall(r"Exchange \w+\(area#\d+, timestamp#", get_physical_plan(df))
            )
            == 2
        )
        assert_same_table(df, original_builder(*args[:-1], keep_first))
        raise InterruptedError

    monkeypatch.setattr(weather, "_TASK_READINGS", 200)
    monkeypatch.setattr(module, builder, compare_and_stop)
    with pytest.raises(InterruptedError):
        JOBS[name](spark, awkward_dir)
