"""Tests of exact statistics against NumPy and of approximations against their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadloom.operators.autocorrelation import autocorrelation
from loadloom.operators.profiling import STATISTICS, describe
from loadloom.operators.regression import fit_least_squares
from loadloom.plans import sketches
from loadloom.plans.common_sql import DEDUPED_ENERGY, WEATHER_ROWS
from loadloom.plans.load_analysis import REGRESSION_FACTORS, load_driver_regression
from loadloom.plans.store_sql import FINITE_HOURS
from tests.support import (
    INF,
    NAN,
    get_dataset_dir,
    records,
    run_sql,
    settings,
    collect_tuples,
    utc,
    write_sources,
)


def test_describe_is_exact_when_group_spans_multiple_partitions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(1e9, 1, 5001),
        "tied": rng.choice([0.0, 0.0, 0.0, 1.0, 2.5], 3000),
        "four": np.array([1.0, 2, 3, 4]),
    }
    df = spark.createDataFrame(
        [
            (key, x)
            for key, values in groups.items()
            for x in [*values.tolist(), None, NAN]
        ],
        "key string, x double",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summaries = records(describe(df, ["key"], ["x"]))
    assert len(summaries) == len(groups)
    for row in summaries:
        x = groups[row["key"]]
        quantiles = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])
        assert (row["missing"], row["count"]) == (2, len(x))
        assert [row["mean"], row["std"]] == pytest.approx(
            [x.mean(), x.std(ddof=1)], rel=1e-9
        )
        assert [row[name] for name in STATISTICS[3:]] == pytest.approx(
            quantiles, rel=1e-15
        )


def test_describe_handles_degenerate_groups(spark):
    points = [(None, 1.0), ("flat", 0.1), ("flat", 0.1), ("flat", 0.1), ("none", None)]
    points += [("open", 1.0), ("open", 2.0), ("open", INF)]
    df = spark.createDataFrame(points, "key string, x double")
    stats_by_key = {
        row[0]: row[3:] for row in collect_tuples(describe(df, ["key"], ["x"]))
    }
    assert stats_by_key[None] == (1, 1, None, 1, 1, 1, 1, 1)
    assert stats_by_key["flat"] == (3, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1)
    assert stats_by_key["none"] == (0, *[None] * 7)
    assert stats_by_key["open"][3:] == (1, 1.5, 2, INF, INF)


@pytest.mark.parametrize("block_hours", [5, 40, 2000])
def test_autocorrelation_is_exact_across_block_sizes(spark, block_hours):
    rng = np.random.default_rng(4)
    hours = [n / 2 for n in range(-200, 500) if rng.random() < 0.8]
    series = {
        "trend": {hour: 1e6 + hour + rng.normal() for hour in hours}
        | {3.0: INF, 4.0: None},
        "flat": dict.fromkeys(hours, 0.1),
        "lone": {0: None},
    }
    df = spark.createDataFrame(
        [
            (k, utc("1970-01-01", hour), x)
            for k, values in series.items()
            for hour, x in values.items()
        ],
        "key string, timestamp timestamp, x double",
    )
    actual = collect_tuples(autocorrelation(df, ["key"], "x", 12, block_hours))
    assert len(actual) == 3 * 12
    for key, lag, n, r in actual:
        finite = {hour: x for hour, x in series[key].items() if x not in (None, INF)}
        pairs = [
            (x, finite[hour + lag])
            for hour, x in finite.items()
            if hour + lag in finite
        ]
        assert n == len(pairs)
        expected = np.corrcoef(np.transpose(pairs))[0, 1] if key == "trend" else None
        assert r == pytest.approx(expected, abs=1e-11)


def test_regression_matches_numpy_or_is_null_without_holidays(spark, awkward_dir):
    factors = list(REGRESSION_FACTORS)
    hourly_pdf = (
        run_sql(FINITE_HOURS, awkward_dir)
        .to_pandas()
        .dropna(subset=["load_mw", *factors])
    )
    actual = {
        area: rest
        for area, *rest in collect_tuples(load_driver_regression(spark, awkward_dir))
    }
    assert actual.keys() == set(hourly_pdf["area"])
    for area, area_pdf in hourly_pdf.groupby("area"):
        design_matrix = np.column_stack([np.ones(len(area_pdf)), area_pdf[factors]])
        coefficients, ss_residual, rank, _ = np.linalg.lstsq(
            design_matrix, area_pdf["load_mw"]
        )
        assert (rank < 5) == (area == "aa")
        ss_total = area_pdf["load_mw"].var(ddof=0) * len(area_pdf)
        if rank < 5:
            assert actual[area] == [len(area_pdf), *[None] * 6]
        else:
            expected = [len(area_pdf), *coefficients, 1 - ss_residual[0] / ss_total]
            assert actual[area] == pytest.approx(expected, rel=1e-8)


def test_regression_handles_collinear_factors_and_constant_label(spark):
    points = [("collinear", n / 7, 3 - n / 21, float(n * n)) for n in range(50)]
    points += [("flat", n / 7, float(n % 3), 0.3) for n in range(50)]
    df = spark.createDataFrame(points, "key string, a double, b double, y double")
    collinear_fit, constant_fit = collect_tuples(
        fit_least_squares(df, ["key"], "y", {"a": "a", "b": "b"}), "key"
    )
    assert collinear_fit[2:] == (None,) * 4
    assert constant_fit[2:] == pytest.approx((0.3, 0, 0, None))


@pytest.fixture(params=["awkward", "given"])
def source_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_dataset_dir("sf0.01")


def assert_rank_within_tolerance(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
):
    assert (values < estimate).mean() <= quantile + tolerance
    assert (values <= estimate).mean() >= quantile - tolerance


def test_weather_quantiles_are_within_half_a_percent(spark, source_dir):
    raw_pdf = run_sql(WEATHER_ROWS, source_dir).to_pandas()
    long_pdf = raw_pdf.melt("area", ["temp", "rhum", "prcp", "wspd", "pres"]).dropna()
    groups = long_pdf.groupby(["area", "variable"])["value"]
    actual = records(sketches.weather_quantiles_approx(spark, source_dir))
    assert len(actual) == groups.ngroups
    for row in actual:
        values = groups.get_group((row["area"], row["measure"]))
        assert (row["n"], row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in sketches.WEATHER_QUANTILES.items():
            assert_rank_within_tolerance(values, row[name], quantile, 0.005)


def test_load_percentiles_are_within_two_percent(spark, source_dir):
    load_pdf = run_sql(DEDUPED_ENERGY, source_dir).to_pandas().dropna(subset="load_mw")
    groups = load_pdf.groupby(["area", load_pdf["timestamp"].dt.year])["load_mw"]
    actual = collect_tuples(sketches.load_distribution_approx(spark, source_dir))
    assert len(actual) == 19 * groups.ngroups
    for area, year, percentile, n, estimate in actual:
        values = groups.get_group((area, year))
        assert n == len(values)
        assert_rank_within_tolerance(values, estimate, percentile / 100, 0.02)


def test_sketches_can_be_refreshed_for_single_month(spark, tmp_path):
    def run_job(name, load_by_month, **options):
        rows = [
            {
                "row_id": m,
                "area": "A",
                "utc_timestamp": f"2019-0{m}-01 00:00:00",
                "load_actual": x,
            }
            for m, x in load_by_month.items()
        ]
        input_dir = write_sources(tmp_path / name, energy_raw=rows)
        yearly_df = sketches.load_distribution_approx(
            spark, input_dir, tmp_path / "out", **options
        )
        return tuple(
            yearly_df.agg(F.max("n"), F.min("load_mw"), F.max("load_mw")).first()
        )

    assert run_job("first", {1: 10.0, 2: 20.0}) == (2, 10, 20)
    assert run_job("second", {1: 0.0, 2: 30.0}, months=["2019-02"]) == (2, 10, 30)


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    expected = run_sql(
        f"""SELECT coalesce(month, 'all') AS period, count(*) AS n_rows,
                   count(DISTINCT (area, city)) AS stations,
                   count(DISTINCT (area, city, timestamp)) AS station_hours
            FROM (SELECT *, strftime(timestamp, '%Y-%m') AS month FROM ({WEATHER_ROWS}))
            WHERE month IS NOT NULL GROUP BY ROLLUP (month) ORDER BY period""",
        source_dir,
    ).to_pylist()
    actual = records(sketches.weather_coverage_approx(spark, source_dir), "period")
    for name in ("period", "n_rows"):
        assert [row.pop(name) for row in actual] == [row.pop(name) for row in expected]
    assert actual == [pytest.approx(row, rel=0.05, abs=2) for row in expected]
