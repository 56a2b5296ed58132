"""Tests for comparison verdicts and peak errors, using synthetic forecasts of known accuracy."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from loadloom.plans import skill
from tests.support import NAN, records, collect_tuples, utc, write_sources

HOURS_PER_WEEK = 168


def write_predictions(path, start: str, pairs_by_area: dict[str, list[tuple]]) -> str:
    """Write each area's (load, prediction) pairs to Parquet as consecutive hourly rows."""
    rows = [
        {
            "area": area,
            "timestamp": utc(start, hour),
            "load_mw": load,
            "prediction": prediction,
        }
        for area, pairs in pairs_by_area.items()
        for hour, (load, prediction) in enumerate(pairs)
    ]
    pq.write_table(pa.Table.from_pylist(rows), path)
    return str(path)


def test_verdict_requires_consistent_difference_over_enough_weeks(spark, tmp_path):
    weekly_errors = {
        "steady": [8.0, 9.0] * 6,
        "poor": [11.0, 13.0] * 6,
        "erratic": [1.0, 18.0] * 6,
        "equal": [-10.0] * 12,
        "brief": [1.0, 2.0, 1.0, None, NAN],
    }
    candidate = {
        area: [
            (100.0, error and 100 + error)
            for error in errors
            for _ in range(HOURS_PER_WEEK)
        ]
        for area, errors in weekly_errors.items()
    }
    baseline = dict.fromkeys(
        [*candidate, "only_rival"], [(100.0, 110.0)] * 12 * HOURS_PER_WEEK
    )
    comparison_df = skill.forecast_comparison(
        spark,
        tmp_path,
        predictions=write_predictions(
            tmp_path / "own.parquet", "2019-01-07", candidate
        ),
        rival=write_predictions(tmp_path / "rival.parquet", "2019-01-07", baseline),
    )
    assert collect_tuples(
        comparison_df.select("area", "n_weeks", "difference", "verdict"), "area"
    ) == [
        ("brief", 3, -26 / 3, "undecided"),
        ("equal", 12, 0, "undecided"),
        ("erratic", 12, -0.5, "undecided"),
        ("poor", 12, 2, "worse"),
        ("steady", 12, -1.5, "better"),
    ]


def test_hour_is_evaluated_when_previous_week_has_no_forecast(spark, tmp_path):
    readings = [
        {"utc_timestamp": "2019-01-01 00:00:00", "load_actual": 100.0},
        {
            "utc_timestamp": "2019-01-08 00:00:00",
            "load_actual": 130.0,
            "load_forecast": 120.0,
        },
    ]
    rows = [{"row_id": n, "area": "AA"} | reading for n, reading in enumerate(readings)]
    source_dir = write_sources(tmp_path, energy_raw=rows)
    predictions_path = write_predictions(
        tmp_path / "own.parquet", "2019-01-08", {"AA": [(130.0, 135.0)]}
    )
    for predictions, mae in ((None, 10), (predictions_path, 5)):
        comparison_df = skill.forecast_comparison(
            spark, source_dir, predictions=predictions
        )
        assert collect_tuples(comparison_df.select("n_hours", "mae", "rival_mae")) == [
            (1, mae, 30)
        ]


def test_peak_errors_use_elapsed_hours_on_25_hour_dst_day(spark, tmp_path):
    pairs = [(100.0, 100.0)] * 26
    pairs[1], pairs[6], pairs[9] = (150.0, 100.0), (100.0, 140.0), (150.0, 140.0)
    predictions_path = write_predictions(
        tmp_path / "own.parquet", "2019-10-26 22:00", {"AA": pairs}
    )
    peak_errors_df = skill.daily_peak_errors(
        spark, tmp_path, predictions=predictions_path
    )
    dst_day, partial_day = records(peak_errors_df, "local_date")
    assert (dst_day["local_date"], dst_day["n_hours"]) == (date(2019, 10, 27), 25)
    assert (dst_day["error_mw"], dst_day["error_hours"]) == (-10, 5)
    assert (dst_day["complete"], partial_day["complete"]) == (True, False)
