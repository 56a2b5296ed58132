"""End-to-end tests from source files to trained models, using synthetic data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from loadloom import Period, cli
from loadloom.forecasting.model import BoostingParams
from loadloom.jobs import IMPORTS, JOBS
from loadloom.operators.cleaning import BadRowsError
from loadloom.operators.columns import MissingColumnsError
from loadloom.series.features import FEATURE_FIELDS
from tests.support import (
    assert_same_table,
    read_csv_files,
    collect_tuples,
    utc,
    write_files,
)

FAST_BOOSTING = BoostingParams(trees=20, depth=2, step=0.3)
WINTER = Period(date(2018, 12, 1), date(2019, 1, 31))
HOURS = [utc("2019-01-01", n) for n in range(-400, 100)]
MEASURES = ("load_actual", "solar_generation_actual", "wind_onshore_generation_actual")


@pytest.fixture(scope="module")
def temperatures():
    """Generate temperatures for two AA cities and three BB cities; AA/tal lacks the last hour."""
    rng = random.Random(3)
    cities = ("AA/St. Öd", "AA/tal", "BB/au", "BB/berg", "BB/see")
    series = {city: [rng.randint(-9, 9) for _ in HOURS] for city in cities}
    series["AA/tal"].pop()
    return series


@pytest.fixture(scope="module")
def tree(tmp_path_factory, temperatures):
    """Write sources where area load is linear in one city's temperature. CC has no weather data."""
    timestamps = [f"{hour:%F %T}" for hour in HOURS]
    temps_by_area = {
        "AA": temperatures["AA/St. Öd"],
        "BB": temperatures["BB/see"],
        "CC": [0] * len(HOURS),
    }
    files = {"holiday_pages/AA/2019.html": "<p>"}
    for area, temps in temps_by_area.items():
        lines = (
            f"\n{ts},{5000 - 50 * temp},1,2"
            for ts, temp in zip(timestamps, temps, strict=True)
        )
        header = ",".join(["utc_timestamp", *(f"{area}_{name}" for name in MEASURES)])
        files[f"energy_files/{area}.csv"] = header + "".join(lines)
        files[f"place_files/{area}.json"] = '{"Ort": {"latitude": 48, "longitude": 16}}'
    for station, series in temperatures.items():
        lines = (f"\n{ts},{temp}" for ts, temp in zip(timestamps, series, strict=False))
        header = "time,temp,prcp,rhum,wspd,pres"
        files[f"weather_files/{station}/x_2019_01.csv"] = header + "".join(lines)
    root = tmp_path_factory.mktemp("tree")
    write_files(root, files)
    return str(root)


def test_per_area_model_identifies_the_city_that_drives_load(
    spark, tree, temperatures, tmp_path
):
    predictions_df = JOBS["city_model_from_files"](
        spark, tree, tmp_path, WINTER, boosting=FAST_BOOSTING
    )
    job_dir = tmp_path / "city_model_from_files"
    assert predictions_df.count() == 3 * len(HOURS)
    assert predictions_df.where("(prediction IS NULL) != (split = 'unused')").isEmpty()

    area_pdf = predictions_df.where("area = 'AA'").orderBy("timestamp").toPandas()
    city_temps = pd.DataFrame([temperatures["AA/St. Öd"], temperatures["AA/tal"]])
    assert area_pdf["split"].tolist() == ["unused"] * 168 + ["train"] * 232 + [
        "test"
    ] * 99 + ["unused"]
    np.testing.assert_allclose(area_pdf["temp_c_mean"], city_temps.mean())
    np.testing.assert_allclose(area_pdf["temp_c_std"], city_temps.std(ddof=0))
    np.testing.assert_array_equal(
        area_pdf["load_lag_24"], area_pdf["load_mw"].shift(24)
    )

    errors = area_pdf.query("split == 'test'").eval("prediction - load_mw")
    area_metrics = pd.read_parquet(job_dir / "areas").set_index("area")
    expected = [2, 232, 99, np.sqrt((errors**2).mean()), errors.abs().mean()]
    assert (
        area_metrics.loc["AA"].tolist() == pytest.approx(expected)
        and area_metrics["rmse"].max() < 30
    )
    assert pd.read_parquet(job_dir / "incomplete_areas").values.tolist() == [
        ["CC", 0, 0, 0]
    ]
    top_features = (
        pd.read_parquet(job_dir / "importances").query("rank == 1").set_index("area")
    )
    assert top_features["feature"].to_dict() == {
        "AA": "temp_c_st. öd",
        "BB": "temp_c_see",
    }

    rows_by_file = read_csv_files(job_dir / "features", "part-*")
    partitions = {path.parent.name: rows for path, rows in rows_by_file.items()}
    assert [
        float(row["temp_c_st. öd"]) for row in partitions["area=AA"]
    ] == temperatures["AA/St. Öd"]
    last_columns = [list(rows[0])[-1] for rows in partitions.values()]
    assert last_columns == ["temp_c_tal", "temp_c_see", "temp_c_std"]


def test_city_model_filters_by_city_and_rejects_cities_without_files(
    spark, tree, tmp_path
):
    def run_job(*cities):
        job = JOBS["city_model_from_files"]
        return job(spark, tree, tmp_path, WINTER, cities=cities, boosting=FAST_BOOSTING)

    assert dict(collect_tuples(run_job("Tal").select("area", "n_cities"))) == {
        "AA": 1,
        "BB": 0,
        "CC": 0,
    }
    with pytest.raises(BadRowsError, match="nirgends"):
        run_job("tal", "nirgends")


def test_raw_tables_without_provinces_support_audits_and_city_models(
    spark, tree, tmp_path
):
    JOBS["raw_tables_from_files"](spark, tree, tmp_path, WINTER)
    raw_dir = tmp_path / "raw_tables_from_files"
    unparsed_df = (
        JOBS["unparsed_rows"](spark, raw_dir).groupBy("column_name", "raw_text").count()
    )
    assert collect_tuples(unparsed_df) == [("cet_cest_timestamp", None, 3 * len(HOURS))]
    assert JOBS["range_violations"](spark, raw_dir).isEmpty()
    for job_name in ("weather_wide_hourly", "training_table_v2"):
        with pytest.raises(MissingColumnsError, match="province"):
            JOBS[job_name](spark, raw_dir)

    city_kwargs = {"period": WINTER, "cities": ["St. Öd", "tal"]}
    boosting = BoostingParams(trees=2, depth=3)
    assert JOBS["training_table_v2"](spark, raw_dir, **city_kwargs).count() == 232 + 99
    assert (
        JOBS["province_temperature_model"](
            spark, raw_dir, boosting=boosting, **city_kwargs
        ).count()
        == 99
    )
    scores = JOBS["temperature_detail_ablation"](
        spark, raw_dir, boosting=boosting, **city_kwargs
    )
    (mean_temp_rmse,), (city_temps_rmse,) = collect_tuples(
        scores.orderBy("model").select("rmse")
    )
    assert city_temps_rmse < mean_temp_rmse / 2
    missing_df = JOBS["merge_report"](spark, raw_dir, **city_kwargs).where(
        "area = 'AA' AND n_missing > 0"
    )
    assert collect_tuples(missing_df.select("column_name", "n_missing")) == [
        ("temp_c_tal", 1)
    ]


@pytest.fixture
def single_area_dir(tmp_path):
    header = "sunset_avg_seconds,date,sunrise_avg_seconds"
    sun_csv = f"{header}\n57600,2019-01-01,28800\n,,\n1,2019-01-01,0\n"
    files = {
        "sun/at.csv": sun_csv,
        "day_length/wien.csv": 'month,day_length\n"Jän\nner",8:30\n',
    }
    write_files(tmp_path / "in", files | {"features/.keep": ""})
    features = pd.DataFrame({"_time": HOURS} | dict.fromkeys(FEATURE_FIELDS, 1.0))
    features.to_parquet(tmp_path / "in/features/at.parquet")
    return tmp_path / "in"


def test_import_area_output_is_valid_input_for_downstream_jobs(
    spark, single_area_dir, tmp_path
):
    input_args = "--sun sun/at.csv --day-length day_length/wien.csv --features features/at.parquet"
    target_args = (
        f"--area AT --city Wien --output-dir {tmp_path} --result {tmp_path}/result"
    )
    cli.main(
        ["import_area", str(single_area_dir), *input_args.split(), *target_args.split()]
    )
    source_dir = tmp_path / "import_area"

    single_day = Period(date(2019, 1, 1), date(2019, 1, 1))
    for job_name in ("daylight_hourly", "daylight_local_hourly"):
        hourly_df = JOBS[job_name](spark, source_dir, period=single_day)
        assert (
            collect_tuples(hourly_df.select("area", "daylight_hours"))
            == [("AT", 8)] * 24
        )
    assert not JOBS["day_length_report"](spark, source_dir).isEmpty()
    assert (
        JOBS["load_forecast"](
            spark, source_dir, boosting=BoostingParams(trees=1)
        ).count()
        == 100
    )

    manifest = (
        "path,area,city\nsun,AT\nfeatures/at.parquet,AT\nday_length/wien.csv,AT,Wien\n"
    )
    write_files(single_area_dir, {"manifest.csv": manifest})
    imported_df = IMPORTS["import_areas"](spark, single_area_dir)
    assert_same_table(imported_df, spark.read.parquet(f"{tmp_path}/result"))
    daylight_df = imported_df.where("kind != 'features'").select(
        "city", "position", "date", "month"
    )
    assert collect_tuples(daylight_df, "city", "position") == [
        ("", 1, "2019-01-01", None),
        ("", 2, None, None),
        ("", 3, "2019-01-01", None),
        ("wien", 1, None, "Jän\nner"),
    ]


def test_import_rejects_missing_columns_and_files_not_in_manifest(
    spark, single_area_dir
):
    with pytest.raises(
        MissingColumnsError, match="wien.csv.*'date', 'sunrise_avg_seconds'"
    ):
        IMPORTS["import_area"](spark, single_area_dir, "AT", sun="day_length/wien.csv")
    write_files(
        single_area_dir, {"manifest.csv": "path,area,city\nsun,AT\nfeatures,AT\n"}
    )
    with pytest.raises(BadRowsError, match="wien.csv"):
        IMPORTS["import_areas"](spark, single_area_dir)
