"""Tests for all-or-nothing loading of each input unit. All files are synthetic."""

import pytest

from loadloom.operators.cleaning import BadRowsError
from loadloom.plans.strict_load import strict_file_load
from tests.support import settings, collect_tuples, write_files, write_sources

AREA_A_HEADER = (
    "A_load_actual,A_solar_generation_actual,A_wind_onshore_generation_actual"
)
EXPORT = f"utc_timestamp,{AREA_A_HEADER}"
STATION = "time,temp,prcp,rhum,wspd,pres"
HOUR = "2019-01-01 00:00:00"
NEXT = "2019-01-01 01:00:00"
OLD = "2001-01-01 00:00:00"

FILES = {
    "energy_files": {
        "good.csv": f"{EXPORT},{AREA_A_HEADER.replace('A_', 'B_')}\n{HOUR},1\n,2\n{HOUR},3\n{OLD}\n{NEXT}",
        "overlap.csv": f"{AREA_A_HEADER},utc_timestamp\n1\n4,5,6,{HOUR}",
        "bare.csv": EXPORT,
        "late_fault.csv": f"{EXPORT}\n\n"
        + f"{HOUR},1\n\n" * 20
        + '" soon, ",2\nnever,3',
        "empty.csv": "",
        "untimed.csv": f"{AREA_A_HEADER}\n1,2,3",
        "half.csv": "utc_timestamp,A_load_actual\nsoon,1,2",
        "long.csv": f"{EXPORT}\nsoon,1,2,3,4",
    },
    "weather_files": {
        "A/Ort/ort_2019_01.csv": f"{STATION}\n{HOUR},1\nsoon,2",
        "A/ort/ort_2019_02.csv": f"{STATION}\n{HOUR},3\n{NEXT},4",
        "A/ort/notes.txt": "",
        "A/tal/tal_2019_01.csv": f"{STATION}\n{HOUR},1",
        "A/tal/tal_2019_02.csv": "time,temp,prcp,rhum",
        "A/tal/tal_2019_03.csv": "",
    },
}


@pytest.fixture(params=["folders", "tables"])
def source_dir(request, tmp_path):
    for name, files in FILES.items():
        if request.param == "folders":
            write_files(tmp_path / "in" / name, files)
        else:
            rows = [
                {"path": path, "content": content} for path, content in files.items()
            ]
            write_sources(tmp_path / "in", **{name: rows})
    return tmp_path / "in"


def test_each_unit_loads_atomically_or_reports_its_first_error(
    spark, source_dir, tmp_path
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        report = strict_file_load(
            spark, source_dir, tmp_path, expected_stations=["A/Tal"]
        )
    assert collect_tuples(report.drop("source"), "source", "unit") == [
        ("bare.csv", "loaded", None, None, None, 0),
        ("empty.csv", "empty", "empty.csv", None, None, 0),
        ("good.csv", "loaded", None, None, None, 4),
        ("half.csv", "missing_columns", "half.csv", None, None, 0),
        ("late_fault.csv", "bad_time", "late_fault.csv", 21, " soon, ", 0),
        ("long.csv", "unreadable", "long.csv", None, None, 0),
        ("overlap.csv", "loaded", None, None, None, 1),
        ("untimed.csv", "missing_columns", "untimed.csv", None, None, 0),
        ("A/ort", "loaded", None, None, None, 2),
        ("A/tal", "missing_columns", "A/tal/tal_2019_02.csv", None, None, 0),
    ]
    energy, weather, units = (
        spark.read.parquet(f"{tmp_path}/strict_file_load/1/{name}")
        for name in ("energy", "weather", "units")
    )
    loads = collect_tuples(energy.select("unit", "load_mw").dropna())
    assert dict(loads) == {"good.csv": 1, "overlap.csv": 4}
    assert collect_tuples(weather.select("city", "temp_c"), "temp_c") == [
        ("ort", 1),
        ("ort", 4),
    ]
    assert dict(collect_tuples(units.select("unit", "absent_columns").dropna())) == {
        "half.csv": AREA_A_HEADER.split(",")[1:],
        "untimed.csv": ["utc_timestamp"],
        "A/tal": ["wspd", "pres"],
    }

    paths_before = set(tmp_path.glob("strict_file_load/**"))
    with pytest.raises(BadRowsError, match="late_fault.csv.*21.*soon"):
        strict_file_load(spark, source_dir, tmp_path, fail_on_fault=True)
    with pytest.raises(BadRowsError, match="berg"):
        strict_file_load(
            spark, source_dir, tmp_path, expected_stations=["A/ort", "A/berg"]
        )
    assert set(tmp_path.glob("strict_file_load/**")) == paths_before
