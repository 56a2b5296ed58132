from datetime import date

import pytest
from pyspark.errors import PySparkException

from loadloom import DEFAULT_PERIOD, LOCAL_ZONE
from loadloom.operators import cleaning, columns, spines
from loadloom.series.weather import pivot_temperatures
from tests.support import INF, NAN, records, collect_tuples, utc


def test_deduplication_keeps_first_row_even_with_missing_values(spark):
    df = spark.createDataFrame(
        [
            (2, "2019-12-31T23:00:00Z", 5.0),
            (1, "2020-01-01T00:00:00+01:00", NAN),
            (3, "2020-01-01 00:00:00", 6.0),
            (0, "soon", 7.0),
        ],
        "id int, text string, x double",
    )
    cleaned_df = cleaning.clean_series(
        df, [], "text", {"x": "load"}, "id", DEFAULT_PERIOD
    )
    assert records(cleaned_df) == [
        {"timestamp": utc("2019-12-31T23:00"), "id": 1, "load": None}
    ]


def test_strict_parsing_reports_invalid_timestamp(spark):
    df = spark.createDataFrame([("2019-01-01 00:00:00",), ("soon",)], "text string")
    with pytest.raises(PySparkException, match="invalid time: soon"):
        cleaning.with_timestamp(df, "text", strict=True).collect()


def test_missing_and_infinite_values(spark):
    df = spark.createDataFrame([(1.0,), (None,), (NAN,), (INF,), (-INF,)], "x double")
    assert collect_tuples(cleaning.filter_finite(df, ["x"])) == [(1,)]
    non_missing_df = cleaning.drop_missing(df, ["x"])
    assert collect_tuples(non_missing_df, "x") == [(-INF,), (1,), (INF,)]
    assert cleaning.require_no_missing(non_missing_df, ["x"]) is non_missing_df
    with pytest.raises(cleaning.BadRowsError, match="nan"):
        cleaning.require_no_missing(df, ["x"])


def test_conform_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    column_mapping = {"c": "first", "gone": "second", "a": "third"}
    conformed_df = columns.conform_columns(
        df, column_mapping, optional=["gone"], constants={"area": "AA"}
    )
    assert records(conformed_df) == [{"first": 3, "third": 1, "area": "AA"}]
    with pytest.raises(columns.MissingColumnsError, match="gone"):
        columns.conform_columns(df, column_mapping)


def test_selects_features_by_name_and_prefix_excluding_label(spark):
    df = spark.createDataFrame([], "t_b int, t_label int, t_a int, wind int, t_c int")
    feature_patterns = ["wind", "rain", "t_*", "t_a"]
    assert columns.select_features(df, "t_label", feature_patterns, ["t_c"]) == [
        "wind",
        "t_a",
        "t_b",
    ]
    with pytest.raises(columns.MissingColumnsError, match="none of the features"):
        columns.select_features(df, "wind", ["wind", "rain"])
    with pytest.raises(columns.MissingColumnsError, match="load_mw"):
        columns.select_features(df, "load_mw", feature_patterns)


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    left_df = spark.createDataFrame([(1, 2)], "a int, b int")
    right_df = spark.createDataFrame([(3,)], "b int")
    assert collect_tuples(columns.union_by_name([left_df, left_df, right_df]), "b") == [
        (1, 2),
        (1, 2),
        (None, 3),
    ]


def test_spines_cover_period_without_gaps_or_duplicates(spark):
    assert spines.date_spine(spark, DEFAULT_PERIOD).distinct().count() == 1826
    spine_df = spines.expand_to_hours(spines.date_spine(spark, DEFAULT_PERIOD))
    hours = [hour for _, hour in collect_tuples(spine_df, "timestamp")]
    assert hours == [utc("2015-01-01", n) for n in range(43824)]


@pytest.mark.parametrize(
    ("zone", "lengths"), [(LOCAL_ZONE, [23, 25]), ("Asia/Kolkata", [24, 24])]
)
def test_hours_per_local_day_account_for_dst(spark, zone, lengths):
    dates_df = spark.createDataFrame(
        [(date(2019, 3, 31),), (date(2019, 10, 27),)], "date date"
    )
    counts_df = (
        spines.expand_to_hours(dates_df, zone)
        .filter("minute(timestamp) = 0")
        .groupBy("date")
        .count()
    )
    assert [n for _, n in collect_tuples(counts_df, "date")] == lengths


def test_chunks_cover_each_day_of_five_years_once(spark):
    ranges_df = spark.createDataFrame(
        [(date(2015, 1, 9), date(2019, 12, 31))], "a date, b date"
    )
    chunks = collect_tuples(
        spines.split_into_chunks(ranges_df, "a", "b", 30).drop("a", "b"), "chunk_start"
    )
    assert [(start.day, end.day) for _, start, end in chunks[:3]] == [
        (1, 30),
        (31, 31),
        (1, 28),
    ]
    assert len(chunks) == 95
    assert sum((end - start).days + 1 for _, start, end in chunks) == 1826


def test_pivots_temperatures_by_city(spark):
    readings = [
        ("öd", 0, 1.0),
        ("st. berg", 0, 3.0),
        ("st. berg", 1, None),
        ("fern", 2, 9.0),
    ]
    stations_df = spark.createDataFrame(
        [
            ("AA", city, utc("2019-01-01", hour), value)
            for city, hour, value in readings
        ],
        "area string, city string, timestamp timestamp, temp_c double",
    )
    pivoted_df = pivot_temperatures(stations_df, "city", ["öd", "st. berg"])
    assert pivoted_df.columns[2:] == [
        "temp_c_öd",
        "temp_c_st. berg",
        "temp_c_mean",
        "temp_c_std",
    ]
    assert [row[2:] for row in collect_tuples(pivoted_df, "timestamp")] == [
        (1, 3, 2, 1),
        (None,) * 4,
    ]
