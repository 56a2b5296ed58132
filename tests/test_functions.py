from datetime import date

import pytest
from pyspark.sql import functions as F

from loadloom import LOCAL_ZONE, Period
from loadloom.functions import aggregates, calendar, csv_text, numbers, times
from loadloom.functions.json_text import is_one_json_object
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import INF, NAN, records, collect_tuples, utc


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_func, values, data_type="string"):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
        return [
            row["y"]
            for row in records(df.select("n", column_func("x").alias("y")), "n")
        ]

    return apply_to_values


def test_equivalent_timestamp_formats_parse_to_same_instant(evaluate):
    timestamps = [
        "2015-01-01T00:00:00Z",
        " 2015-01-01 00:00:00 ",
        "2015-01-01T01:00:00+0100",
        "2014-12-31 20:30:00-03:30",
    ]
    assert evaluate(times.parse_instant, timestamps) == [utc("2015-01-01")] * 4


def test_invalid_timestamps_parse_to_null(evaluate):
    inputs = [
        *INVALID_TIMESTAMPS,
        "0000-01-01 00:00:00",
        "2019-01-01 00:00:60",
        "2019-01-01T00:00:00+01",
    ]
    assert set(evaluate(times.parse_instant, inputs)) == {None}


def test_local_time_handles_dst_transitions(evaluate):
    instants = [
        utc(day, hour) for day in ("2019-03-31", "2019-10-27") for hour in (0, 1)
    ]
    seconds = evaluate(
        lambda x: times.local_seconds(x, LOCAL_ZONE), instants, "timestamp"
    )
    assert seconds == [3600, 10800, 7200, 7200]
    days = [date(2019, 3, 31), date(2019, 4, 1), date(2019, 10, 27)]
    assert evaluate(
        lambda x: times.hours_in_local_day(x, LOCAL_ZONE), days, "date"
    ) == [23, 24, 25]


def test_clock_labels_round_half_to_even_and_wrap_at_midnight(evaluate):
    labels = evaluate(
        times.clock_label, [86400.0, -1.0, 3661.0, 2.5, 3.5, None], "double"
    )
    assert labels == ["00:00:00", "23:59:59", "01:01:01", "00:00:02", "00:00:04", None]


def test_parse_minutes(evaluate):
    cases = {"8:52": 532, "25:00": 1500, "-1:30": -30, " 9 : 75 :x": 615}
    cases |= dict.fromkeys(["8", "x:10", "8:", "1e1:00", "NaN:00", "", None])
    assert evaluate(times.parse_minutes, cases) == list(cases.values())


def test_parse_decimal(evaluate):
    cases = {"1.5": 1.5, " -.5 ": -0.5, "+2.": 2, "1.0E7": 1e7}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", "--", "1,5", "", None]
    )
    assert evaluate(numbers.parse_decimal, cases) == list(cases.values())


def test_limits_are_inclusive_and_ignore_missing_values(evaluate):
    values = [-30.0, 45.0, 45.1, -INF, None, NAN]
    out_of_range = evaluate(numbers.Limits(-30, 45).broken_by, values, "double")
    assert out_of_range == [False, False, True, True, None, None]


def test_row_statistics_skip_missing_values(spark):
    rows = [(0, 1.0, None, 3.0), (1, None, 7.0, None), (2, None, None, None)]
    means_df = spark.createDataFrame(
        rows, "n int, a double, b double, c double"
    ).withColumn("mean", numbers.row_mean("abc"))
    actual = collect_tuples(
        means_df.select("n", "mean", numbers.row_std("abc", "mean")), "n"
    )
    assert actual == [(0, 2, 1), (1, 7, 0), (2, None, None)]


def test_extracts_dates_and_weekday_names(evaluate):
    inputs = [
        "am 01.01.2015 (Donnerstag) (?)",
        "31.02.2015 () 01.03.2015",
        "1.1.2015 (offen",
        None,
    ]
    assert evaluate(calendar.first_dotted_date, inputs) == [
        date(2015, 1, 1),
        None,
        None,
        None,
    ]
    assert evaluate(calendar.first_parenthesised, inputs) == [
        "Donnerstag",
        "",
        None,
        None,
    ]
    assert evaluate(calendar.weekday_name, [date(2015, 1, 4), None], "date") == [
        "Sonntag",
        None,
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    pairs = [(1.0, 1.0), (2.0, 4.0), (None, 9.0), (7.0, None), (3.0, 5.0)]
    df = spark.createDataFrame(pairs, "a double, b double").withColumn("c", F.lit(0.1))
    actual = df.agg(aggregates.pearson("a", "b"), aggregates.pearson("a", "c")).first()
    assert tuple(actual) == (pytest.approx(0.960769), None)


def test_error_metrics(spark):
    df = spark.createDataFrame(
        [(100.0, 110.0), (200.0, 180.0)], "y double, yhat double"
    )
    actual = df.agg(
        *aggregates.error_metrics("y", "yhat", "bias", "mae", "rmse", "rmae")
    ).first()
    assert tuple(actual) == pytest.approx((-5, 15, 15.811388, 0.1))


def test_quoted_csv_fields_preserve_commas_quotes_and_line_breaks(evaluate):
    content = '\ufeffa,"b,c"\r\n\r\n"say ""hi""","two\nlines",\n5" tall,,x'

    def parse_fields(text):
        return F.transform(csv_text.csv_records(text), csv_text.csv_header)

    def count_fields(text):
        return F.transform(csv_text.csv_records(text), csv_text.csv_width)

    expected = [["a", "b,c"], ['say "hi"', "two\nlines", ""], ['5" tall', "", "x"]]
    assert evaluate(parse_fields, [content]) == [expected]
    assert evaluate(count_fields, [content]) == [[2, 3, 3]]


def test_is_one_json_object_accepts_only_a_single_complete_object(evaluate):
    inputs = [' {"a": 1}\n', '{"a": 1', '{"a": 1} x', "{},{}", "[{}]", "{'a': 1} ]", ""]
    assert evaluate(is_one_json_object, inputs) == [True] + [False] * 6


def test_period_computes_bounds_and_rejects_reversed_range():
    period = Period(date(2015, 1, 1), date(2019, 12, 31))
    assert (period.n_days, period.stop) == (1826, utc("2020-01-01"))
    assert period.local_days(LOCAL_ZONE) == Period(date(2015, 1, 1), date(2020, 1, 1))
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2015, 1, 2), date(2015, 1, 1))
