"""Small test sources with many data quality issues. All rows, files and pages are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

from loadloom.functions.calendar import GERMAN_WEEKDAYS
from loadloom.series.features import FEATURE_FIELDS
from loadloom.series.weather import RAW_MEASURES
from tests.support import INF, NAN, utc

# Area codes that differ only in case, contain the separator, or look like numbers.
AREAS = ("AA", "aa", "B_2", "007")

# Ranges covering both period boundaries, both DST transitions and the start of the test year.
TIME_RANGES = (
    ("2014-12-31T20:00", 30),
    ("2018-03-24T12:00", 48),
    ("2018-10-27T12:00", 48),
    ("2018-12-18T00:00", 520),
    ("2019-12-31T00:00", 30),
)
INVALID_TIMESTAMPS = (
    *(None, "", "12:30", "2019-01-01", "2019-1-1 0:0:0", "2019-02-29 00:00:00"),
    *("2019-01-01 24:00:00", "2019-01-01T00:00:00.5Z", "2019-01-01 00:00:00 UTC"),
    *("2019-01-01T00:00:00Z\n", "\t2019-01-01 00:00:00"),
)


def generate_edge_case_sources() -> dict[str, list[dict]]:
    """Generate deterministic edge case rows for every source."""
    rng = random.Random(7)
    requests = _generate_requests()
    return {
        "energy_raw": _assign_ids(rng, _energy(rng), "row_id"),
        "weather_raw": _assign_ids(rng, _generate_weather_rows(rng), "row_id"),
        "sun_daily": _assign_ids(rng, _sun_days(rng), "row_id"),
        "holidays_raw": _holidays(rng),
        "day_length_monthly": _assign_ids(rng, _generate_day_lengths(rng), "row_id"),
        "measurements": _add_duplicates(
            rng, _assign_ids(rng, _points(rng), "write_id")
        ),
        "fetch_requests": requests,
        "weather_responses": _add_duplicates(
            rng, _assign_ids(rng, _generate_responses(rng), "response_id")
        ),
        "weather_files": _generate_weather_files(rng),
        "energy_files": _generate_energy_files(rng),
        "holiday_pages": _generate_holiday_pages(),
        "place_files": _generate_place_files(),
        "station_register": _generate_station_register(),
    }


def _assign_ids(rng, rows, id_column):
    rows = list(rows)
    ids = rng.sample(range(-(2**22), 2**22), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_timestamps(rng):
    """Yield hourly timestamps with gaps, duplicates and values not aligned to the hour."""
    for start, n_hours in TIME_RANGES:
        for hour in range(n_hours):
            yield from [utc(start, hour)] * rng.choices((0, 1, 2, 5), (3, 85, 10, 2))[0]
            if rng.random() < 0.02:
                yield from (utc(start, hour + 0.5), utc(start, hour + 1.5))


def _format_timestamp_randomly(rng, ts: datetime):
    if rng.random() < 0.03:
        return rng.choice(INVALID_TIMESTAMPS)
    local_ts = ts.astimezone(timezone(timedelta(minutes=rng.choice((60, 120, -210)))))
    formats = ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "  %Y-%m-%dT%H:%M:%SZ ")
    return rng.choice(
        [*map(ts.strftime, formats), local_ts.isoformat(), f"{local_ts:%F %T%z}"]
    )


def _inject_bad_value(rng, value, *extremes):
    return (
        rng.choice((None, NAN, 0.0, -0.0, *extremes)) if rng.random() < 0.04 else value
    )


def _generate_load(rng, ts):
    seasonality = 800 * math.sin(ts.hour / 24 * math.tau) - 500 * (ts.weekday() > 4)
    drift = 900 * math.sin(ts.timestamp() / 3600 / 17)
    return float(round(5000 + seasonality + drift + rng.gauss(0, 30), -1))


def _energy(rng):
    for area in AREAS:
        for ts in _generate_timestamps(rng):
            load = _generate_load(rng, ts)
            yield {
                "area": area,
                "utc_timestamp": _format_timestamp_randomly(rng, ts),
                "cet_cest_timestamp": _format_timestamp_randomly(
                    rng, ts + timedelta(rng.random() < 0.02)
                ),
                "load_actual": _inject_bad_value(rng, load, -50.0),
                "load_forecast": _inject_bad_value(
                    rng, load + 100 * rng.randint(-3, 3)
                ),
                "price_day_ahead": (
                    None
                    if area == "aa"
                    else _inject_bad_value(rng, rng.uniform(-5, 90))
                ),
                "solar_generation_actual": _inject_bad_value(
                    rng, rng.uniform(0, 300), -1.0
                ),
                "wind_onshore_generation_actual": (
                    0.1 if area == "B_2" else rng.uniform(0, 900)
                ),
            }
    yield {"area": "ONE", "utc_timestamp": "2019-06-01 00:00:00", "load_actual": 0.0}
    yield {"area": "NEVER", "utc_timestamp": "soon"}


def _generate_weather_rows(rng):
    stations = [("AA", f"ort_{province}", province) for province in range(1, 10)]
    stations += [
        ("AA", "Öd", 1),
        ("AA", "fern", 12),
        ("B_2", "Öd", None),
        ("DRY", "a b/c%", 3),
    ]
    for area, city, province in stations:
        for ts in _generate_timestamps(rng):
            yield {
                "area": area,
                "city": rng.choice((city, city.upper())),
                "province": None if rng.random() < 0.01 else province,
                "time": _format_timestamp_randomly(rng, ts),
                "temp": _inject_bad_value(
                    rng, float(rng.randint(-3, 3)) / 2, -30.0, 45.0, 45.1, -99.9
                ),
                "rhum": _inject_bad_value(rng, 80.0, 100.0, 101.0),
                "prcp": _inject_bad_value(rng, 0.0, -0.1),
                "wspd": 3.3 if area == "B_2" else _inject_bad_value(rng, 7.5, -1.0),
                "pres": (
                    None if area == "DRY" else _inject_bad_value(rng, 1013.2, 849.9)
                ),
            }
    yield {"area": "AA", "city": "stumm", "time": None}


def _sun_days(rng):
    days = sorted({ts.date() for ts in _generate_timestamps(rng)})
    sunsets = (None, 57_600, 59_000)
    for area in ("AA", "B_2", "007", "SUN"):
        for day in rng.choices(days, k=2 * len(days)):
            yield {
                "area": area,
                "date": rng.choices(
                    (str(day), f" {day}", "2019-02-30", None), (20, 1, 1, 1)
                )[0],
                "sunrise_avg_seconds": rng.choice(
                    (None, 25_200, 27_001, 28_800, 70_000)
                ),
                "sunset_avg_seconds": None if area == "007" else rng.choice(sunsets),
            }


def _holidays(rng):
    days = [date(2018, 12, 25), date(2018, 12, 26), date(2019, 1, 1), date(2020, 1, 1)]
    raw_dates = [f"{day:%d.%m.%Y} ({GERMAN_WEEKDAYS[day.weekday()]})" for day in days]
    raw_dates += [
        None,
        "31.02.2019 (Montag) 06.01.2019",
        "06.01.2019 ()",
        "(Sonntag) 128.10.20189",
    ]
    names = [None, "Fest", "fest", "Äpfel", *(f"Tag {n}" for n in range(12))]
    rows = [
        {
            "area": area,
            "year": rng.choice((2018, 2019, 2020)),
            "holiday_name": rng.choice(names),
            "date_raw": rng.choice(raw_dates),
        }
        for area in ("AA", "B_2") * 30
    ]
    return [*rows, {"area": "REST", "year": 2019}]


def _generate_day_lengths(rng):
    lengths = (
        None,
        "9",
        "x:10",
        "25:00",
        "-1:30",
        "10:41:30",
        " 8 : 05 ",
        "9:75",
        "8.5:.5",
        "10:",
    )
    for area, city in [("AA", "Öd"), ("AA", "öd"), ("B_2", "Öd")] * 14:
        month = rng.choice((None, "Jänner", "Juni", "Dezember"))
        yield {
            "area": area,
            "city": city,
            "month": month,
            "day_length": rng.choice(lengths),
        }
    for city, length in [("flach", "12:00.1")] * 3 + [
        ("einzeln", "24:00"),
        ("leer", None),
    ]:
        yield {"area": "AA", "city": city, "month": "Mai", "day_length": length}


def _points(rng):
    for area in AREAS[:3]:
        for ts in _generate_timestamps(rng):
            values = {
                name: rng.uniform(-5, 20) for name in (*FEATURE_FIELDS, "LOAD_MW")
            } | {
                "load_mw": _generate_load(rng, ts),
                "is_weekend": float(ts.weekday() > 4),
                "is_holiday": float(area != "aa" and ts.day in (1, 24, 25, 31)),
            }
            if rng.random() < 0.01:
                values = {"price": 1.0}
            for field, value in values.items():
                measurement = (
                    "features_hourly" if rng.random() < 0.997 else "Features_hourly"
                )
                raw_value = (
                    value if rng.random() < 0.99 else rng.choice((None, NAN, INF, -INF))
                )
                yield {
                    "area": area,
                    "_time": ts,
                    "_measurement": measurement,
                    "_field": field,
                    "_value": raw_value,
                }


def _generate_requests():
    ranges = [
        ("AA", "ÖD", date(2018, 12, 20), date(2019, 1, 31)),
        ("AA", "öd", date(2019, 1, 5), date(2019, 1, 5)),
        ("AA", "nirgends", date(2016, 1, 31), date(2016, 3, 30)),
        ("B_2", "Öd", date(2019, 1, 20), date(2019, 1, 10)),
        ("B_2", "Öd", date(2019, 3, 1), date(2019, 1, 10)),
        ("B_2", "Öd", None, date(2019, 1, 10)),
        ("B_2", "Öd", date(2019, 1, 10), None),
    ]
    return [
        {
            "request_id": n,
            "area": area,
            "city": city,
            "start_date": start,
            "end_date": end,
        }
        for n, (area, city, start, end) in enumerate(ranges)
    ]


def _generate_responses(rng):
    def make_body():
        json_values = (1.5, -2, 1e2, None, "3.5", "NaN", True, [1], {"temp": 1})
        observations = [
            {
                "time": _format_timestamp_randomly(
                    rng, utc("2019-01-08T12:00", rng.randrange(9))
                )
            }
            | {name: rng.choice(json_values) for name in rng.sample(RAW_MEASURES, 7)}
            for _ in range(12)
        ]
        bad_records = [
            None,
            5,
            {"time": 7},
            json.dumps({"time": "2019-01-09 09:00:00", "temp": 1}),
        ]
        return json.dumps({"meta": {"data": 1}, "data": [*observations, *bad_records]})

    bad_bodies = (
        None,
        "",
        "{}",
        '{"data": null}',
        '{"data": "[]"}',
        '{"data": {}}',
        "{'data': []}",
    )
    bad_bodies += (make_body()[:-1], make_body() + " x", f"[{make_body()}]")
    responses_by_chunk = {
        (date(2019, 1, 1), date(2019, 1, 30)): [
            (200, make_body()),
            (200, make_body()),
            (500, make_body()),
        ],
        (date(2019, 1, 31), date(2019, 1, 31)): [(200, body) for body in bad_bodies]
        + [(None, None)],
        (date(2018, 12, 1), date(2018, 12, 30)): [(200, ' {"data": []} ')],
        (date(2018, 12, 31), date(2019, 1, 2)): [(200, make_body())],
    }
    for (start, end), attempts in responses_by_chunk.items():
        for status, body in attempts:
            yield {
                "request_id": 0,
                "area": "AA",
                "city": rng.choice(("ÖD", "öd")),
                "chunk_start": start,
                "chunk_end": end,
                "fetched_at": utc("2020-01-01"),
                "status": status,
                "body": body,
            }


def _generate_csv(rng, time_column, measures, start):
    columns = rng.sample([time_column, *measures], len(measures) + 1)
    lines = [",".join(columns)]
    for _ in range(30):
        edge_values = ("", "NaN", "n/a", "--", "inf", "1e999", "-.5", "+2.", " 3 ")
        cells = {
            name: rng.choice((*edge_values, *map(str, range(20)))) for name in measures
        }
        cells[time_column] = (
            _format_timestamp_randomly(rng, utc(start, rng.randrange(20))) or ""
        ).strip("\n")
        n_fields = rng.choices((len(columns), len(columns) - 2, 0), (18, 1, 1))[0]
        lines.append(",".join(cells[name] for name in columns[:n_fields]))
    return rng.choice(("", "\ufeff", "\n")) + rng.choice(("\n", "\r\n")).join(lines)


def _generate_weather_files(rng):
    def make_csv(measures=RAW_MEASURES):
        return _generate_csv(rng, "time", measures, "2018-12-31T12:00")

    files = {
        "AA/st_öd/st_öd_2019_01.csv": make_csv(),
        "AA/St_Öd/St_Öd_2019_01.csv": make_csv(),
        "AA/st_öd/st_öd_v2_2018_12.csv": make_csv(),
        "AA/a+b c/x_2019_01.csv": make_csv(),
        "B_2/berg/berg_2019_01.csv": make_csv(RAW_MEASURES[:5]),
        "B_2/berg/berg_2019_02.csv": make_csv(RAW_MEASURES[1:]),
        "B_2/berg/berg_2019_03.csv": make_csv() + "\n" + "," * 10,
        "B_2/berg/berg_2019_04.csv": make_csv().replace(",", ";"),
        "B_2/berg/berg_2019_05.csv": "time,temp,prcp,rhum,wspd,pres\r\n",
        "B_2/berg/berg_2019_06.csv": "\ufeff\r\n\n",
        "B_2/berg/berg_2019_07.csv": None,
        "B_2/berg/berg_2019_13.csv": make_csv(),
        "B_2/berg_2019_01.csv": make_csv(),
        "B_2/berg/notes.txt": "",
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_energy_files(rng):
    measures = (
        "load_actual",
        "solar_generation_actual",
        "wind_onshore_generation_actual",
    )

    def make_csv(*areas, time_column="utc_timestamp"):
        columns = [f"{area}_{measure}" for area in areas for measure in measures]
        return _generate_csv(
            rng, time_column, [*columns, "HALF_load_actual"], "2018-12-31T12:00"
        )

    files = {
        "b/first.csv": make_csv("AA", "B_2", "2"),
        "B/second.csv": make_csv("AA"),
        "ä/third.csv": make_csv("B_2", "aa"),
        "A/overlong.csv": make_csv("AA") + "\n" + "," * 5,
        "A/untimed.csv": make_csv("AA", time_column="timestamp"),
        "A/empty.csv": "",
        "A/null.csv": None,
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_holiday_pages():
    def render_row(*cells):
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>\n"

    ignored_body = (
        f"<tbody>{render_row('Falsch', '02.02.2019', '', '')}</tbody></table>"
    )
    body = (
        render_row(
            "<a title='a>b'> Neu </a>&nbsp;<b>jahr</b>",
            "01.01.2019 <i>(Dienstag)</i>",
            "1",
            "",
        )
        + render_row("Werbung")
        + render_row("&nbsp;", "31.12.2018 ()", "", "")
        + render_row("Ohne Datum", " <b></b> ", "", "")
        + render_row(
            "&quot;Gr&uuml;n&quot;, &#228;&#xEA; &amp;lt; &nix; &#150;",
            "31.02.2019",
            "",
            "",
        )
        + render_row("zu", "05.05.2019", "viele", "Zel", "len")
        + render_row(
            "A<!-- </td> --> B & C < D &#x1F389;", "am 06.01.2020 (Montag) (?)", "", ""
        ).upper()
    )
    pages = (
        f'<!-- <table class="table">{ignored_body} --><script>"<table class=table>{ignored_body}"</script>'
        f'<table class="table-nav">{ignored_body}<table data-class="table" class="Table">{ignored_body}'
        f"<TABLE id=x CLASS='breit table'><thead>{render_row(*'abcd')}</thead><TBODY>{body}</TBODY>{ignored_body}"
        f'<table class="table">{ignored_body}',
        f"<table class=table><tbody class='x'>{body}</tbody></table>",
        f'<table class="table">{body}</table><table class="table">{ignored_body}',
        '<table class="table"><tbody></tbody></table>',
        "<p>table</p>",
        None,
    )
    return [
        {"page_id": n, "area": "AA", "year": 2019, "html": html}
        for n, html in enumerate(pages)
    ]


def _generate_place_files():
    bodies = {
        "AA": """{
            "\\u00d6d": {"latitude": 1, "longitude": 2},
            "Berg": {"longitude": 13.12345678, "latitude": 47.99999951, "height": 900},
            "Öd": {"latitude": 48.2082, "longitude": 16.3738},
            "Gestrichen": {"latitude": 47, "longitude": 15}, "Gestrichen": null,
            "Text": {"latitude": "47", "longitude": 15}, "Halb": {"latitude": 47},
            "Zitat": "{\\"latitude\\": 47, \\u0022longitude\\u0022: 15}",
            "Zahl": 5, "Jenseits": {"latitude": 90.0000001, "longitude": 0}
        }""",
        "B_2": '{"Pol \\"N\\"": {"latitude": 90, "longitude": -180}}',
        "aa": '{"Ende": {"latitude": 47, "longitude": 15}',
        "007": '[{"Liste": {"latitude": 47, "longitude": 15}}]',
        "LEER": "{}",
        "NULL": None,
    }
    return [{"area": area, "body": body} for area, body in bodies.items()]


def _generate_station_register():
    entries = [("ST_ÖD", 99), ("St_Öd", 2), ("st_öd", 3), ("a+b c", None), ("ohne", 4)]
    return [
        {"row_id": n, "area": "AA", "city": city, "province": province}
        for n, (city, province) in enumerate(entries)
    ]
