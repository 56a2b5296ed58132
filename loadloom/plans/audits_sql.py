"""DuckDB SQL equivalents of the jobs in `audits`."""

from loadloom.plans.common_sql import (
    ENERGY_ROWS,
    GENERATION_COLUMNS,
    IMPLAUSIBLE_WEATHER,
    IN_PERIOD,
    DEDUPED_ENERGY,
    LISTED_DATE,
    DAY_LENGTH_MINUTES,
    ON_FULL_HOUR,
    SUN_DATE,
    WEATHER_ROWS,
    expand_template,
    parse_timestamp_sql,
    local_time_sql,
)

SOURCE_COVERAGE = """
SELECT area,
       (SELECT count(*) FROM energy_raw WHERE area = a.area) AS energy_rows,
       (SELECT count(*) FROM weather_raw WHERE area = a.area) AS weather_rows,
       (SELECT count(*) FROM sun_daily WHERE area = a.area) AS sun_rows,
       (SELECT count(*) FROM holidays_raw WHERE area = a.area) AS holiday_rows,
       (SELECT count(DISTINCT lower(city)) FROM weather_raw WHERE area = a.area) AS stations,
       n_sources = 4 AS ready
FROM (SELECT area, count(DISTINCT source) AS n_sources
      FROM (SELECT area, 1 AS source FROM energy_raw UNION SELECT area, 2 FROM weather_raw
            UNION SELECT area, 3 FROM sun_daily UNION SELECT area, 4 FROM holidays_raw)
      GROUP BY area) a"""

UNPARSED_ROWS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS source, '{column}' AS column_name, area, {row_id} AS row_id, "
    f"{column} AS raw_text FROM {table} WHERE {parse_expr} IS NULL"
    for table, row_id, column, parse_expr in (
        ("energy_raw", "row_id", "utc_timestamp", parse_timestamp_sql("utc_timestamp")),
        (
            "energy_raw",
            "row_id",
            "cet_cest_timestamp",
            parse_timestamp_sql("cet_cest_timestamp"),
        ),
        ("weather_raw", "row_id", "time", parse_timestamp_sql("time")),
        ("sun_daily", "row_id", "date", SUN_DATE),
        ("holidays_raw", "NULL", "date_raw", LISTED_DATE),
        ("day_length_monthly", "row_id", "day_length", DAY_LENGTH_MINUTES),
    )
)

RANGE_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS source, row_id, '{column}' AS column_name, area, {value_expr} AS value "
    f"FROM {table} WHERE NOT isnan(value) AND ({rule})"
    for table, column, value_expr, rule in (
        *(
            ("energy_raw", name, name, "value < 0")
            for name in ("load_actual", *GENERATION_COLUMNS)
        ),
        *(
            ("weather_raw", name, name, rule)
            for name, rule in IMPLAUSIBLE_WEATHER.items()
        ),
        (
            "day_length_monthly",
            "day_length",
            DAY_LENGTH_MINUTES,
            "value < 0 OR value > 1440",
        ),
    )
)

TIMESTAMP_ALIGNMENT = f"""
SELECT row_id, area, strftime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS utc_iso, wall::DATE AS local_date,
       epoch(wall::TIME)::INT AS local_seconds,
       CASE WHEN timestamp IS NULL THEN 'bad_utc' WHEN stated IS NULL THEN 'bad_local'
            WHEN timestamp <> stated THEN 'mismatch' ELSE 'ok' END AS status
FROM (SELECT *, {local_time_sql("timestamp")} AS wall, {parse_timestamp_sql("cet_cest_timestamp")} AS stated
      FROM ({ENERGY_ROWS}))"""

STATION_EXTENT = f"""
SELECT area, city, count(*) AS n_raw, count(*) - count(timestamp) AS n_invalid,
       count(timestamp) - count(kept) AS n_outside,
       count(kept) - count(DISTINCT kept) AS n_repeated, count(DISTINCT kept) AS n_kept,
       min(kept) AS first_time, max(kept) AS last_time
FROM (SELECT *, CASE WHEN {IN_PERIOD} THEN timestamp END AS kept FROM ({WEATHER_ROWS}))
GROUP BY area, city"""

_LOST_VALUE_TEMPLATE = "(first(@ ORDER BY row_id) IS NULL AND count(@) > 0)"

DUPLICATE_HOUR_CONFLICTS = f"""
SELECT area, city, timestamp, count(*) AS n_rows,
       count(DISTINCT (temp, prcp, rhum, wspd, pres)) AS n_versions, min(row_id) AS kept_row_id,
       {expand_template(_LOST_VALUE_TEMPLATE, IMPLAUSIBLE_WEATHER, " OR ")} AS loses_value
FROM ({WEATHER_ROWS}) WHERE timestamp IS NOT NULL
GROUP BY area, city, timestamp HAVING n_rows > 1"""

ENERGY_GAPS = f"""
WITH hours AS (SELECT * FROM ({DEDUPED_ENERGY}) WHERE {ON_FULL_HOUR}),
gaps AS (
    SELECT area, timestamp + INTERVAL 1 HOUR AS gap_start,
           lead(timestamp) OVER (PARTITION BY area ORDER BY timestamp) - INTERVAL 1 HOUR AS gap_end,
           date_diff('hour', gap_start, gap_end) + 1 AS n_hours
    FROM hours WHERE load_mw IS NOT NULL)
SELECT *, n_hours - (SELECT count(*) FROM hours
                     WHERE area = g.area AND timestamp BETWEEN gap_start AND gap_end) AS n_absent
FROM gaps g WHERE n_hours > 0"""
