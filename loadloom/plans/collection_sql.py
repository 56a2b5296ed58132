"""DuckDB SQL equivalents of the jobs in `collection`."""

from loadloom.plans.common_sql import (
    IN_PERIOD,
    ON_FULL_HOUR,
    RAW_WEATHER_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_RENAMED,
    WEATHER_ROWS,
    expand_template,
    parse_timestamp_sql,
)
from loadloom.plans.hourly_sql import WEATHER_CITY_HOURLY

WEATHER_FETCH_PLAN = """
SELECT request_id, area, city, date_trunc('month', d)::DATE AS month_start,
       min(d)::DATE AS chunk_start, max(d)::DATE AS chunk_end
FROM (SELECT request_id, area, lower(city) AS city,
             unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 DAY)) AS d
      FROM fetch_requests)
GROUP BY request_id, area, city, month_start, day(d) = 31"""

_RESPONSES = """
SELECT DISTINCT * REPLACE (lower(city) AS city),
       (status = 200 AND try(json_type(body, '$.data')) = 'ARRAY') IS TRUE AS usable
FROM weather_responses"""

WEATHER_FETCH_RESUME = f"""
SELECT request_id, p.area, p.city, chunk_start, chunk_end, count(response_id) AS attempts,
       first(status ORDER BY response_id DESC) AS last_status
FROM ({WEATHER_FETCH_PLAN}) p LEFT JOIN ({_RESPONSES}) USING (request_id, chunk_start, chunk_end)
GROUP BY ALL HAVING bool_or(usable) IS NOT TRUE"""

_JSON_NUMBER_TEMPLATE = """CASE WHEN json_type(item, '$.@') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    THEN (item ->> '$.@')::DOUBLE END AS @"""


def _records(responses_sql: str) -> str:
    return f"""
    SELECT *, {parse_timestamp_sql("(item ->> '$.time')")} AS timestamp, {expand_template(_JSON_NUMBER_TEMPLATE, RAW_WEATHER_COLUMNS)}
    FROM (SELECT area, city, chunk_start, response_id, unnest(body -> '$.data[*]') AS item,
                 generate_subscripts(body -> '$.data[*]', 1) AS record_no
          FROM ({responses_sql}))"""


_USABLE_RESPONSES = f"SELECT * FROM ({_RESPONSES}) WHERE usable"
_LATEST_RESPONSES = f"""
{_USABLE_RESPONSES} QUALIFY response_id = max(response_id) OVER (PARTITION BY area, city, chunk_start)"""

WEATHER_COLLECT_MONTHLY = f"""
SELECT area, city, year(chunk_start)::INT AS year, month(chunk_start)::INT AS month, timestamp,
       {expand_template("@", RAW_WEATHER_COLUMNS)}
FROM ({_records(_LATEST_RESPONSES)}) WHERE timestamp IS NOT NULL"""

WEATHER_REFRESH_MERGE = f"""
WITH updates AS (
    SELECT area, city, timestamp, {WEATHER_RENAMED} FROM ({_records(_USABLE_RESPONSES)}) WHERE {IN_PERIOD}
    QUALIFY row_number() OVER (
        PARTITION BY area, city, timestamp ORDER BY response_id DESC, record_no) = 1)
SELECT area, city, timestamp, {expand_template("if(u.area IS NULL, s.@, u.@) AS @", WEATHER_COLUMNS)},
       CASE WHEN u.area IS NULL THEN 'kept' WHEN s.area IS NULL THEN 'inserted' ELSE 'updated' END
           AS origin
FROM ({WEATHER_CITY_HOURLY}) s FULL JOIN updates u USING (area, city, timestamp)"""

MISSING_STATION_MONTHS = f"""
SELECT area, city, month_start, (24 * day(last_day(month_start)))::INT AS expected_hours,
       count(DISTINCT timestamp)::INT AS found_hours
FROM (SELECT DISTINCT area, city, month_start FROM ({WEATHER_FETCH_PLAN})
      WHERE request_id IN (SELECT request_id FROM fetch_requests WHERE start_date <= end_date))
LEFT JOIN (SELECT area, city, timestamp, date_trunc('month', timestamp)::DATE AS month_start
           FROM ({WEATHER_ROWS}) WHERE {ON_FULL_HOUR}) USING (area, city, month_start)
GROUP BY ALL HAVING found_hours < expected_hours"""
