"""DuckDB SQL equivalents of the `ingest` jobs. Quoted CSV fields are not supported."""

from loadloom.plans.common_sql import (
    IN_PERIOD,
    WEATHER_RENAMED,
    expand_template,
    finite_or_null_sql,
    parse_timestamp_sql,
)

_FILES = r"""
SELECT path,
       [string_split(line, ',')
        FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') IF line <> '']
           AS lines,
       lines[1] AS names, list_max([len(cells) FOR cells IN lines]) > len(names) AS overlong"""


def _number(name_expr: str) -> str:
    return finite_or_null_sql(
        f"try_cast(cells[list_position(names, {name_expr})] AS DOUBLE)"
    )


_DATA_LINES = "unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1) AS line_no"

ENERGY_EXPORT_INGEST = f"""
WITH supplies AS (
    SELECT *,
           unnest([name[:-13] FOR name IN names IF name LIKE '_%!_load!_actual' ESCAPE '!']) AS area
    FROM ({_FILES} FROM energy_files) WHERE NOT overlong),
cells AS (
    SELECT path, names, area, {_DATA_LINES} FROM supplies
    WHERE list_has_all(
        names, [area || '_solar_generation_actual', area || '_wind_onshore_generation_actual']))
SELECT area, {parse_timestamp_sql("cells[list_position(names, 'utc_timestamp')]")} AS timestamp,
       {_number("area || '_load_actual'")} AS load_mw,
       {_number("area || '_solar_generation_actual'")} AS solar_mw,
       {_number("area || '_wind_onshore_generation_actual'")} AS wind_mw
FROM cells WHERE {IN_PERIOD}
QUALIFY row_number() OVER (PARTITION BY area, timestamp ORDER BY path, line_no) = 1"""

_JUDGED_FILES = rf"""
SELECT *, regexp_full_match(path, '[^/]+/[^/]+/[^/]*_\d{{4}}_(0[1-9]|1[0-2])\.csv') AS named,
       CASE WHEN named THEN split_part(path, '/', 1) END AS area,
       CASE WHEN named THEN lower(split_part(path, '/', 2)) END AS city,
       CASE WHEN NOT named THEN 'bad_name'
            WHEN names IS NULL THEN 'empty'
            WHEN NOT list_has_all(names, ['time', 'temp', 'prcp', 'rhum', 'wspd', 'pres'])
                THEN 'missing_columns'
            WHEN overlong THEN 'unreadable' ELSE 'ok' END AS status
FROM ({_FILES} FROM weather_files)"""

WEATHER_FILE_AUDIT = f"""
SELECT path, area, city, CASE WHEN named THEN path[-11:-8]::INT END AS year,
       CASE WHEN named THEN path[-6:-5]::INT END AS month, status,
       CASE WHEN status = 'ok' THEN len(lines) - 1 END AS n_rows
FROM ({_JUDGED_FILES})"""

WEATHER_TREE_INGEST = f"""
SELECT area, city, timestamp, {WEATHER_RENAMED}
FROM (SELECT *, {parse_timestamp_sql("cells[list_position(names, 'time')]")} AS timestamp,
             {expand_template(_number("'@'") + " AS @", ("temp", "prcp", "rhum", "wspd", "pres"))}
      FROM (SELECT path, area, city, names, {_DATA_LINES}
            FROM ({_JUDGED_FILES}) WHERE status = 'ok'))
WHERE {IN_PERIOD}
QUALIFY row_number() OVER (PARTITION BY area, city, timestamp ORDER BY path, line_no) = 1"""
