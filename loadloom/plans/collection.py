"""Jobs that plan weather data requests and ingest the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.times import month_label, on_full_hour
from loadloom.operators.cleaning import keep_first_sorted
from loadloom.operators.instants import build_time_bitmasks
from loadloom.operators.spines import expand_to_months
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.weather import (
    RAW_MEASURES,
    STATION,
    STATION_HOUR,
    STATION_HOURS_SCHEMA,
    WEATHER_MEASURES,
    clean_stations,
    parse_raw_weather,
    with_station,
)
from loadloom.sources.sinks import write_csv, write_parquet
from loadloom.sources.stored_table import StoredTable
from loadloom.sources.tables import read_table, read_tables
from loadloom.sources.weather_service import (
    validate_responses,
    get_latest_usable_responses,
    parse_observations,
    get_pending_chunks,
    plan_chunks,
    station_updates,
    unusable_responses,
)
from loadloom.workspace import get_job_dir, materialize, run_concurrently


def weather_fetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the requested date ranges into chunks that the weather service accepts."""
    return plan_chunks(read_table(spark, source_dir, "fetch_requests"))


def weather_fetch_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the planned chunks that have no usable response yet, so a download can resume."""
    requests_df, responses_df = read_tables(
        spark, source_dir, "fetch_requests", "weather_responses"
    )
    return get_pending_chunks(
        plan_chunks(requests_df), validate_responses(responses_df)
    )


def weather_collect_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest usable response for each chunk as CSV, partitioned by station and month.

    Partitions not covered by these responses are left unchanged. The job directory can be used as
    the ``source_dir`` of jobs that read the partitioned weather files.
    """
    job_dir = get_job_dir(spark, output_dir, "weather_collect_monthly")
    validated_df = materialize(
        validate_responses(read_table(spark, source_dir, "weather_responses"))
    )
    observations_df = materialize(
        parse_observations(
            get_latest_usable_responses(validated_df, [*STATION, "chunk_start"])
        ).withColumn("record", F.when(F.isnull("timestamp"), F.col("record")))
    )
    partition_columns = [*STATION, "year", "month"]
    accepted_df = (
        observations_df.filter("timestamp IS NOT NULL")
        .withColumns({"year": F.year("chunk_start"), "month": F.month("chunk_start")})
        .select(*partition_columns, "timestamp", *RAW_MEASURES)
    )
    rejected_df = observations_df.filter("timestamp IS NULL").select(
        "response_id", "record_no", "record"
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            accepted_df.withColumnRenamed("timestamp", "time"),
            f"{job_dir}/weather_files",
            partition_by=partition_columns,
            order_by=["time"],
            keep_other_partitions=True,
        ),
        lambda: write_parquet(
            unusable_responses(validated_df), f"{job_dir}/rejected_responses"
        ),
        lambda: write_parquet(rejected_df, f"{job_dir}/rejected_records"),
    )
    return accepted_df


def weather_refresh_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert fetched observations into the stored table of cleaned station series.

    The first run seeds the table with the cleaned raw weather. ``origin`` marks each seeded row as
    ``kept`` or ``updated``, and each row added by a response as ``inserted``. The merge is
    idempotent.
    """
    job_dir = get_job_dir(spark, output_dir, "weather_refresh_merge")
    raw_df, responses_df = read_tables(
        spark, source_dir, "weather_raw", "weather_responses"
    )
    table = StoredTable(
        spark,
        f"{job_dir}/table",
        f"{STATION_HOURS_SCHEMA}, response_id bigint, delivered boolean",
        partition=month_label("timestamp"),
        resolve=_get_latest_observations,
        series=STATION,
    )

    def seed_table_if_needed() -> None:
        if not table.progress():
            seed_metadata = {
                "response_id": F.lit(None).cast("long"),
                "delivered": F.lit(True),
            }
            stations_df = clean_stations(raw_df, period, keep_first_sorted).withColumns(
                seed_metadata
            )
            table.merge_unique(stations_df, deliveries_stored=1)

    validated_df, _ = run_concurrently(
        spark,
        lambda: materialize(validate_responses(responses_df)),
        seed_table_if_needed,
    )
    updates_df = station_updates(validated_df, period).withColumn(
        "delivered", F.lit(False)
    )
    run_concurrently(
        spark,
        lambda: table.merge_unique(updates_df),
        lambda: write_parquet(
            unusable_responses(validated_df), f"{job_dir}/rejected_responses"
        ),
    )
    origin = (
        F.when(F.isnull("response_id"), "kept")
        .when(F.col("delivered"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(*STATION_HOUR, *WEATHER_MEASURES, origin.alias("origin"))


def _get_latest_observations(rows: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the values with the highest ``response_id``.

    Any response takes precedence over a seeded row, whose ``response_id`` is null.
    """
    priority = F.coalesce("response_id", F.lit(-(2**63)))
    return rows.groupBy(*STATION_HOUR).agg(
        *(F.max_by(name, priority).alias(name) for name in WEATHER_MEASURES),
        F.max("response_id").alias("response_id"),
        F.bool_or("delivered").alias("delivered"),
    )


def missing_station_months(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requested station months that have missing hours.

    Requested stations with no rows at all are also written to ``silent_stations``.
    """
    requests_df, raw_df = read_tables(
        spark, source_dir, "fetch_requests", "weather_raw"
    )
    requested_df, observed_df = (
        with_station(df).select(*STATION).distinct() for df in (requests_df, raw_df)
    )
    write_parquet(
        requested_df.join(observed_df, STATION, "left_anti"),
        f"{get_job_dir(spark, output_dir, 'missing_station_months')}/silent_stations",
    )

    join_keys = [*STATION, "month_start"]
    valid_ranges_df = with_station(requests_df).filter("start_date <= end_date")
    expected_df = (
        expand_to_months(valid_ranges_df, "start_date", "end_date")
        .select(*join_keys)
        .distinct()
    )
    hourly_df = parse_raw_weather(raw_df).filter(on_full_hour())
    hour_counts_df = (
        build_time_bitmasks(
            hourly_df.withColumn("month_start", F.trunc("timestamp", "month")),
            join_keys,
        )
        .groupBy(*join_keys)
        .agg(F.sum(F.bit_count("mask")).cast("int").alias("found_hours"))
    )
    return (
        expected_df.withColumn(
            "expected_hours", 24 * F.dayofmonth(F.last_day("month_start"))
        )
        .join(hour_counts_df, join_keys, "left")
        .fillna(0, ["found_hours"])
        .filter("found_hours < expected_hours")
    )
