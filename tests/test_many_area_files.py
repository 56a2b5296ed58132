"""Loading many small files, each in a folder of its own."""

from loadloom.plans import area_files
from tests.support import get_physical_plan, collect_tuples, write_files


def test_small_files_are_listed_by_few_tasks_and_opened_once(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    plans = []
    original_write = area_files.write_parquet
    n_files = 40 + 4 * sc.defaultParallelism
    manifest_rows = [(f"day_length/{n}", "AA", f"city {n:04d}") for n in range(n_files)]
    write_files(
        tmp_path / "in",
        {
            f"{path}/x.csv": f"month,day_length\n{city},"
            for path, _, city in manifest_rows
        },
    )
    manifest_df = spark.createDataFrame(
        manifest_rows, "path string, area string, city string"
    )

    def capture_plan(df, output_dir):
        plans.append(get_physical_plan(df))
        return original_write(df, output_dir)

    monkeypatch.setattr(area_files, "write_parquet", capture_plan)
    sc.setLocalProperty("spark.jobGroup.id", "many small files")
    loaded_df = area_files.load_area_files(
        spark, f"{tmp_path}/in", manifest_df, f"{tmp_path}/out"
    )
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert collect_tuples(loaded_df.select("city", "month"), "city") == [
        (city, city) for *_, city in manifest_rows
    ]
    assert plans and not any("FileScan text" in plan for plan in plans)
    tracker = sc.statusTracker()
    listing_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup("many small files")))
    assert tracker.getStageInfo(listing_job.stageIds[0]).numTasks < n_files
