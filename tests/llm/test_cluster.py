"""Test the operators under large-cluster conditions: higher task counts and executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from loadloom.llm import jobs, neighbours, packing, simhash, substrings
from loadloom.workspace import get_task_count
from tests.llm.corpus import sort_rows
from tests.support import NO_BROADCAST_CONF, get_dataset_dir, settings

SIZED_REPORTS = [
    (jobs.near_duplicates, simhash, "TASK_MEMBERS"),
    (jobs.packed_pieces, packing, "RANGE_TOKENS"),
    (jobs.embedding_neighbours, neighbours, "TASK_COMPONENTS"),
    (jobs.repeated_passages, substrings, "TASK_WINDOWS"),
]


def simulate_executor_loss(spark) -> int:
    """Drop all cached blocks and every second shuffle map output; return the lost output count."""
    jsc = spark.sparkContext._jsc
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    tracker = jsc.sc().env().mapOutputTracker()
    block_manager_id = jsc.sc().env().blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    n_lost = 0
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        for map_index in range(0, status.numAvailableMapOutputs(), 2):
            status.removeMapOutput(map_index, block_manager_id)
            n_lost += 1
    tracker.incrementEpoch()
    return n_lost


@pytest.mark.parametrize(("report", "module", "bound"), SIZED_REPORTS)
def test_task_count_scales_with_workload_and_results_survive_executor_loss(
    spark, monkeypatch, report, module, bound
):
    expected = sort_rows(report(spark, get_dataset_dir("sf0.001")).collect())
    max_tasks = 2 * get_task_count(spark) + 1
    partition_counts = []
    original_sort = DataFrame.sortWithinPartitions

    def record_partitions_and_sort(df, *keys):
        partition_counts.append(df._jdf.queryExecution().logical().numPartitions())
        return original_sort(df, *keys)

    monkeypatch.setattr(DataFrame, "sortWithinPartitions", record_partitions_and_sort)
    monkeypatch.setattr("loadloom.workspace.MAX_SIZED_TASKS", max_tasks)
    monkeypatch.setattr(module, bound, 1)
    with settings(spark, NO_BROADCAST_CONF):
        result_df = report(spark, get_dataset_dir("sf0.001"))
        assert sort_rows(result_df.collect()) == expected
        assert max(partition_counts) >= max_tasks
        assert simulate_executor_loss(spark) > 0
        assert sort_rows(result_df.collect()) == expected
