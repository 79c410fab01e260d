"""Helpers for testing large-table query plans on small inputs."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from tablewright.operators import components, running
from tablewright.session import settings
from tablewright.sources.scratch import get_checkpoint_dir


@contextmanager
def plans_for_large_tables(spark):
    """Disable broadcast joins, salt hot keys, and split groups of more than five rows."""
    no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    low_edge_threshold = patch.object(components, "FINISH_EDGES", 3)
    with no_broadcast, low_edge_threshold, patch.object(running, "SORT_ROWS", 5):
        yield


def list_staged_folders(spark) -> set[Path]:
    """Return the directories of all currently staged tables."""
    return set(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).glob(
            "tablewright-staging/*"
        )
    )


@contextmanager
def executed_plans(spark):
    """Collect the physical plan of every query run in the block, including staging queries."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).count()
    baseline_id = list_executions().last().executionId()
    plans = []
    yield plans
    newest_first = list_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription() or "")


@contextmanager
def moved_rows(spark):
    """Count the rows ``shuffled`` and ``written`` in the block, including during staging."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    row_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = set()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        retained_ids = [
            stage_id for stage_id in job.stageIds if tracker.getStageInfo(stage_id)
        ]
        # A full status store evicts skipped stages first. They processed no rows, so they can be
        # ignored, but no other stage may be missing.
        assert (
            len(job.stageIds) - len(retained_ids)
            <= store.job(job.jobId).numSkippedStages()
        )
        stage_ids.update(retained_ids)
    for stage in map(store.lastStageAttempt, stage_ids):
        row_counts.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
