"""Test helpers for capturing Spark task metrics and generating synthetic games."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.support import make_games


@contextmanager
def work_done(spark):
    """Yield task metric totals for the block. `shuffled_rows`, `shuffled_bytes` and `result_bytes` are set on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.result_bytes = sum(stage.resultSize() for stage in stages)


def generate_games(spark, n_games, **overrides):
    """Generate synthetic games for 20 four-round events. `overrides` maps columns to SQL expressions over `id`."""
    expressions = {
        "seq": "id",
        "uuid": "string(id)",
        "event": "concat('e', id % 20)",
        "round_number": "1 + id DIV 20 % 4",
        "white_username": "concat('p', pmod(xxhash64(id, 1), 10))",
        "black_username": "concat('p', pmod(xxhash64(id, 2), 10))",
        **overrides,
    }
    defaults = make_games(spark, {})
    fields = zip(defaults.first(), defaults.schema)
    columns = {field.name: F.lit(value).cast(field.dataType) for value, field in fields}
    columns |= {name: F.expr(expression) for name, expression in expressions.items()}
    return spark.range(0, n_games, 1, 2).withColumns(columns).drop("id")
