"""Capture the Spark SQL executions triggered by a block of code, using the session's SQL status store."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

ROW_METRICS = {
    "Scan parquet": "number of output rows",
    "ArrowEvalPython": "number of output rows",
    "Exchange": "shuffle records written",
}


class Execution:
    def __init__(self, store, record):
        self.store = store
        self.number = record.executionId()
        self.text = record.physicalPlanDescription()

    @cached_property
    def rows(self) -> Counter:
        """Output row counts, summed by physical operator name."""
        values = self.store.executionMetrics(self.number).mkString("\t")
        values, row_counts = (
            dict(entry.split(" -> ", 1) for entry in values.split("\t") if entry),
            Counter(),
        )
        for node in _iter_scala_seq(self.store.planGraph(self.number).allNodes()):
            if (name := node.name().strip()) in ROW_METRICS:
                metric = next(
                    metric
                    for metric in _iter_scala_seq(node.metrics())
                    if metric.name() == ROW_METRICS[name]
                )
                row_counts[name] += int(
                    values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
        return row_counts


@contextmanager
def executed_plans(spark) -> Iterator[list[Execution]]:
    """Yield a list that is populated with the block's SQL executions on exit."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return _iter_scala_seq(store.executionsList().reverse())

    executions = []
    baseline_id = next(
        (record.executionId() for record in iter_executions_newest_first()), -1
    )
    yield executions
    for record in iter_executions_newest_first():
        if record.executionId() <= baseline_id:
            break
        executions.append(Execution(store, record))


def _iter_scala_seq(sequence) -> Iterator:
    iterator = sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()
