"""Helpers for inspecting Spark physical plans."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from tillroll import Table

_UNSCALABLE_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a window over the whole input": r"Window \[.*\n(?:.*(?:Sort|WindowGroupLimit) .*\n)*.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plan: str) -> None:
    for issue, pattern in _UNSCALABLE_PATTERNS.items():
        assert not re.search(pattern, plan), f"the plan has {issue}:\n{plan}"


@contextmanager
def only_scalable_plans():
    """Assert that every DataFrame checkpointed, written to a table or collected as Arrow has a scalable plan."""

    def with_plan_check(method, df_arg_index: int):
        def wrapper(*args):
            assert_scalable(get_physical_plan(args[df_arg_index]))
            return method(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint, 0))
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow, 0))
        patch.setattr(Table, "_write", with_plan_check(Table._write, 1))
        yield


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.rpartition("ReadSchema: struct")[2]))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = Counter(
        df.select(spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _walk_plan(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        for i in range(node.children().size()):
            yield from _walk_plan(node.children().apply(i))


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a Spark metric over the plan nodes whose name starts with ``node_prefix``."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by Parquet scans after data skipping."""
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def measure_shuffle_bytes(df: DataFrame) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleBytesWritten")
