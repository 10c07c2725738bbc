"""Seeing how a job moves its rows."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_plan_nodes(rows: DataFrame) -> list[tuple[str, set[str]]]:
    """The name of each step of the plan, with the columns that it passes on."""

    def items(sequence) -> list:
        return [sequence.apply(number) for number in range(sequence.size())]

    def walk(node) -> Iterator[tuple[str, set[str]]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        columns = node.output().mkString(",").split(",")
        yield node.nodeName(), {column.split("#")[0] for column in columns}
        for child in items(node.children()):
            yield from walk(child)

    return list(walk(rows._jdf.queryExecution().executedPlan()))


def passes(steps: list[tuple[str, set[str]]], step: str, column: str) -> int:
    """How often a column goes through a kind of step, such as ``Exchange`` or ``Sort``."""
    return sum(name == step and column in columns for name, columns in steps)


@contextmanager
def steps_of_writes() -> Iterator[list[tuple[str, set[str]]]]:
    """Collect the steps behind all Parquet that the block writes."""
    steps, write = [], DataFrameWriter.parquet

    def noted(writer, *arguments, **options):
        steps.extend(get_plan_nodes(writer._df))
        write(writer, *arguments, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", noted)
        yield steps
