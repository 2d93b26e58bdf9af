"""Helpers for inspecting physical plans and measuring how much data they read."""

import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

from pyspark import Accumulator
from pyspark.sql import DataFrame


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain`. After an action on `df`, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


class Shuffle(NamedTuple):
    """A shuffle's schema (`columns`, mapping name to type) and number of records written (`rows`)."""

    columns: dict[str, str]
    rows: int


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _executed_nodes(df: DataFrame) -> Iterator:
    """Execute `df` and return an iterator over the nodes of its executed plan."""

    def walk(node) -> Iterator:
        yield node
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        for child in (
            [node.plan()]
            if name.endswith("QueryStage")
            else _seq_to_list(node.children())
        ):
            yield from walk(child)

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return walk(execution.executedPlan())


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute `df` and return the shuffles in its executed plan."""
    return [
        Shuffle(
            {
                c.name(): c.dataType().simpleString()
                for c in _seq_to_list(node.output())
            },
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _executed_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read by its Parquet scans."""
    scans = (
        node
        for node in _executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the rows of `df` unchanged, adding their count to `accumulator` on every read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite `files` with zeros so that any job that reads one fails."""
    originals = {file: file.read_bytes() for file in files}
    assert originals
    try:
        for file, content in originals.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)
