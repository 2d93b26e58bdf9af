"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th the ing er on an re ed ly st wh ble".split(),
    "de": "sch ung ein keit ver ü ä pf tz lich ge".split(),
    "ru": "ко ва ни ст ро ли ен то на ть ов".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "place content row fingerprint group size key shard slot score spans length item rank count "
    "source digest number words kept removed found verdict features site_0 offset odd.name"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate random pseudo-words. Texts from different seeds share almost no word trigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def edited(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        "edited" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[Row]:
    """Build edge-case rows.

    Covers null, empty, blank and very long texts; null, duplicate and negative IDs; and duplicate
    rows.
    """
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\n "),
        (None, generate_text(1004, 70)),
        (None, None),
        (1005, generate_text(1005, 70)),
        (1005, generate_text(1005, 70)),
        (1005, generate_text(1006, 70)),
        (-7, generate_text(1004, 70)),
        (1008, "\n".join(generate_text(2000 + line, 100) for line in range(300))),
        (1009, "x" * 100_000),
        (1010, "Ünï 🎬 çödé\x00 12 — İ ǅ"),
        (1011, "again " * 300),
        (1012, "again " * 200),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], **extra_columns: list
) -> DataFrame:
    """Build a two-partition DataFrame of IDs and texts, plus extra and name-conflicting columns."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
        | {
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        }
    )
    conflicting_columns = (
        F.lit("clash").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in extra_columns
    )
    return spark.createDataFrame(table).repartition(2).select("*", *conflicting_columns)


def load_sample_rows(
    data_dir: str, table_name: str = "documents", id_column: str = "doc_id"
) -> list[Row]:
    """Load the (ID, text) pairs from a sample table."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return list(zip(columns[id_column], columns["text"]))


def id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def find_connected_components(nodes: Iterable, is_linked) -> dict:
    """Map each node to its connected component label by checking all pairs."""
    labels = {node: node for node in nodes}
    for first in labels:
        for second in labels:
            if labels[first] != labels[second] and is_linked(first, second):
                old_label, new_label = labels[second], labels[first]
                labels.update(
                    {
                        node: new_label
                        for node, label in labels.items()
                        if label == old_label
                    }
                )
    return labels
