"""Tests for streaming state when the catalog outgrows the partitioning of its initial load."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cinefold import read_catalog, tune_session
from cinefold.storage.buckets import BUCKET_BYTES_SETTING
from cinefold.storage.store import Layout, Replace, Upsert, open_store
from cinefold.streaming.state import PARTITION_BYTES_SETTING
from tests.tables import make_edit, film, create_table_df, person

LIMIT = 120_000


@pytest.fixture
def cramped(spark):
    settings = {
        BUCKET_BYTES_SETTING: str(LIMIT // 2),
        PARTITION_BYTES_SETTING: str(LIMIT),
    }
    return tune_session(spark.newSession(), settings)


@pytest.fixture
def open_view(cramped, small_dir, tmp_path):
    def load_view(view_cls):
        view = view_cls(
            read_catalog(cramped, small_dir), open_store(cramped, str(tmp_path))
        )
        view.load()
        return view

    return load_view


def apply(view, **rows_by_log) -> None:
    log_dfs = {
        log: create_table_df(view.store.spark, log, rows_by_log.get(log, []))
        for log in view.logs
    }
    view.apply(view.select(log_dfs), 0)


def make_film_inserts(film_numbers: range) -> list[dict]:
    """Build film inserts of about 1 KB each, with synthetic pseudorandom descriptions."""
    descriptions = {
        n: hashlib.shake_128(str(n).encode()).hexdigest(500) for n in film_numbers
    }
    return [
        make_edit(
            n, 9, "insert", film_id=film(n), title="New", description=descriptions[n]
        )
        for n in descriptions
    ]


def collect_titles(view) -> list[tuple[str, str]]:
    return sorted(map(tuple, view.result().select("id", "title").collect()))


def test_repartitioned_table_preserves_rows_and_accepts_upserts(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    new_layout = Layout(F.col("id") % 3, buckets=2)
    store.commit(Replace("t", spark.range(6).withColumn("v", F.lit(1)), ["id"]))
    store.commit(
        Upsert("t", spark.range(2).withColumn("v", F.lit(2)), ["id"]), batch="last"
    )
    store.rearrange({"t": new_layout}, ways=3)
    store.commit(
        Upsert("t", spark.range(1).withColumn("v", F.lit(3)), ["id"], layout=new_layout)
    )
    store = open_store(spark, str(tmp_path))
    assert (store.properties, store.last_batch, store.buckets("t")) == (
        {"ways": 3},
        "last",
        2,
    )
    assert sorted(store.read("t", partitions=["0", "1"]).collect()) == [
        (0, 3),
        (1, 2),
        (3, 1),
        (4, 1),
    ]
