"""Check that a list page is served from a single table scan, without materializing the matches."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cinefold import read_catalog
from cinefold.operators import ordering
from cinefold.operators.ordering import top_k_with_totals
from cinefold.plans.admin.browse import ListRequest, get_list_page
from tests.plans import with_row_counter, explain_plan


@pytest.mark.parametrize(("partitions", "k"), [(1, 3), (7, 1), (7, 1000), (300, 2)])
@pytest.mark.parametrize("one_step_bytes", [0, 2**30])
def test_totals_include_rows_outside_top_k(
    spark, partitions, k, one_step_bytes, monkeypatch
):
    monkeypatch.setattr(ordering, "_ONE_STEP_BYTES", one_step_bytes)
    rng = random.Random(partitions)
    groups = [rng.choice([None, "a", "a", "a", "b", "z"]) for _ in range(900)] + [
        "alone"
    ]
    df = spark.createDataFrame(pa.table({"group": groups, "id": range(len(groups))}))
    result_df = top_k_with_totals(
        df.repartition(partitions), ["group"], [F.desc("id")], k
    )
    totals = Counter(groups)
    ranks = Counter()
    expected = set()
    for row_id, group in reversed(list(enumerate(groups))):
        ranks[group] += 1
        if ranks[group] <= k:
            expected.add((group, row_id, ranks[group], totals[group]))
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_early_page_scans_table_once_without_writing(spark, sample_dir, monkeypatch):
    catalog = read_catalog(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_catalog = catalog.with_tables(
        film_work=with_row_counter(catalog.film_work, rows_read)
    )
    monkeypatch.delattr(DataFrameWriter, "parquet")
    page_df = get_list_page(
        instrumented_catalog, ListRequest("film_work", sort_key="-rating", page=2)
    )
    film_count = catalog.film_work.count()
    assert sorted(row[1:3] for row in page_df.collect()) == [
        (n, film_count) for n in range(101, 201)
    ]
    assert rows_read.value == film_count

    pre_shuffle_plan = explain_plan(page_df, "simple").rpartition("Exchange")[2]
    assert "row_number(), 200, Partial" in pre_shuffle_plan
    assert pre_shuffle_plan.count("Sort [") == 1
