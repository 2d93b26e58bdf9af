"""Tests for shuffle volume when reading an upserted table and for the storage size of IDs."""

from cinefold.storage.store import Replace, Upsert, open_store
from tests.plans import collect_shuffles


def test_read_after_upsert_does_not_shuffle_unchanged_rows(sieving, tmp_path):
    store = open_store(sieving, str(tmp_path))
    base_df = sieving.range(2000).selectExpr(
        "string(nullif(id, 0)) AS id", "id AS value"
    )
    store.commit(Replace("rows", base_df, ["id"]))
    changed_df = base_df.filter("value < 10")
    updates_df = changed_df.filter("value < 5").selectExpr("id", "-1 - value AS value")
    store.commit(Upsert("rows", updates_df, ["id"], touched=changed_df))
    merged_df = store.read("rows")
    assert sorted(row.value for row in merged_df.collect()) == [
        *range(-5, 0),
        *range(10, 2000),
    ]
    assert max(shuffle.rows for shuffle in collect_shuffles(merged_df)) < 100


def test_random_ids_compress_to_about_half_their_size(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.commit(
        Replace("ids", spark.range(20_000).selectExpr("md5(string(id)) AS id"))
    )
    assert store.size("ids") < 0.65 * 32 * 20_000
