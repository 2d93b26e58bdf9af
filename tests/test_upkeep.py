"""Tests for the tables that the edit and repair jobs write in addition to their reports."""

import uuid

import pytest

from cinefold import Catalog, read_catalog, read_table
from cinefold.model import LINK_TABLES
from cinefold.plans.documents.steps import film_directors
from cinefold.plans.quality.checks import find_orphan_links, find_duplicate_links
from cinefold.plans.quality.jobs import link_table_repair, merge_duplicate_people
from cinefold.plans.quality.repair import classify_links
from cinefold.plans.upkeep import jobs
from cinefold.plans.upkeep.changes import CatalogChanges
from cinefold.plans.upkeep.history import films_as_of
from cinefold.sources.tables import read_edit_logs
from cinefold.specs import load_spec
from cinefold.storage.store import open_store
from tests.compare import assert_same_rows, collect_rows, query_rows
from tests.tables import (
    make_edit,
    film,
    make_four_film_catalog,
    minute,
    person,
    write_tables,
)


def published(spark, output_dir) -> Catalog:
    return Catalog(open_store(spark, str(output_dir)).read)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_accepted_forms_are_imported_exactly_once(spark, data, request, tmp_path):
    data_dir = request.getfixturevalue(data)
    films_df = jobs.film_form_import(spark, data_dir, str(tmp_path))
    assert_same_rows(
        films_df.drop("id"), query_rows(data_dir, load_spec("imported_films"))
    )
    assert_same_rows(jobs.film_form_import(spark, data_dir, str(tmp_path)), films_df)

    before = read_catalog(spark, data_dir)
    after = published(spark, tmp_path)
    created_by_id = {row["id"]: row["created"] for row in collect_rows(films_df)}
    for table in ("film_work", "person_film_work", "genre_film_work"):
        assert after[table].dtypes == before[table].dtypes
        assert before[table].exceptAll(after[table]).isEmpty()
        inserted = collect_rows(after[table].exceptAll(before[table]))
        assert len({row["id"] for row in inserted}) == len(inserted)
        assert all(
            str(uuid.UUID(row["id"], version=4)) == row["id"] for row in inserted
        )
        assert all(
            row["created"] == created_by_id[row.get("film_work_id", row["id"])]
            for row in inserted
        )


def test_rejected_forms_are_stored_with_raw_values(spark, awkward_dir, tmp_path):
    validation_df = jobs.film_form_validation(spark, awkward_dir, str(tmp_path))
    raw_forms_df = read_table(spark, awkward_dir, "film_forms").distinct()
    expected_df = raw_forms_df.join(
        validation_df.filter("NOT accepted").drop("accepted"), "form_id"
    )
    assert_same_rows(
        open_store(spark, str(tmp_path)).read("refused_forms"), expected_df
    )


def test_applying_edit_logs_is_idempotent(spark, awkward_dir):
    changes = CatalogChanges.from_logs(read_edit_logs(spark, awkward_dir)).netted()
    updated_catalog = changes.applied_to(read_catalog(spark, awkward_dir))
    for name, reapplied_df in changes.applied_to(updated_catalog).tables().items():
        assert_same_rows(reapplied_df, updated_catalog[name])


def test_in_place_output_is_visible_downstream_and_preserves_source_files(
    spark, tmp_path
):
    rename_edit = make_edit(1, 5, entity="person", entity_id=person(3), name="Cyrus")
    data_dir = write_tables(
        tmp_path, **make_four_film_catalog(), name_edits=[rename_edit]
    )
    jobs.apply_name_edits(spark, data_dir, output_dir=data_dir)
    assert film_directors(spark, data_dir).filter("director = 'Cyrus'").count() == 1
    assert query_rows(data_dir, "FROM person WHERE full_name = 'Cy'")


def test_deleting_last_link_updates_film_modified_timestamp(spark, tmp_path):
    delete_edit = make_edit(
        1,
        5,
        "delete",
        link_table="person_film_work",
        link_id="c000009",
        film_id=film(4),
    )
    data_dir = write_tables(
        tmp_path / "data", **make_four_film_catalog(), link_edits=[delete_edit]
    )
    jobs.apply_link_edits(spark, data_dir, str(tmp_path / "out"))
    after = published(spark, tmp_path / "out")
    assert [
        row["id"]
        for row in collect_rows(after.film_work)
        if row["modified"] == minute(5)
    ] == [film(4)]
    assert after.person_film_work.count() == 9


def test_deleting_person_cascades_only_to_their_credits(spark, tmp_path):
    delete_edit = make_edit(1, 5, "delete", entity="person", entity_id=person(1))
    data_dir = write_tables(
        tmp_path / "data", **make_four_film_catalog(), name_edits=[delete_edit]
    )
    jobs.delete_cascade(spark, data_dir, str(tmp_path / "out"))
    after = published(spark, tmp_path / "out")
    assert [df.count() for df in after.tables().values()] == [4, 4, 3, 6, 4]
    assert find_orphan_links(after).isEmpty()


@pytest.mark.parametrize("at", [-1, 30, 99999])
def test_history_as_of_timestamp_matches_replayed_edits(spark, awkward_dir, at):
    edits_df = read_table(spark, awkward_dir, "film_edits")
    changes_as_of = CatalogChanges.from_logs(
        {"film_edits": edits_df.filter(edits_df.edited_at <= minute(at))}
    )
    expected_df = changes_as_of.laid_over(read_catalog(spark, awkward_dir)).film_work
    assert_same_rows(
        films_as_of(jobs.film_history(spark, awkward_dir), minute(at)), expected_df
    )


def test_link_repair_satisfies_constraints_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    kept_count = (
        link_table_repair(spark, awkward_dir, str(tmp_path))
        .filter("outcome = 'kept'")
        .count()
    )
    link_tables = {
        link.name: published(spark, tmp_path)[link.name] for link in LINK_TABLES
    }
    repaired = read_catalog(spark, awkward_dir).with_tables(**link_tables)
    assert (
        find_orphan_links(repaired).isEmpty()
        and find_duplicate_links(repaired).isEmpty()
    )
    outcomes = [
        row.outcome
        for link in LINK_TABLES
        for row in classify_links(repaired, link).collect()
    ]
    assert outcomes == ["kept"] * kept_count


def test_merging_duplicate_people_reassigns_credits(spark, awkward_dir, tmp_path):
    survivor_by_id = {
        row.id: row.survivor_id
        for row in merge_duplicate_people(spark, awkward_dir, str(tmp_path)).collect()
    }
    old_credits = read_catalog(spark, awkward_dir).person_film_work.collect()
    after = published(spark, tmp_path)
    assert sorted(row.id for row in after.person.collect()) == sorted(
        set(survivor_by_id.values())
    )
    new_credits = [
        (row.film_work_id, row.person_id, row.role)
        for row in after.person_film_work.collect()
    ]
    assert len(new_credits) == len(set(new_credits))
    assert set(new_credits) == {
        (row.film_work_id, survivor_by_id.get(row.person_id, row.person_id), row.role)
        for row in old_credits
    }
    assert {row.id for row in after["touched_films"].collect()} == {
        row.film_work_id
        for row in old_credits
        if survivor_by_id.get(row.person_id, row.person_id) != row.person_id
    }
