"""Check physical plan properties that result checks on small datasets cannot detect."""

import re

import pytest

from cinefold import Catalog, read_catalog
from cinefold.job import discover_jobs
from cinefold.plans.documents.movies import build_movie_documents
from tests.plans import explain_plan
from tests.tables import film

JOBS = discover_jobs()


def test_movie_documents_prune_columns_and_avoid_python_udfs(shuffling, small_dir):
    plan = explain_plan(JOBS["draft_movie_documents"](shuffling, small_dir))
    assert not re.search("certificate|created|modified|Python|rangepartitioning", plan)
    assert "In(role, [actor,director,writer])" in plan


@pytest.mark.parametrize("name", ["draft_movie_documents", "changed_films_by_person"])
def test_descriptions_are_shuffled_once(shuffling, small_dir, name):
    plan = explain_plan(JOBS[name](shuffling, small_dir))
    assert len(re.findall(r"\) Exchange\nInput .*description", plan)) == 1


def test_bucketed_film_table_avoids_shuffling_descriptions(
    shuffling, small_dir, tmp_path
):
    catalog = read_catalog(shuffling, small_dir)
    catalog.film_work.write.bucketBy(8, "id").saveAsTable(
        "bucketed_films", path=str(tmp_path)
    )
    bucketed_catalog = Catalog.of(
        **catalog.tables() | {"film_work": shuffling.table("bucketed_films")}
    )
    assert not re.search(
        r"\) Exchange\nInput .*description",
        explain_plan(build_movie_documents(bucketed_catalog)),
    )


@pytest.mark.parametrize("name", ["sync_incremental", "index_upsert"])
def test_stored_index_avoids_shuffling_document_bodies(shuffling, awkward_dir, name):
    plan = explain_plan(JOBS[name](shuffling, awkward_dir))
    assert "Bucketed: true" in plan and not re.search(
        r"\) (Exchange|Sort)\nInput .*body", plan
    )


def test_watermark_filter_is_pushed_down_to_all_three_scans(spark, small_dir):
    assert (
        explain_plan(JOBS["change_feed_union"](spark, small_dir)).count(
            "GreaterThan(modified,"
        )
        == 3
    )


def test_id_filter_is_pushed_down_to_film_and_link_scans(spark, small_dir):
    plan = explain_plan(JOBS["api_movie_detail"](spark, small_dir, film(1)))
    assert (
        plan.count(f"EqualTo(id,{film(1)})"),
        plan.count(f"EqualTo(film_work_id,{film(1)})"),
    ) == (1, 2)


@pytest.mark.parametrize("name", ["search_films", "check_field_rules"])
def test_row_level_jobs_do_not_shuffle(shuffling, awkward_dir, name):
    assert "Exchange" not in explain_plan(JOBS[name](shuffling, awkward_dir))


def test_search_uppercases_each_field_once(spark, awkward_dir):
    assert (
        explain_plan(JOBS["search_films"](spark, awkward_dir), "simple").count("upper(")
        == 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "admin_film_list",
        "api_detail_requests",
        "director_actor_pairs",
        "film_flat_view",
        "search_ranked_films",
    ],
)
def test_no_cross_join_and_no_forced_broadcast(shuffling, small_dir, name):
    assert not re.search(
        "Cartesian|Broadcast", explain_plan(JOBS[name](shuffling, small_dir))
    )
