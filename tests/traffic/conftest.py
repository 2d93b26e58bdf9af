"""Fixtures: a synthetic catalog with few changes and a session with a 1-byte broadcast threshold."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cinefold import tune_session
from tests.plans import Shuffle, collect_shuffles
from tests.tables import (
    AFTER_SYNC,
    BEFORE_SYNC,
    credits,
    make_edit,
    film,
    person,
    view,
    write_tables,
)

FILMS, PEOPLE, CAST = 100, 200, 20
CREDITS = FILMS * CAST


def filter_large_shuffles(shuffles: list[Shuffle]) -> list[Shuffle]:
    """Return the shuffles with at least half as many rows as the credits table."""
    assert shuffles
    return [shuffle for shuffle in shuffles if shuffle.rows >= CREDITS / 2]


def make_small_edit_logs() -> dict[str, list[dict]]:
    """Build edit logs that each update one row and delete another."""
    link_fields = {"link_table": "person_film_work", "film_id": film(0)}
    return {
        "film_edits": [
            make_edit(1, 1, film_id=film(1), title="New"),
            make_edit(2, 2, "delete", film_id=film(2)),
        ],
        "name_edits": [
            make_edit(1, 1, entity="person", entity_id=person(50), name="New"),
            make_edit(2, 2, "delete", entity="person", entity_id=person(51)),
        ],
        "link_edits": [
            make_edit(
                1,
                1,
                link_id="c000000",
                target_id=person(99),
                role="director",
                **link_fields,
            ),
            make_edit(2, 2, "delete", link_id="c000001", **link_fields),
        ],
    }


@pytest.fixture(scope="session")
def sieving(spark) -> SparkSession:
    session = tune_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def quiet_dir(spark, tmp_path_factory) -> str:
    def make_timestamps(index: int) -> dict:
        return {
            "created": BEFORE_SYNC,
            "modified": AFTER_SYNC if index == 70 else BEFORE_SYNC,
        }

    actor_credits = [
        (f, (2 * f + n) % PEOPLE, "actor") for f in range(FILMS) for n in range(CAST)
    ]
    return write_tables(
        tmp_path_factory.mktemp("quiet"),
        film_work=[
            {"id": film(n), "title": f"Film {n}", **make_timestamps(n)}
            for n in range(FILMS)
        ],
        person=[
            {"id": person(n), "full_name": f"Name {n}", **make_timestamps(n)}
            for n in range(PEOPLE)
        ],
        person_film_work=credits(*actor_credits),
        api_requests=[
            view(n, film(n * 7 % FILMS), n, client_id=n // 3) for n in range(300)
        ],
        **make_small_edit_logs(),
    )


@pytest.fixture
def shuffles(monkeypatch) -> list[Shuffle]:
    """Record the shuffles in the query plan of every DataFrame written during the test."""
    recorded_shuffles = []

    def track_shuffles(write_method):
        def wrapper(writer, *args, **kwargs):
            recorded_shuffles.extend(collect_shuffles(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method_name in ("parquet", "saveAsTable", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            track_shuffles(getattr(DataFrameWriter, method_name)),
        )
    return recorded_shuffles
