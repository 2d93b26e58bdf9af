"""Test streaming views against late data, duplicates and crashes, using hand-built micro-batches."""

import json
from datetime import date, timedelta
from itertools import count

import pyarrow as pa
import pytest

from cinefold import read_catalog
from cinefold.storage.location import Location
from cinefold.storage.store import open_store
from cinefold.streaming.activity_views import (
    EditorSessions,
    PremiereAnnouncements,
    StaleReads,
    TrendingFilms,
)
from tests.compare import collect_rows
from tests.tables import (
    make_edit,
    film,
    genre,
    minute,
    person,
    view,
    write_rows,
)


class BatchFeeder:
    """Feed batches to a view, recreating it each time so that it relies only on persisted state."""

    def __init__(self, spark, data_dir, base_dir, kind):
        self.open = lambda: kind(
            read_catalog(spark, data_dir), open_store(spark, str(base_dir / "out"))
        )
        self.inbox = Location(spark, base_dir / "inbox")
        self._folder, self._numbers = base_dir, count()

    def drop(self, **rows_by_log) -> None:
        for log, rows in rows_by_log.items():
            staging_path = self._folder / f"{next(self._numbers)}.parquet"
            write_rows(staging_path, log, rows)
            (self._folder / "inbox" / log).mkdir(parents=True, exist_ok=True)
            staging_path.rename(self._folder / "inbox" / log / staging_path.name)

    def __call__(self, **rows_by_log) -> list[dict]:
        self.drop(**rows_by_log)
        self.open().follow(self.inbox).awaitTermination()
        return collect_rows(self.open().result())


@pytest.fixture
def feed(spark, small_dir, tmp_path):
    return lambda kind: BatchFeeder(spark, small_dir, tmp_path, kind)


def test_late_edit_merges_two_sessions(feed):
    feeder = feed(EditorSessions)
    initial_edits = [
        make_edit(1, 0, film_id=film(1), editor_id=7),
        make_edit(2, 60, film_id=film(1), editor_id=7),
    ]
    assert len(feeder(film_edits=initial_edits)) == 2
    late_edit = make_edit(
        1, 30, "delete", entity="person", entity_id=person(1), editor_id=7
    )
    [session] = feeder(name_edits=[late_edit], film_edits=initial_edits[:1])
    assert list(session.values()) == [7, minute(0), minute(60), 2, 1, 0, 1]


def test_film_view_arriving_a_year_late_is_counted_once(feed):
    feeder = feed(TrendingFilms)
    feeder(api_requests=[view(1, film(1), 0), view(2, film(2), 525_600)])
    rows = feeder(api_requests=[view(1, film(1), 0), view(3, film(1), 359)])
    views_by_window = {
        row["window_start"]: row["views"] for row in rows if row["film_id"] == film(1)
    }
    assert views_by_window == {
        minute(60 * hour): 2 if hour == 0 else 1 for hour in range(-5, 6)
    }


def test_reads_are_counted_regardless_of_arrival_order(feed):
    feeder = feed(StaleReads)
    assert feeder(api_requests=[view(1, film(1), 0), view(2, film(1), 10)]) == []
    feeder(film_edits=[make_edit(1, 0, film_id=film(1), committed_at=minute(5))])
    [row] = feeder(
        api_requests=[view(3, film(1), 5), view(4, film(1), 9.9), view(5, film(2), 5)]
    )
    assert (row["reads"], row["stale_reads"]) == (3, 1)


def test_running_query_picks_up_new_files(feed):
    feeder = feed(PremiereAnnouncements)
    query = feeder.open().follow(feeder.inbox, every=timedelta(milliseconds=200))
    try:
        for edit_id in (1, 1, 2):
            feeder.drop(
                film_edits=[
                    make_edit(
                        edit_id,
                        5,
                        "insert",
                        film_id=film(9),
                        creation_date=date(2024, 7, 1),
                    )
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.edit_id for row in feeder.open().result().collect()) == [1, 2]
