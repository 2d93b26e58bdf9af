"""Helpers for building test input directories. All names, texts and IDs are synthetic."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.model import SCHEMAS
from cinefold.snapshot import LAST_SYNC

BEFORE_SYNC = LAST_SYNC - timedelta(days=30)
AFTER_SYNC = LAST_SYNC + timedelta(days=10)
LOG_START = datetime(2024, 7, 1, tzinfo=UTC)


def film(number: int) -> str:
    return str(uuid.UUID(int=(0xF << 124) + number))


def person(number: int) -> str:
    return str(uuid.UUID(int=(0xA << 124) + number))


def genre(number: int) -> str:
    return str(uuid.UUID(int=(0x1 << 124) + number))


def minute(number: float) -> datetime:
    """Return the timestamp `number` minutes after `LOG_START`."""
    return LOG_START + timedelta(minutes=number)


def credits(*rows: tuple) -> list[dict]:
    """Build `person_film_work` rows from `(film number, person number, role)` tuples."""
    return [
        {
            "id": f"c{i:06d}",
            "film_work_id": film(f),
            "person_id": person(p),
            "role": role,
            "created": BEFORE_SYNC,
        }
        for i, (f, p, role) in enumerate(rows)
    ]


def make_genre_links(*rows: tuple) -> list[dict]:
    """Build `genre_film_work` rows from `(film number, genre number)` tuples."""
    return [
        {
            "id": f"l{i:06d}",
            "film_work_id": film(f),
            "genre_id": genre(g),
            "created": BEFORE_SYNC,
        }
        for i, (f, g) in enumerate(rows)
    ]


def make_edit(edit_id: int, at: float, op: str = "update", **columns) -> dict:
    """Build an edit log row, edited and committed `at` minutes after `LOG_START`."""
    return {
        "edit_id": edit_id,
        "op": op,
        "edited_at": minute(at),
        "committed_at": minute(at),
    } | columns


def view(
    request_id: int, film_id: str, at: float, client_id: int | None = None
) -> dict:
    """Build a request log row for a film detail request."""
    return {
        "request_id": request_id,
        "client_id": client_id,
        "http_method": "GET",
        "url_path": f"/api/v1/movies/{film_id}/",
        "requested_at": minute(at),
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_four_film_catalog() -> dict[str, list[dict]]:
    """Build a catalog small enough to verify by hand, with one example of each edge case."""
    films = [
        (1, "Alpha", 7.9, BEFORE_SYNC),
        (2, "Beta 100%", 0.0, LAST_SYNC),
        (3, "Ёлка", None, AFTER_SYNC),
    ]
    films.append((4, "Delta", 100.0, LAST_SYNC))
    people = [
        (1, "Ann", BEFORE_SYNC),
        (2, "Bob", AFTER_SYNC),
        (3, "Cy", BEFORE_SYNC),
        (4, "Ann", BEFORE_SYNC),
        (5, "Eve", BEFORE_SYNC),
    ]
    genres = [
        (1, "Drama", BEFORE_SYNC),
        (2, "Short", AFTER_SYNC),
        (3, "Noir", BEFORE_SYNC),
    ]
    return {
        "film_work": [
            {
                "id": film(n),
                "title": title,
                "rating": rating,
                "type": "movie",
                "created": BEFORE_SYNC,
                "modified": modified,
            }
            for n, title, rating, modified in films
        ],
        "person": [
            {"id": person(n), "full_name": name, "modified": modified}
            for n, name, modified in people
        ],
        "genre": [
            {"id": genre(n), "name": name, "modified": modified}
            for n, name, modified in genres
        ],
        "person_film_work": credits(
            (1, 1, "actor"),
            (1, 1, "actor"),
            (1, 2, "actor"),
            (1, 4, "actor"),
            (1, 1, "director"),
            (1, 3, "director"),
            (1, 2, "writer"),
            (1, 3, "scenarist"),
            (2, 1, "actor"),
            (4, 3, "actor"),
        ),
        "genre_film_work": make_genre_links((1, 1), (2, 1), (2, 2), (4, 1)),
    }
