"""Generate a small random dataset with a high density of edge cases.

Values are drawn from short lists, so nulls, ties, duplicates, boundary values and hot keys often
occur together. All text, including the deliberately malformed JSON, is synthetic.
"""

import json
import math
import random
from datetime import date, timedelta

from cinefold.snapshot import LAST_SYNC
from tests.tables import AFTER_SYNC, BEFORE_SYNC, film, genre, minute, person

TICK = timedelta(microseconds=1)
TIMESTAMPS = [
    None,
    BEFORE_SYNC - timedelta(days=400),
    BEFORE_SYNC,
    BEFORE_SYNC,
    LAST_SYNC,
    LAST_SYNC + TICK,
    AFTER_SYNC,
]
TEXTS = [
    None,
    "",
    " ",
    "Night Train",
    " night \t TRAIN\n",
    "Ёлка 2 и ёж",
    "100% a_b\\c",
    'He said "imdb_rating":1.0E7, d\'or',
    "Café 🎬 night train\x01",
    "～",
    "🎬",
]
NAMES = [
    None,
    "",
    "Ann",
    "Ann Lee",
    "ann  lee ",
    "Ann Lea",
    "Ann Leah",
    "nn Lee",
    "Ann eLe",
    "Юля Ким",
]
NAMES += ["Юля Кум", "Ann Le🎬", "Annn Lee", "O'Hara 5%", "x" * 300]
DATES = [
    None,
    date(1899, 12, 31),
    date(1999, 12, 31),
    date(2023, 12, 31),
    date(2024, 12, 31),
]
DATES += [date(2024, 6, day) for day in (12, 13, 20, 21, 30)] + [
    date(2024, 7, 1),
    date(2024, 7, 2),
]
RATINGS = [
    None,
    0.0,
    7.0,
    7.9,
    55.55,
    100.0,
    100.01,
    -1.0,
    1e-4,
    1e7,
    math.nan,
    math.inf,
]
TYPES = [None, "", "movie", "movie", "movie", "tv_show", "Movie"]
ROLES = [
    None,
    "",
    "Actor",
    "director ",
    "producer",
    "writer",
    "scenarist",
    *["actor", "director"] * 3,
]
OPS = ["insert", "insert", "update", "update", "delete", "DELETE"]
MINUTES = [
    0,
    0,
    0.1,
    5,
    10,
    15,
    30,
    45,
    60,
    90.001,
    120,
    359,
    360,
    1439.99,
    1440,
    5000,
    15000,
]
PAGES = [
    None,
    "",
    " ",
    "1",
    "2",
    " +02 ",
    "3",
    "last",
    "LAST",
    "0",
    "-1",
    "2.0",
    "2\n",
    "٢",
    "9" * 22,
]
SEARCHES = [
    None,
    None,
    "",
    " ",
    "night",
    "TRAIN  night",
    '"night train"',
    "'a_b\\c' 100%",
    '"night',
    "ёЛ",
]
SEARCHES += ["d'", '""', "%", "ann", "LEE a", "00000001", "🎬", "cafe"]
SORT_KEYS = [None, "id", "name", "title", "type", "creation_date", "rating"]
JSON_VALUES = [
    None,
    "",
    "7.5",
    "7,5",
    "text",
    7,
    7.5,
    True,
    [],
    [1, None],
    {},
    film(1).upper(),
    film(1) + "\n",
]
BROKEN_JSON = [
    None,
    "",
    "[]",
    "null",
    '"text"',
    '{"id":',
    "{} {}",
    "{},{}",
    "{}]] x",
    "{'id': 1}",
]

FILMS, PEOPLE, GENRES = 130, 45, 7


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all twelve tables, enforcing only the constraints that the real tables guarantee."""
    rng = random.Random(seed)
    pick = rng.choice

    def sample_skewed_id(make_id, count: int) -> str:
        """Return the first ID (the hot key) a third of the time, and occasionally an orphan ID."""
        return make_id(0 if rng.random() < 1 / 3 else rng.randrange(count + 3))

    def make_timestamps() -> dict:
        return {"created": pick(TIMESTAMPS), "modified": pick(TIMESTAMPS)}

    def make_film_fields() -> dict:
        return {
            "title": pick(TEXTS),
            "description": pick(TEXTS),
            "creation_date": pick(DATES),
            "rating": pick(RATINGS),
            "type": pick(TYPES),
            "certificate": pick([None, "12+", "🎬" * 512, "c" * 513]),
            "file_path": pick([None, "", "movies/a.mp4"]),
        }

    def make_event_log(id_column: str, count: int, make_event) -> list[dict]:
        rows = [{id_column: event_id} | make_event() for event_id in range(count)]
        rows += rng.choices(rows, k=count // 5) + [rows[0]] * (count // 5)
        return rng.sample(rows, len(rows))

    def make_edit_metadata() -> dict:
        edited_at = minute(pick(MINUTES))
        commit_lag = timedelta(seconds=pick([-5, 0, 0, 300, 4000]))
        return {
            "op": pick(OPS),
            "editor_id": pick([None, 1, 1, *range(30)]),
            "edited_at": edited_at,
            "committed_at": edited_at + commit_lag,
        }

    def make_name_edit() -> dict:
        entity = pick(["person", "person", "person", "genre", "studio"])
        entity_id = (
            sample_skewed_id(genre, GENRES)
            if entity == "genre"
            else sample_skewed_id(person, PEOPLE)
        )
        return make_edit_metadata() | {
            "entity": entity,
            "entity_id": entity_id,
            "name": pick(NAMES),
            "description": pick(TEXTS),
        }

    def make_link_edit() -> dict:
        link_table = pick(
            [
                "person_film_work",
                "person_film_work",
                "genre_film_work",
                "studio_film_work",
            ]
        )
        target_id = (
            sample_skewed_id(genre, GENRES)
            if link_table == "genre_film_work"
            else sample_skewed_id(person, PEOPLE)
        )
        return make_edit_metadata() | {
            "link_table": link_table,
            "link_id": sample_skewed_id("link-{}".format, 450),
            "film_id": sample_skewed_id(film, FILMS),
            "target_id": pick([None, *[target_id] * 9]),
            "role": pick(ROLES),
        }

    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.8 else pick(edge_cases)

    def make_film_form() -> dict:
        credit = {
            "person_id": sample_skewed_id(person, PEOPLE),
            "role": pick([None, " ", "actor", " director"]),
        }
        return {
            "title": pick(TEXTS),
            "description": pick(TEXTS),
            "creation_date": sample_value(
                " 2024-02-29 ",
                None,
                "2023-02-29",
                "2024-2-9",
                "0000-01-01",
                "0001-01-01",
            ),
            "rating": sample_value(
                pick([None, " ", "07.50", "+100.000", "-0.0"]),
                "100.00000000000000001",
                "NaN",
                "1e1",
                "5.",
                "7\n",
            ),
            "type": sample_value(pick([None, " tv_show "]), "Movie", "movie\t"),
            "certificate": sample_value(" " + "🎬" * 512, None, "c" * 513),
            "file_path": pick([None, " ", " a.mp4"]),
            "genre_ids": sample_value(
                [genre(2), genre(1), genre(2)], None, [], [None], [genre(99)]
            ),
            "credits": sample_value(
                [credit, credit | {"role": "actor"}],
                None,
                [None],
                [{}],
                [credit | {"role": "writer"}],
            ),
            "submitted_at": minute(pick(MINUTES)),
        }

    def make_index_write() -> dict:
        index_name, make_id, count = pick(
            [("movies", film, FILMS)] * 3
            + [("person", person, PEOPLE), ("genre", genre, GENRES)]
        )
        doc_id = sample_skewed_id(make_id, count)
        array_fields = (
            "actors",
            "actors_names",
            "writers",
            "writers_names",
            "genre",
            "film_ids",
        )
        text_fields = ("title", "director", "description", "full_name", "role", "name")
        body = {"id": doc_id, "imdb_rating": pick([7, 7.9, None])} | dict.fromkeys(
            array_fields, []
        )
        body |= {key: pick(TEXTS[1:]) for key in text_fields}
        body[pick(["id", "imdb_rating", *body])] = pick(JSON_VALUES)
        del body[pick(list(body))]
        return {
            "index_name": sample_value(index_name, index_name, index_name.upper()),
            "doc_id": doc_id,
            "body": sample_value(
                json.dumps(body, indent=pick([None, 1])), *BROKEN_JSON
            ),
            "sent_at": pick(TIMESTAMPS[1:]),
        }

    def make_api_request() -> dict:
        film_id = sample_value(
            sample_skewed_id(film, 12),
            film(1).upper(),
            "0000",
            "",
            "a/b",
            film(999),
            film(1) + "\n",
        )
        return {
            "client_id": pick([None, 1, 1, 1, *range(12)]),
            "http_method": sample_value("GET", "GET", "get", "POST"),
            "url_path": sample_value(
                f"/api/v1/movies/{film_id}/",
                *["/api/v1/movies/"] * 6,
                f"/api/v1/movies/{film_id}",
                "/",
            ),
            "page": pick(PAGES),
            "requested_at": minute(pick(MINUTES)),
        }

    def make_admin_search(search_id: int) -> dict:
        sort_key = pick(SORT_KEYS)
        return {
            "search_id": search_id,
            "entity": pick(
                ["film_work", "film_work", "film_work", "person", "genre", "studio"]
            ),
            "q": pick(SEARCHES),
            "type_filter": sample_value(None, *TYPES),
            "date_filter": sample_value(
                None, "today", "past_7_days", "this_month", "this_year", "ever"
            ),
            "name_filter": sample_value(None, *NAMES),
            "sort_key": sort_key and pick(["", "-"]) + sort_key,
            "page": pick([None, None, 1, 1, 1, 2, 2, 0, -(2**63), 2**63 - 1]),
            "asked_on": pick([date(2024, 6, 20), date(2024, 1, 1)]),
        }

    def make_links(
        count: int, target_column: str, make_id, num_targets: int
    ) -> list[dict]:
        return [
            {
                "id": f"link-{i}",
                "film_work_id": sample_skewed_id(film, pick([12, FILMS])),
                target_column: sample_skewed_id(make_id, pick([5, num_targets])),
                "role": pick(ROLES),
                "created": pick(TIMESTAMPS),
            }
            for i in range(count)
        ]

    edit_payloads = [make_film_fields() for _ in range(6)] + [
        dict.fromkeys(make_film_fields())
    ]
    edit_payloads[0]["creation_date"] = date(2024, 7, 1)
    film_ids = [*map(film, range(FILMS)), "not-a-uuid"]
    return {
        "film_work": [
            {"id": film_id} | make_film_fields() | make_timestamps()
            for film_id in film_ids
        ],
        "person": [
            {"id": person(n), "full_name": pick(NAMES)} | make_timestamps()
            for n in range(PEOPLE)
        ],
        "genre": [
            {
                "id": genre(n),
                "name": pick(NAMES),
                "description": pick(TEXTS),
            }
            | make_timestamps()
            for n in range(GENRES)
        ],
        "person_film_work": make_links(400, "person_id", person, PEOPLE),
        "genre_film_work": make_links(250, "genre_id", genre, GENRES),
        "film_forms": make_event_log("form_id", 120, make_film_form),
        "film_edits": make_event_log(
            "edit_id",
            150,
            lambda: make_edit_metadata()
            | {"film_id": sample_skewed_id(film, FILMS + 20)}
            | pick(edit_payloads),
        ),
        "name_edits": make_event_log("edit_id", 40, make_name_edit),
        "link_edits": make_event_log("edit_id", 150, make_link_edit),
        "index_writes": make_event_log("write_id", 250, make_index_write),
        "api_requests": make_event_log("request_id", 600, make_api_request),
        "admin_searches": [make_admin_search(search_id) for search_id in range(300)],
    }
