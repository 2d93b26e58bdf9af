"""The catalogue's data model: table schemas, allowed values and limits."""

from dataclasses import dataclass

# Allowed values, defaults and limits of the catalogue's fields.
FILM_TYPES = ("movie", "tv_show")
ROLES = ("actor", "director", "scenarist")
DEFAULT_FILM_TYPE = "movie"
DEFAULT_ROLE = "actor"
MIN_RATING = 0
MAX_RATING = 100
MAX_GENRE_NAME_CHARS = 255
MAX_CERTIFICATE_CHARS = 512

# The editable fields of a film.
FILM_FIELDS = (
    "title",
    "description",
    "creation_date",
    "rating",
    "type",
    "certificate",
    "file_path",
)

_FILM_COLUMNS = (
    "title string, description string, creation_date date, rating double, type string, "
    "certificate string, file_path string"
)
_ROW_TIMESTAMP_COLUMNS = "created timestamp, modified timestamp"
_EDIT_AUDIT_COLUMNS = "editor_id bigint, edited_at timestamp, committed_at timestamp"

CATALOG_SCHEMAS = {
    "film_work": f"id string, {_FILM_COLUMNS}, {_ROW_TIMESTAMP_COLUMNS}",
    "person": f"id string, full_name string, {_ROW_TIMESTAMP_COLUMNS}",
    "genre": f"id string, name string, description string, {_ROW_TIMESTAMP_COLUMNS}",
    "person_film_work": (
        "id string, film_work_id string, person_id string, role string, created timestamp"
    ),
    "genre_film_work": "id string, film_work_id string, genre_id string, created timestamp",
}

LOG_SCHEMAS = {
    "film_edits": f"edit_id bigint, op string, film_id string, {_FILM_COLUMNS}, {_EDIT_AUDIT_COLUMNS}",
    "name_edits": (
        "edit_id bigint, op string, entity string, entity_id string, name string, "
        f"description string, {_EDIT_AUDIT_COLUMNS}"
    ),
    "link_edits": (
        "edit_id bigint, op string, link_table string, link_id string, film_id string, "
        f"target_id string, role string, {_EDIT_AUDIT_COLUMNS}"
    ),
    "film_forms": (
        "form_id bigint, title string, description string, creation_date string, rating string, "
        "type string, certificate string, file_path string, genre_ids array<string>, "
        "credits array<struct<person_id: string, role: string>>, submitted_at timestamp"
    ),
    "index_writes": (
        "write_id bigint, index_name string, doc_id string, body string, sent_at timestamp"
    ),
    "api_requests": (
        "request_id bigint, client_id bigint, http_method string, url_path string, page string, "
        "requested_at timestamp"
    ),
    "admin_searches": (
        "search_id bigint, entity string, q string, type_filter string, date_filter string, "
        "name_filter string, sort_key string, page bigint, asked_on date"
    ),
}

SCHEMAS = CATALOG_SCHEMAS | LOG_SCHEMAS
EDIT_LOGS = ("film_edits", "name_edits", "link_edits")

# Maps each entity table (those with a `modified` timestamp) to its display name column.
LABEL_COLUMNS = {"film_work": "title", "person": "full_name", "genre": "name"}
ENTITY_TABLES = tuple(LABEL_COLUMNS)


@dataclass(frozen=True)
class LinkTable:
    """A many-to-many junction table between films and the `target` table."""

    name: str
    target: str
    target_key: str
    has_role: bool


CREDITS = LinkTable("person_film_work", "person", "person_id", has_role=True)
GENRE_LINKS = LinkTable("genre_film_work", "genre", "genre_id", has_role=False)
LINK_TABLES = (CREDITS, GENRE_LINKS)
