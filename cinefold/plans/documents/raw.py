"""Validating documents that arrive as JSON text, and giving them their declared types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import matching_condition_names
from cinefold.functions.json_values import json_type, parse_json_object
from cinefold.functions.text import DECIMAL_PATTERN, is_uuid, is_full_match
from cinefold.operators.rules import is_valid, quarantine
from cinefold.plans.documents.collections import COLLECTIONS, RATING_FIELD, Collection
from cinefold.storage.store import Replace, TableStore

_PEOPLE_LIST = "array<struct<id: string, name: string>>"

# The fields that are not text.
FIELD_TYPES = {
    "actors": _PEOPLE_LIST,
    "actors_names": "array<string>",
    "film_ids": "array<string>",
    "genre": "array<string>",
    RATING_FIELD: "double",
    "writers": _PEOPLE_LIST,
    "writers_names": "array<string>",
}

# Numbers and booleans are accepted where text is expected, and become text.
_TEXT_KINDS = ["string", "number", "boolean"]


def _is_valid_field(field: str, collection: Collection) -> Column:
    kind = F.col("kinds")[field]
    text = F.when(kind == "string", F.col("members")[field].try_cast("string"))
    if field == "id":
        return is_uuid(text, any_case=True)
    if field == RATING_FIELD:
        return kind.isin("null", "number") | is_full_match(text, DECIMAL_PATTERN)
    if field in FIELD_TYPES:
        return kind == "array"
    return kind.isin(
        _TEXT_KINDS if field in collection.required_text else [*_TEXT_KINDS, "null"]
    )


def parse_documents(writes: DataFrame, collection: Collection) -> DataFrame:
    """The typed fields and the `errors` of each write's `body`, which is kept only if invalid.

    A body that is not one JSON object has the single error 'body'. List elements are not checked;
    one that does not fit the declared type becomes null.
    """
    fields = collection.body_keys
    members = F.col("members")
    keys = F.lit(list(fields))
    kinds = F.map_from_arrays(
        keys, F.transform(keys, lambda key: json_type(members[key]))
    )
    parsed = writes.withColumn("members", parse_json_object(F.col("body"))).withColumn(
        "kinds", kinds
    )
    failing = matching_condition_names(
        {field: ~_is_valid_field(field, collection) for field in fields}
    )
    typed = parsed.select(
        "write_id",
        "index_name",
        *(
            members[key].try_cast(FIELD_TYPES.get(key, "string")).alias(key)
            for key in fields
        ),
        "body",
        F.when(members.isNull(), F.array(F.lit("body")))
        .otherwise(failing)
        .alias("errors"),
    )
    return typed.withColumns(
        {"id": F.lower("id"), "body": F.when(~is_valid(), F.col("body"))}
    )


def refused_table(collection_name: str) -> str:
    """The name under which `load_documents` keeps a collection's invalid writes."""
    return f"{collection_name}_quarantine"


def load_documents(index_writes: DataFrame, store: TableStore) -> None:
    """Write each distinct write to its collection's typed table, or else to a quarantine.

    Writes to a collection that does not exist go to the quarantine of 'unknown'.
    """
    writes = index_writes.select("write_id", "index_name", "body").distinct()
    name = F.col("index_name")

    def load(collection: Collection) -> Replace:
        checked = parse_documents(writes.filter(name == collection.name), collection)
        return Replace(
            collection.name,
            checked,
            aside=quarantine(refused_table(collection.name), "body"),
        )

    strays = writes.filter(~name.isin([collection.name for collection in COLLECTIONS]))
    strays = strays.withColumn("errors", F.array(F.lit("index")))
    store.commit(*map(load, COLLECTIONS), Replace(refused_table("unknown"), strays))
