"""JSON serialization, and parsing of JSON with an unknown schema using Spark's variant type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write null fields and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Maps Spark type names to JSON type names. All other Spark types are JSON numbers.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def to_json_line(value: Column) -> Column:
    """Serialize a struct or array as one line of compact JSON."""
    return F.to_json(value, JSON_OPTIONS)


def to_json_object(keys: Sequence[str], number: str | None = None) -> Column:
    """Serialize the columns in `keys` as one line of JSON.

    `number` names a double column that needs special formatting. Non-finite values become null,
    and magnitudes in [1e-6, 1e16) use plain decimal notation: `0.0001` rather than `1.0E-4`.
    """
    if number not in keys:
        return to_json_line(F.struct(*keys))
    magnitude = F.abs(number)
    number_str = F.col(number).cast("string")
    finite = F.when(magnitude < float("inf"), F.col(number)).alias(number)
    line = to_json_line(F.struct(*(finite if key == number else key for key in keys)))
    decimal_str = F.regexp_replace(
        number_str.try_cast("decimal(38, 22)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    prefix = F.lit(f'"{number}":')
    reformatted = F.replace(
        line, F.concat(prefix, number_str), F.concat(prefix, decimal_str)
    )
    return F.when(
        (magnitude >= 1e-6) & (magnitude < 1e16) & number_str.contains("E"), reformatted
    ).otherwise(line)


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into `map<string, variant>`, returning null for any other text.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash as a sentinel: the text was exactly one value
    only if the sentinel is parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("[["), text, F.lit(","), sentinel, F.lit("]]"))
    )

    def extract_object(pair: Column) -> Column:
        has_sentinel = F.to_json(F.get(pair, 1)) == sentinel
        return F.when(has_sentinel, F.get(pair, 0).try_cast("map<string, variant>"))

    return F.get(
        F.transform(wrapped.try_cast("array<array<variant>>"), extract_object), 0
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'string', 'array', 'object' or 'number'.

    A missing value is reported as 'null'.
    """
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_NAMES)), F.lit(list(_JSON_TYPE_NAMES.values()))
    )
    type_name = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    return F.coalesce(type_map[type_name], F.lit("number"))
