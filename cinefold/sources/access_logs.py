"""Reader for web proxy access logs in the combined format, followed by the forwarded addresses.

address - user [time] "method target protocol" status size "referrer" "agent" "forwarded"
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Line and timestamp formats. Possessive quantifiers prevent backtracking, so matching is linear.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LINE_PATTERN = (
    r'^[^ ]++ [^ ]++ [^ ]++ \[[^ \]]++ [+-]\d{4}\] "[^ "]*+ [^ ]*+ HTTP/[^ "]++" '
    rf"\d++ (?:\d++|-) {_QUOTED_FIELD_PATTERN} {_QUOTED_FIELD_PATTERN} {_QUOTED_FIELD_PATTERN}\z"
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Indexes of the extracted fields after splitting a line on spaces.
_USER, _TIME, _OFFSET, _METHOD, _TARGET = range(2, 7)


def read_access_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and parse logs from files, folders or glob patterns, decompressing them if needed."""
    return parse_access_log(
        spark.read.text(list(paths), recursiveFileLookup=True).toDF("raw_line")
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into `client_id`, `http_method`, `url_path`, `page` and `requested_at`.

    The user field is the client id, or `-` if absent. Strings are percent-decoded as UTF-8; a plus
    means a space only in the query string. `page` is the last query parameter of that name: null
    if missing, and empty if it has no value. `damage` is null for a valid line, and otherwise
    names the first failed check: `shape`, `time`, `user` or `encoding`.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    tokenized = lines.withColumn(
        "fields", F.when(line.rlike(_LINE_PATTERN), F.split(line, " ", _TARGET + 2))
    )
    url_parts = F.split(fields[_TARGET], r"\?", 2)
    pages = F.regexp_extract_all(
        F.get(url_parts, 1), F.lit(r"(?:^|&)page(?:=([^&]*+))?(?![^&])"), 1
    )
    page = F.try_element_at(pages, F.lit(-1))
    raw_timestamp = F.btrim(
        F.concat(fields[_TIME], F.lit(" "), fields[_OFFSET]), F.lit("[]")
    )
    parsed = tokenized.withColumns(
        {
            "client_id": fields[_USER].try_cast("long"),
            "http_method": _percent_decode(F.substr(fields[_METHOD], F.lit(2))),
            "url_path": _percent_decode(url_parts[0]),
            "page": F.try_url_decode(page),
            "has_page": page.isNotNull(),
            "requested_at": F.try_to_timestamp(raw_timestamp, F.lit(TIME_FORMAT)),
        }
    )
    has_decode_error = F.expr(
        "http_method IS NULL OR url_path IS NULL OR has_page AND page IS NULL"
    )
    parse_error = (
        F.when(fields.isNull(), "shape")
        .when(F.isnull("requested_at"), "time")
        .when(F.isnull("client_id") & (fields[_USER] != "-"), "user")
        .when(has_decode_error, "encoding")
    )
    return parsed.withColumn("damage", parse_error).drop("fields", "has_page")


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
