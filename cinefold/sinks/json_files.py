"""JSON Lines sink."""

from pyspark.sql import DataFrame

from cinefold.functions.json_values import JSON_OPTIONS
from cinefold.storage.location import Location


def publish_json(df: DataFrame, folder: Location) -> DataFrame:
    """Write one JSON object per row to a new folder, then read the output back and return it.

    Every key is present even when its value is null, and dates are written as YYYY-MM-DD.
    """
    df.write.options(**JSON_OPTIONS).json(folder.uri)
    reader = df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS)
    return reader.json(folder.uri, mode="FAILFAST")
