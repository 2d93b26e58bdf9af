"""Integer surrogate keys for long ids, for jobs that shuffle the same ids many times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.joins import lookup_join
from cinefold.operators.ordering import add_global_row_number


class IdEncoder:
    """Maps each distinct value in the single column of `ids` to an order-preserving integer."""

    def __init__(self, ids: DataFrame):
        self._table, _ = add_global_row_number(
            ids.toDF("id").distinct(), ["id"], "number"
        )

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the ids in `column` with surrogate keys, dropping rows with unknown ids."""
        return self._swap(df, column, "id", "number")

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the surrogate keys in `column` with the original ids."""
        return self._swap(df, column, "number", "id")

    def _swap(
        self, df: DataFrame, column: str, from_col: str, to_col: str
    ) -> DataFrame:
        joined = lookup_join(
            df, self._table.select(from_col, to_col).toDF(column, "_swapped"), column
        )
        return joined.withColumn(column, F.col("_swapped")).drop("_swapped")
