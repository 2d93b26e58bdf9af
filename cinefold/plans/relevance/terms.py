"""An inverted index over the text fields of the movie documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.arrays import grouped_by
from cinefold.functions.text import words
from cinefold.operators.joins import lookup_join
from cinefold.operators.skew import hot_key_condition
from cinefold.storage.scratch import materialize

INDEXED_FIELDS = (
    "title",
    "description",
    "director",
    "genre",
    "actors_names",
    "writers_names",
)
INDEX_KEY = ("field", "term", "film_id")


def build_term_index(documents: DataFrame) -> DataFrame:
    """Return `positions` and document frequency (`films`) per `field`, `term` and `film_id`.

    The output is range-partitioned and sorted by field, term and film. Term lookups can then skip
    data using Parquet statistics, and a very common term is still spread across many tasks.
    """
    texts = F.array(*(F.concat_ws(" ", field) for field in INDEXED_FIELDS))
    text_by_field = F.map_from_arrays(F.lit(list(INDEXED_FIELDS)), texts)
    fields = documents.select(
        F.col("id").alias("film_id"), F.explode(text_by_field).alias("field", "text")
    )
    occurrences = F.transform(
        words(F.col("text")),
        lambda term, i: F.struct(term.alias("term"), (i + 1).alias("place")),
    )
    postings = F.transform(grouped_by(occurrences, "term"), _posting).alias("postings")
    # Sorting takes several passes. Materialize before exploding, so that the film and field are
    # stored once rather than per term.
    field_postings = materialize(fields.select("field", "film_id", postings))
    terms = field_postings.withColumn("entry", F.explode("postings"))
    return _sort_with_document_frequency(
        terms.select("field", "entry.term", "film_id", "entry.positions")
    )


def _posting(uses: Column) -> Column:
    return F.struct(uses[0]["term"].alias("term"), uses["place"].alias("positions"))


def _sort_with_document_frequency(postings: DataFrame) -> DataFrame:
    """Sort the postings and add the document frequency (`films`) in a single shuffle.

    Each term's rows stay in one partition, except for the few hot terms, which are counted up
    front and split by film id range.
    """
    partition_cols = ["field", "term"]
    precomputed_count = F.lit(None)
    is_hot = hot_key_condition(postings, partition_cols)
    if is_hot is not None:
        hot_counts = (
            postings.filter(is_hot)
            .groupBy(*partition_cols)
            .agg(F.count("*").alias("films"))
        )
        postings = lookup_join(
            postings, F.broadcast(hot_counts), partition_cols, "left"
        )
        partition_cols = [*partition_cols, "lane"]
        precomputed_count = F.col("films")
        postings = postings.withColumn(
            "lane", F.when(precomputed_count.isNotNull(), F.col("film_id"))
        )
    term_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("film_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    doc_freq = F.coalesce(precomputed_count, F.count("*").over(term_window))
    index = postings.repartitionByRange(*partition_cols).withColumn("films", doc_freq)
    return index.sortWithinPartitions(*partition_cols, "film_id").drop("lane")
