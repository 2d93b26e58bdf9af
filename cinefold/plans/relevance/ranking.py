"""BM25 ranking of films for a batch of search queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import words
from cinefold.operators.joins import lookup_join
from cinefold.operators.ordering import top_k
from cinefold.storage.scratch import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Round scores to this many decimals when ranking, so summation order cannot change the result.
_TIE_DECIMALS = 6

# Appended to every film's terms to compute corpus statistics. Real tokens are never empty.
_SENTINEL_TERM = ""


def rank_films(films: DataFrame, searches: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` films for each query `q`, by BM25 `score` over title and description.

    The text is scanned once, and only terms that appear in a query are kept.
    """
    term = F.col("term")
    query_terms = searches.select(
        "search_id", F.explode(F.array_distinct(words(F.col("q")))).alias("term")
    )
    vocabulary = query_terms.select(
        F.explode(F.array(term, F.lit(_SENTINEL_TERM))).alias("term")
    ).distinct()
    tokenized = films.select(
        F.col("id").alias("film_id"),
        words(F.concat_ws(" ", "title", "description")).alias("words"),
    )
    occurrences = tokenized.withColumn("length", F.size("words")).select(
        "film_id",
        "length",
        F.explode(F.array_append("words", _SENTINEL_TERM)).alias("term"),
    )
    matches = lookup_join(occurrences, vocabulary, "term", "left_semi")
    term_freqs = materialize(
        matches.groupBy("film_id", "length", "term").agg(F.count("*").alias("times"))
    )

    corpus = term_freqs.filter(term == _SENTINEL_TERM)
    film_count = corpus.select(F.count("*")).scalar()
    mean_length = corpus.select(F.avg("length")).scalar()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log(1 + (film_count - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    term_idfs = doc_freqs.select("term", idf.alias("rarity"))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_length)
    weight = (
        F.col("rarity")
        * (BM25_K1 + 1)
        * F.col("times")
        / (F.col("times") + length_norm)
    )
    weights = lookup_join(
        term_freqs, query_terms.join(term_idfs, "term"), "term"
    ).withColumn("weight", weight)
    scores = weights.groupBy("search_id", "film_id").agg(F.sum("weight").alias("score"))
    order = [F.round("score", _TIE_DECIMALS).desc(), F.asc("film_id")]
    return top_k(scores, ["search_id"], order, top_n).select(
        "search_id", "rank", "film_id", "score"
    )
