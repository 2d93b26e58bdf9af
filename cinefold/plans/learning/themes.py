"""Topic modelling of film descriptions, by clustering their TF-IDF vectors by cosine distance.

K-means often converges to a local optimum that merges two themes or splits one. It is therefore run
with several clusters per theme, and the closest clusters are merged afterwards. The vocabulary is a
table of any size. Its words are hashed into fixed-width vectors, which bounds the centroid size.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinefold.functions.arrays import array_literal, coalesce_to_empty_array
from cinefold.functions.text import words
from cinefold.operators.joins import lookup_join
from cinefold.operators.ordering import top_k
from cinefold.storage.location import Location
from cinefold.storage.scratch import materialize

NUM_FEATURES = 2**14
LABEL_WORDS = 8

_MIN_EXTRA_CLUSTERS = 12
_MAX_ITERATIONS = 10

# A small catalog gets fewer themes than requested, so that they average at least this many films.
_MIN_THEME_FILMS = 10

# Document frequency bounds: a vocabulary word must occur in more than one description, and in fewer
# descriptions than two average-sized themes contain.
_MIN_FILMS = 2
_MAX_THEMES = 2

_TAG_SCHEMA = "film_id string, theme int, theme_words array<string>, known_words int"


def _explode_words(films: DataFrame) -> DataFrame:
    return films.select(
        F.col("id").alias("film_id"),
        F.explode(words(F.col("description"))).alias("word"),
    )


def _filter_to_vocabulary(films: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each `film_id` with its in-vocabulary `words`, dropping films that have none."""
    known_words = lookup_join(_explode_words(films), vocabulary, "word", "left_semi")
    return known_words.groupBy("film_id").agg(F.collect_list("word").alias("words"))


def _cluster_to_theme(theme_of_cluster: list[int]) -> Column:
    return F.get(
        array_literal(theme_of_cluster, "array<int>"), F.col("prediction")
    ).alias("theme")


@dataclass(frozen=True)
class ThemeModel:
    """The vocabulary, fitted clustering pipeline, cluster-to-theme mapping and theme labels."""

    vocabulary: DataFrame
    pipeline: PipelineModel
    theme_of_cluster: list[int]
    labels: list[list[str]]

    def save(self, model_dir: Location) -> None:
        self.vocabulary.write.parquet((model_dir / "vocabulary").uri)
        self.pipeline.save((model_dir / "pipeline").uri)
        (model_dir / "themes.json").create(
            json.dumps([self.theme_of_cluster, self.labels]).encode()
        )

    @classmethod
    def load(cls, model_dir: Location) -> "ThemeModel":
        return cls(
            model_dir.spark.read.parquet((model_dir / "vocabulary").uri),
            PipelineModel.load((model_dir / "pipeline").uri),
            *json.loads((model_dir / "themes.json").read_bytes()),
        )

    def tag(self, films: DataFrame) -> DataFrame:
        """Return `theme`, `theme_words` and `known_words` for films with an in-vocabulary word."""
        theme = _cluster_to_theme(self.theme_of_cluster)
        return self.pipeline.transform(
            _filter_to_vocabulary(films, self.vocabulary)
        ).select(
            "film_id",
            theme,
            F.get(array_literal(self.labels, "array<array<string>>"), theme).alias(
                "theme_words"
            ),
            F.size(F.array_distinct("words")).alias("known_words"),
        )


def _merge_clusters(
    centroids: np.ndarray, sizes: list[int], num_themes: int
) -> list[int]:
    """Map each cluster to a theme by greedily merging the pair with the lowest merge loss."""
    sums = centroids * np.array(sizes[: len(centroids)])[:, None]
    gram = sums @ sums.T
    groups = [[cluster] for cluster in range(len(sums))]
    while len(groups) > num_themes:
        squared_norms = gram.diagonal()
        norm_sums = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
        loss = norm_sums - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * gram
        )
        loss[np.tril_indices_from(loss)] = np.inf
        target, source = np.unravel_index(loss.argmin(), loss.shape)
        groups[target] += groups.pop(source)
        gram[target] += gram[source]
        gram[:, target] += gram[:, source]
        gram = np.delete(np.delete(gram, source, axis=0), source, axis=1)
    theme_of_cluster = {
        cluster: theme for theme, group in enumerate(groups) for cluster in group
    }
    return [theme_of_cluster[cluster] for cluster in range(len(centroids))]


def _top_words_per_theme(
    assignments: DataFrame, vocabulary: DataFrame, num_themes: int
) -> list[list[str]]:
    """Return each theme's top words by TF-IDF: in-theme frequency times `rarity`."""
    counts = (
        assignments.withColumn("word", F.explode("words"))
        .groupBy("theme", "word")
        .count()
    )
    order = [F.desc(F.col("count") * F.col("rarity")), "word"]
    top_words = top_k(
        lookup_join(counts, vocabulary, "word"), ["theme"], order, LABEL_WORDS
    )
    labels: list[list[str]] = [[] for _ in range(num_themes)]
    for theme, _, word in sorted(top_words.select("theme", "rank", "word").collect()):
        labels[theme].append(word)
    return labels


def fit_theme_model(films: DataFrame, num_themes: int) -> ThemeModel | None:
    """Fit up to `num_themes` themes on all descriptions. Return None if the vocabulary is empty."""
    num_docs = films.filter(F.col("description") != "").count()
    num_themes = max(min(num_themes, num_docs // _MIN_THEME_FILMS), 1)
    max_doc_freq = max(
        math.ceil(num_docs * min(1, _MAX_THEMES / num_themes)) - (num_themes > 1),
        _MIN_FILMS,
    )
    distinct_words = F.explode(F.array_distinct(words(F.col("description")))).alias(
        "word"
    )
    vocabulary = materialize(
        films.select(distinct_words)
        .groupBy("word")
        .count()
        .filter(F.col("count").between(_MIN_FILMS, max_doc_freq))
        .select("word", F.log((num_docs + 1) / F.col("count")).alias("rarity"))
    )
    if vocabulary.isEmpty():
        return None

    docs = materialize(_filter_to_vocabulary(films, vocabulary))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES
    )
    # Add an empty document so that a word occurring in every description keeps a nonzero IDF.
    padded_docs = docs.union(docs.limit(1).withColumn("words", F.array()))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(padded_docs)
    )
    num_clusters = num_themes + max(num_themes, _MIN_EXTRA_CLUSTERS)
    kmeans = KMeans(
        k=num_clusters, maxIter=_MAX_ITERATIONS, distanceMeasure="cosine", seed=0
    )
    # Initial centroids are sampled by row position, so fix the order to make runs reproducible.
    sorted_docs = docs.repartition("film_id").sortWithinPartitions("film_id")
    kmeans_model = kmeans.fit(idf_model.transform(hashing_tf.transform(sorted_docs)))

    pipeline = PipelineModel([hashing_tf, idf_model, kmeans_model])
    theme_of_cluster = _merge_clusters(
        np.array(kmeans_model.clusterCenters()),
        kmeans_model.summary.clusterSizes,
        num_themes,
    )
    assignments = pipeline.transform(docs).select(
        _cluster_to_theme(theme_of_cluster), "words"
    )
    return ThemeModel(
        vocabulary,
        pipeline,
        theme_of_cluster,
        _top_words_per_theme(assignments, vocabulary, num_themes),
    )


def tag_films(films: DataFrame, model: ThemeModel | None) -> DataFrame:
    """Return the `ThemeModel.tag` columns for all films, with a null theme for untagged films."""
    tagged = films.select(F.col("id").alias("film_id"))
    if model:
        tagged = tagged.join(model.tag(films), "film_id", "left")
    tagged = tagged.to(StructType.fromDDL(_TAG_SCHEMA))
    return tagged.withColumn(
        "theme_words", coalesce_to_empty_array("theme_words")
    ).fillna({"known_words": 0})
