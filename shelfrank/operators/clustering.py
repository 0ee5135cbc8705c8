"""K-means clustering of vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import vectors
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import stage
from shelfrank.params import require_at_least

_SEED = 7


def cluster_vectors(
    points: DataFrame, num_clusters: int, max_iterations: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Assign rows to at most `num_clusters` clusters by running k-means on their L2-normalized `vector`.

    Returns the rows with `theme` (the cluster id) and `distance` (squared, from the unit vector to its centroid),
    and the centroids as (theme, centre).
    """
    require_at_least(2, themes=num_clusters)
    staged = stage(points)
    df = staged.frame.withColumn("vector", array_to_vector("vector"))
    df = Normalizer(inputCol="vector", outputCol="features").transform(df)
    if staged.rows:
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=max_iterations,
            seed=_SEED,
            predictionCol="theme",
            solver="row",
        )
        df = kmeans.fit(df).transform(df)
    else:
        df = df.selectExpr("*", "0 AS theme")
    mean_vector = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = stage(df.groupBy("theme").agg(mean_vector.alias("centre")))
    with_centroids = join_dimension(
        df.withColumn("point", vector_to_array("features")), centroids, "theme"
    )
    distance_sql = f"{vectors.squared_distance('point', 'centre')} AS distance"
    return (
        with_centroids.selectExpr(
            *points.drop("vector").columns, "theme", distance_sql
        ),
        centroids.frame,
    )
