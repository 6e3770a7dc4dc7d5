"""Movie embeddings learned from users' viewing sequences."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, log1p, pmod, row_number, xxhash64

from matinee.operators.graphs import movie_flows
from matinee.operators.neighbours import nearest_neighbours
from matinee.operators.skew import HotKeys, salted_join
from matinee.runtime import materialize, parallelism

DIMENSIONS = 16

_ITERATIONS = 8
_CONFIDENCE = 20.0
_REGULARIZATION = 3.0
_MOVIES_PER_BLOCK = 5_000
_ID_BUCKETS = 1_024


def movie_embeddings(
    events: DataFrame, size: int = 10, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each started movie's ``size`` nearest neighbours by cosine similarity, along with its ``vector``."""
    vectors = train_movie_embeddings(events, dimensions)
    neighbours = vectors.join(nearest_neighbours(vectors, size), "movie_id", "left")
    return neighbours.select(
        "movie_id", "place", "neighbour_id", "similarity", "vector"
    )


def train_movie_embeddings(
    events: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Train an L2-normalized embedding ``vector`` for each started movie.

    A movie's context is itself and the movies that users start directly before or after it. Factorizing the
    co-occurrence counts gives similar vectors to movies with similar contexts, as in skip-gram models. ALS is
    used because it keeps the vectors distributed across executors.
    """
    flows = materialize(movie_flows(events))
    # ALS requires 32-bit integer IDs, which are assigned independently within each hash bucket.
    bucket = pmod(xxhash64("target"), lit(_ID_BUCKETS))
    movie_index = (
        row_number().over(Window.partitionBy(bucket).orderBy("target")) * _ID_BUCKETS
        + bucket
    )
    movies = materialize(
        flows.select("target").distinct().withColumn("number", movie_index)
    )
    movie_count = movies.count()
    if not movie_count:
        return movies.selectExpr(
            "target AS movie_id", "CAST(NULL AS array<double>) AS vector"
        )

    edges = HotKeys(flows, ["source"]).join(
        salted_join(flows, movies, ["target"]), movies.toDF("source", "before")
    )
    cooccurrences = (
        edges.selectExpr(
            "stack(2, number, before, before, number) AS (movie, context)", "weight"
        )
        .union(movies.selectExpr("number", "number", "1L"))
        .groupBy("movie", "context")
        .agg(log1p(F.sum("weight")).alias("rating"))
    )
    num_blocks = min(
        parallelism(events.sparkSession), 2 + movie_count // _MOVIES_PER_BLOCK
    )
    model = ALS(
        userCol="movie",
        itemCol="context",
        rank=dimensions,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        regParam=_REGULARIZATION,
        maxIter=_ITERATIONS,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(cooccurrences)
    unit_vector = (
        f"transform(factors, x -> coalesce(try_divide(x, length), {dimensions**-0.5}))"
    )
    return materialize(
        model.userFactors.selectExpr(
            "id AS number", "CAST(features AS array<double>) AS factors"
        )
        .withColumn(
            "length", expr("sqrt(aggregate(factors, 0D, (total, x) -> total + x * x))")
        )
        .join(movies, "number")
        .selectExpr("target AS movie_id", f"{unit_vector} AS vector")
    )
