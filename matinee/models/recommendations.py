"""Recommendations based on each viewer's affinity for movie communities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, lit

from matinee.functions.measures import safe_divide
from matinee.models.communities import detect_communities
from matinee.operators import calendar
from matinee.operators.movies import movie_viewers
from matinee.operators.ranking import top_per_group
from matinee.operators.skew import HotKeys, salted_join, join_with_hot_keys
from matinee.operators.timelines import Timelines
from matinee.runtime import materialize, parallelism

# Pseudo-count, in movies, for smoothing each user's affinities toward global popularity.
PRIOR_MOVIES = 5

# Sentinel ID for the catalogue-wide ranking, stored alongside the per-community rankings.
_CATALOGUE = -1


def recommend_movies(events: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Recommend the top ``size`` unseen movies to each user with a start before ``cutoff``.

    A viewer is modelled as picking a community by past frequency and then a movie by its share of that community's
    audience, or else any movie by its share of the total audience. ``score`` is proportional to that probability.

    Candidate pruning is exact. Scores decrease with rank, so for a viewer with n movies from a community, the best
    unseen ones are within its top n + ``size``. The same holds for the catalogue-wide ranking.
    """
    user_movies = materialize(
        movie_viewers(events.filter(col("event_time") < calendar.midnight(cutoff)))
    )
    rankings = materialize(
        _charts(detect_communities(user_movies)), events.sparkSession
    )
    affinities = (
        salted_join(user_movies, rankings.select("movie_id", "chart"), ["movie_id"])
        .groupBy("user_id", "chart")
        .count()
    )

    candidate_ranks = affinities.withColumn(
        "rank", expr(f"explode(sequence(1L, count + {size}))")
    )
    # The join is skewed toward the top ranks, but rank r accounts for at most 1/r of the rows.
    num_tasks = parallelism(events.sparkSession)
    rank = col("rank")
    ranked_movies = join_with_hot_keys(
        candidate_ranks,
        rankings,
        ["chart", "rank"],
        rank < num_tasks,
        ways=ceil(num_tasks / rank),
    )
    score = col("count") * col("shelf_share") + PRIOR_MOVIES * col("overall_share")
    candidates = (
        ranked_movies.select("user_id", "movie_id", score.alias("score"))
        .unionByName(
            user_movies.withColumn("seen", lit(True)), allowMissingColumns=True
        )
        .transform(HotKeys(user_movies, ["user_id"]).gather)
        .groupBy("user_id", "movie_id")
        .agg(F.max("score").alias("score"), count("seen").alias("seen"))
        .filter("seen = 0")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [desc("score"), "movie_id"], size
    )
    return recommendations.select("user_id", "place", "movie_id", "score")


def _charts(communities: DataFrame) -> DataFrame:
    """Return each movie's ``rank`` and share by viewers, both within its community and catalogue-wide."""
    entries = communities.selectExpr(
        f"explode(array(shelf, {_CATALOGUE})) AS chart",
        "-viewers AS obscurity",
        "movie_id",
        "viewers",
    )
    community_totals = communities.groupBy(col("shelf").alias("chart")).agg(
        F.sum("viewers").alias("audience")
    )
    ranked = Timelines(entries, ["chart"], ["obscurity", "movie_id"]).numbered()
    return (
        HotKeys(entries, ["chart"])
        .join(ranked, community_totals, "left")
        .select(
            "chart",
            col("step").alias("rank"),
            "movie_id",
            safe_divide("viewers", "audience").alias("shelf_share"),
            safe_divide("viewers", communities.agg(F.sum("viewers")).scalar()).alias(
                "overall_share"
            ),
        )
    )
