"""Community detection on the movie co-viewing graph.

A user with n movies adds an edge of weight 1 / (n - 1) between each pair, so shared accounts do not dominate. All
edges are included, but the edge list is never materialized: a movie's edge weight to a group of movies is the sum
of its viewers' weights on that group, which takes two aggregations of the viewing history.

All movies start in one community (``shelf``). Communities are split recursively and in parallel until the search
finds no split that improves modularity, so there is no limit on the number of communities or iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    rint,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from matinee.functions.measures import safe_divide, sum_columns
from matinee.operators.movies import movie_viewers
from matinee.operators.ranking import top_per_group
from matinee.operators.skew import HotKeys, with_group_aggregate
from matinee.runtime import checkpoint, iteration_session, materialize, run_concurrently

# Maximum number of branches (candidate subcommunities) per split, plus one remainder branch for unassigned movies.
BRANCHES = 16

# Fixed-point scale for edge and membership weights. Integer sums do not depend on row order.
_PARTS = 2**20
# A movie's soft membership (``leaning``) in a branch is proportional to its modularity gain raised to this power.
# A movie that switches branches keeps part of its previous membership, which stops neighbours from oscillating.
_SHARPNESS = 4
_INERTIA = 0.5
# The search converges when no movie switches branches or an iteration improves modularity by less than this.
_TOLERANCE = 0.01

_MOVIE_COLUMNS = ["movie_id", "viewers", "degree", "echo"]


def movie_communities(events: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """Assign each started movie to a community, identified by the ID of its most watched movie.

    ``cohesion`` is the fraction of a movie's edge weight that lies within its community.
    """
    members = detect_communities(materialize(movie_viewers(events)), branches)
    members = with_group_aggregate(
        members, "shelf", "community_size", F.sum, lit(1), "movie_id"
    )
    popularity_key = struct(-col("viewers"), "movie_id")
    return with_group_aggregate(
        members, "shelf", "leader", F.min, popularity_key, "movie_id"
    ).select(
        "movie_id",
        col("leader.movie_id").alias("community_id"),
        "community_size",
        "viewers",
        "cohesion",
    )


def detect_communities(user_movies: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """Return each movie's ``viewers``, community ID (``shelf``) and ``cohesion``.

    ``user_movies`` must be materialized and unique on ``user_id`` and ``movie_id``. Isolated movies become singletons.
    """
    graph = _Graph(user_movies, branches)
    movies = checkpoint(graph.movies())
    while not (pending := movies.filter("is_open")).isEmpty():
        movies = checkpoint(
            movies.filter("NOT is_open").unionByName(graph.split(pending))
        )
    return movies.select(
        "movie_id",
        "viewers",
        "shelf",
        safe_divide("at_home", "degree").alias("cohesion"),
    )


class _Graph:
    """The co-viewing graph, stored implicitly as user-movie rows with a per-user edge weight."""

    def __init__(self, user_movies: DataFrame, branches: int):
        spark = user_movies.sparkSession
        self._branches = branches
        hot_users, self._hot_movies, row_count = run_concurrently(
            spark,
            lambda: HotKeys(user_movies, ["user_id"]),
            lambda: HotKeys(user_movies, ["movie_id"]),
            user_movies.count,
        )
        num_others = count("*") - 1
        weight = zeroifnull(ceil(try_divide(lit(_PARTS), num_others)))
        users = user_movies.groupBy("user_id").agg(
            weight.alias("weight"), (weight * num_others).alias("degree")
        )
        self._views = materialize(
            hot_users.join(user_movies, users), iteration_session(spark, row_count)
        )
        self._volume = self._views.agg(F.sum("degree")).first()[0]

    def movies(self) -> DataFrame:
        """Put all non-isolated movies in one initial community. ``echo`` is a movie's self-loop weight."""
        return (
            self._views.groupBy("movie_id")
            .agg(
                count("*").alias("viewers"),
                F.sum("degree").alias("degree"),
                F.sum("weight").alias("echo"),
            )
            .selectExpr(
                *_MOVIE_COLUMNS,
                "if(degree > 0, 0L, xxhash64(movie_id)) AS shelf",
                "degree AS at_home",
                "degree > 0 AS is_open",
                "false AS is_remainder",
            )
        )

    def split(self, movies: DataFrame) -> DataFrame:
        """Try to split each community, finalizing those where no split improves modularity."""
        join_on_community = HotKeys(movies, ["shelf"]).join
        assignments = checkpoint(self._search(movies, join_on_community))
        # A split improves modularity if its cut weight is lower than expected under the null model.
        expected_cut = (
            F.pow(F.sum("degree"), 2) - F.sum(F.pow("degree", 2))
        ) / self._volume
        splits = (
            assignments.groupBy("shelf", "branch")
            .agg(
                *sum_columns("degree", "at_home", "in_branch"), count("*").alias("size")
            )
            .groupBy("shelf")
            .agg(
                (
                    (count("*") > 1)
                    & (F.sum("at_home") - F.sum("in_branch") < expected_cut)
                ).alias("pays"),
                expr(f"bool_or(branch IS NULL AND size > {self._branches})").alias(
                    "leaves_many"
                ),
            )
        )
        return join_on_community(assignments, splits).selectExpr(
            *_MOVIE_COLUMNS,
            "if(pays, xxhash64(shelf, coalesce(branch, -1)), shelf) AS shelf",
            "if(pays, in_branch, at_home) AS at_home",
            "pays OR is_remainder AS is_open",
            "pays AND branch IS NULL AND leaves_many AS is_remainder",
        )

    def _search(
        self,
        movies: DataFrame,
        join_on_community: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Add each movie's ``branch`` (null if unassigned) and its edge weight within that branch (``in_branch``).

        Each iteration shifts membership toward branches with a positive modularity gain, so unneeded ones end up empty.
        """
        views = self._hot_movies.join(
            self._views.drop("degree"), movies.select("movie_id", "shelf")
        )
        views = materialize(
            views.select(
                xxhash64("user_id", "shelf").alias("patron"), "movie_id", "weight"
            )
        )
        join_on_user = HotKeys(views, ["patron"]).join

        def with_affinities(movies: DataFrame) -> DataFrame:
            """Add ``pulls``: each movie's edge weight to each branch, including its self-loop."""
            user_affinities = (
                self._hot_movies.join(views, movies.select("movie_id", "leaning"))
                .groupBy("patron")
                .agg(
                    self._per_branch(f"sum(weight * leaning[{{}}]) div {_PARTS}").alias(
                        "taste"
                    )
                )
            )
            affinities = (
                join_on_user(views, user_affinities)
                .groupBy("movie_id")
                .agg(self._per_branch("sum(taste[{}])").alias("pulls"))
            )
            return movies.join(affinities, "movie_id", "left")

        volumes = self._per_branch(
            f"sum(CAST(degree * (leaning[{{}}] / {_PARTS}) AS long))"
        ).alias("volumes")
        movies, update, prev_modularity = (
            checkpoint(self._seeded(movies)),
            self._leaning_rule(),
            None,
        )
        while True:
            movies = checkpoint(
                update(
                    join_on_community(
                        with_affinities(movies), movies.groupBy("shelf").agg(volumes)
                    )
                )
            )
            modularity, any_moved = movies.selectExpr(
                "sum(fit) / sum(degree)", "bool_or(has_moved)"
            ).first()
            if prev_modularity is not None and (
                not any_moved or modularity < prev_modularity + _TOLERANCE
            ):
                break
            prev_modularity = modularity

        branch_index = f"coalesce(branch, {self._branches})"
        assignments = with_affinities(
            movies.withColumn(
                "leaning", self._per_branch(f"if({branch_index} = {{}}, {_PARTS}L, 0L)")
            )
        )
        return assignments.withColumn(
            "in_branch", expr(f"pulls[{branch_index}] - echo")
        ).drop("leaning", "pulls")

    def _seeded(self, movies: DataFrame) -> DataFrame:
        """Seed each branch with one of the community's highest-degree movies.

        A large remainder of unassigned movies may contain many small groups. Its movies are hashed across the
        branches instead, so that each split divides its size by the number of branches.
        """
        seeds = top_per_group(
            movies, ["shelf"], [desc("degree"), "movie_id"], self._branches
        )
        branch = f"if(is_remainder, pmod(xxhash64(shelf, movie_id), {self._branches}), place - 1)"
        return (
            movies.join(seeds.select("movie_id", "place"), "movie_id", "left")
            .withColumn("branch", expr(branch).cast("int"))
            .withColumn(
                "leaning", self._per_branch(f"if(branch = {{}}, {_PARTS}L, 0L)")
            )
            .drop("place")
        )

    def _leaning_rule(self) -> Callable[[DataFrame], DataFrame]:
        """Build the membership update step. Gain is the edge weight to a branch minus that expected from its volume."""
        degree, membership, gains, scores = map(
            col, ("degree", "leaning", "gains", "appeals")
        )
        best_branch = when(
            array_max(gains) > 0, array_position(gains, array_max(gains)) - 1
        ).cast("int")
        has_moved = ~best_branch.eqNullSafe(col("branch"))
        inertia = when(has_moved, _INERTIA).otherwise(0.0)

        def compute_gain(affinity: Column, branch: Column) -> Column:
            own_share = membership[branch] / _PARTS
            expected_weight = (
                degree * (col("volumes")[branch] - degree * own_share) / self._volume
            )
            return when(
                affinity > 0, affinity - col("echo") * own_share - expected_weight
            ).otherwise(0)

        def update_membership(total_score: Column) -> Column:
            scale = safe_divide((1 - col("inertia")) * _PARTS, total_score)
            return zip_with(
                membership,
                scores,
                lambda old, new: floor(col("inertia") * old + rint(scale * new)),
            )

        updates = {
            "branch": best_branch,
            "has_moved": has_moved,
            "fit": floor(
                aggregate(
                    zip_with(gains, membership, lambda a, b: a * b), lit(0.0), _add
                )
                / _PARTS
            ),
            "leaning": aggregate(scores, lit(0.0), _add, update_membership),
        }
        gains_expr = transform("pulls", compute_gain)
        scores_expr = expr(
            f"transform(gains, gain -> pow(greatest(gain, 0), {_SHARPNESS}))"
        )
        return lambda movies: (
            movies.withColumn("gains", gains_expr)
            .withColumns({"appeals": scores_expr, "inertia": inertia})
            .withColumns(updates)
            .drop("pulls", "volumes", "gains", "appeals", "inertia")
        )

    def _per_branch(self, template: str) -> Column:
        """Build an array column by formatting the SQL ``template`` with each branch index, including the remainder."""
        return expr(
            f"array({', '.join(map(template.format, range(self._branches + 1)))})"
        )


def _add(first: Column, second: Column) -> Column:
    return first + second
