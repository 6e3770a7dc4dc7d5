"""User journey analysis over ordered event sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    isnull,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from matinee.functions.measures import is_event_type, playback_rank, safe_divide, total
from matinee.functions.times import seconds_between
from matinee.operators.ranking import top_overall
from matinee.operators.timelines import Timelines, with_next_match
from matinee.runtime import checkpoint
from matinee.schemas import FINISHED, PLAYBACK_TYPES, SEARCHED, STARTED, VIEWING_KEY

SEARCH_ATTRIBUTION_SECONDS = 1_800
PATH_SEPARATOR = ">"


def user_timeline(events: DataFrame) -> DataFrame:
    """Return each event with its per-user sequence number (``step``) and the seconds since the previous event."""
    order_cols = ["event_time", "event_id", "event_type", "movie_id", "session_id"]
    numbered = Timelines(
        events.select("user_id", *order_cols), ["user_id"], order_cols
    ).numbered()
    gap = seconds_between("previous.event_time", "event_time")
    return numbered.select("user_id", "step", *order_cols, gap.alias("gap_seconds"))


def journey_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of each event type transition in user timelines."""
    order_cols = ["event_time", "event_id", "event_type"]
    return (
        Timelines(events.select("user_id", *order_cols), ["user_id"], order_cols)
        .distinct()
        .filter("NOT is_first")
        .groupBy(
            col("previous.event_type").alias("from_type"),
            col("event_type").alias("to_type"),
        )
        .agg(
            count("*").alias("transitions"),
            F.sum(seconds_between("previous.event_time", "event_time")).alias(
                "seconds"
            ),
        )
        .select(
            "from_type",
            "to_type",
            "transitions",
            (
                col("transitions")
                / F.sum("transitions").over(Window.partitionBy("from_type"))
            ).alias("share"),
            (col("seconds") / col("transitions")).alias("mean_gap_seconds"),
        )
    )


def device_handoffs(events: DataFrame) -> DataFrame:
    """Count how often users switch device type mid-movie, and how often they lose their playback position.

    A handoff is a device type change between consecutive playback events of a user and movie, across sessions,
    where the first is not a finish. The position is lost if progress resets from a positive value to 0.
    """
    keys = ["user_id", "movie_id"]
    order_cols = ["event_time", "rank", "device_type", "progress_seconds"]
    playback = events.filter(is_event_type(*PLAYBACK_TYPES)).withColumn(
        "rank", playback_rank()
    )
    return (
        Timelines(playback.select(*keys, *order_cols), keys, order_cols)
        .rows.filter(
            f"device_type != previous.device_type AND previous.rank != {PLAYBACK_TYPES.index(FINISHED)}"
        )
        .groupBy(
            col("previous.device_type").alias("from_device"),
            col("device_type").alias("to_device"),
        )
        .agg(
            count("*").alias("handoffs"),
            count_distinct("user_id").alias("users"),
            expr(
                "count_if(previous.progress_seconds > 0 AND progress_seconds = 0) AS places_lost"
            ),
            avg(seconds_between("previous.event_time", "event_time")).alias(
                "mean_gap_seconds"
            ),
        )
    )


def search_to_view(
    events: DataFrame, within_seconds: int = SEARCH_ATTRIBUTION_SECONDS
) -> DataFrame:
    """Match each search to the user's first start of that movie within the attribution window, if any."""
    keys = ["user_id", "movie_id"]
    projected = events.select("event_id", *keys, "event_time", "event_type")
    return (
        with_next_match(projected, SEARCHED, STARTED, keys, within_seconds)
        .withColumnsRenamed({"event_time": "search_time", "match_time": "start_time"})
        .withColumn("seconds_to_view", seconds_between("search_time", "start_time"))
    )


def top_viewing_paths(
    events: DataFrame, top_k: int = 50, steps_per_piece: int = 1_000
) -> DataFrame:
    """Return the most common event type sequences in started viewings, collapsing consecutive duplicates.

    Paths are built in chunks of bounded length, and nearly all fit in one. Identical paths have equal lengths,
    so a multi-chunk path is assembled only if enough viewings share its length for it to reach the ``top_k``.
    """
    chunks = _build_path_chunks(events, steps_per_piece)
    viewings = (
        chunks.groupBy(*VIEWING_KEY)
        .agg(
            bool_or("started").alias("started"),
            F.sum(length("text") + 1).alias("length"),
            when(count("*") == 1, F.min("text")).alias("path"),
        )
        .filter("started")
    )
    path_counts = checkpoint(
        viewings.groupBy("length", "path").agg(count("*").alias("viewings"))
    )
    is_single_chunk = col("path").isNotNull()
    num_viewings, has_split_paths = path_counts.agg(
        total("viewings"), bool_or(~is_single_chunk)
    ).first()
    paths = path_counts.filter(is_single_chunk).select("path", "viewings")

    if (
        has_split_paths
        and not (lengths := _candidate_path_lengths(path_counts, top_k)).isEmpty()
    ):
        candidates = viewings.filter(~is_single_chunk).join(
            lengths, "length", "left_semi"
        )
        sorted_chunks = sort_array(collect_list(struct("slice", "piece", "text")))[
            "text"
        ]
        paths = (
            chunks.join(candidates, list(VIEWING_KEY), "left_semi")
            .groupBy(*VIEWING_KEY)
            .agg(array_join(sorted_chunks, PATH_SEPARATOR).alias("path"))
            .select("path", lit(1).alias("viewings"))
            .union(paths)
            .groupBy("path")
            .agg(F.sum("viewings").alias("viewings"))
        )
    return top_overall(paths, "viewings", "path", top_k).withColumn(
        "share", safe_divide("viewings", lit(num_viewings))
    )


def _candidate_path_lengths(counts: DataFrame, top_k: int) -> DataFrame:
    """Return the multi-chunk path lengths with at least as many viewings as the k-th ranked single-chunk path."""
    top_paths = (
        counts.filter("path IS NOT NULL")
        .orderBy(desc("viewings"))
        .select("viewings")
        .take(top_k)
    )
    min_viewings = top_paths[-1].viewings if len(top_paths) == top_k else 0
    lengths = counts.groupBy("length").agg(
        F.sum("viewings").alias("at_most"), bool_or(isnull("path")).alias("open")
    )
    return lengths.filter(col("open") & (col("at_most") >= min_viewings))


def _build_path_chunks(events: DataFrame, steps_per_piece: int) -> DataFrame:
    order_cols = ["event_time", "event_id", "event_type"]
    timelines = Timelines(
        events.select(*VIEWING_KEY, *order_cols), VIEWING_KEY, order_cols
    )
    steps = sort_array(collect_list(struct("step", "event_type")))["event_type"]
    return (
        timelines.rows.filter("NOT event_type <=> previous.event_type")
        .withColumn("step", row_number().over(timelines.window) - 1)
        .groupBy(
            *VIEWING_KEY, "slice", floor(col("step") / steps_per_piece).alias("piece")
        )
        .agg(
            array_join(steps, PATH_SEPARATOR).alias("text"),
            bool_or(is_event_type(STARTED)).alias("started"),
        )
    )
