"""Tests that models beat simple baselines on held-out data, recover synthetic structure and avoid data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from matinee.models import (
    accounts,
    communities,
    embeddings,
    forecasting,
    predictions,
    recommendations,
)
from matinee.operators import calendar
from matinee.operators.movies import movie_viewers
from matinee.plans import learning
from matinee.plans.learning import CUTOFF
from matinee.schemas import DEVICE_TYPES, EVENT_TYPES, FINISHED, PAUSED, STARTED
from matinee.sources import inputs
from tests import odd_data
from tests.support import (
    parse_utc,
    make_event,
    make_events_df,
    make_df,
    collect_normalized_rows,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def history(sample_dir):
    events = pd.read_parquet(f"{sample_dir}/movie_events.parquet")
    return events.assign(day=(events.event_time - parse_utc(str(CUTOFF))).dt.days)


@pytest.fixture(scope="module")
def starts(history):
    return history[history.event_type == STARTED]


@pytest.fixture(scope="module")
def genre_events(spark):
    """Build events for fans of four genres (the first letter of the movie ID) and one account that watches all four."""
    rng = random.Random(9)
    movies = [f"{genre}{i}" for genre in "abcd" for i in range(15)]
    movies_by_user = {"guest": rng.choices(movies, k=300), "loner": ["z0"]}
    for i in range(240):
        favourites = [movie for movie in movies if movie[0] == "abcd"[i % 4]]
        movies_by_user[f"u{i}"] = [
            rng.choice(favourites if rng.random() < 0.85 else movies) for _ in range(8)
        ]
    events = [
        make_event(
            user, parse_utc("2025-03-01") + timedelta(hours=hour), movie_id=movie
        )
        for user, watched_movies in movies_by_user.items()
        for hour, movie in enumerate(watched_movies)
    ]
    return make_events_df(spark, events)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, sample_dir, starts
):
    train = starts[starts.day < 0]
    holdout = starts[starts.day >= 0]
    seen_movies, holdout_movies = (
        split.groupby("user_id").movie_id.agg(set) for split in (train, holdout)
    )
    viewer_counts = train.groupby("movie_id").user_id.nunique()
    popular_movies = sorted(
        viewer_counts.index, key=lambda movie: (-viewer_counts[movie], movie)
    )
    recs_by_user = (
        learning.recommend_movies(spark, sample_dir)
        .toPandas()
        .sort_values("place")
        .groupby("user_id")
    )

    assert set(recs_by_user.groups) == set(seen_movies.index)
    hits = baseline_hits = 0
    for user, recs in recs_by_user:
        unseen_movies = [
            movie for movie in popular_movies if movie not in seen_movies[user]
        ]
        assert list(recs.place) == list(range(1, len(unseen_movies[:10]) + 1))
        assert (
            recs.movie_id.is_unique
            and set(recs.movie_id) <= set(unseen_movies)
            and recs.score.is_monotonic_decreasing
        )
        hits += bool(set(recs.movie_id) & holdout_movies.get(user, set()))
        baseline_hits += bool(set(unseen_movies[:10]) & holdout_movies.get(user, set()))
    assert hits >= 1.2 * baseline_hits


def test_recommendations_match_brute_force_ranking_of_unseen_movies(genre_events):
    interactions = movie_viewers(genre_events)
    movies = (
        communities.detect_communities(interactions).toPandas().set_index("movie_id")
    )
    community_share = (
        movies.viewers / movies.groupby("shelf").viewers.transform("sum")
    ).fillna(0)
    prior = recommendations.PRIOR_MOVIES * (movies.viewers / movies.viewers.sum())
    expected = []
    for user, seen_movies in interactions.toPandas().groupby("user_id").movie_id:
        affinity = movies.shelf.map(movies.shelf[seen_movies].value_counts()).fillna(0)
        ranked = sorted(
            (-score, movie)
            for movie, score in (affinity * community_share + prior)
            .drop(seen_movies)
            .items()
        )
        expected += [
            (user, rank, movie, -score)
            for rank, (score, movie) in enumerate(ranked[:3], 1)
        ]
    assert (
        collect_normalized_rows(
            recommendations.recommend_movies(genre_events, CUTOFF, size=3)
        )
        == expected
    )


def test_short_recommendation_lists_include_all_unseen_movies(slicing_spark):
    movies_by_user = {"all": "abcd", "most": "abc", "": "d"}
    events = [
        make_event(user, "2025-03-01", movie_id=movie)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    events += [
        make_event("apart", "2025-03-01", movie_id="e"),
        make_event("new", "2025-04-08", movie_id="f"),
    ]
    result = recommendations.recommend_movies(
        make_events_df(slicing_spark, events), CUTOFF
    ).toPandas()
    assert result.groupby("user_id").movie_id.agg(set).to_dict() == {
        "all": set("e"),
        "most": set("de"),
        "": set("abce"),
        "apart": set("abcd"),
    }


def test_return_predictions_match_or_beat_recent_starts_baseline(
    spark, sample_dir, starts
):
    result = learning.predict_return(spark, sample_dir).toPandas().set_index("user_id")
    assert sorted(result.index) == sorted(set(starts[starts.day < 0].user_id))
    recent_start_counts = starts[starts.day.between(-14, -1)].user_id.value_counts()
    assert list(result.recent_starts) == list(
        recent_start_counts.reindex(result.index, fill_value=0)
    )
    assert list(result.returned) == list(
        result.index.isin(starts[starts.day.between(0, 6)].user_id)
    )
    baseline_auc = compute_roc_auc(result.returned, result.recent_starts)
    assert compute_roc_auc(result.returned, result.return_probability) >= baseline_auc
    assert result.return_probability.mean() == pytest.approx(
        result.returned.mean(), abs=0.1
    )


def test_finish_predictions_beat_movie_finish_rate_baseline(
    spark, sample_dir, history, starts
):
    viewing_keys = ["user_id", "session_id", "movie_id"]
    result = (
        learning.predict_finish(spark, sample_dir)
        .toPandas()
        .set_index(viewing_keys, drop=False)
    )
    first_day = starts.groupby(viewing_keys).day.min()
    assert sorted(result.index) == sorted(first_day[first_day >= 0].index)
    finishes = history[history.event_type == FINISHED]
    assert list(result.finished) == list(
        result.index.isin(finishes.set_index(viewing_keys).index)
    )

    n_starts, n_finishes = (
        df[df.day < 0].movie_id.value_counts() for df in (starts, finishes)
    )
    finish_rate = result.movie_id.map(
        n_finishes.reindex(n_starts.index, fill_value=0) / n_starts
    ).fillna(n_finishes.sum() / n_starts.sum())
    baseline_auc = compute_roc_auc(result.finished, finish_rate)
    assert (
        compute_roc_auc(result.finished, result.finish_probability)
        >= baseline_auc + 0.1
    )
    assert result.finish_probability.mean() == pytest.approx(
        result.finished.mean(), abs=0.1
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, starts):
    result = learning.forecast_movie_views(spark, sample_dir).toPandas()
    views = starts.groupby(["movie_id", "day"]).size().to_dict()
    expected = [
        (
            movie,
            CUTOFF + timedelta(day),
            views.get((movie, day), 0),
            views.get((movie, day - 7), 0),
        )
        for movie in sorted(set(starts[starts.day < 0].movie_id))
        for day in range(7)
    ]
    assert (
        sorted(result.drop(columns="forecast_views").itertuples(index=False))
        == expected
    )
    assert (result.forecast_views >= 0).all()
    squared_errors = (
        result[["forecast_views", "last_week_views"]].sub(
            result.actual_views, axis="index"
        )
        ** 2
    ).sum()
    assert squared_errors.forecast_views <= 0.8 * squared_errors.last_week_views


def test_forecast_applies_time_decay_to_twenty_week_old_starts(spark):
    def make_daily_starts(movie, ages_in_weeks):
        days = (
            parse_utc(str(CUTOFF)) - timedelta(days=7 * age + day)
            for age in ages_in_weeks
            for day in range(1, 8)
        )
        return [make_event("u", day, movie_id=movie) for day in days]

    events = (
        make_daily_starts("new", [0, 1])
        + make_daily_starts("between", range(2, 20))
        + make_daily_starts("old", [20, 21])
    )
    result = forecasting.forecast_movie_views(
        make_events_df(spark, events), CUTOFF, half_life_weeks=10
    )
    weekly_views = dict(result.groupBy("movie_id").sum("forecast_views").collect())
    assert sum(weekly_views.values()) == pytest.approx(7)
    assert (
        weekly_views["old"] == pytest.approx(weekly_views["new"] / 4)
        and weekly_views["old"] > 0
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (recommendations.recommend_movies, []),
        (predictions.predict_return, ["returned"]),
        (predictions.predict_finish, ["finished"]),
        (forecasting.forecast_movie_views, ["actual_views"]),
    ],
)
def test_holdout_events_do_not_leak_into_predictions(
    slicing_spark, odd_dir, model, outcome
):
    cutoff = date(2025, 3, 31)
    events = inputs.movie_events(slicing_spark, odd_dir)
    is_before_cutoff = col("event_time") < calendar.midnight(cutoff)
    # predict_finish can only score a viewing whose start event is present.
    is_required_start = (col("event_type") == STARTED) & lit(
        model is predictions.predict_finish
    )
    truncated_events = events.where(is_before_cutoff | is_required_start)

    full_result, truncated_result = (
        collect_normalized_rows(model(df, cutoff).drop(*outcome))
        for df in (events, truncated_events)
    )
    assert full_result and [row[:-1] for row in full_result] == [
        row[:-1] for row in truncated_result
    ]
    assert [row[-1] for row in full_result] == pytest.approx(
        [row[-1] for row in truncated_result], abs=1e-9
    )


def test_segments_are_compact_and_report_distance_to_centroid(
    spark, sample_dir, history
):
    result = (
        learning.viewer_segments(spark, sample_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    features = pd.concat(
        [
            pd.crosstab(history.user_id, history[column], normalize="index")[
                list(categories)
            ]
            for column, categories in (
                ("event_type", EVENT_TYPES),
                ("device_type", DEVICE_TYPES),
            )
        ],
        axis="columns",
    )
    assert result.event_count.to_dict() == history.user_id.value_counts().to_dict()
    assert set(result.segment) == set(range(5))
    distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(result.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert list(result.squared_distance) == pytest.approx(
        distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        result.squared_distance.sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_users_with_identical_behaviour_share_one_segment(spark):
    events = make_events_df(spark, [make_event(user, "2025-03-01") for user in "abc"])
    result = accounts.viewer_segments(events)
    assert (
        collect_normalized_rows(result.select("segment", "squared_distance"))
        == [(0, 0.0)] * 3
    )


def test_shared_and_bot_accounts_are_flagged_as_anomalies(spark, data_root):
    result = (
        learning.unusual_accounts(spark, str(data_root / "sf0.1"))
        .toPandas()
        .set_index("user_id")
    )
    assert result.score.idxmax() == "guest"
    assert result.is_unusual[["guest", "kiosk-lobby", "uptime-probe"]].all()
    assert result.is_unusual.mean() < 0.02


def test_injected_anomalies_are_attributed_to_expected_feature(spark):
    rng = random.Random(10)
    base_time = parse_utc("2025-03-01T18:00:00")
    normal_events = [
        make_event(
            user,
            base_time + timedelta(days=day, minutes=rng.randrange(180)),
            session_id=f"{user} {day}",
        )
        for user in odd_data.USERS
        for day in rng.sample(range(10), rng.randint(1, 5))
        for _ in range(rng.randint(1, 8))
    ]
    bot_events = [
        make_event("machine", base_time + timedelta(minutes=minute), "")
        for minute in range(0, 3_000, 2)
    ]
    shared_account_events = [
        make_event("shared", base_time, PAUSED, session_id=str(i)) for i in range(25)
    ]
    result = accounts.unusual_accounts(
        make_events_df(spark, normal_events + bot_events + shared_account_events)
    ).where("is_unusual")
    assert collect_normalized_rows(result.select("user_id", "main_trait")) == [
        ("machine", "events_per_day"),
        ("shared", "peak_hourly_sessions"),
    ]


@pytest.mark.parametrize(
    ("model", "column", "number"),
    [
        (accounts.viewer_segments, "user_id", "squared_distance"),
        (accounts.unusual_accounts, "user_id", "score"),
        (communities.movie_communities, "movie_id", "cohesion"),
        (embeddings.movie_embeddings, "movie_id", "similarity"),
    ],
)
def test_models_cover_all_ids_with_edge_case_rows_and_split_hot_keys(
    slicing_spark, odd_dir, model, column, number
):
    result = model(inputs.movie_events(slicing_spark, odd_dir)).toPandas()
    events = [
        row
        for row in odd_data.tables()["movie_events"]
        if column == "user_id" or row["event_type"] == STARTED
    ]
    assert set(result[column]) == {row[column] for row in events}
    assert result[column].value_counts().nunique() == 1
    assert np.isfinite(result[number]).all()


def test_communities_recover_genres(genre_events):
    result = communities.movie_communities(genre_events).toPandas()
    assert list(result.movie_id.str[0]) == list(result.community_id.str[0])
    assert sorted(
        result.groupby("community_id")
        .community_size.agg(["size", "max"])
        .itertuples(index=False)
    ) == [
        (1, 1),
        *[(15, 15)] * 4,
    ]


def test_eighty_genres_linked_by_one_account_remain_separate_communities(spark):
    rng = random.Random(9)
    interactions = {("guest", f"{genre}/{i}") for genre in range(80) for i in range(6)}
    interactions |= {
        (f"u{user}", f"{user % 80}/{rng.randrange(6)}")
        for user in range(960)
        for _ in range(4)
    }
    result = communities.detect_communities(
        make_df(spark, sorted(interactions), "user_id string, movie_id string")
    ).toPandas()
    genres = result.movie_id.str.partition("/")[0]
    assert (
        result.shelf.nunique() == len(set(zip(genres, result.shelf, strict=True))) == 80
    )


def test_community_modularity_is_comparable_to_greedy_search_on_full_graph(
    spark, sample_dir, starts
):
    result = (
        learning.movie_communities(spark, sample_dir).toPandas().set_index("movie_id")
    )
    interactions = (
        pd.crosstab(starts.user_id, starts.movie_id)
        .clip(upper=1)[result.index]
        .to_numpy()
    )
    adjacency = (
        interactions / np.maximum(interactions.sum(axis=1, keepdims=True) - 1, 1)
    ).T @ interactions
    np.fill_diagonal(adjacency, 0)
    degrees = adjacency.sum(axis=1)
    community_ids = result.community_id.to_numpy()
    same_community = community_ids[:, None] == community_ids
    assert list(result.cohesion * degrees) == pytest.approx(
        (adjacency * same_community).sum(axis=1), rel=1e-3
    )

    modularity_matrix = adjacency - np.outer(degrees, degrees) / adjacency.sum()
    greedy_labels = np.arange(len(adjacency))
    for movie in np.tile(np.arange(len(adjacency)), 25):
        gains = np.bincount(greedy_labels, modularity_matrix[movie])
        gains[greedy_labels[movie]] -= modularity_matrix[movie, movie]
        greedy_labels[movie] = gains.argmax()
    assert (
        modularity_matrix[same_community].sum()
        >= 0.99 * modularity_matrix[greedy_labels[:, None] == greedy_labels].sum()
        > 0
    )


def test_unreached_graph_components_form_their_own_communities(spark):
    movies_by_user = {
        "1": "ab",
        "2": "ab",
        "3": "abc",
        "4": "wx",
        "5": "xy",
        "6": "pq",
        "7": "z",
    }
    events = [
        make_event(user, "2025-03-01", movie_id=movie)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    result = communities.movie_communities(
        make_events_df(spark, events), branches=1
    ).toPandas()
    movies_by_community = result.groupby("community_id").movie_id.agg(set).to_dict()
    assert movies_by_community == {
        "a": set("abc"),
        "x": set("wxy"),
        "p": set("pq"),
        "z": set("z"),
    }


def test_embedding_nearest_neighbours_share_genre(genre_events):
    result = embeddings.movie_embeddings(genre_events).toPandas()
    assert (
        result.groupby("movie_id").place.agg(sorted).tolist()
        == [list(range(1, 11))] * 61
    )
    vectors = dict(zip(result.movie_id, result.vector, strict=True))
    cosine_similarities = [
        np.dot(row.vector, vectors[row.neighbour_id]) for row in result.itertuples()
    ]
    assert list(result.similarity) == pytest.approx(cosine_similarities)
    assert (result.movie_id.str[0] == result.neighbour_id.str[0]).mean() > 0.9
