"""The models keep up with their baselines on held-out rows, and never learn from those rows."""

import logging
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from songwire.functions.times import start_ms
from songwire.plans.models import forecast, recommendations, reposts, segments
from songwire.sources.tables import read_table, stream_table
from songwire.statements import load_statement
from songwire.streaming.scoring import RepostScores, stream_repost_scores
from tests.building import add_rows, make_author, frame, post, record
from tests.comparing import assert_matches_sql, open_duckdb
from tests.worked_examples import DAY_SECONDS, landed

CANDIDATES_SQL = load_statement("repost_candidates")


def query_daily_shares(data_dir) -> list[tuple[str, str, date]]:
    return open_duckdb(data_dir).sql(load_statement("daily_artist_shares")).fetchall()


def group_suggestions(suggestions) -> dict[str, list[str]]:
    lists = defaultdict(list)
    for row in sorted(suggestions.collect(), key=lambda row: (-row.score, row.artist)):
        lists[row.user_id].append(row.artist)
        assert row.position == len(lists[row.user_id])
    return lists


def test_recommendations_are_new_personal_and_keep_up_with_popularity(
    spark, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "songwire")
    shares = query_daily_shares(sample_dir)
    cut = recommendations.HELD_OUT_FROM
    known = {(user, artist) for user, artist, day in shares if day < cut}
    later = {(user, artist) for user, artist, day in shares if day >= cut}
    fans = Counter(artist for _, artist in known)
    popular = sorted(fans, key=lambda artist: (-fans[artist], artist))
    baseline = {
        user: [artist for artist in popular if (user, artist) not in known][:10]
        for user, _ in known
    }

    def pairs(lists: dict) -> set:
        return {(user, artist) for user, artists in lists.items() for artist in artists}

    lists = group_suggestions(
        recommendations.artist_recommendations(spark, str(sample_dir))
    )
    assert Counter(user for user, _ in pairs(lists)) == Counter(
        user for user, _ in pairs(baseline)
    )
    assert not pairs(lists) & known
    assert len(pairs(lists) & later) >= 0.8 * len(pairs(baseline) & later)
    assert sum(lists[user] == baseline[user] for user in baseline) <= len(baseline) / 2
    hits = {
        "model": len(pairs(lists) & later),
        "baseline": len(pairs(baseline) & later),
    }
    assert caplog.records[-1].args == hits


def test_held_out_shares_change_no_recommendation(spark):
    def suggestions(rows: list[dict]) -> list:
        posts = frame(spark, "landed_posts", rows)
        return sorted(
            recommendations.recommend_artists(posts, date(2025, 4, 8)).collect()
        )

    known = [landed(n, n % 5, artist=f"artist {n % 7}") for n in range(20)]
    later = [
        landed(n, n % 9, DAY_SECONDS, artist=f"artist {n % 2 + 6}") for n in range(40)
    ]
    assert suggestions(known) == suggestions(known + later) != []


def test_someone_who_shared_nearly_everything_gets_what_is_left(spark, as_if_large):
    artists = [f"artist {number}" for number in range(1500)]
    shares = [
        *(("bot", artist) for artist in artists),
        *(("fan", name) for name in artists[2:]),
    ]
    model = recommendations.Recommender(
        frame(spark, "user_id STRING, artist STRING", shares)
    )
    assert group_suggestions(model.suggestions()) == {"fan": artists[:2]}


def test_segments_are_settled_and_tighter_than_favourite_times(spark, sample_dir):
    users = segments.listener_segments(spark, str(sample_dir)).toPandas()
    points = users[list(segments.DAY_PARTS)].to_numpy()
    labels = users["segment"].to_numpy()

    def distances(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared, to the mean of each user's own group and to the nearest mean."""
        names, own = np.unique(groups, return_inverse=True)
        means = np.array([points[groups == name].mean(axis=0) for name in names])
        squares = ((points[:, None] - means) ** 2).sum(axis=2)
        return squares[np.arange(len(own)), own], squares.min(axis=1)

    own, nearest = distances(labels)
    assert set(labels) == set(range(5))
    assert np.mean(own <= nearest + 1e-12) >= 0.95
    assert own.sum() <= distances(points.argmax(axis=1))[0].sum()


def test_profiles_count_each_post_once(spark, awkward_dir):
    result = segments.listener_segments(spark, str(awkward_dir)).drop("segment")
    assert (
        assert_matches_sql(result, load_statement("posting_profiles"), awkward_dir) > 0
    )


def test_held_out_posts_have_their_true_labels(spark, awkward_dir):
    result = reposts.repost_likelihood(spark, str(awkward_dir)).drop("probability")
    held_out = f"SELECT * EXCLUDE (held_out) FROM ({CANDIDATES_SQL}) WHERE held_out"
    assert assert_matches_sql(result, held_out, awkward_dir) > 0


def test_the_repost_model_beats_the_base_rate_and_scores_a_stream_alike(
    spark, sample_dir, tmp_path, settings
):
    records = read_table(spark, str(sample_dir), "topic_records")
    saved = str(tmp_path / "model")
    posts = reposts.predict_reposts(records, saved).toPandas()
    training = f"SELECT avg(reposted::INT) FROM ({CANDIDATES_SQL}) WHERE NOT held_out"
    [(base_rate,)] = open_duckdb(sample_dir).sql(training).fetchall()

    def area_under_curve(scores) -> float:
        ahead = (
            scores[posts.reposted].to_numpy()[:, None]
            - scores[~posts.reposted].to_numpy()
        )
        return (np.sign(ahead).mean() + 1) / 2

    def squared_error(prediction) -> float:
        return ((prediction - posts.reposted) ** 2).mean()

    assert posts.probability.between(0, 1).all()
    assert (
        area_under_curve(posts.probability)
        >= area_under_curve(posts.follower * 1.0) - 0.01
    )
    assert squared_error(posts.probability) < squared_error(base_rate)

    job = RepostScores(spark, str(tmp_path / "scores"))
    stream = stream_table(spark, str(sample_dir), "topic_records", settings)
    job.start(stream, LogisticRegressionModel.load(saved), settings).awaitTermination()
    streamed = set(job.read().select("tweet_id", "probability").collect())
    assert set(zip(posts.tweet_id, posts.probability)) <= streamed


def test_later_posts_are_scored_without_knowing_their_outcome(spark, tmp_path):
    def posted(number: int) -> tuple:
        message = post(
            id_str=str(number), user=make_author(followers_count=10 ** (number % 4))
        )
        return record(number, message, seconds=number // 4 * DAY_SECONDS)

    def scores(query, **reposted_on: int) -> list:
        folder = tmp_path / f"{query.__name__}-{len(reposted_on)}"
        again = [
            record(
                9,
                post(id_str="9", retweeted_status={"id_str": name[-1]}),
                seconds=day * DAY_SECONDS,
            )
            for name, day in reposted_on.items()
        ]
        add_rows(folder, "topic_records", [*map(posted, range(8)), *again])
        return sorted(
            query(spark, str(folder)).select("tweet_id", "probability").collect()
        )

    expected = scores(reposts.repost_likelihood, post_3=0)
    assert [tweet_id for tweet_id, _ in expected] == ["4", "5", "6", "7"]
    assert scores(reposts.repost_likelihood, post_3=0, post_4=1) == expected
    assert scores(stream_repost_scores, post_3=0, post_4=1, post_0=1) == expected


def test_forecasts_are_as_good_as_the_better_baseline(spark, sample_dir, caplog):
    caplog.set_level(logging.INFO, "songwire")
    users = Counter((artist, day) for _, artist, day in query_daily_shares(sample_dir))
    artists = {artist for artist, day in users if day < forecast.HOLDOUT_START_DATE}
    week = [forecast.HOLDOUT_START_DATE + timedelta(days) for days in range(7)]
    rows = sorted(forecast.artist_share_forecast(spark, str(sample_dir)).collect())
    assert [row[:3] for row in rows] == [
        (artist, day, users[artist, day]) for artist in sorted(artists) for day in week
    ]

    def error(predictions) -> float:
        return np.sqrt(
            np.mean((np.array(predictions) - [row.users for row in rows]) ** 2)
        )

    past = np.array(
        [[users[a, day - timedelta(n)] for n in range(1, 8)] for a, day, *_ in rows]
    )
    forecasts = [row.forecast for row in rows]
    assert min(forecasts) >= 0
    assert error(forecasts) <= 1.1 * min(error(past[:, 0]), error(past.mean(axis=1)))
    errors = map(error, (forecasts, past[:, 0], past.mean(axis=1)))
    assert list(caplog.records[-1].args.values()) == pytest.approx(list(errors))


def test_a_forecast_does_not_depend_on_its_own_or_later_days(spark, sample_dir):
    day = forecast.HOLDOUT_START_DATE + timedelta(2)
    posts = read_table(spark, str(sample_dir), "landed_posts")

    def forecasts(known) -> dict[str, float]:
        days = forecast.forecast_shares(known)
        return dict(
            days.where(F.col("day") == day).select("artist", "forecast").collect()
        )

    earlier = posts.where(F.col("batch_ms") < start_ms(day))
    assert forecasts(posts) == pytest.approx(forecasts(earlier))
