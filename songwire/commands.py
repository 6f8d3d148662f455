"""CLI commands. Each function's name is the command name and its docstring is the help text."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from songwire.config import ConfigError
from songwire.installation import Installation
from songwire.plans.audits import reconciliation
from songwire.plans.models import reposts
from songwire.plans.models.forecast import forecast_shares
from songwire.plans.models.recommendations import recommend_artists
from songwire.plans.upkeep import compaction
from songwire.plans.upkeep.backfill import repaired_table, write_repaired
from songwire.plans.upkeep.crawling import fetch_due_pages
from songwire.plans.upkeep.deletions import erase_deleted, erased_stores
from songwire.plans.upkeep.history import history_table, publish_history
from songwire.plans.upkeep.replay import read_replayed, replay_days
from songwire.queries import discover_queries
from songwire.settings import HOST_SETTING
from songwire.sources.tables import stream_append_folder
from songwire.streaming.artist_hours import ArtistHours
from songwire.streaming.consumer import start_consumer
from songwire.streaming.end_to_end import run_producer_and_consumer
from songwire.streaming.heavy_links import HeavyHitterLinks
from songwire.streaming.page_wait import PageIntervalJoin
from songwire.streaming.producer import (
    message_folder,
    receipt_folder,
    start_file_intake,
    start_producer,
)
from songwire.streaming.progress import ProgressLog
from songwire.streaming.quarantine import Quarantine
from songwire.streaming.resume import position_table, record_archive, start_from_commits
from songwire.streaming.scoring import RepostScores
from songwire.streaming.sessions import UserSessions
from songwire.streaming.trending import TrendingLinks
from songwire.streaming.unique import UniquePosts
from songwire.streaming.upserts import PostTable, UserProfiles


def produce(site: Installation) -> None:
    """Publish feed messages that mention a tracked term to the topic."""
    feed, topic = site.feed(), site.topic()
    start_producer(
        feed, site.terms(), topic, site.settings, site.receipts()
    ).awaitTermination()


def consume(site: Installation, only: str | None = None) -> None:
    """Archive topic messages, write clean rows, and commit the offsets written to both sinks."""
    start_consumer(
        site.topic(),
        site.settings,
        archive=None if only == "clean" else site.archive(),
        datasets=None if only == "raw" else site.datasets(),
        enricher=site.enricher("consumer"),
        commits=site.commits(),
        start=site.config.topic.start,
        in_step=site.config.output.in_step,
    ).awaitTermination()


def run(site: Installation) -> None:
    """Run the producer and the consumer together."""
    run_producer_and_consumer(
        site.feed(),
        site.terms(),
        site.topic(),
        site.settings,
        archive=site.archive(),
        datasets=site.datasets(),
        enricher=site.enricher("consumer"),
        commits=site.commits(),
        receipts=site.receipts(),
        in_step=site.config.output.in_step,
    )


def intake(site: Installation) -> None:
    """Ingest all messages from the text files in the landing directory, without filtering."""
    landing_dir = _require_setting(site.config.feed.landing, "feed.landing")
    output = site.open(message_folder, "intake")
    start_file_intake(landing_dir, output, site.settings).awaitTermination()


def resume(site: Installation) -> None:
    """Archive a consumer group's unread records, starting from its committed offsets."""
    start_from_commits(
        site.topic(),
        site.commits().read(),
        site.open(record_archive, "resume"),
        site.open(position_table, "positions"),
        site.settings,
        site.config.topic.group,
    ).awaitTermination()


def quarantine(site: Installation) -> None:
    """Split the topic into valid and rejected messages, recording rejection reasons."""
    job = site.open(Quarantine, "quarantine")
    job.start(site.records("quarantine"), site.settings).awaitTermination()


def unique_posts(site: Installation) -> None:
    """Deduplicate the stream of post messages."""
    job = site.open(UniquePosts, "unique-posts")
    job.start(site.records("unique-posts"), site.settings).awaitTermination()


def page_snapshot(site: Installation) -> None:
    """Maintain a snapshot of the latest page per link as fetches arrive."""
    fetches = stream_append_folder(site.fetches(), site.settings)
    site.page_snapshot().start(fetches, site.settings).awaitTermination()


def posts(site: Installation) -> None:
    """Maintain one row per post: bootstrap from the landed rows, then upsert from the topic."""
    table = site.open(PostTable, "posts")
    drop_deleted = site.deleted_ids().eraser().posts
    table.load(drop_deleted(site.datasets().read()))
    records = site.records("posts")
    enricher = site.enricher("posts")
    table.start(records, enricher, site.settings, drop_deleted).awaitTermination()


def profiles(site: Installation) -> None:
    """Maintain one profile per author: bootstrap from landed rows, then upsert from the topic."""
    table = site.open(UserProfiles, "profiles")
    table.load(site.datasets().read())
    table.start(site.records("profiles"), site.settings).awaitTermination()


def trending(site: Installation) -> None:
    """Track the five most shared links in each one-hour sliding window."""
    job = site.open(TrendingLinks, "trending")
    job.start(site.records("trending"), site.settings, site.host).awaitTermination()


def artist_hours(site: Installation) -> None:
    """Maintain hourly share counts per artist."""
    job = site.open(ArtistHours, "artist-hours")
    job.run(
        site.records("artist-shares"), site.enricher("artist-shares"), site.settings
    )


def sessions(site: Installation) -> None:
    """Sessionize each user's posts."""
    job = site.open(UserSessions, "sessions")
    job.start(site.records("sessions"), site.settings, site.host).awaitTermination()


def page_wait(site: Installation) -> None:
    """Join each record to the first page fetched within ten minutes of its arrival."""
    records = site.records("page-wait")
    fetches = stream_append_folder(site.fetches(), site.settings)
    job = site.open(PageIntervalJoin, "page-wait")
    job.start(records, fetches, site.settings, site.host).awaitTermination()


def heavy_links(site: Installation) -> None:
    """Track the stream's heavy-hitter links."""
    job = site.open(HeavyHitterLinks, "heavy-links")
    job.start(site.records("heavy-links"), site.settings, site.host).awaitTermination()


def repost_scores(site: Installation, model: str) -> None:
    """Predict the repost probability of incoming posts using a saved model."""
    job = site.open(RepostScores, "repost-scores")
    fitted_model = LogisticRegressionModel.load(model)
    job.start(
        site.records("repost-scores"), fitted_model, site.settings
    ).awaitTermination()


def fetch(site: Installation) -> None:
    """Fetch missing or stale pages for the links in the topic."""
    config = site.config
    records = site.topic().read()
    fetch_due_pages(
        records, site.fetches(), config.fetcher, config.pages.max_age_seconds
    )


def replay(
    site: Installation,
    archive: str = "raw",
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Rebuild clean rows from an archive, optionally limited to a date range."""
    messages = _read_archived_messages(site, archive)
    fetches = site.fetches().read()
    replay_days(messages, fetches, site.path("replay"), first_day, last_day, site.host)


def compact_landed(site: Installation, landed: str = "clean") -> None:
    """Compact the per-batch datasets into one deduplicated post table partitioned by day."""
    compaction.write_compact_posts(
        _read_stored_posts(site, landed), site.path("compact-landed")
    )


def compact_archive(site: Installation, archive: str = "raw") -> None:
    """Compact an archive into daily partitions, deduplicated by message text."""
    compaction.write_compact_messages(
        _read_archived_messages(site, archive), site.path("compact-archive")
    )


def backfill(site: Installation, landed: str = "clean") -> None:
    """Write a copy of the landed rows with failed page lookups backfilled."""
    write_repaired(
        _read_stored_posts(site, landed), site.fetches().read(), site.path("backfill")
    )


def erase(site: Installation, landed: str = "clean", output: str | None = None) -> None:
    """Write the landed rows and the archive, excluding posts referenced by delete notices."""
    inputs = site.topic().read(), RESULT_READERS[landed](site), site.archived_messages()
    _write_or_show(
        erase_deleted(*inputs, site.deleted_ids(), site.path("erase")), output
    )


def history(site: Installation, landed: str = "clean") -> None:
    """Backfill, replay, merge and apply deletes in one run, then publish the deduplicated posts."""
    inputs = RESULT_READERS[landed](site), site.archived_messages(), site.topic().read()
    fetches = site.fetches().read()
    deleted_ids = site.deleted_ids()
    publish_history(*inputs, fetches, deleted_ids, site.path("history"), site.host)


def reconcile(site: Installation, output: str | None = None) -> None:
    """List posts found in only one of the consumer's two sinks, and log daily totals."""
    report = reconciliation.reconcile(site.archived_messages(), site.datasets().read())
    reconciliation.log_daily_reconciliation(report)
    _write_or_show(report.unmatched, output)


def train_reposts(site: Installation, model: str) -> None:
    """Train the repost model on the entire topic and save it to a new directory."""
    reposts.train_repost_model(reposts.build_labelled_posts(site.topic().read())).save(
        model
    )


def recommend(
    site: Installation, held_out_from: date, output: str | None = None
) -> None:
    """Recommend artists from shares before a cutoff date, and log hits in the holdout period."""
    _write_or_show(recommend_artists(site.datasets().read(), held_out_from), output)


def forecast(
    site: Installation, held_out_from: date, output: str | None = None
) -> None:
    """Forecast sharers per artist for the week starting on a given date, and log the error."""
    _write_or_show(forecast_shares(site.datasets().read(), held_out_from), output)


def query(site: Installation, name: str, output: str | None = None) -> None:
    """Run a built-in query against the tables in the data directory."""
    site.spark.conf.set(HOST_SETTING, site.host)
    _write_or_show(discover_queries()[name](site.spark, site.config.data), output)


def show(site: Installation, result: str, output: str | None = None) -> None:
    """Read the current stored output of another command."""
    _write_or_show(RESULT_READERS[result](site), output)


def _read_stored_posts(site: Installation, result: str) -> DataFrame:
    """Read stored posts, excluding deleted ones so maintenance jobs cannot reintroduce them."""
    return site.deleted_ids().eraser().posts(RESULT_READERS[result](site))


def _read_archived_messages(site: Installation, result: str) -> DataFrame:
    """Read archived messages, excluding deleted posts as ``_read_stored_posts`` does."""
    stored_df = RESULT_READERS[result](site)
    archive = (
        compaction.to_archive_rows(stored_df)
        if result == "compact-archive"
        else stored_df
    )
    return site.deleted_ids().eraser().messages(archive.select("written_at", "tweet"))


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _require_setting(value: str | None, setting: str) -> str:
    if not value:
        raise ConfigError(f"this command needs the setting {setting}")
    return value


def _get_progress_report(site: Installation) -> DataFrame:
    return ProgressLog(
        site.spark, _require_setting(site.settings.progress, "stream.progress")
    ).report()


STREAMING_COMMANDS = (
    produce,
    consume,
    run,
    intake,
    resume,
    quarantine,
    unique_posts,
    page_snapshot,
    posts,
    profiles,
    trending,
    artist_hours,
    sessions,
    page_wait,
    heavy_links,
    repost_scores,
)
BATCH_COMMANDS = (
    fetch,
    replay,
    compact_landed,
    compact_archive,
    backfill,
    erase,
    history,
    reconcile,
    train_reposts,
    recommend,
    forecast,
    query,
    show,
)
RESULT_READERS: dict[str, Callable[[Installation], DataFrame]] = {
    "topic": lambda site: site.topic().read(),
    "raw": lambda site: site.archived_messages(),
    "clean": lambda site: site.datasets().read(),
    "receipts": lambda site: site.open(receipt_folder, "receipts").read(),
    "commits": lambda site: site.commits().read(),
    "progress": _get_progress_report,
    "intake": lambda site: site.open(message_folder, "intake").read(),
    "resume": lambda site: site.open(record_archive, "resume").read(),
    "positions": lambda site: site.open(position_table, "positions").read(),
    "quarantine": lambda site: site.open(Quarantine, "quarantine").read(),
    "unique-posts": lambda site: site.open(UniquePosts, "unique-posts").read(),
    "page-snapshot": lambda site: site.page_snapshot().read(),
    "posts": lambda site: site.deleted_ids()
    .eraser()
    .posts(site.open(PostTable, "posts").read()),
    "profiles": lambda site: site.open(UserProfiles, "profiles").read(),
    "trending": lambda site: site.open(TrendingLinks, "trending").read(),
    "artist-hours": lambda site: site.open(ArtistHours, "artist-hours").read(),
    "sessions": lambda site: site.open(UserSessions, "sessions").read(),
    "page-wait": lambda site: site.open(PageIntervalJoin, "page-wait").read(),
    "heavy-links": lambda site: site.open(HeavyHitterLinks, "heavy-links").read(),
    "repost-scores": lambda site: site.open(RepostScores, "repost-scores").read(),
    "fetch": lambda site: site.fetches().read(),
    "replay": lambda site: site.open(read_replayed, "replay"),
    "compact-landed": lambda site: site.open(
        compaction.post_tables, "compact-landed"
    ).posts.read(),
    "compact-archive": lambda site: site.open(
        compaction.message_table, "compact-archive"
    ).read(),
    "backfill": lambda site: site.open(repaired_table, "backfill").read(),
    "erased-landed": lambda site: site.open(erased_stores, "erase").landed.read(),
    "erased-archive": lambda site: site.open(erased_stores, "erase").archive.read(),
    "deleted-ids": lambda site: site.deleted_ids().read(),
    "history": lambda site: site.open(history_table, "history").read(),
}
