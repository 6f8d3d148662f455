"""Test configuration loading and the maintenance commands that run on consumer output."""

import shlex
import signal
import threading
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from songwire import cli, commands
from songwire.config import ConfigError, load_config
from songwire.installation import Installation
from songwire.plans.upkeep.backfill import write_repaired
from songwire.plans.upkeep.compaction import post_tables, write_compact_posts
from songwire.queries import discover_queries
from songwire.settings import HOST_SETTING
from songwire.sources.topics import FolderTopic, KafkaTopic
from tests.building import START_MS, add_rows, at, link, page, post, record

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "songwire.example.toml"
DELETE_NOTICE = '{"delete": {"status": {"id_str": "2"}}}'


@pytest.fixture
def site(spark, tmp_path) -> Installation:
    return Installation(spark, load_config(overrides=[f"data={tmp_path}"]))


def songwire(context: Installation, command_line: str) -> None:
    cli.main([*shlex.split(command_line), "--data", context.config.data])


def stored(context: Installation, result_name: str, *columns: str) -> Counter:
    return Counter(
        commands.RESULT_READERS[result_name](context).select(*columns).collect()
    )


def test_example_config_matches_defaults():
    example_config = load_config(EXAMPLE_CONFIG_PATH)
    assert example_config == load_config(overrides=[f"data={example_config.data}"])


def test_overrides_are_typed_and_take_precedence_over_config_file(spark):
    overrides = [
        "host=music.example",
        "stream.files_per_batch=0",
        'feed.terms=["a=b"]',
        "topic.servers=broker.example:9092",
        "topic.options.kafka.security.protocol=SSL",
    ]
    context = Installation(spark, load_config(EXAMPLE_CONFIG_PATH, overrides))
    assert (context.settings.files_per_batch, context.terms()) == (0, ["a=b"])
    assert (
        context.enricher("consumer").host
        == context.config.fetcher.host
        == "music.example"
    )
    ssl_options = {"kafka.security.protocol": "SSL"}
    assert context.topic() == KafkaTopic(
        spark, "broker.example:9092", "posts", options=ssl_options
    )


@pytest.mark.parametrize(
    ("override", "complaint"),
    [
        ("stream.intervall=5", "unknown setting stream.intervall"),
        ("streams.drain=true", "unknown setting streams"),
        ("topic.start=newest", "earliest, latest"),
        ("feed.terms=tunes", "feed.terms must be of type list"),
        ("stream.drain=no", "stream.drain must be of type bool"),
        ("pages.refresh_seconds=1h", "pages.refresh_seconds must be of type float"),
        ("topic=posts", "topic must be of type dict"),
        ("drain", "key=value"),
    ],
)
def test_invalid_setting_raises_descriptive_error(override, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_config(EXAMPLE_CONFIG_PATH, [override])


def test_missing_data_setting_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["consume"])
    assert "'data'" in capsys.readouterr().err


def test_list_shows_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_consume_resumes_after_run_with_synchronised_outputs(site, tmp_path):
    options = """--drain --set output.in_step=true --set 'feed.terms=["hello"]'"""
    add_rows(tmp_path, "feed_lines", [(0, 0, at(0), post())])
    songwire(site, f"run {options}")
    add_rows(tmp_path, "feed_lines", [(1, 0, at(0), post(id_str="2"))])
    songwire(site, f"produce {options}")
    songwire(site, f"consume {options}")
    assert stored(site, "raw", "tweet") == {(post(),): 1, (post(id_str="2"),): 1}
    assert stored(site, "clean", "tweet_id") == {("1",): 1, ("2",): 1}


def test_maintenance_commands_and_queries_read_consumer_output(site, tmp_path, capsys):
    first = post(url=link("a"))
    second = post(id_str="2")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed").write_text(
        "\n".join([first, first, second, DELETE_NOTICE, "untracked"])
    )
    songwire(
        site,
        f"""run --drain --set feed.landing={tmp_path}/in --set 'feed.terms=["ID_"]'""",
    )
    assert stored(site, "raw", "tweet") == {
        (first,): 2,
        (second,): 1,
        (DELETE_NOTICE,): 1,
    }
    add_rows(tmp_path, "page_fetches", [(1, link("a"), at(0), 200, page())])

    maintenance_commands = [
        "compact-landed",
        "compact-archive",
        "backfill",
        "erase --landed backfill",
    ]
    for command in maintenance_commands:
        songwire(site, command)
    assert stored(site, "compact-landed", "tweet_id") == {("1",): 1, ("2",): 1}
    assert site.open(post_tables, "compact-landed").no_id.read().count() == 1
    assert stored(site, "compact-archive", "copies") == {(2,): 1, (1,): 2}
    assert stored(site, "backfill", "artist", "repaired") == {
        ("Band", True): 2,
        (None, False): 2,
    }
    for command in maintenance_commands:
        songwire(site, command)
    assert stored(site, "compact-landed", "tweet_id") == {("1",): 1}
    assert stored(site, "compact-archive", "tweet", "copies") == {
        (first, 2): 1,
        (DELETE_NOTICE, 1): 1,
    }
    assert stored(site, "backfill", "tweet_id") == {("1",): 2, (None,): 1}
    assert stored(site, "erased-landed", "tweet_id") == {("1",): 2, (None,): 1}
    assert stored(site, "erased-archive", "tweet") == {(first,): 2, (DELETE_NOTICE,): 1}

    songwire(site, f"query full_post_extract --output {tmp_path}/out")
    assert site.spark.read.parquet(f"{tmp_path}/out").count() == 3
    songwire(site, "show backfill")
    assert "Song by Band" in capsys.readouterr().out
    cli.main(["query", "artist_reach", "--data", site.path("erase")])
    assert "Band" in capsys.readouterr().out


def test_rebuilds_do_not_restore_erased_posts(site, tmp_path):
    messages = [post(), post(id_str="2"), DELETE_NOTICE]
    add_rows(
        tmp_path,
        "topic_records",
        [record(*offset_and_value) for offset_and_value in enumerate(messages)],
    )
    songwire(site, "consume --drain --set topic.start=earliest")
    songwire(site, "compact-archive")
    songwire(site, "erase")
    rebuild_commands = {
        "replay": "replay --archive compact-archive",
        "posts": "posts --drain --set topic.start=earliest",
    }
    for result_name, command in rebuild_commands.items():
        songwire(site, command)
        assert stored(site, result_name, "tweet_id").keys() - {(None,)} == {("1",)}

    expired_source_options = (
        f"--set topic.path={tmp_path}/expired --set output.archive={tmp_path}/expired"
    )
    for _ in range(2):
        songwire(site, f"history {expired_source_options}")
        assert stored(site, "history", "tweet_id") == {("1",): 1}


def test_consumer_supports_lag_monitoring_reconciliation_and_resume(site, tmp_path):
    add_rows(
        tmp_path, "topic_records", [record(0, post()), record(1, post(id_str="2"))]
    )
    songwire(site, "consume --drain --set topic.start=earliest --set topic.group=mine")
    add_rows(tmp_path, "topic_records", [record(2, post(id_str="3"))])
    songwire(site, "consume --only raw --drain --set topic.group=mine")
    assert stored(site, "commits", "group_name", "next_offset") == {("mine", 2): 1}
    lag = discover_queries()["consumer_lag"](site.spark, site.config.data)
    assert lag.select("group_name").distinct().collect() == [("mine",)]

    songwire(site, f"reconcile --output {tmp_path}/out")
    unmatched = site.spark.read.parquet(f"{tmp_path}/out").select(
        "tweet_id", "missing_from"
    )
    assert unmatched.collect() == [("3", "landed")]
    songwire(site, "resume --drain --set topic.group=mine")
    assert stored(site, "resume", "record_offset") == {(2,): 1}


def test_intake_resume_and_fetch_outputs_are_readable_by_show(site, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed").write_text("one\n")
    add_rows(
        tmp_path, "topic_records", [record(offset, "no link") for offset in range(3)]
    )
    add_rows(tmp_path, "offset_commits", [(1, "mine", 0, 2, at(0))])
    progress_option = f"--set stream.progress={tmp_path}/progress"
    songwire(site, f"intake --drain --set feed.landing={tmp_path}/in {progress_option}")
    songwire(site, "resume --drain --set topic.group=mine")
    songwire(site, "fetch")
    songwire(site, f"show progress {progress_option} --output {tmp_path}/out")
    assert stored(site, "intake", "value") == {("one",): 1}
    assert stored(site, "resume", "record_offset") == {(2,): 1}
    assert stored(site, "positions", "group_name", "next_offset") == {("mine", 3): 1}
    assert stored(site, "fetch", "url") == {}
    assert site.spark.read.parquet(f"{tmp_path}/out").first().input_rows == 1


@pytest.mark.parametrize("source", ["snapshot", "live"])
def test_consumer_enriches_from_page_snapshot(site, tmp_path, source):
    """The page never expires in this test, so the live source has nothing to fetch."""
    add_rows(tmp_path, "topic_records", [record(0, post(url=link("a")))])
    add_rows(tmp_path, "page_fetches", [(1, link("a"), at(0), 200, page())])
    songwire(site, "page-snapshot --drain")
    page_options = f"--set pages.source={source} --set pages.max_age_seconds=1e12"
    songwire(
        site, f"consume --only clean --drain --set topic.start=earliest {page_options}"
    )
    assert stored(site, "clean", "artist") == {("Band",): 1}
    assert stored(site, "fetch", "fetch_id") == {(1,): 1}


def test_queries_use_configured_host(site, tmp_path, capsys):
    add_rows(tmp_path, "topic_records", [record(0, post(url="music.example/a"))])
    try:
        songwire(site, "query longest_link --set host=music.example")
    finally:
        site.spark.conf.unset(HOST_SETTING)
    assert "https://music.example/a" in capsys.readouterr().out


def test_sigterm_lets_running_batch_finish(site, tmp_path, monkeypatch):
    add_rows(tmp_path, "feed_lines", [(1, 1, at(0), "tunes")])
    original_send = FolderTopic.send

    def signal_and_send(*args):
        signal.pthread_kill(threading.main_thread().ident, signal.SIGTERM)
        return original_send(*args)

    monkeypatch.setattr(FolderTopic, "send", signal_and_send)
    with pytest.raises(SystemExit, match=str(128 + signal.SIGTERM)):
        songwire(
            site,
            """produce --set 'feed.terms=["tunes"]' --set stream.interval_ms=60000""",
        )
    assert stored(site, "topic", "record_value") == {("tunes",): 1}
    assert site.spark.streams.active == []


def test_model_commands_train_and_predict(site, tmp_path):
    add_rows(tmp_path, "topic_records", [record(0, post())])
    shares = [
        {"batch_ms": START_MS - 1, "user_id": name, "artist": name} for name in "ab"
    ]
    add_rows(tmp_path, "landed_posts", shares)
    songwire(site, f"train-reposts {tmp_path}/model")
    songwire(site, f"repost-scores {tmp_path}/model --drain --set topic.start=earliest")
    assert stored(site, "repost-scores", "tweet_id") == {("1",): 1}
    for command, expected_count in (("recommend", 2), ("forecast", 14)):
        songwire(site, f"{command} 2025-04-07 --output {tmp_path}/{command}")
        assert (
            site.spark.read.parquet(f"{tmp_path}/{command}").count() == expected_count
        )


def test_replay_overwrites_only_days_in_range(site, tmp_path, caplog):
    timestamps = [at(-1e-6), at(0), at(86_399.999_999), at(86_400)]
    add_rows(
        tmp_path, "archived_messages", [(ts, post(url=link("a"))) for ts in timestamps]
    )
    songwire(site, "replay")
    add_rows(tmp_path, "page_fetches", [(1, link("a"), at(0), 200, page())])
    caplog.clear()
    songwire(site, "replay --first-day 2025-04-07 --last-day 2025-04-07")
    assert caplog.messages == ["replay: stored 2 rows for 2025-04-07"]
    assert stored(site, "replay", "day", "artist") == {
        (date(2025, 4, 6), None): 1,
        (date(2025, 4, 7), "Band"): 2,
        (date(2025, 4, 8), None): 1,
    }


def test_compaction_and_repair_are_idempotent(spark, awkward_dir, tmp_path):
    context = Installation(spark, load_config(overrides=[f"data={awkward_dir}"]))
    landed = context.table("landed_posts")
    fetches = context.table("page_fetches")
    steps = (
        lambda df: write_compact_posts(df, str(tmp_path / "compact")).posts.read(),
        lambda df: write_repaired(df, fetches, str(tmp_path / "repaired")).read(),
    )
    for step in steps:
        first_result = step(landed)
        assert Counter(first_result.collect()) == Counter(step(first_result).collect())
