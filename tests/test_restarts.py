"""Every streaming job matches its reference SQL regardless of input batching, and after a crash.

Each job is started three times through the CLI. The edge-case tables arrive in random order, one
third before each run, and the second run crashes after writing a batch but before committing
it.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from songwire import cli, commands
from songwire.config import load_config
from songwire.installation import Installation
from songwire.statements import load_statement
from songwire.streaming import runner
from tests.awkward import awkward_tables
from tests.building import add_rows
from tests.comparing import assert_matches_sql, open_duckdb

TOPIC = ["topic_records"]
# Maps each command to its streamed input tables and the reference SQL for each of its outputs.
JOB_CASES = {
    "consume": (TOPIC, {"raw": "raw_archive_stream", "clean": "clean_stream"}),
    "run": (["feed_lines"], {"clean": "feed_to_clean"}),
    "quarantine": (TOPIC, {"quarantine": "quarantine_messages"}),
    "unique-posts": (TOPIC, {"unique-posts": "stream_unique_posts"}),
    "page-snapshot": (["page_fetches"], {"page-snapshot": "page_snapshot_upsert"}),
    "posts": (TOPIC, {"posts": "merge_new_posts"}),
    "profiles": (TOPIC, {"profiles": "user_profile_upsert"}),
    "trending": (TOPIC, {"trending": "stream_trending_links"}),
    "artist-hours": (TOPIC, {"artist-hours": "stream_artist_hourly"}),
    "heavy-links": (TOPIC, {"heavy-links": "exact_heavy_links"}),
    "sessions": (TOPIC, {"sessions": "stream_user_sessions"}),
    "page-wait": ([*TOPIC, "page_fetches"], {"page-wait": "stream_page_wait"}),
}


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    def run(command: str, streamed_tables: list[str]) -> Installation:
        overrides = _overrides(command, tmp_path)
        cli_args = [
            command,
            "--drain",
            *(f"--set={override}" for override in overrides),
        ]
        last_job = "consumer-clean" if command in ("consume", "run") else command

        def crash_before_commit(message, job, *_):
            if job == last_job:
                raise OSError("crashed before the commit")

        for name, rows in awkward_tables().items():
            if name not in streamed_tables:
                add_rows(tmp_path, name, rows)
        for run_index in range(3):
            for name in streamed_tables:
                add_rows(tmp_path, name, awkward_tables()[name][run_index::3])
            if run_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(runner.log, "info", crash_before_commit)
                    with pytest.raises(
                        StreamingQueryException, match="crashed before the commit"
                    ):
                        cli.main(cli_args)
            else:
                cli.main(cli_args)
        return Installation(spark, load_config(overrides=overrides))

    return run


def _overrides(command: str, folder: Path) -> list[str]:
    overrides = [f"data={folder}", "topic.start=earliest"]
    if command in ("consume", "run"):
        overrides += [f"output.archive={folder}/raw", f"output.clean={folder}/clean"]
    if command == "run":
        overrides.append(f"topic.path={folder}/topic")
    return overrides


@pytest.mark.parametrize("command", JOB_CASES)
def test_restarts_do_not_lose_or_duplicate_rows(run_in_pieces, tmp_path, command):
    streamed_tables, outputs = JOB_CASES[command]
    context = run_in_pieces(command, streamed_tables)
    for output_name, query_name in outputs.items():
        columns = open_duckdb(tmp_path).sql(load_statement(query_name)).columns
        output_df = commands.RESULT_READERS[output_name](context).select(*columns)
        assert assert_matches_sql(output_df, load_statement(query_name), tmp_path) > 0
