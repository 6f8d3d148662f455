"""Test that approximate aggregates stay within their stated error bounds."""

import bisect
from datetime import date

import pytest
from pyspark.sql import functions as F

from songwire.plans.reports import estimates
from songwire.sources.tables import stream_table, table_path
from songwire.statements import load_statement
from songwire.streaming.heavy_links import HeavyHitterLinks
from tests.building import START_MS, link
from tests.comparing import open_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_rolling_audience_is_within_tolerance(spark, data_dir):
    exact = open_duckdb(data_dir).sql(load_statement("exact_rolling_audience"))
    rows = estimates.approx_rolling_audience(spark, str(data_dir)).collect()
    assert {(artist, day): users for artist, day, users in rows} == {
        (artist, day): pytest.approx(users, rel=0.05)
        for artist, day, users in exact.fetchall()
    }


def test_high_cardinality_daily_sketches_merge_over_date_range(spark):
    posts = spark.range(300_000).selectExpr(
        "'Band' AS artist",
        "string(id % 100000 + id div 100000 * 50000) AS user_id",
        f"string({START_MS} + id div 100000 * 86400000) AS timestamp_ms",
    )
    sketches = estimates.build_daily_sketches(posts)
    two_day_audience = estimates.estimate_audience_between(
        sketches, date(2025, 4, 8), date(2025, 4, 9)
    )
    assert two_day_audience.first().users == pytest.approx(150_000, rel=0.03)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays_by_hour = dict(
        open_duckdb(data_dir).sql(load_statement("hourly_delays")).fetchall()
    )
    result = estimates.approx_arrival_delay(spark, str(data_dir))
    rows = result.withColumn("hour_start", F.unix_seconds("hour_start")).collect()
    assert sorted(row.hour_start for row in rows) == sorted(delays_by_hour)
    for row in rows:
        delays = delays_by_hour[row.hour_start]
        assert (row.records, row.max_ms) == (len(delays), delays[-1])
        tolerance = 0.005 * len(delays) + 1
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect.bisect_left(delays, value) + 1
            max_rank = bisect.bisect_right(delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_finds_heavy_hitters_when_links_far_outnumber_counters(
    spark, tmp_path, settings
):
    num_records = 120_000
    item_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'heavy' "
        "WHEN id % 360 = 5 THEN 'light' ELSE string(id) END"
    )
    records = spark.range(num_records).selectExpr(
        f"""'{link("")}' || {item_expr} || '"' AS record_value"""
    )
    job = HeavyHitterLinks(spark, str(tmp_path / "links"))
    for _ in range(2):
        records.write.parquet(table_path(str(tmp_path), "topic_records"), mode="append")
        stream = stream_table(spark, str(tmp_path), "topic_records", settings)
        job.start(stream, settings).awaitTermination()
    assert sorted(job.read().collect()) == [
        (
            link(name),
            pytest.approx(2 * num_records * share, abs=2 * num_records * 0.001),
            2 * num_records,
        )
        for name, share in (("heavy", 0.005), ("third", 1 / 3))
    ]
