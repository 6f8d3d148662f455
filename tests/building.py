"""Test data builders. All posts, accounts, links and pages are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession

from songwire.schemas import TABLES

START = datetime(2025, 4, 7, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
ABSENT = object()

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def link(item: object) -> str:
    return f"https://open.tunes.example/track/{item}"


def make_author(**overrides: object) -> dict:
    defaults = {
        "screen_name": "ada",
        "id_str": "7",
        "followers_count": 12,
        "location": "Lund",
    }
    return _changed(defaults, overrides)


def post(**overrides: object) -> str:
    """Build a JSON post from valid defaults and ``overrides``. Pass ``ABSENT`` to omit a key."""
    defaults = {
        "id_str": "1",
        "lang": "en",
        "text": "hello",
        "timestamp_ms": str(START_MS),
        "source": '<a href="https://app.example">Pipit</a>',
        "user": make_author(),
    }
    return json.dumps(_changed(defaults, overrides))


def page(title: str = "Song", artist: str = "Band", duration: object = 200) -> str:
    return (
        f"<html><head><title>{title} by {artist}</title>"
        f'<meta property="og:title" content="{title}">'
        f'<meta property="twitter:audio:artist_name" content="{artist}">'
        '<meta property="og:type" content="music.song">'
        f'<meta property="music:duration" content="{duration}"></head></html>'
    )


def record(
    offset: int, value: str | None, partition: int = 0, seconds: float = 0
) -> tuple:
    return offset, partition, at(seconds), None, value


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or a table name."""
    columns = [column.split() for column in TABLES.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return ``df`` and an accumulator that counts its rows each time they are read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def add_rows(data_dir: Path, table_name: str, rows: Iterable[Sequence | dict]) -> None:
    """Add one Parquet file to a table atomically, since a stream may be reading the table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".incomplete")
    (table_dir / ".incomplete").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def make_numbered_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build ``(number, text)`` rows, shuffled so expressions run in tasks, not in the optimiser."""
    return frame(spark, "number INT, text STRING", enumerate(texts)).repartition(2)


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and map each of ``texts`` to its result."""
    return dict(make_numbered_texts(spark, texts).select("text", expression).collect())


@contextmanager
def as_large(spark: SparkSession) -> Iterator[None]:
    """Plan small inputs like large ones by disabling auto broadcasts and partition coalescing."""
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in config:
            spark.conf.unset(key)


def _changed(defaults: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }
