"""Streaming sources for the unfiltered feed, with messages in the ``value`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.settings import StreamSettings
from songwire.sources.tables import stream_files, stream_table


def stream_landing_folder(
    spark: SparkSession, path: str, settings: StreamSettings
) -> DataFrame:
    """Stream a folder of UTF-8 text files with one message per line, dropping empty keep-alives.

    Lines may end in CRLF, CR or LF. Files must be fully written before being moved into the folder.
    """
    return stream_files(spark, path, "value STRING", settings, "text").filter(
        F.col("value") != ""
    )


def stream_polled_lines(
    spark: SparkSession, data_dir: str, settings: StreamSettings
) -> DataFrame:
    """Stream the feed's stored poll results. A poll that timed out has a null message."""
    polls = stream_table(spark, data_dir, "feed_lines", settings)
    return polls.selectExpr("line_id", "line AS value")
