"""SparkSession factory with defaults tuned for these jobs, which also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so predicate pushdown cannot skip old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs checkpoint intermediate results in every batch, so let Spark clean them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``config``.

    The master and the shared folder come from ``spark-submit`` unless set in ``config``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(config or {})}
    )
    return builder.getOrCreate()
