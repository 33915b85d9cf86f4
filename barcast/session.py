"""SparkSession builders for the CLI and local runs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression makes 60-column plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to the cluster configuration.

    Results do not depend on these defaults, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for tables of a few million rows."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # With the default page size, every sort and aggregation in every task starts by zeroing tens of megabytes.
        "spark.buffer.pageSize": "1m",
    }
    return build_session(settings={**local_conf, **(settings or {})})
