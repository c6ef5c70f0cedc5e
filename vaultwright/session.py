"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# A load plans dozens of queries and repeats them for every window. These settings keep their generated
# code cached across windows and avoid the overhead of capturing each column expression's call site.
JOB_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
}


def get_submitted_session() -> SparkSession:
    """Return the session configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName("vaultwright")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    conf = {
        **JOB_SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("vaultwright")
        .config(map=conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
