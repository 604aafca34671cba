"""Spark session settings the jobs are written for.

Adaptive query execution re-plans joins and aggregations at run time: it coalesces
small shuffle partitions, switches a join to broadcast only when the measured side
is under ``spark.sql.autoBroadcastJoinThreshold``, and splits skewed partitions of
sort-merge joins (the hot institutional member holds a large share of loans and
payments). The session time zone is UTC so dates and feed timestamps compare the
same on every executor.

Before a job runs, a join side is broadcast only when its estimated size is under
the threshold. The estimate starts from the Parquet bytes on disk, which are
compressed, so the file compression factor scales it up to an in-memory bound that
covers usual Parquet compression ratios. At run time, adaptive execution turns a
join into a broadcast only from the measured size of the shuffled side.

Recording the Python line of every column expression is off: for jobs with hundreds of
expressions, such as the integrity report, it takes longer than the rest of planning.
Turn ``spark.python.sql.dataFrameDebugging.enabled`` on to see those lines in errors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.sources.fileCompressionFactor": "4.0",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "lendwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's settings.

    ``master`` is left to the deployment when omitted. ``shuffle_partitions`` should
    be sized so that one shuffle partition fits an executor core's memory at the
    data size in use; AQE coalesces partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
