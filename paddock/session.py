"""Spark session settings the jobs rely on.

Jobs never create their own session when handed one; this helper is for the
command line and for tests. The settings that matter for correctness are the
UTC session time zone (race start times and load stamps are UTC) and ANSI mode
left on (invalid text is parsed with ``try_`` functions instead). The rest are
performance settings: adaptive execution for skewed joins and small shuffles,
and no web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings applied to every session built here; callers may override them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "paddock", master: str | None = None, shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above.

    ``spark.checkpoint.dir`` is only set when the cluster does not name one,
    so that a local run still has somewhere to cut lineage.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint folder.

    On a cluster it must be configured (a shared folder, ``spark.checkpoint.dir``);
    only a local-mode session without one gets a folder of its own.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            return None
        current = tempfile.mkdtemp(prefix="paddock-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current
