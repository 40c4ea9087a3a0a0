"""Session settings and shared work folders.

The jobs run on any ``SparkSession``; :func:`build_session` only adds the
settings this workload relies on at archive scale:

* adaptive execution, which sizes shuffle partitions from real map output,
  turns a join against a small table into a broadcast join once that table's
  measured size is known, and splits skewed join partitions (a kingdom
  holding most lineages) across several tasks;
* a shuffle partition count sized for the cluster, which adaptive execution
  then coalesces for the small post-count stages;
* no broadcast joins chosen from size *estimates*: a side is broadcast only
  after adaptive execution has measured it (or under an explicit hint on a
  table with a proven size bound, such as the hot keys of a salted join).
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings applied by build_session; callers' own settings take precedence.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cladewise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A ``SparkSession`` with the settings of :data:`SCALE_SETTINGS`.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from; on a cluster set it to a few times the total executor cores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``, or a directory set with
    ``SparkContext.setCheckpointDir``). When none is set and Spark runs in
    local mode, a fresh temporary folder is created and registered; on a
    cluster a machine-local folder would be invisible to executors, so an
    unset value is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session has no local SparkContext
    if not configured and sc is not None:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(HDFS, S3, GCS, ...) before running streaming or checkpointed jobs"
        )
    folder = tempfile.mkdtemp(prefix="cladewise-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`checkpoint_root` for one run of a job."""
    return os.path.join(checkpoint_root(spark), "cladewise", f"{name}-{uuid.uuid4().hex}")


@contextlib.contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs inside the block; earlier values come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
