"""Occurrence record scans.

Occurrence exports are Parquet. ``read_occurrences`` accepts any file,
directory or glob Spark understands (``s3a://``, ``gs://``, ``hdfs://``,
local). Columns are chosen by name later on, so Catalyst prunes the scan to
the seven rank columns and pushes the ``IS NOT NULL`` tests into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Hadoop's credentials provider for reading public buckets without signing.
ANONYMOUS_S3_PROVIDER = "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"


def read_occurrences(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan occurrence Parquet files: one row per raw record, every column."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def s3_public_bucket_conf(bucket: str) -> dict[str, str]:
    """Spark settings that read a public S3 bucket anonymously.

    Pass them to ``SparkSession.builder.config`` (the ``hadoop-aws`` jar must
    be on the classpath), then read ``s3a://<bucket>/<key>`` with
    :func:`read_occurrences`. Only the named bucket is made anonymous, so
    other buckets keep the cluster's credentials.
    """
    return {f"spark.hadoop.fs.s3a.bucket.{bucket}.aws.credentials.provider": ANONYMOUS_S3_PROVIDER}


def s3_path(bucket: str, key: str) -> str:
    """``s3a://`` URL of an object or prefix."""
    return f"s3a://{bucket}/{key.lstrip('/')}"
