"""Loading the three input tables of a data folder.

A data folder holds one Parquet table per input:

* ``occurrences.parquet``: raw occurrence records;
* ``sighting_lines.parquet``: the sightings text, one ``line`` per row;
* ``relative_lines.parquet``: a relatives listing, one ``line`` per row.

The query functions of :mod:`cladewise.plans` take ``(spark, data_dir)`` and
read from here; the jobs of :mod:`cladewise.plans.jobs` read files given by
path in any supported format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cladewise.sources.occurrences import read_occurrences
from cladewise.sources.text import read_lines

OCCURRENCES = "occurrences"
SIGHTING_LINES = "sighting_lines"
RELATIVE_LINES = "relative_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_occurrences(spark, table_path(data_dir, OCCURRENCES))


def load_sighting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, SIGHTING_LINES), fmt="parquet")


def load_relative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, RELATIVE_LINES), fmt="parquet")
