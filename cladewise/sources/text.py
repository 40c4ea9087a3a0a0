"""Line-oriented sources and sinks.

The sightings file and the relatives listing are headerless tab-separated
text. Spark's CSV reader would turn empty fields into nulls and its writer
would quote and trim, so both directions use the plain text source and sink
and the split/format expressions of :mod:`cladewise.functions.lines`.

A line table has one string column, ``line``. The readers accept plain text
(files, directories of part files or globs) or a Parquet table that already
holds a ``line`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "line"


def read_lines(spark: SparkSession, path: str | list[str], fmt: str = "text") -> DataFrame:
    """Read a line table with one ``line`` column, one row per line.

    ``fmt="text"`` reads UTF-8 text files split on ``\\n``; a directory is read
    whole, which covers the ``part-*`` files of a previous job and skips its
    ``_SUCCESS`` marker. ``fmt="parquet"`` reads the ``line`` column of a
    Parquet table.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "text":
        return spark.read.text(paths).withColumnRenamed("value", LINE)
    if fmt == "parquet":
        return spark.read.parquet(*paths).select(F.col(LINE).cast("string").alias(LINE))
    raise ValueError(f"unknown line format {fmt!r}; use 'text' or 'parquet'")


def write_lines(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write a one-column line table as UTF-8 text with ``\\n`` endings.

    ``mode="errorifexists"`` refuses to write into an existing folder, as the
    relatives job does; ``"overwrite"`` replaces earlier output, as ingest does.
    ``single_file=True`` moves the rows into one partition just before the
    write (``repartition(1)``), so everything upstream keeps its parallelism;
    use it only for outputs known to be small or required as one file.
    """
    if len(lines.columns) != 1:
        raise ValueError(f"a line table has one column, got {lines.columns}")
    out = lines.repartition(1) if single_file else lines
    out.write.mode(mode).option("lineSep", "\n").text(path)


def reject_separators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stop the job at a name that holds a tab or a line break.

    Names are written verbatim, so such a name would split its field or its line and the record
    would be lost on reading. Call this before the names are joined into a line.
    """
    def checked(name: str) -> Column:
        message = F.concat(F.lit(f"tab or line break inside {name}: "), F.col(name))
        return F.when(F.col(name).rlike("[\t\n\r]"), F.raise_error(message)).otherwise(F.col(name))

    return df.withColumns({name: checked(name) for name in columns})


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any of the output folders exists, before any work is done."""
    for path in filter(None, paths):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            raise FileExistsError(f"output folder {path} already exists")
