"""Exact deduplication with keyed streaming state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cladewise.llm.words import lower_ascii, whole_text
from cladewise.session import fresh_work_dir

#: Digests of repeated texts up to which they go to every executor: about 100 bytes each.
SMALL_ROWS = 500_000

#: Spark's state store that keeps its entries on disk.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # For all stores of an executor together; the rest stays on disk.
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Files take the room of their content, not megabytes set aside for each of many small stores.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, with A-Z in lower case."""
    return F.sha2(lower_ascii(text), 256)


def first_copies(rows: DataFrame, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream `digest, id, file` rows into disk-backed state, an entry per digest that never expires.

    An entry holds the digest, the largest id seen with it, the file that holds this row's text,
    and the number of rows. Copies meet inside each task before they are shuffled. `rows` is a
    table read from files; each micro-batch writes the entries it changed under `folder`, over any
    earlier try of the same batch. Returns the final entries.
    """
    spark, source = rows.sparkSession, f"{folder}/rows"
    rows.write.parquet(source)
    entries = (
        spark.readStream.schema(rows.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "file")).alias("keep"), F.count("*").alias("group_size"))
    )
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        query = (
            entries.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{folder}/entries/batch={batch}"))
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    schema = entries.schema.add("batch", "long")
    changes = spark.read.schema(schema).option("basePath", f"{folder}/entries").parquet(f"{folder}/entries/batch=*")
    return changes.groupBy("digest").agg(F.max_by(F.struct("keep", "group_size"), "batch").alias("last")).select("digest", "last.*")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal after lower-casing A-Z, and keep the row with the largest id.

    Digests find the groups. Where a digest occurs more than once, the full bytes are compared: the
    smallest and the largest text of the group must be equal. Two texts with one digest would stop the job.

    A null text counts as empty. A null id is smaller than any other. Rows that repeat the largest
    id with the same text are all marked as kept. An empty table gives no rows. Other columns are
    not kept.

    Returns a row per input row: the id, `keep_id`, `keep_file` (where the kept text was read, if
    it came from a file), `group_size`, `kept` and `text_sha256`.
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "exact-dedup")
    text = whole_text(text_col)
    rows = docs.select(text_digest(text).alias("digest"), F.col(id_col).alias("id"), F.input_file_name().alias("file"))
    if rows.isEmpty():
        entries = rows.groupBy("digest").agg(F.max(F.struct("id", "file")).alias("keep"), F.count("*").alias("group_size"))
    else:
        entries = first_copies(rows, folder)
        rows = spark.read.parquet(f"{folder}/rows")
    entries.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    repeated = groups.filter("group_size > 1").select("digest")
    if n := repeated.count():
        hits = docs.select(text_digest(text).alias("digest"), text.alias("whole")).join(F.broadcast(repeated) if n <= SMALL_ROWS else repeated, "digest")
        whole = hits.select("digest", lower_ascii(F.col("whole")).alias("whole"))
        mixed = whole.groupBy("digest").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).filter("a != b")
        if clash := mixed.select("digest").head(1):
            raise ValueError(f"different texts share the SHA-256 digest {clash[0][0]}")
    return rows.join(groups, "digest").select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        F.col("keep.file").alias("keep_file"),
        "group_size",
        F.col("id").eqNullSafe(F.col("keep.id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
