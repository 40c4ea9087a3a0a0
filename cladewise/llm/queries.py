"""Ready-made queries over a folder with the tables `documents`, `labels` and `pages`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cladewise.llm import clustering, decontamination, exact_dedup, mixing, packing, quality, repeats, secret_labels, secrets, simhash, token_counts, toxicity, warc
from cladewise.session import fresh_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret-like string of the documents with the verdict of a filter trained on them."""
    docs = table(spark, folder, "documents")
    model = secrets.train_secret_filter(secret_labels.labelled_findings(docs))
    return secrets.scan_secrets(docs, model, path_col="source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of 1024 tokens, a row per piece of a document."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), size=1024, end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over four-word shingles within 4 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model that learned from the labelled documents outside the held-out fifth."""
    return toxicity.train_toxicity(docs, table(spark, folder, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with those marked that the model could not learn from."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(docs, spark, folder)).withColumn("held_out", held_out())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources, weighted 1, 2 and 3 in turn, takes from each document."""
    return mixing.mix(table(spark, folder, "documents"), weights=(1, 2, 3), most=3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all passages of 400 bytes that occur twice leaves of each document."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"), length=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    pages, archives = table(spark, folder, "pages"), fresh_work_dir(spark, "warc")
    records = warc.read_records(warc.write_archives(pages, archives), archives)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def quality_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide it."""
    return quality.quality_verdicts(table(spark, folder, "documents"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), limit=4096)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one of it stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after three rounds with 16 centroids, and how tight the clusters are."""
    vectors, clusters = clustering.cluster_vectors(table(spark, folder, "embeddings"), k=16, rounds=3)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    whole = F.try_sum("inertia").over(Window.partitionBy(F.lit(0)))
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), whole.alias("inertia"), digest.alias("centroid_sha256"))
    # At most 16 rows.
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, ten words or more at a time."""
    leaks = decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
