"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, docs, folder), where `docs` is what the stage before it kept and `folder`
holds the tables. All but the last return rows with the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladewise.llm import exact_dedup, mixing, packing, queries, simhash
from cladewise.llm.words import whole_text
from cladewise.session import fresh_work_dir


def digest_name(docs: DataFrame) -> str:
    """A column name that `docs` does not have, for the digest that tells apart documents with one id."""
    name = "digest"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def only(docs: DataFrame, kept: DataFrame, digest: str) -> DataFrame:
    """The rows of `docs` whose id, null included, and `digest` are in the two columns of `kept`."""
    keys = kept.toDF("kept_id", "kept_digest").distinct()
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["kept_id"]) & (docs[digest] == keys["kept_digest"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects. Null and empty texts hold no insult and stay."""
    return docs.filter(queries.toxicity_model(docs, spark, folder).score("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts, once if its row is repeated.

    Null and empty texts are equal, so one of them stays.
    """
    digest = digest_name(docs)
    kept = exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    left = only(docs.withColumn(digest, exact_dedup.text_digest(whole_text("text"))), kept, digest)
    repeated = kept.groupBy("doc_id", "text_sha256").count().filter("count > 1")
    return (left if repeated.isEmpty() else left.dropDuplicates(["doc_id", digest])).drop(digest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, a null id only if there is no other.

    All texts without words make one group.
    """
    digest = digest_name(docs)
    marked = docs.withColumn(digest, F.sha2(whole_text("text"), 256))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(digest).alias("digest")).alias("row")
    groups = simhash.near_duplicates(marked.select(row, "text"), shingle=4, distance=4, id_col="row")
    return only(marked, groups.filter("row = component_id").select("row.doc_id", "row.digest"), digest).drop(digest)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources says, up to three times.

    A null source is a source of its own. Texts without words fill no target: each stays or goes by its
    source's rate.
    """
    digest = digest_name(docs)
    marked = docs.withColumn(digest, F.sha2(whole_text("text"), 256))
    mixed = mixing.mix(marked, weights=(1, 2, 3), most=3, row_col=digest)
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id"), F.col(digest).alias("mixed_digest")).agg(F.max("copies").cast("int").alias("mixed_copies"))
    same = marked["doc_id"].eqNullSafe(copies["mixed_id"]) & (marked[digest] == copies["mixed_digest"])
    row = F.struct(*(marked[name] for name in docs.columns))
    return marked.join(copies, same).select(F.explode(F.array_repeat(row, copies["mixed_copies"])).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 1024 tokens. A null or empty text is one end token."""
    return packing.pack(docs, queries.vocabulary("byte_bpe_50k.json"), size=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over `documents`. Each result is written before the next stage reads it."""
    work, docs = fresh_work_dir(spark, "pipeline"), queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
