"""Centroid clustering of vectors, sharded by dimension, in exact integer arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cladewise.session import fresh_work_dir

#: Distances of one block of vectors to all centroids: numbers held at once.
BLOCK_CELLS = 1 << 20
#: Most vectors in a block.
BLOCK_ROWS = 1 << 13


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in the smallest signed type that holds them all, with the type's letter in front."""
    least, most = numbers.min(initial=0), numbers.max(initial=0)
    kind = next(kind for kind in "bhiq" if np.iinfo(kind).min <= least and most <= np.iinfo(kind).max)
    return kind.encode() + numbers.astype(kind).tobytes()


def unpacked(content: bytes, width: int) -> np.ndarray:
    """The rows of `width` numbers that `packed` made these bytes of, as 64-bit integers."""
    return np.frombuffer(content, chr(content[0]), offset=1).reshape(-1, width).astype(np.int64)


def whole_numbers(values: np.ndarray, scale: int, dims: int) -> np.ndarray:
    """floor(scale * x), kept so small that no squared distance exceeds 64 bits."""
    most = float(1 << (61 - dims.bit_length()) // 2)
    return np.clip(np.floor(scale * values.astype(np.float64)), -most, most).astype(np.int64)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
    shards: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Lloyd's algorithm with the columns of the vectors split into `shards` slices.

    Each component x becomes the whole number floor(scale * x), so sums and distances are exact and
    do not depend on the order of the rows. The first centroids are the `k` vectors with the smallest
    SHA-256 of `seed:id`. In each round:

    1. a task reads one slice of the columns and computes the squared distances of its vectors to the
       same slice of the centroids;
    2. the slices of a block of vectors are added up, and each vector takes the nearest centroid, the
       one with the smaller number if two are equally near;
    3. every slice of the centroids is renewed on its own, as the floor of the mean of its vectors.
       A centroid without vectors stays.

    Only the centroids, `k * dims` numbers, pass through the driver. After the last round all vectors
    are assigned once more.

    Vectors with another number of components, or with a null or non-finite one, are left out. Repeated
    rows and null ids count as vectors of their own. With fewer than `k` vectors there are as many
    centroids as vectors. An empty table gives no rows. Other columns are not kept. Components are held
    within about 2 ** ((61 - log2(dims)) / 2) after scaling.

    Returns two tables: the id, `cluster` and `distance` (squared) of every vector; and `cluster`,
    `centroid`, `vectors` and `inertia` (sum of distances) of every cluster that has vectors.
    """
    spark, folder = vectors.sparkSession, fresh_work_dir(vectors.sparkSession, "clusters")
    id_type, width = vectors.schema[id_col].dataType, -(-dims // shards)
    column_slices = [slice(at, min(at + width, dims)) for at in range(0, dims, width)]
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter((F.size("vector") == dims) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()
    centroids = whole_numbers(np.array([r["vector"] for r in first]).reshape(-1, dims), scale, dims)
    assigned_type = T.StructType([T.StructField(id_col, id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    centroid_type = "cluster int, centroid array<bigint>"
    if not first:
        return spark.createDataFrame([], assigned_type), spark.createDataFrame([], centroid_type + ", vectors long, inertia long")
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_CELLS // len(centroids)))

    def split_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                numbers = whole_numbers(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale, dims)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows] + [part.num_rows] * (len(column_slices) - 1), pa.int32()), part.column(0))
                slices = pa.array([packed(numbers[:, columns]) for columns in column_slices])
                shard = pa.array(range(len(column_slices)), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(column_slices)), shard, ids, slices], ["block", "shard", "ids", "numbers"])
                block += 1

    block_type = T.StructType([T.StructField("block", T.LongType()), T.StructField("shard", T.IntegerType())])
    block_type = block_type.add("ids", T.ArrayType(id_type)).add("numbers", T.BinaryType())
    kept.mapInArrow(split_columns, block_type).write.partitionBy("shard").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(block_type).parquet(f"{folder}/blocks")

    def nearest(centroids: np.ndarray) -> DataFrame:
        """`block`, and the clusters and distances of its vectors."""

        @F.pandas_udf(T.BinaryType())
        def partial_distances(shard: pd.Series, numbers: pd.Series) -> pd.Series:
            out = []
            for number, content in zip(shard, numbers, strict=True):
                part = centroids[:, column_slices[number]]
                rows = unpacked(content, part.shape[1])
                out.append(packed(np.stack([np.einsum("ij,ij->i", rows - c, rows - c) for c in part], axis=1)))
            return pd.Series(out, dtype=object)

        @F.pandas_udf("clusters binary, distances binary")
        def least(parts: pd.Series) -> pd.DataFrame:
            out = []
            for slices in parts:
                total = sum(unpacked(part, len(centroids)) for part in slices)
                chosen = total.argmin(axis=1)
                out.append((packed(chosen), packed(total[np.arange(len(total)), chosen])))
            return pd.DataFrame(out, columns=["clusters", "distances"])

        sliced = blocks.select("block", partial_distances("shard", "numbers").alias("part")).groupBy("block")
        return sliced.agg(F.collect_list("part").alias("parts")).select("block", least("parts").alias("found")).select("block", "found.*")

    def task_sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Count and component sums of each cluster, a row per slice of the columns that the task has read."""
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, numbers, clusters in batch.itertuples(index=False, name=None):
                columns = column_slices[shard]
                rows = unpacked(numbers, columns.stop - columns.start)
                total = sums.setdefault(shard, np.zeros((len(centroids), 1 + rows.shape[1]), np.int64))
                np.add.at(total, unpacked(clusters, 1)[:, 0], np.column_stack([np.ones(len(rows), np.int64), rows]))
        yield pd.DataFrame({"shard": list(sums), "sums": [total.tobytes() for total in sums.values()]})

    def new_slice(parts: pd.DataFrame) -> pd.DataFrame:
        """The sums of one slice over all tasks."""
        total = sum(np.frombuffer(part, np.int64) for part in parts["sums"])
        return pd.DataFrame({"shard": parts["shard"][:1], "sums": [total.tobytes()]})

    for _ in range(rounds):
        members = blocks.join(nearest(centroids).select("block", "clusters"), "block").select("shard", "numbers", "clusters")
        sums = members.mapInPandas(task_sums, "shard int, sums binary").groupBy("shard").applyInPandas(new_slice, "shard int, sums binary")
        renewed = centroids.copy()
        for shard, content in sums.collect():
            total = np.frombuffer(content, np.int64).reshape(len(centroids), -1)
            used = total[:, 0] > 0
            renewed[used, column_slices[shard]] = total[used, 1:] // total[used, :1]
        centroids = renewed

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, distances in zip(*batch.columns, strict=True):
                numbers = [unpacked(content.as_py(), 1)[:, 0] for content in (clusters, distances)]
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(numbers[0].astype(np.int32)), pa.array(numbers[1])], assigned_type.names)

    found = blocks.filter("shard = 0").select("block", "ids").join(nearest(centroids), "block").select("ids", "clusters", "distances")
    found.mapInArrow(rows, assigned_type).write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(assigned_type).parquet(f"{folder}/assigned")
    totals = assigned.groupBy("cluster").agg(F.count("*").alias("vectors"), F.try_sum("distance").alias("inertia"))
    places = spark.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], centroid_type)
    return assigned, places.join(totals, "cluster")
