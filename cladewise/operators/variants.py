"""Lineages that are one species split by spelling, and names that are probably misspelt."""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cladewise.schema import LINEAGE_RANKS
from cladewise.session import fresh_work_dir

#: Runs of characters with the Unicode property White_Space.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@functools.lru_cache(maxsize=1 << 16)
def fold_name(name: str) -> str:
    """The name in lower case without accents, double quotes and surplus spaces."""
    letters = unicodedata.normalize("NFD", name)
    kept = "".join(c for c in letters if c != '"' and unicodedata.category(c) != "Mn")
    return SPACES.sub(" ", kept).strip(" ").lower()


@F.pandas_udf(ArrayType(StringType()))
def fold_names(lineages: pd.Series) -> pd.Series:
    """:func:`fold_name` of every name; Spark has no function for canonical decomposition."""
    return lineages.map(lambda names: [fold_name(name) for name in names])


def name_variants(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Lineages that differ from another one only in spelling, with the spelling to merge them under.

    ``counts`` has a row per complete lineage, so Python sees each lineage once, not every record.
    The preferred spelling has the most sightings, then the smallest names in rank order. A group
    holds the spellings of one species.

    Columns: the ranks, ``sightings`` and ``preferred_<rank>`` for every rank.
    """
    same = Window.partitionBy("_folded")
    best = same.orderBy(F.desc("sightings"), *ranks).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        counts.withColumn("_folded", fold_names(F.array(*ranks)))
        .select(*ranks, "sightings", F.count(F.lit(1)).over(same).alias("_spellings"), F.first(F.struct(*ranks)).over(best).alias("_best"))
        .filter("_spellings > 1")
        .select(*ranks, "sightings", *[F.col("_best")[r].alias(f"preferred_{r}") for r in ranks])
    )


@F.pandas_udf(StringType())
def only_letters(names: pd.Series) -> pd.Series:
    """The letters of each name in lower case, without accents, spaces and signs."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] == "L")
    return names.map(plain)


def without_letters(name: Column, most: int) -> Column:
    """The name itself and every form that lacks up to ``most`` of its letters."""
    cut = lambda word: F.when(
        F.length(word) > 0,
        F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))),
    ).otherwise(F.array().cast("array<string>"))
    forms = [F.array(name)]
    for _ in range(most):
        forms.append(F.array_distinct(F.flatten(F.transform(forms[-1], cut))))
    return F.array_distinct(F.concat(*forms))


def misspelt_names(records: DataFrame, times: int = 10, most: int = 2, root: str = "kingdom", leaf: str = "species") -> DataFrame:
    """Rare names with a name at least ``times`` as common that is one to ``most`` letters away.

    ``records`` has one row per sighting. Names with the same letters count together within a ``root``
    taxon. Two names at most ``most`` letters apart become equal once each lacks up to ``most``
    letters, so they meet in an index by these shorter forms, and only names that meet are compared. The likely
    name is the nearest, then the most sighted, then the smallest.

    A name of 17 letters has 154 forms. The index therefore holds only hashes and numbers, and both of its
    sides are sorted and merged: it is far larger than the table of names that Spark judges its size by.

    Columns: ``kingdom``, ``species``, ``sightings``, ``likely_species``, ``likely_sightings``, ``distance``.
    """
    spark, folder = records.sparkSession, fresh_work_dir(records.sparkSession, "names")
    names = records.groupBy(root, leaf).agg(F.count(F.lit(1)).alias("n")).withColumn("letters", only_letters(leaf))
    common = F.min(F.struct((-F.col("n")).alias("n"), F.col(leaf).alias("name")))["name"]
    spellings = names.groupBy(F.col(root).alias("root"), "letters").agg(F.sum("n").alias("n"), common.alias("name"))
    spellings.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/spellings")
    spellings = spark.read.parquet(f"{folder}/spellings")
    others = spellings.select(*[F.col(c).alias(f"_{c}") for c in spellings.columns])

    # Few bytes of names make many forms, so they are dealt out to all tasks first.
    dealt = spellings.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "number")
    index = dealt.select("number", "n", "root", F.explode(without_letters(F.col("letters"), most)).alias("form")).select("number", "n", F.xxhash64("root", "form").alias("form"))
    likely = index.filter(F.col("n") >= times).select(F.col("form").alias("_form"), F.col("number").alias("_number"), F.col("n").alias("_n"))
    met = index.hint("merge").join(likely, (F.col("form") == F.col("_form")) & (F.col("_n") >= times * F.col("n"))).select("number", "_number").distinct()

    # Words of more letters than `most` apart never meet within the distance, so the comparison may stop there.
    distance = F.levenshtein("letters", "_letters", most)
    pairs = met.join(spellings, "number").join(others, "_number").filter(F.col("root") == F.col("_root"))
    near = pairs.withColumn("distance", distance).filter(F.col("distance").between(1, most))
    best = F.min(F.struct("distance", (-F.col("_n")).alias("less"), "_letters", "_name")).alias("best")
    return near.groupBy("number", F.col("root").alias(root), F.col("name").alias(leaf), F.col("n").alias("sightings")).agg(best).select(
        root, leaf, "sightings", F.col("best._name").alias("likely_species"), (-F.col("best.less")).alias("likely_sightings"), "best.distance"
    )
