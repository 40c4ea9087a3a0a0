"""Benchmark items inside documents, found by winnowing with DataFrame expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cladewise.llm.words import lower_ascii, whole_text
from cladewise.session import fresh_work_dir

#: Words of the grams that fingerprints are chosen from.
GRAM = 4
#: Rows of a benchmark table up to which it goes to every executor: at most about 100 bytes each.
SMALL_ROWS = 500_000

#: Everything but ASCII letters, digits and characters beyond ASCII, for texts in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of the text, with A-Z read as a-z."""
    return F.transform(F.array_remove(F.split(lower_ascii(text), BETWEEN), ""), lambda word: F.xxhash64(word))


def fingerprinted(rows: DataFrame, length: int) -> DataFrame:
    """Add `found`: the fingerprints of all windows of `length` words, for rows with `words` hashes.

    The fingerprint of a window is the least hash of its grams. It depends on the window's words
    alone, so equal windows share it wherever they stand. Neighbouring windows mostly share it as well
    and make one entry: `length`, `fingerprint`, the number `start` of the first window (from 1), and
    the hashes of all `words` that these windows cover.
    """
    gram = min(GRAM, length)
    reach = length - gram + 1
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - (gram - 1)), lambda i: F.xxhash64(F.slice("words", i, gram)))
    least = F.transform(F.sequence(F.lit(1), F.size("grams") - (reach - 1)), lambda i: F.array_min(F.slice("grams", i, reach)))
    windows = F.transform("least", lambda value, i: F.struct((i + 1).alias("start"), value.alias("fingerprint")))
    changes = F.filter(windows, lambda at, i: (i == 0) | (F.get("least", i - 1) != at["fingerprint"]))
    end = lambda i: F.coalesce(F.get("changes", i + 1)["start"] + (length - 1), F.size("words") + 1)
    entry = lambda at, i: F.struct(
        F.lit(length).alias("length"), at["fingerprint"].alias("fingerprint"), at["start"].alias("start"), F.slice("words", at["start"], end(i) - at["start"]).alias("words")
    )
    # Each step reads what the one before it names at least twice, so Spark computes it once and not inside the loops.
    return (
        rows.withColumn("grams", F.when(F.size("words") >= length, grams))
        .withColumn("least", F.when(F.size("grams") > 0, least))
        .withColumn("changes", changes)
        .withColumn("found", F.transform("changes", entry))
        .drop("grams", "least", "changes")
    )


def windows_of(entries: DataFrame, *others: str) -> DataFrame:
    """Every single window of fingerprint entries: `length`, `start` and the hashes of its `words`."""
    last = F.size("words") - F.col("length") + 1
    window = lambda i: F.struct((F.col("start") + i - 1).alias("start"), F.slice("words", i, F.col("length")).alias("words"))
    return entries.select(*others, "length", F.explode(F.transform(F.sequence(F.lit(1), last), window)).alias("at")).select(*others, "length", "at.*")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The words of each document that lie in a window of `window` words which a benchmark item also has.

    An item of fewer words is a window as a whole. Documents and items are winnowed alike: of all
    grams of four words in a window, the one with the least hash is its fingerprint. Where a
    document's fingerprint occurs in the benchmark, the windows around it are compared in full, so
    every shared window is found. Words are compared by their 64-bit hashes, A-Z as a-z.

    The benchmark's fingerprints and windows go to every executor up to `SMALL_ROWS` rows. Beyond
    that, both sides are shuffled.

    Null texts have no words, and items without words occur nowhere. Every row of `docs` gives one
    row, whatever its id. Rows with one item id are one item; those without an id mark words, but are
    not named. Other columns are not kept, so their names cannot clash.

    Returns the id, `n_words`, `n_hit` (words inside shared windows) and `items` (the ids of the items
    with shared windows, as sorted strings).
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "leaks")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def spread(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if table.count() <= SMALL_ROWS else table

    def entries(rows: DataFrame, lengths: list[int], *others: str) -> DataFrame:
        """Fingerprint entries of the rows' windows, for windows of each length."""
        out = rows
        for length in lengths:
            out = fingerprinted(out, length).withColumnRenamed("found", f"found_{length}")
        found = F.concat(*(F.coalesce(f"found_{length}", F.array()) for length in lengths))
        return out.select(*others, F.explode(found).alias("found")).select(*others, "found.*")

    worded = items.select(F.col(item_col).cast("string").alias("item"), word_hashes(whole_text(item_text_col)).alias("words"))
    worded = written(worded.filter(F.size("words") > 0).withColumn("length", F.least(F.lit(window), F.size("words"))), "items")
    # At most `window` numbers.
    lengths = sorted(r["length"] for r in worded.select("length").distinct().collect())
    text = whole_text("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", F.xxhash64(text).alias("part"), text.alias("text"))
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    counted = rows.select("id", "part", n_words.alias("n_words"))
    if not lengths:
        return counted.select(F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    listed = [entries(worded.filter(F.col("length") == n).drop("length"), [n], "item") for n in lengths]
    known = listed[0]
    for more in listed[1:]:
        known = known.unionAll(more)
    known = written(known, "fingerprints")
    known_windows = written(windows_of(known, "item").select("length", "words", "item").distinct(), "windows")

    hashed = rows.select("id", "part", word_hashes(F.col("text")).alias("words"))
    prints = spread(written(known.select("length", "fingerprint").distinct(), "distinct-fingerprints"))
    near = entries(hashed, lengths, "id", "part").join(prints, ["length", "fingerprint"], "left_semi")
    singles = spread(written(known_windows.select("length", "words").distinct(), "distinct-windows"))
    hits = written(windows_of(near, "id", "part").join(singles, ["length", "words"], "left_semi"), "hits")

    # The union of the windows of a document, from left to right: words so far, and where they end.
    step = lambda done, at: F.struct(
        (done["words"] + F.greatest(F.lit(0), at["end"] - F.greatest(at["start"], done["end"]))).alias("words"), F.greatest(at["end"], done["end"]).alias("end")
    )
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = hits.groupBy("id", "part").agg(spans.alias("spans")).select(
        "id", "part", F.aggregate("spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), step, lambda done: done["words"].cast("long")).alias("n_hit")
    )
    named = hits.select("id", "part", "length", "words").distinct().join(spread(known_windows), ["length", "words"])
    named = named.groupBy("id", "part").agg(F.sort_array(F.collect_set("item")).alias("items"))

    def beside(table: DataFrame, found: DataFrame) -> DataFrame:
        """Add the last column of `found` to the rows of the same document."""
        found = found.withColumnsRenamed({"id": "of", "part": "of_part"})
        return table.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left").drop("of", "of_part")

    return beside(beside(counted, covered), named).select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
