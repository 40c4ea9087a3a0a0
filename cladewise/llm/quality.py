"""Quality rules on whole texts, run as a short-circuit cascade inside the JVM."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladewise.llm.words import WORD, whole_text, word_array

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 8

#: Rules beyond the base ones, in SQL over the columns of `text_counts`; true for a text to reject.
RULES = {
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": r"2 * regexp_count(text, r'\p{Lu}') > regexp_count(text, r'\p{L}')",
    "no_letters": r"10 * regexp_count(text, r'(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]+(?![^\x20\x09-\x0D])') > 3 * n_words",
    "one_character": r"text rlike r'([^\s])\1{99}'",
}


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts that the rules read, one row per input row.

    Returns the id, `text`, `n_words`, `word_chars` (characters inside words), `n_symbols`,
    `n_lines` (with a word), `n_dup_lines` (equal to an earlier line) and `n_repeat_words` (words
    in windows of eight words that the text holds at least twice).
    """
    text = F.col("text")
    counted = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).select(
        "id",
        "text",
        word_array(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    # Each select names what the next one reads several times, so that it is computed once.
    hashed = counted.select(
        "*",
        F.when(
            F.size("words") > WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
        ).alias("windows"),
    )
    by_hash = hashed.select(
        "*",
        F.when(
            F.size("windows") > F.size(F.array_distinct("windows")),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("sorted"),
    )
    hash_at = lambda i: F.get("sorted", i)["h"]
    starts = by_hash.select(
        "*",
        F.array_sort(
            F.transform(
                F.filter("sorted", lambda w, i: F.coalesce((hash_at(i - 1) == w["h"]) | (hash_at(i + 1) == w["h"]), F.lit(False))),
                lambda w: w["i"],
            )
        ).alias("starts"),
    )
    new_words = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    return starts.select(
        F.col("id").alias(id_col),
        "text",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def cheapest_first(counts: DataFrame, rules: dict[str, str]) -> list[str]:
    """Rule names by rejected rows per second, highest first, as measured on the rows of `counts`.

    The order changes only the cost of the cascade, never its verdict.
    """
    sample = counts.persist()

    def measured(rule: str) -> tuple[int, float]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        return rejected, time.perf_counter() - start

    try:
        sample.count()
        idle = min(measured("false")[1] for _ in range(2))
        gains = {name: rejected / max(seconds - idle, 1e-3) for name, (rejected, seconds) in ((n, measured(r)) for n, r in rules.items())}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-gains[name], name))


def quality_verdicts(
    docs: DataFrame,
    rules: dict[str, str] | None = None,
    sample_fraction: float = 0.01,
    sample_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep or reject every whole text.

    The base rules reject texts of under 20 words and those with over 30% of their words in repeated
    windows. The others run as a cascade: a text that one rule rejects skips all later ones, so the
    rules that reject most per second go first, as measured on a sample of at most `sample_rows`.

    A null text has no words and is rejected. Each input row gives one row, whatever its id; other
    columns are not kept, so their names cannot clash with the counts.

    Returns the id, the counts of `text_counts` without the text, `base_failed`, `kept` and
    `failed_rule` (null for kept texts and those that fail a base rule).
    """
    rules = RULES if rules is None else rules
    counts = text_counts(docs, id_col, text_col)
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    sample = docs.sample(sample_fraction, seed=7).limit(sample_rows)
    cascade = F.when(base, F.lit(None).cast("string"))
    for name in cheapest_first(text_counts(sample, id_col, text_col), rules):
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    return (
        counts.withColumn("failed_rule", cascade)
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
        .drop("text")
    )
