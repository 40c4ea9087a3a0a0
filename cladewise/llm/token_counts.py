"""Token counts of whole texts under a SentencePiece model."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladewise.llm.tokenizers import piece_counter
from cladewise.llm.words import whole_text

#: Characters that go to the tokenizer in one call.
BATCH_CHARS = 1 << 19


def even_batches(texts: list[str], most: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in order, in batches of about `most` characters however long each one is."""
    batch, held = [], 0
    for text in texts:
        if batch and held + len(text) > most:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, without begin, end or padding.

    `model` is the content of the model file, so executors need no copy of the file. Only the
    counts come back from Python. A null text counts as empty, with no tokens. Each input row,
    repeated ones and those with a null id included, gives one row; other columns are not kept.

    Returns the id, `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens).
    """

    @F.pandas_udf("long")
    def pieces(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model)
        return pd.Series([n for batch in even_batches(texts.tolist()) for n in counter.count(batch)], dtype="int64")

    text = whole_text(text_col)
    return docs.select(
        id_col,
        F.octet_length(text).cast("long").alias("n_bytes"),
        pieces(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
