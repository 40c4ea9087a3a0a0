"""Words as runs of characters other than space, tab and line breaks, in JVM expressions."""

from __future__ import annotations

import ctypes
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters between words: space and the five from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)  # then the quicker function does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words as a long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_array(text: Column) -> Column:
    """The words in order."""
    return F.array_remove(F.split(text, f"{BLANKS}+"), "")


def free_memory() -> None:
    """Give freed memory back to the system, so that a Python worker kept for later tasks does not hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)
