"""Stretches of text that repeat the same words over and over, found as maximal pairs."""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cladewise.llm.words import whole_text

#: Words of several texts that are sorted together, unless one text alone has more.
GROUP_WORDS = 1 << 18
#: Bytes of results after which a task hands them on.
OUT_BYTES = 1 << 24

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def repeated_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first `least` words with another one, in suffix order.

    `words` are numbers; each text ends in a number of its own. Returns the starts, and for each the
    number of words that it shares with the one before it (0 where that is under `least`).
    """
    n = len(words) - least + 1
    if n <= 1:
        return (np.zeros(0, np.int64),) * 2
    gram = np.zeros(n, np.uint64)
    for i in range(least):
        gram = (gram ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
    order = np.argsort(gram)
    same = gram[order[1:]] == gram[order[:-1]]
    at = order[np.append(same, False) | np.append(False, same)]
    if not len(at):
        return at, at
    # Two words as one number; the first `least` words of a suffix are a few such pairs.
    pair = np.append(words, np.zeros(least, np.int64))
    pair = pair[:-1] * (words.max() + 1) + pair[1:]
    beginning = lambda places: [pair[places + i] for i in (least - 2, *reversed(range(0, least - 2, 2)))]
    at = at[np.lexsort(beginning(at))]
    starts = np.append(True, np.any([column[1:] != column[:-1] for column in beginning(at)], axis=0))

    # Ranks of beginnings of `least` words, then of twice as many, until all suffixes are told apart.
    # A beginning that occurs once has a negative rank of its own.
    rank = -1 - np.arange(len(words))
    rank[at] = np.flatnonzero(starts)[np.cumsum(starts) - 1]
    levels, reach = [rank.astype(np.int32)], least
    while True:
        first = np.flatnonzero(starts)
        sizes = np.diff(np.append(first, len(at)))
        slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(slots):
            break
        moved = at[slots]
        moved = moved[np.lexsort([rank[moved + reach], *beginning(moved + reach), rank[moved]])]
        new = (np.diff(rank[moved], prepend=-1) != 0) | (np.diff(rank[moved + reach], prepend=len(words)) != 0)
        at[slots], starts[slots] = moved, new
        rank[moved] = slots[new][np.cumsum(new) - 1]
        levels.append(rank.astype(np.int32))
        reach *= 2

    shared = np.zeros(len(at), np.int64)
    left, right = at[:-1].copy(), at[1:].copy()
    for level in reversed(levels):
        step = np.where(level[left] == level[right], reach, 0)
        left, right = left + step, right + step
        reach //= 2
    for _ in range(least - 1):
        equal = words[left] == words[right]
        left, right = left + equal, right + equal
    shared[1:] = left - at[:-1]
    shared[shared < least] = 0
    return at, shared


def runs(words: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in `words`, where each text ends in a number of its own.

    Two places where the same words begin form a maximal pair if the words before them differ and
    the common words cannot be continued. If they stand q words apart and share enough words for their
    distance, the stretch from the first place to the end of the second one is a run of period q.

    The pairs come from the tree of common prefixes, built from its leaves. Each interval of the tree
    keeps the places of its words as one sorted list, and the word before them if all have the same:
    such lists have no maximal pairs among them. Otherwise the shorter list is looked up in the longer
    one. Only neighbours can be a run's pair, since a place between them would make the period shorter.
    """
    need = lambda period: max(min_length - period, (min_periods - 1) * period)
    at, shared = repeated_suffixes(words, min(need(period) for period in range(1, min_length + 1)))
    if not len(at):
        return []
    before = np.append(-1, words)[at]
    # Leave out groups whose places all follow one word or stand too far apart for what they share.
    first = np.flatnonzero(shared == 0)
    sizes = np.diff(np.append(first, len(at)))
    group = np.repeat(np.arange(len(first)), sizes)
    by_place = np.lexsort((at, group))
    gaps = np.where(np.diff(group[by_place], prepend=-1) == 0, np.diff(at[by_place], prepend=0), len(words))
    varied = np.minimum.reduceat(before, first) != np.maximum.reduceat(before, first)
    useful = varied & ((min_periods - 1) * np.minimum.reduceat(gaps, first) <= np.maximum.reduceat(shared, first))
    chosen = useful[group]

    found: list[tuple[int, int, int]] = []
    word_before = dict(zip(at[chosen].tolist(), before[chosen].tolist(), strict=True))

    def merged(a: tuple[list[int], int | None], b: tuple[list[int], int | None], depth: int) -> tuple[list[int], int | None]:
        """The union of two lists of places, whose words have `depth` words in common."""
        (large, word), (small, other) = (a, b) if len(a[0]) >= len(b[0]) else (b, a)
        if word is None or word != other:
            word = None
            for k, place in enumerate(small):
                i = bisect(large, place)
                # Places of the same list in between hide a neighbour.
                sides = [large[i - 1]] if i and not (k and small[k - 1] > large[i - 1]) else []
                if i < len(large) and not (k + 1 < len(small) and small[k + 1] < large[i]):
                    sides.append(large[i])
                for near in sides:
                    period = abs(near - place)
                    if depth >= need(period) and word_before[near] != word_before[place]:
                        found.append((min(near, place), period + depth, period))
        if len(small) < 8:
            for place in small:
                insort(large, place)
        else:
            large.extend(small)
            large.sort()
        return large, word

    open_intervals: list[tuple[int, tuple[list[int], int | None]]] = []
    node = ([], None)
    for place, depth in zip([*at[chosen].tolist(), 0], [*shared[chosen].tolist(), 0], strict=True):
        while open_intervals and open_intervals[-1][0] >= depth:
            closed, places = open_intervals.pop()
            node = merged(places, node, closed)
        if depth:
            open_intervals.append((depth, node))
        node = ([place], word_before.get(place))
    return found


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every whole text, and keep only the first period of each.

    A run is a stretch of at least `min_length` words that repeats itself every `period` words, at
    least `min_periods` (3 or more) times, and that no neighbouring word continues. Words are set apart
    by spaces, tabs and line breaks, and numbered from 0. Texts are read whole, each within one task,
    which holds about 30 times the longest text.

    Null and empty texts have no words and no runs. Every input row gives one row, whatever its id; an
    empty table gives none. Other columns are not kept, so their names cannot clash.

    Returns the id, `n_words`, `runs` (`start`, `length` and `period`, sorted by start and period),
    `strongest` (the run with most repeats, the first of several; null without runs) and `collapsed`
    (the words left, joined by spaces).
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN))])
    schema = schema.add("strongest", RUN).add("collapsed", T.StringType())

    def rows(texts: list[list[bytes]]) -> Iterator[tuple]:
        """The results for texts given as their words."""
        number = defaultdict(count().__next__)
        sizes = [len(words) + 1 for words in texts]
        codes = np.full(sum(sizes), -1, np.int64)
        ends = np.cumsum(sizes, dtype=np.int64)
        for words, end in zip(texts, ends, strict=True):
            codes[end - len(words) - 1 : end - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        codes[ends - 1] = len(number) + np.arange(len(texts))
        of_text = defaultdict(list)
        for start, length, period in runs(codes, min_length, min_periods):
            text = int(np.searchsorted(ends, start, "right"))
            of_text[text].append((start - int(ends[text]) + sizes[text], length, period))
        for i, words in enumerate(texts):
            own = sorted(of_text.get(i, ()), key=lambda run: (run[0], run[2]))
            strongest = min(own, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2])) if own else None
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = [words[at] for at in np.flatnonzero(kept)]
            yield sizes[i] - 1, own, strongest, b" ".join(words).decode()

    def batch(ids: list, results: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        run = pa.struct([(name, pa.int64()) for name in RUN.names])
        named = lambda found: dict(zip(RUN.names, found, strict=True)) if found else None
        n_words, own, strongest, collapsed = zip(*results, strict=True)
        columns = [pa.array(ids, kind), pa.array(n_words, pa.int64()), pa.array([list(map(named, r)) for r in own], pa.list_(run))]
        columns += [pa.array(list(map(named, strongest)), run), pa.array(collapsed, pa.string())]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            ids, texts, results, held, size = [], [], [], 0, 0
            for doc, text in zip(read.column(0), read.column(1), strict=True):
                data = text.as_py().encode()
                ids.append(doc.as_py())
                texts.append(data.split())
                held, size = held + len(texts[-1]), size + len(data)
                if held >= GROUP_WORDS:
                    results.extend(rows(texts))
                    texts, held = [], 0
                if size >= OUT_BYTES:
                    results.extend(rows(texts))
                    yield batch(ids, results, read.column(0).type)
                    ids, texts, results, held, size = [], [], [], 0, 0
            results.extend(rows(texts))
            if results:
                yield batch(ids, results, read.column(0).type)

    return docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(found, schema).withColumnRenamed("id", id_col)
