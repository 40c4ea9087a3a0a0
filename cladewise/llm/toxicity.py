"""Toxicity scores from a support vector machine over a subsequence string kernel."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType

from cladewise.llm.words import free_memory, whole_text

#: Most letters that a subsequence of three letters may stretch over, and the weight of each.
SPAN, DECAY = 6, 0.6
#: Similarity to a landmark below which a word says nothing about it, and that from which it counts in full.
FLOOR, FULL = 0.55, 0.8
#: Texts whose new words are looked at together.
TEXTS = 64
#: Least log-likelihood, toxic texts times log of the excess there, that makes a word a landmark.
EVIDENCE = 12.0
#: Letters of a word beyond which it is looked at in slices of `SLICE` letters.
LONG, SLICE = 64, 1 << 16
#: Words whose similarities a process remembers.
CACHE_WORDS = 1 << 19

#: Digits and signs written in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
#: Single letters set apart by signs or spaces. Needs a character before the first letter, which makes the search quick.
SPACED = re.compile(r"[\W_](?:[^\W\d_][\W_]{1,3}){2,}[^\W\d_](?![^\W_])")


def plain_word(word: str) -> str:
    """The letters of a word without accents, signs between them or lookalikes of letters."""
    if not word.isascii():
        word = unicodedata.normalize("NFKD", word)
    bare = word.rstrip(".,;:!?")
    if bare.isalpha():
        return bare
    if any(c.isalpha() for c in word):
        word = bare.translate(LOOKALIKES)
    return "".join(filter(str.isalpha, word))


def text_words(text: str) -> set[str]:
    """The distinct words of a whole text in lower case; letters set apart by spaces or signs also count as one word."""
    text = text.lower()
    return {*text.split(), *("".join(filter(str.isalpha, m[0])) for m in SPACED.finditer(f" {text}"))}


class Alphabet:
    """Numbers from 1 for a-z and for each other letter of the given words. All further letters share number 27."""

    def __init__(self, words: list[str]):
        self.others = np.array(sorted({ord(c) for word in words for c in word if not "a" <= c <= "z"}), np.uint32)
        self.bits = (27 + len(self.others)).bit_length()

    def numbers(self, text: np.ndarray) -> np.ndarray:
        """The number of each code point, 0 for 0."""
        found = np.where(text == 0, 0, np.where((text >= 97) & (text <= 122), text - 96, 27)).astype(np.int64)
        if len(self.others):
            other = np.flatnonzero(found == 27)
            at = np.searchsorted(self.others, text[other])
            own = self.others[np.minimum(at, len(self.others) - 1)] == text[other]
            found[other[own]] = 28 + at[own]
        return found


def subsequences(words: list[str], alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of every three letters that stand in order within `SPAN` letters."""
    gap = "\0" * SPAN
    text = np.frombuffer(gap.join([*words, ""]).encode("utf-32-le"), "<u4")
    letters, bits = alphabet.numbers(text), alphabet.bits
    owner = np.repeat(np.arange(len(words)), [len(w) + SPAN for w in words])
    found = []
    for a in range(1, SPAN - 1):
        for b in range(1, SPAN - a):
            first, second, third = letters[: -a - b], letters[a:-b], letters[a + b :]
            at = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
            found.append((owner[at], (first[at] << 2 * bits) + (second[at] << bits) + third[at], np.full(len(at), DECAY ** (a + b - 2), np.float32)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def profiles(words: list[str], alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same with a row per word and code, sorted by word, scaled to length one for each word."""
    owner, code, weight = subsequences(words, alphabet)
    bits = 3 * alphabet.bits
    keys, at = np.unique((owner << bits) + code, return_inverse=True)
    summed = np.bincount(at, weight, len(keys)).astype(np.float32)
    owner = keys >> bits
    norm = np.sqrt(np.bincount(owner, summed**2, len(words)))
    return owner, keys & ((1 << bits) - 1), summed / norm[owner].astype(np.float32)


@dataclass
class Landmarks:
    """Words that others are compared with, and what this process knows about the words it has met."""

    words: list[str]
    known: set[str] = field(default_factory=set)
    near: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        self.alphabet = Alphabet(self.words)
        owner, code, weight = profiles(self.words, self.alphabet)
        # Rows of the table are found by the first two letters of a code, then by the third. Row 0 is for all other codes.
        bits, codes = self.alphabet.bits, np.unique(code)
        pairs = np.unique(codes >> bits)
        self.pair = np.zeros(1 << 2 * bits, np.int32)
        self.pair[pairs] = np.arange(1, len(pairs) + 1) << bits
        self.third = np.zeros((len(pairs) + 1) << bits, np.int32)
        self.third[self.pair[codes >> bits] + (codes & ((1 << bits) - 1))] = np.arange(1, len(codes) + 1)
        self.table = np.zeros((len(codes) + 1, len(self.words)), np.float32)
        self.table[self.rows(code), owner] = weight
        # The same without its zeros, row by row: most codes occur in few landmarks.
        row, self.landmark = np.nonzero(self.table)
        self.value = self.table[row, self.landmark]
        self.uses = np.bincount(row, minlength=len(self.table))
        self.start = np.cumsum(self.uses) - self.uses

    def __getstate__(self):
        return self.words

    def __setstate__(self, words):
        self.__init__(words)

    def rows(self, code: np.ndarray) -> np.ndarray:
        """The row of the table for each code."""
        bits = self.alphabet.bits
        return self.third[self.pair[code >> bits] + (code & ((1 << bits) - 1))]

    def similarities(self, words: list[str]) -> np.ndarray:
        """The kernel between each word and each landmark, from 0 to 1."""
        out = np.zeros((len(words), len(self.words)), np.float32)
        owner, code, weight = profiles(words, self.alphabet)
        row = self.rows(code)
        hit = np.flatnonzero(row)
        if len(hit):
            first = np.flatnonzero(np.diff(owner[hit], prepend=-1))
            out[owner[hit][first]] = np.add.reduceat(self.table[row[hit]] * weight[hit, None], first)
        return out

    def long_word(self, word: str) -> np.ndarray:
        """The same for one word of any length, a slice at a time."""
        sums = np.zeros(1 << 3 * self.alphabet.bits)
        for start in range(0, len(word), SLICE):
            # What lies behind the slice completes its last subsequences; those wholly there come with the next one.
            rest = word[start + SLICE : start + SLICE + SPAN - 1]
            for part, sign in ((word[start : start + SLICE] + rest, 1), (rest, -1)):
                _, code, weight = subsequences([part], self.alphabet)
                sums += sign * np.bincount(code, weight, len(sums))
        used = np.flatnonzero(sums > 1e-6)
        norm = np.sqrt(np.sum(sums[used] ** 2))
        return sums[used].astype(np.float32) @ self.table[self.rows(used)] / norm if len(used) else np.zeros(len(self.words), np.float32)

    def close(self, words: list[str]) -> np.ndarray:
        """Numbers of the words that may reach `FLOOR` with any landmark.

        The kernel is at most this bound, and equals it for words in which no three letters recur in order.
        """
        owner, code, weight = subsequences(words, self.alphabet)
        row = self.rows(code)
        uses = self.uses[row]
        entry = np.arange(uses.sum()) + np.repeat(self.start[row] - np.cumsum(uses) + uses, uses)
        pair = np.repeat(owner * len(self.words), uses) + self.landmark[entry]
        sums = np.bincount(pair, np.repeat(weight, uses) * self.value[entry], len(words) * len(self.words))
        most = sums.reshape(len(words), -1).max(axis=1)
        return np.flatnonzero(most >= FLOOR * np.sqrt(np.bincount(owner, weight**2, len(words))) - 1e-5)

    def learn(self, words: list[str]) -> None:
        """Remember new words, and the similarities of those that reach `FLOOR`. Words with the same letters are looked at once."""
        scaled = lambda values: np.clip((values - FLOOR) / (FULL - FLOOR), 0, 1)
        plain = {word: plain_word(word) for word in words}
        new = list(set(plain.values()).difference(self.known))
        found = {}
        for word in (w for w in new if len(w) > LONG):
            if (values := scaled(self.long_word(word))).any():
                found[word] = values
        new = [word for word in new if len(word) <= LONG]
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            near = self.close(part)
            for i in range(0, len(near), 256):
                some = [part[j] for j in near[i : i + 256]]
                values = scaled(self.similarities(some))
                for j in np.flatnonzero(values.any(axis=1)):
                    found[some[j]] = values[j].copy()
        for word, letters in plain.items():
            if (vector := found.get(letters, self.near.get(letters))) is not None:
                self.near[word] = vector
        self.known.update(words)

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known.clear()
        self.near.clear()

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text, the largest similarity of any of its words to each landmark."""
        out = np.zeros((len(texts), len(self.words)), np.float32)
        for start in range(0, len(texts), TEXTS):
            found = [text_words(text) for text in texts[start : start + TEXTS]]
            if len(self.known) > CACHE_WORDS:
                self.forget()
            every = set().union(*found)
            if new := every.difference(self.known):
                self.learn(list(new))
            number = {word: i for i, word in enumerate(self.near.keys() & every)}
            vectors = np.array([self.near[word] for word in number])
            for row, words in zip(out[start:], found, strict=False):
                if used := [number[word] for word in number.keys() & words]:
                    vectors[used].max(axis=0, out=row)
        return out


@dataclass
class ToxicityModel:
    """Landmarks with their weights. A score is 0.5 on the boundary of the machine."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def score(self, text: str | Column) -> Column:
        """The score of each whole text, from 0 to 1. A null text counts as empty."""

        @F.pandas_udf(DoubleType())
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                margin = self.landmarks.features(texts.tolist()) @ self.weights + self.bias
                texts = None
                yield pd.Series(1 / (1 + np.exp(-3 * margin)), dtype="float64")
            self.landmarks.forget()
            free_memory()

        return scores(whole_text(text))


def support_vector_machine(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss over all rows."""
    signs = np.where(labels > 0, 1.0, -1.0)
    inputs = np.column_stack([rows, np.ones(len(rows))])
    ridge = np.diag([penalty] * rows.shape[1] + [1e-6])
    solution, active = np.zeros(inputs.shape[1]), np.ones(len(rows), bool)
    for _ in range(50):
        used = inputs[active]
        solution = np.linalg.solve(used.T @ used + ridge, used.T @ signs[active])
        inside = signs * (inputs @ solution) < 1
        if (inside == active).all():
            break
        active = inside
    return solution[:-1], float(solution[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 160,
    most_rows: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the machine on labelled texts, at most `most_rows` of each class, picked by a hash of the id.

    The kernel compares two words by the letters they share in order, with gaps allowed, so letters
    put between or after those of an insult change little. Landmarks are the words most typical of
    toxic texts. A text is described by its closest word to each landmark, whitened by the kernel
    among the landmarks (the Nyström method), and a linear machine separates these rows.

    Rows with a null id or label are ignored, and of equal texts with one label only one counts.
    Without enough toxic texts every score is below 0.5.
    """
    named = labels.select(F.col(id_col).alias("labelled"), (F.col(label_col) > 0).cast("int").alias("label")).dropna()
    picked = [named.filter(F.col("label") == k).orderBy(F.xxhash64("labelled"), "labelled").limit(most_rows) for k in (0, 1)]
    # At most twice `most_rows` ids and labels: small enough for every executor.
    picked = F.broadcast(picked[0].unionAll(picked[1]))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    sample = texts.join(picked, F.col("id") == F.col("labelled")).select("label", "text").distinct().persist()

    @F.pandas_udf(ArrayType(StringType()))
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted({w for w in map(plain_word, text_words(text)) if len(w) > 2}))

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    excess = F.log((F.col("toxic") / max(1, sizes.get(1, 0))) / ((F.col("clean") + 0.5) / max(1, sizes.get(0, 0))))
    typical = (
        sample.select("label", F.explode(distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
        .filter((excess > 1.5) & (F.col("toxic") * excess > EVIDENCE))
        .orderBy(F.desc(F.col("toxic") * excess), "word")
        .limit(landmarks)
    )
    model = Landmarks([r["word"] for r in typical.collect()])
    if not model.words:
        sample.unpersist()
        return ToxicityModel(model, np.zeros(0), -1.0)

    @F.pandas_udf(BinaryType())
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in model.features(texts.tolist())])

    found = sample.select("label", features("text").alias("row")).toPandas()
    sample.unpersist()
    inputs = np.stack([np.frombuffer(row, np.float32) for row in found["row"]]).astype(float)
    values, vectors = np.linalg.eigh(model.similarities(model.words).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 0.1)) @ vectors.T
    weights, bias = support_vector_machine(inputs @ whiten, found["label"].to_numpy())
    return ToxicityModel(model, whiten @ weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, a row per input row whatever its id. Other columns are not kept.

    Returns the id, `score` and `predicted` (1 from a score of 0.5).
    """
    return docs.select(id_col, model.score(text_col).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
