"""Exact token ids and token counts from public vocabulary files.

Very long texts are encoded slice by slice, cut only where no token can span the cut, so that the
result equals that of the whole text and memory stays bounded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np

#: Characters after which a text is cut at the next safe place.
SLICE_CHARS = 1 << 18

#: Bytes that stand for themselves in a byte-level vocabulary; the others are written as the
#: characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}

#: How a byte-level vocabulary of this family splits a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def slices(text: str, cut: re.Pattern) -> Iterator[str]:
    """The text in parts of about `SLICE_CHARS` characters, each later one starting at a match of `cut`."""
    start = 0
    while len(text) - start > SLICE_CHARS and (found := cut.search(text, start + SLICE_CHARS)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class PieceCounter:
    """Counts the pieces of a SentencePiece model, without begin and end marks."""

    #: One space between two words. No piece may continue behind it; the model adds it by itself.
    CUT = re.compile("(?<=[^ ▁])[ ▁](?=[^ ▁])")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        form = spec.normalizer_spec
        self.can_cut = (
            form.name == "identity"
            and form.add_dummy_prefix
            and not form.remove_extra_whitespaces
            and not any(re.search("[^▁]▁", p.piece) for p in spec.pieces)
        )

    def count(self, texts: list[str]) -> list[int]:
        """Pieces of each text. Short texts go to the library in one batch."""
        long = {i for i, text in enumerate(texts) if self.can_cut and len(text) > SLICE_CHARS}
        counts = [len(ids) for ids in self.model.encode(["" if i in long else t for i, t in enumerate(texts)], num_threads=1)]
        for i in long:
            counts[i] = sum(len(self.model.encode(part[1:] if k else part)) for k, part in enumerate(slices(texts[i], self.CUT)))
        return counts


class ByteEncoder:
    """Ids of a byte-level BPE vocabulary in the JSON format of the `tokenizers` library.

    Where the vocabulary lists its merges in the order of their ids, `tiktoken` gives the same ids
    several times faster. Other vocabularies go through the `tokenizers` library itself, and so do
    texts with runs of blanks so long that the faster library gives up on them.
    """

    #: A space before a letter, behind a letter: always the start of a new word.
    CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

    def __init__(self, vocabulary: bytes):
        import tiktoken

        self.vocabulary, spec = vocabulary, json.loads(vocabulary)
        ids, split = spec["model"].get("vocab", {}), spec["pre_tokenizer"] or {}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"].get("merges", [])]
        self.fast = None
        if (
            spec["normalizer"] is None
            and (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) == ("ByteLevel", True, False)
            and all(ids.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges))
        ):
            others = [b for b in range(256) if b not in PRINTABLE]
            byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
            ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}
            self.fast = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def whole(self):
        """The `tokenizers` library with this vocabulary."""
        import tokenizers

        return tokenizers.Tokenizer.from_str(self.vocabulary.decode())

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text as little-endian unsigned 32-bit integers."""

        def ids(part: str) -> list[int]:
            if self.fast is not None:
                try:
                    return self.fast.encode(part, allowed_special="all")
                except ValueError:  # its pattern search ran out of room
                    pass
            return self.whole.encode(part, add_special_tokens=False).ids

        parts = [text] if self.fast is None else slices(text, self.CUT)
        return np.concatenate([np.array(ids(part), dtype="<u4") for part in parts])


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter of this model, made once in each Python process."""
    return PieceCounter(model)
