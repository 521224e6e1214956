"""Token counts of the sections of a document.

Each whole text is encoded once. The character span of every token is then
merged with the sorted section boundaries. A token that crosses a boundary goes
whole to the section that holds most of its characters, the earliest of equals,
so the counts of a text's sections always add up to its tokens.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.llm.arrays import list_array, slices, text_buffers
from candlekit.llm.byte_bpe import SPLIT_PATTERN


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def token_spans(ids: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last. A character
    whose bytes are split over tokens belongs to the first of them."""
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    ends = np.cumsum(lengths[ids])
    return characters[ends - lengths[ids]], characters[ends]


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of tokens of each section; section i covers the characters from
    ``bounds[i]`` to ``bounds[i + 1]``."""
    last = len(bounds) - 2
    section = np.clip(np.searchsorted(bounds, starts, side="right") - 1, 0, last)
    final = np.clip(np.searchsorted(bounds, ends, side="left") - 1, 0, last)
    for i in np.flatnonzero(final > section):
        shared = np.arange(section[i], final[i] + 1)
        held = np.minimum(bounds[shared + 1], ends[i]) - np.maximum(bounds[shared], starts[i])
        section[i] = shared[held.argmax()]
    return np.bincount(section, minlength=last + 1)


def section_token_counts(text: Column, section_starts: Column, ranks) -> Column:
    """Tokens of each section of a text, as an array.

    ``section_starts`` holds the ascending character offsets at which sections
    begin, the first being 0. A null or empty text has no tokens, and a null or
    empty list of starts means one section. ``ranks`` comes from ``load_ranks``.
    """

    @F.arrow_udf("array<long>")
    def count(texts: pa.Array, starts: pa.Array) -> pa.Array:
        encoding, lengths = _encoding(ranks.value)
        rows = []
        for text, own in zip(texts, starts):
            text = text.as_py() or ""
            own = np.array([0], np.int64) if not own.is_valid or not len(own) else own.values.to_numpy(zero_copy_only=False).astype(np.int64)
            ids = np.array(encoding.encode_ordinary(text), np.int64)
            spans = token_spans(ids, lengths, np.frombuffer(text.encode(), np.uint8))
            rows.append(attribute(*spans, np.append(own, max(len(text), own[-1]))))
        flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        return list_array(flat, np.fromiter(map(len, rows), np.int64, len(rows)), pa.int64())

    return count(text, section_starts)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def line_starts(column: pa.Array) -> pa.Array:
    """Character offsets at which the lines of a text begin."""
    data, offsets = text_buffers(column)
    found, lengths = [], []
    for a, b in slices(offsets):
        own, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        characters = np.zeros(len(own) + 1, np.int32)
        np.cumsum((own & 0xC0) != 0x80, out=characters[1:])
        later = np.flatnonzero(own == 10) + 1
        text = np.append(np.arange(b - a), np.searchsorted(edges, later - 1, side="right") - 1)
        begin = characters[np.append(edges[:-1], later)] - characters[edges[text]]
        found.append(begin[np.lexsort((begin, text))])
        lengths.append(np.bincount(text, minlength=b - a))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return list_array(join(found), join(lengths), pa.int32())
