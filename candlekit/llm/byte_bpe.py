"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

Texts are split into pieces by a pattern. Each Arrow batch forms one small
corpus: its distinct pieces, taken a few megabytes of text at a time, lie end to end in flat arrays, an index leads from
each adjacent token pair to the positions where it stands, and merges are
applied in rank order to all pieces at once. A merge touches only the merged
positions and their neighbours. Every text then takes the tokens of its pieces.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.arrays import gather, list_array, slices, text_buffers

#: How texts are cut into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Tokens decoded at a time.
DECODED_TOKENS = 1 << 19


class Vocabulary:
    """Tokens by rank, and the rank of every pair of tokens that merges."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) }
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            ((ranks[token[:i]] << 32) | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.int32)
        #: Tokens that can merge on into a token of lower rank than their own.
        self.hasty = np.zeros(len(tokens), dtype=bool)
        for part in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.hasty[part[self.values < part]] = True

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to, or NO_PAIR."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], NO_PAIR)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces, joined, and their number for each piece.

        Within a piece the lowest rank merges first, the leftmost of equals
        before the others, as if each piece were encoded alone. All places of a
        rank merge at once, up to the first that makes a lower rank possible.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        right = np.arange(1, n + 1, dtype=np.int32)
        left = np.arange(-1, n - 1, dtype=np.int32)
        ends = np.cumsum(lengths)
        right[ends - 1] = -1
        left[ends - lengths] = -1
        alive = np.ones(n, dtype=bool)
        pair = np.full(n, NO_PAIR, np.int32)
        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def enter(at: np.ndarray) -> None:
            rank = pair[at]
            keep = rank != NO_PAIR
            if not keep.any():
                return
            at, rank = at[keep], rank[keep]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for r, a, b in zip(rank[bounds[:-1]].tolist(), bounds, bounds[1:]):
                known = index.get(r)
                if known is None:
                    index[r] = [at[a:b]]
                    heapq.heappush(heap, r)
                else:
                    known.append(at[a:b])

        inner = np.flatnonzero(right >= 0)
        pair[inner] = self.merged(token[inner], token[right[inner]])
        enter(inner)
        while heap:
            rank = heapq.heappop(heap)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = np.unique(at[pair[at] == rank])
            if not len(at):
                continue
            every = at
            if len(at) > 1:
                at = self._leftmost(at, right)
                if self.hasty[rank]:
                    ready = self._undisturbed(at, rank, token, left, right, piece)
                    if len(ready) < len(at):
                        at = ready
                        index[rank] = [every]
                        heapq.heappush(heap, rank)
            gone = right[at]
            after = right[gone]
            token[at] = rank
            right[at] = after
            alive[gone] = False
            pair[gone] = NO_PAIR
            pair[at] = NO_PAIR
            more = after >= 0
            a, b = at[more], after[more]
            left[b] = a
            pair[a] = self.merged(token[a], token[b])
            before = left[at]
            has = before >= 0
            c, d = before[has], at[has]
            pair[c] = self.merged(token[c], token[d])
            enter(np.concatenate((a, c)))
        return token[alive], np.bincount(piece[alive], minlength=len(pieces))

    @staticmethod
    def _leftmost(at: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The places that merge if one after the other does from the left: in a
        row of overlapping pairs, every other one."""
        overlap = right[at[:-1]] == at[1:]
        if not overlap.any():
            return at
        order = np.arange(len(at))
        apart = np.append(True, ~overlap)
        return at[(order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0]

    def _undisturbed(self, at: np.ndarray, rank: int, token: np.ndarray, left: np.ndarray, right: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The places of each piece up to the first whose merged token can go on
        to one of lower rank, which then comes before the other places."""
        before, after = left[at], right[right[at]]
        beside = token[before]
        beside[1:][after[:-1] == at[1:]] = rank
        merged = np.full(len(at), rank, np.int32)
        lower = ((before >= 0) & (self.merged(beside, merged) < rank)) | ((after >= 0) & (self.merged(merged, token[after]) < rank))
        earlier = np.cumsum(lower) - lower
        first = np.searchsorted(piece[at], piece[at])
        return at[earlier == earlier[first]]

    def encode(self, texts: list[str], splitter: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, joined, and their number for each text."""
        return Corpus(self, splitter).encode(texts)


class Corpus:
    """Texts that come in parts and share the tokens of their pieces."""

    def __init__(self, vocabulary: Vocabulary, splitter: regex.Pattern):
        self.vocabulary, self.splitter = vocabulary, splitter
        self.slots: dict[str, int] = defaultdict()
        self.slots.default_factory = self.slots.__len__
        self.tokens, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encode the pieces that came up since the last call."""
        pieces = [p.encode() for p in islice(self.slots, len(self.starts), None)]
        whole = np.fromiter((self.vocabulary.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        counts = np.ones(len(pieces), np.int64)
        starts = np.arange(len(pieces), dtype=np.int64)
        rest = np.flatnonzero(whole < 0)
        tokens = whole
        if len(rest):
            replayed, counts[rest] = self.vocabulary.replay([pieces[i] for i in rest.tolist()])
            starts[rest] = len(whole) + np.cumsum(counts[rest]) - counts[rest]
            tokens = np.concatenate((whole, replayed))
        self.starts = np.concatenate((self.starts, starts + len(self.tokens)))
        self.counts = np.concatenate((self.counts, counts))
        self.tokens = np.concatenate((self.tokens, tokens))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts, joined, and their number for each text."""
        per_text = []
        for text in texts:
            pieces = self.splitter.findall(text)
            per_text.append(np.fromiter(map(self.slots.__getitem__, pieces), np.int32, len(pieces)))
        self._learn()
        used = np.concatenate(per_text) if per_text else np.zeros(0, np.int32)
        counts = self.counts[used]
        sums = np.append(0, np.cumsum(counts))
        ends = np.append(0, np.cumsum([len(x) for x in per_text])).astype(np.int64)
        return gather(self.tokens, self.starts[used], counts), np.diff(sums[ends])


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def load_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file (base64 token and rank in each line). The file is
    the fixed vocabulary, a megabyte or so whatever the size of the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text, without special tokens.

    Null and empty texts give an empty list. ``ranks`` comes from
    ``load_ranks``.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(column: pa.Array) -> pa.Array:
        corpus = Corpus(_vocabulary(ranks.value), regex.compile(pattern))
        _, offsets = text_buffers(column)
        done = [corpus.encode([x or "" for x in column[a:b].to_pylist()]) for a, b in slices(offsets)]
        ids = np.concatenate([x for x, _ in done]) if done else np.zeros(0, np.int32)
        counts = np.concatenate([n for _, n in done]) if done else np.zeros(0, np.int64)
        return list_array(ids, counts, pa.int32())

    return encode_texts(text)


def decode(ids: Column, ranks) -> Column:
    """Bytes that the token ids stand for; a null or empty list gives none.
    The bytes of any encoded text are its UTF-8 bytes."""

    @F.arrow_udf("binary")
    def decode_ids(column: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks.value)
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = column.flatten().to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        data, ends = [], [np.zeros(1, np.int64)]
        for a, b in slices(offsets, DECODED_TOKENS):
            own = flat[offsets[a] : offsets[b]]
            sizes = vocabulary.lengths[own]
            data.append(gather(vocabulary.bytes, vocabulary.starts[own], sizes))
            ends.append(np.append(0, np.cumsum(sizes))[offsets[a + 1 : b + 1] - offsets[a]] + ends[-1][-1])
        joined = np.concatenate(data) if data else np.zeros(0, np.uint8)
        places = pa.py_buffer(np.concatenate(ends).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(column), [None, places, pa.py_buffer(joined)])

    return decode_ids(ids)


def encode_documents(docs: DataFrame, ranks, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in column ``ids`` (replaced if
    there is one). All rows stay, repeated ones too."""
    return docs.withColumn(ids, encode(F.col(text), ranks))
