"""Byte-level BPE vocabulary: token ranks and rank-based merging of pre-tokens."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from reconkit.llm.arrays import build_list_array
from reconkit.location import Location

# The pattern that splits text into pre-tokens for the published GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VECTORISED_LENGTH = 32
_NO_TOKEN = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """A token's rank is its id. ``pattern`` must match every character and use no lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def merge(self, pre_token: bytes) -> list[int]:
        """Encode one pre-token to ids by merging the lowest-rank adjacent pairs, leftmost first.

        Candidate pairs are kept in a heap, so even a very long pre-token takes near-linear time.
        """
        ranks, size = self.ranks, len(pre_token)
        if pre_token in ranks:
            return [ranks[pre_token]]
        # Per offset: the end of the token starting there (0 if none) and the previous token's start.
        token_ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        pairs = (
            (ranks.get(pre_token[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            next_end = token_ends[end]
            if start and (rank := ranks.get(pre_token[prev_start:end])) is not None:
                heapq.heappush(heap, (rank, prev_start, start, end))
            if next_end and (rank := ranks.get(pre_token[start:next_end])) is not None:
                heapq.heappush(heap, (rank, start, end, next_end))
        return [
            ranks[pre_token[start:end]] for start, end in enumerate(token_ends) if end
        ]


def read_ranks(spark: SparkSession, path: str | os.PathLike) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line has a base64-encoded token and its rank."""
    lines = map(bytes.split, Location(spark, path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class PreTokenEncoder:
    """Batch encoder that deduplicates pre-tokens and vectorises the merging of short ones."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self._vocabulary = vocabulary
        self._tokens = pa.array(ranks)
        self._token_ids = np.fromiter(ranks.values(), np.int64)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_TOKEN)]).T.copy()

    def encode(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token, matching ``Vocabulary.merge`` exactly."""
        dict_array = pre_tokens.dictionary_encode()
        distinct = dict_array.dictionary
        token_idx = pc.index_in(distinct, self._tokens).fill_null(-1).to_numpy()
        widths = pc.binary_length(distinct).to_numpy() * (token_idx < 0)
        known_idx = np.flatnonzero(token_idx >= 0)
        long_idx = np.flatnonzero(widths > _MAX_VECTORISED_LENGTH)
        long_ids = list(
            map(self._vocabulary.merge, distinct.take(long_idx).to_pylist())
        )
        index_chunks = [long_idx]
        id_chunks = [pa.array(long_ids, pa.list_(pa.int32()))]
        exact_matches = (known_idx, self._token_ids[token_idx[known_idx], None])
        for indexes, ids in [exact_matches, *self._merge_in_step(distinct, widths)]:
            index_chunks.append(indexes)
            id_chunks.append(
                build_list_array(
                    np.full(len(ids), ids.shape[1]), ids.ravel().astype(np.int32)
                )
            )
        positions = np.argsort(np.concatenate(index_chunks))
        return pa.concat_arrays(id_chunks).take(
            positions[dict_array.indices.to_numpy()]
        )

    def _merge_in_step(
        self, pre_tokens: pa.BinaryArray, widths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indexes of fully merged pre-tokens with a matrix of their token ids.

        Pre-tokens of equal width each merge their lowest-rank pair, then join the batch for the
        next smaller width. Every row is padded with ``_NO_TOKEN`` at both ends.
        """
        indexes = np.empty(0, np.int64)
        ids = np.empty((0, _MAX_VECTORISED_LENGTH + 2), np.int32)
        ranks = ids[:, 1:]
        for width in range(_MAX_VECTORISED_LENGTH, 0, -1):
            new_indexes = np.flatnonzero(widths == width)
            raw = np.frombuffer(
                pre_tokens.take(new_indexes).buffers()[2],
                np.uint8,
                width * len(new_indexes),
            )
            new_ids = np.full((len(new_indexes), width + 2), _NO_TOKEN, np.int32)
            new_ids[:, 1:-1] = self._byte_ids[raw].reshape(-1, width)
            indexes = np.concatenate([indexes, new_indexes])
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank(new_ids[:, :-1], new_ids[:, 1:])])

            can_merge = ranks.min(1) < _NO_TOKEN
            yield indexes[~can_merge], ids[~can_merge, 1:-1]
            indexes = indexes[can_merge]
            ids = ids[can_merge]
            ranks = ranks[can_merge]
            rows = np.arange(len(indexes))
            best_pair = ranks.argmin(1)
            ids[rows, best_pair + 1] = ranks[rows, best_pair]
            keep_mask = np.arange(width + 2) != best_pair[:, None]
            ids = ids[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            for pair in (best_pair - 1, best_pair):
                ranks[rows, pair] = self._rank(ids[rows, pair], ids[rows, pair + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        dict_array = pa.array(pairs.ravel()).dictionary_encode()
        distinct = dict_array.dictionary.to_numpy()
        positions = np.searchsorted(self._pairs, distinct)
        ranks = np.where(
            self._pairs[positions] == distinct, self._merged[positions], _NO_TOKEN
        )
        return ranks.astype(np.int32)[dict_array.indices.to_numpy()].reshape(
            pairs.shape
        )
