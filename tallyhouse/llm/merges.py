"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if every adjacent pair is itself the encoding
of the symbols it covers. Greedy longest-match proposes the tokens, all adjacent pairs are verified
in one batch, and only the words that fail fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.ragged import Ragged, run_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Multi-pass merging is quadratic in word length, so words longer than this use a heap instead.
_LONG_WORD_THRESHOLD = 64


class _PairMap:
    """Vectorized lookup table keyed by integer pairs."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int) -> None:
        self._keys = pd.Index(
            [left << 32 | right for left, right in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), default])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(left.astype(np.int64) << 32 | right)]


class Merges:
    """BPE merge rules for a vocabulary of ``size`` ids, as (left, right, merged) in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], size: int) -> None:
        lefts, rights, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        # Per token: the rank and left/right inputs of the merge producing it; -1 for base symbols.
        self._made_at, self._left, self._right = merge_table = np.full((3, size), -1)
        merge_table[:, self._merged] = ranks, lefts, rights
        is_out_of_order = (
            np.maximum(self._made_at[lefts], self._made_at[rights]) >= ranks
        )
        if is_out_of_order.any() or (self._made_at[self._merged] != ranks).any():
            raise ValueError("each merge must make a new token out of earlier ones")
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._rank_of = _PairMap(self._ranks, _NO_MERGE_RANK)

        expansions = [[token] for token in range(size)]
        for left, right, merged in rules:
            expansions[merged] = expansions[left] + expansions[right]
        # A token is unreachable if its base symbols do not encode back to it, so never propose it.
        encoded = self.merge_exactly(Ragged.from_lists(expansions))
        reachable = encoded.values[encoded.offsets[:-1]] == np.arange(size)
        self._child, self._token_at = _build_trie(
            expansions, np.flatnonzero(reachable).tolist()
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each word into tokens. Each word must be a non-empty list of symbols."""
        proposed = self.propose(words)
        failed = np.flatnonzero(~self.verify(proposed))
        indices = np.arange(len(words))
        indices[failed] = len(words) + np.arange(len(failed))
        return Ragged.concat([proposed, self.merge_exactly(words.take(failed))]).take(
            indices
        )

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word from left to right using greedy longest-match."""
        symbols = words.values
        word_ends = words.offsets[1:][words.owners]
        tokens = symbols.copy()
        next_pos = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        length = 1
        while len(starts):
            in_bounds = starts + length < word_ends[starts]
            starts = starts[in_bounds]
            nodes = self._child(nodes[in_bounds], symbols[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            matches = self._token_at[nodes]
            match_pos = starts[matches >= 0]
            tokens[match_pos], next_pos[match_pos] = (
                matches[matches >= 0],
                match_pos + length,
            )

        is_token_start = np.zeros(len(symbols), bool)
        cursors = words.offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = next_pos[cursors][next_pos[cursors] < word_ends[cursors]]
        return Ragged(tokens, words.offsets).where(is_token_start)

    def verify(self, words: Ragged) -> np.ndarray:
        """Return a mask of the words in which no merge would have crossed a token boundary.

        Each boundary is checked by repeatedly undoing the more recent of the merges on its two
        sides. For merges of equal rank, the left one is applied first.
        """
        valid = np.ones(len(words), bool)
        right_pos = np.flatnonzero(words.places)
        left = words.values[right_pos - 1]
        right = words.values[right_pos]
        word_idx = words.owners[right_pos]
        rank_limit = _NO_MERGE_RANK
        while len(word_idx):
            valid[word_idx[self._rank_of(left, right) < rank_limit]] = False
            active = valid[word_idx] & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            word_idx = word_idx[active]
            left = left[active]
            right = right[active]
            undo_left = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                undo_left, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return valid

    def merge_exactly(self, words: Ragged) -> Ragged:
        """Repeatedly apply each word's lowest-rank merge, leftmost first, until none applies."""
        is_long = words.lengths > _LONG_WORD_THRESHOLD
        short = np.flatnonzero(~is_long)
        long = np.flatnonzero(is_long)
        long_merged = Ragged.from_lists(
            [self._merge_by_heap(w.tolist()) for w in words.take(long)]
        )
        merged = Ragged.concat([self._merge_in_passes(words.take(short)), long_merged])
        return merged.take(np.argsort(np.concatenate([short, long]), kind="stable"))

    def _merge_in_passes(self, words: Ragged) -> Ragged:
        tokens = words.values.copy()
        word_idx = words.owners
        ranks = np.full(len(tokens), _NO_MERGE_RANK)
        stale = np.ones(len(tokens), bool)
        out_tokens = [tokens[:0]]
        out_word_idx = [word_idx[:0]]
        while len(tokens):
            ranks[stale] = _NO_MERGE_RANK
            pair_pos = np.flatnonzero(stale[:-1] & (word_idx[:-1] == word_idx[1:]))
            ranks[pair_pos] = self._rank_of(tokens[pair_pos], tokens[pair_pos + 1])
            offsets = run_offsets(word_idx)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), offsets[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE_RANK
            keep = np.repeat(can_merge, np.diff(offsets))
            out_tokens.append(tokens[~keep])
            out_word_idx.append(word_idx[~keep])

            merge_pos = best[can_merge] & 0xFFFFFFFF
            stale = np.zeros(len(tokens), bool)
            tokens[merge_pos], keep[merge_pos + 1] = (
                self._merged[ranks[merge_pos]],
                False,
            )
            stale[merge_pos] = stale[merge_pos - 1] = True
            tokens = tokens[keep]
            word_idx = word_idx[keep]
            ranks = ranks[keep]
            stale = stale[keep]
        return Ragged.grouped(
            np.concatenate(out_tokens), np.concatenate(out_word_idx), len(words)
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        tokens: list[int | None] = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int:
            if tokens[pos] is None:
                return _NO_MERGE_RANK
            return self._ranks.get((tokens[pos], tokens[next_pos[pos]]), _NO_MERGE_RANK)

        heap = sorted((get_rank(pos), pos) for pos in range(len(symbols)))
        while heap[0][0] < _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [token for token in tokens if token is not None]


def _build_trie(
    expansions: list[list[int]], tokens: list[int]
) -> tuple[_PairMap, np.ndarray]:
    """Build a trie as a (node, symbol) -> child map and an array of each node's token (or -1).

    First-level nodes use their symbol id as the node id.
    """
    children: dict[tuple[int, int], int] = {}
    terminal_nodes = []
    for token in tokens:
        node, *rest = expansions[token]
        for symbol in rest:
            node = children.setdefault((node, symbol), len(expansions) + len(children))
        terminal_nodes.append(node)
    node_to_token = np.full(len(expansions) + len(children), -1)
    node_to_token[terminal_nodes] = tokens
    return _PairMap(children, -1), node_to_token
