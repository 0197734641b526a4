"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

A token sequence is the BPE encoding of a word if and only if no merge applies across the boundary
of two adjacent tokens (Berglund et al. 2024). So at each byte, exactly one token both ends there
and can follow the encoding of the preceding prefix. A state tracks the positions where the current
token may have started, so the state space is finite. It is too large to precompute, so each
transition is compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

import numpy as np

# A symbol is a byte value, plus WORD_END for the last byte of a word. Spaces separate words.
WORD_END = 256
NUM_SYMBOLS = 512
SPACE = ord(" ")
START_STATE = 0

_ROOT = 0
_NO_TOKEN = -1
_COUNT_BITS = 8
_COUNT_BIAS = 2 ** (_COUNT_BITS - 1)
_PAGE_BITS = 3


class Transducer:
    """BPE token counter. Merge i combines a pair of tokens into token `NUM_SYMBOLS + i`."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._merges = merges
        self._merged = {pair: NUM_SYMBOLS + rank for rank, pair in enumerate(merges)}
        self._trie: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        vocab = {symbol: (symbol,) for symbol in range(NUM_SYMBOLS)}
        for (left, right), token in self._merged.items():
            if (
                left in vocab
                and right in vocab
                and self._stay_apart(left, right, token)
            ):
                vocab[token] = vocab[left] + vocab[right]
        for token, token_symbols in vocab.items():
            if len(token_symbols) >= _COUNT_BIAS:
                raise ValueError(f"Tokens must be shorter than {_COUNT_BIAS} bytes.")
            node = _ROOT
            for symbol in token_symbols:
                node = self._trie.setdefault(
                    node * NUM_SYMBOLS + symbol, len(self._trie) + 1
                )
            self._token_at[node] = token
        self.forget()

    def forget(self) -> None:
        """Clear the compiled states to bound memory use. They are recompiled on demand."""
        self._states = [(_ROOT, _NO_TOKEN, 0)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        # Most states see few symbols, so the transition table is paged. Page 0 is always empty.
        self._pages = np.zeros(NUM_SYMBOLS >> _PAGE_BITS, np.int32)
        self._entries = np.zeros(2**_PAGE_BITS, np.uint32)
        self._page_count = 1

    def __len__(self) -> int:
        return len(self._states)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of `symbols` from its state and return the final states and token counts.

        Mid-word counts are provisional: a later byte may merge tokens and decrease the count.
        """
        counts = np.full(len(states), -_COUNT_BIAS * len(symbols))
        for row in symbols:
            transition_ids = states.astype(np.int64) * NUM_SYMBOLS + row
            entries = self._look_up(transition_ids)
            cache_misses = np.flatnonzero(entries == 0)
            if len(cache_misses):
                self._compile(np.unique(transition_ids[cache_misses]))
                entries[cache_misses] = self._look_up(transition_ids[cache_misses])
            states = entries >> _COUNT_BITS
            counts += entries & 2**_COUNT_BITS - 1
        return states.astype(np.int64), counts

    def _cells(self, transition_ids: np.ndarray) -> np.ndarray:
        return (
            self._pages[transition_ids >> _PAGE_BITS] << _PAGE_BITS
            | transition_ids & 2**_PAGE_BITS - 1
        )

    def _look_up(self, transition_ids: np.ndarray) -> np.ndarray:
        return self._entries[self._cells(transition_ids)]

    def _compile(self, transition_ids: np.ndarray) -> None:
        entries = [
            self._transition(*divmod(idx, NUM_SYMBOLS))
            for idx in transition_ids.tolist()
        ]
        page_indices = np.unique(transition_ids >> _PAGE_BITS)
        page_indices = page_indices[self._pages[page_indices] == 0]
        self._pages[page_indices] = self._page_count + np.arange(len(page_indices))
        self._page_count += len(page_indices)
        self._pages = _ensure_capacity(
            self._pages, len(self._states) * NUM_SYMBOLS >> _PAGE_BITS
        )
        self._entries = _ensure_capacity(self._entries, self._page_count << _PAGE_BITS)
        self._entries[self._cells(transition_ids)] = entries

    def _transition(self, state_id: int, symbol: int) -> int:
        """Return the next state and the token count delta, packed into one integer.

        A state holds three values per candidate token: its trie node, the previous token, and the
        word's token count at the candidate's start minus the current count.
        """
        if symbol % WORD_END == SPACE:
            return START_STATE << _COUNT_BITS | _COUNT_BIAS
        state = self._states[state_id]
        candidates = [
            (child, prev_token, offset)
            for node, prev_token, offset in zip(state[::3], state[1::3], state[2::3])
            if (child := self._trie.get(node * NUM_SYMBOLS + symbol))
        ]
        for node, prev_token, offset in candidates:
            token = self._token_at.get(node, _NO_TOKEN)
            if token != _NO_TOKEN and (
                prev_token == _NO_TOKEN or self._stay_apart(prev_token, token)
            ):
                break
        delta, next_state_id = offset + 1, START_STATE
        if symbol < WORD_END:
            rebased = (
                (node, prev_token, offset - delta)
                for node, prev_token, offset in candidates
            )
            state = (*chain.from_iterable(rebased), _ROOT, token, 0)
            next_state_id = self._numbers.setdefault(state, len(self._states))
            if next_state_id == len(self._states):
                self._states.append(state)
        return next_state_id << _COUNT_BITS | _COUNT_BIAS + delta

    def _stay_apart(self, left: int, right: int, merge_limit: float = math.inf) -> bool:
        """Return True if no merge before `merge_limit` crosses the boundary between two tokens.

        Undoes the tokens' own merges in reverse order, checking the boundary pair at each step.
        """
        while self._merged.get((left, right), math.inf) >= merge_limit:
            if left < NUM_SYMBOLS and right < NUM_SYMBOLS:
                return True
            if left > right:
                merge_limit = left
                left = self._merges[left - NUM_SYMBOLS][1]
            else:
                merge_limit = right + 1
                right = self._merges[right - NUM_SYMBOLS][0]
        return False


def compute_cumulative_counts(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk (a row of symbols in `chunks`).

    Chunks are processed in parallel. Each gets a map from its possible entry states to an exit
    state and token count, and a parallel prefix scan composes the maps.
    """
    entry_states, exit_states, counts = _build_state_maps(
        transducer, np.ascontiguousarray(chunks.T)
    )
    # Identify each exit state by its row index in the next chunk's entry states.
    next_rows = np.zeros_like(exit_states)
    for row, states in enumerate(entry_states):
        next_rows[:, :-1][exit_states[:, :-1] == states[1:]] = row
    stride = 1
    while stride < len(chunks):
        mid_rows = next_rows[:, :-stride].copy()
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], mid_rows, 0
        )
        next_rows[:, stride:] = np.take_along_axis(next_rows[:, stride:], mid_rows, 0)
        stride *= 2
    return counts[0]


def _build_state_maps(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Return entry states, exit states and counts, with one column per chunk and -1 as padding.

    A chunk's first entry state is predicted from the partial word preceding it. Any exit state
    missing from the next chunk's entry states is then added, which only happens for very long words.
    """
    tails = symbols[-(len(symbols) // 4) :, :-1]
    is_complete = np.logical_or.accumulate(tails[::-1] >= WORD_END)[::-1]
    predicted, _ = transducer.run(
        np.full(tails.shape[1], START_STATE), np.where(is_complete, SPACE, tails)
    )
    chunk_ids, states = np.arange(symbols.shape[1]), np.concatenate(
        [[START_STATE], predicted]
    )
    rows = []
    while len(chunk_ids):
        exit_states, counts = transducer.run(states, symbols.take(chunk_ids, axis=1))
        rows.append(np.full((3, symbols.shape[1]), -1))
        rows[-1][:, chunk_ids] = states, exit_states, counts
        has_next = chunk_ids + 1 < symbols.shape[1]
        chunk_ids, states = chunk_ids[has_next] + 1, exit_states[has_next]
        is_missing = np.all([row[0, chunk_ids] != states for row in rows], axis=0)
        chunk_ids, states = chunk_ids[is_missing], states[is_missing]
    return np.stack(rows, axis=1)


def _ensure_capacity(array: np.ndarray, size: int) -> np.ndarray:
    return (
        array
        if len(array) >= size
        else np.pad(array, (0, size + size // 4 - len(array)))
    )
