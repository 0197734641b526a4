"""Split many texts into hashed words at once, as flat arrays, for use inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values one to one, so that any of their bits can serve as a hash (SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values, bounds: np.ndarray) -> pa.Array:
    """Flat `values` as one Arrow list per run."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class CharTable:
    """A function from a character to a number from 0 up, applied to whole arrays of code points."""

    def __init__(self, value_of: Callable[[str], int]):
        self._value_of = value_of
        self._known = np.empty(0, np.int32)

    def __reduce__(self):
        return type(self), (self._value_of,)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        lacking = codes.max(initial=0) + 1 - len(self._known)
        if lacking > 0:
            self._known = np.pad(self._known, (0, lacking), constant_values=-1)
        values = self._known.take(codes)
        if values.min(initial=0) >= 0:
            return values
        new = np.unique(codes[values < 0])
        self._known[new] = [self._value_of(chr(code)) for code in new]
        return self._known.take(codes)


class RollingHash:
    """Karp-Rabin hashes of any stretches of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        self._sums[1:] = values
        self._sums *= self._powers
        np.cumsum(self._sums, out=self._sums)
        self._unit = pow(_HASH_BASE, -len(values), 2**64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return splitmix64(shifted * self._unit)


def _casefold_code(char: str) -> int:
    return ord(char.casefold()[0] if len(char.casefold()) == 1 else char.lower()[0]) + 1


_NON_WHITESPACE_TABLE = CharTable(
    lambda char: 0 if char.isspace() else _casefold_code(char)
)
_ALPHANUMERIC_TABLE = CharTable(
    lambda char: _casefold_code(char) if unicodedata.category(char)[0] in "LMN" else 0
)


class Words:
    """The words of several texts, in order, with 64-bit hashes that ignore case.

    A word is a run of letters and digits or, with `punctuation`, of anything but white space.
    `starts` and `ends` point into `codes`, and text i has the words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: Sequence[str], punctuation: bool = False):
        self.codes = to_code_points("\n".join(["", *texts, ""]))
        letters = (_NON_WHITESPACE_TABLE if punctuation else _ALPHANUMERIC_TABLE)(
            self.codes
        )
        inside = letters != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self._origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self._origins)
        self.counts = np.diff(self.bounds)
        self.text_index = np.repeat(np.arange(len(texts)), self.counts)
        self.hash_chars = RollingHash(letters)
        self.hashes = self.hash_chars(self.starts, self.ends)

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Start and exclusive end, in code points of their own text, of runs of words."""
        origins = self._origins[self.text_index[first]]
        return self.starts[first] - origins, self.ends[last] - origins

    def ngrams(
        self, n: int, at_least_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `n` words, and the bounds of each text's share of them.

        A shorter text has none or, with `at_least_one`, a single run of all its words.
        """
        counts = np.maximum(self.counts - n + 1, int(at_least_one))
        bounds = sizes_to_offsets(counts)
        starts = np.arange(bounds[-1]) + np.repeat((self.bounds - bounds)[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, n), counts)
        return RollingHash(self.hashes)(starts, ends), bounds
