"""A compact code for the keys of an n-gram trie.

A node's key is its parent's index times the number of words, plus its word. So
the keys of a level grow from node to node, and an Elias-Fano code keeps them in
a few bits each. Children are looked up many at a time, in the part of a level
that their contexts span.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

_U = np.uint64


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The same arrays, mapped from a file that has no name and goes with them."""
    with tempfile.TemporaryFile() as file:
        begins = []
        for array in arrays:
            begins.append(file.tell())
            file.write(array.tobytes() + bytes(-array.nbytes % 8))
        file.write(bytes(8))  # nothing at all could not be mapped
        file.flush()
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return [np.frombuffer(data, a.dtype, a.size, at).reshape(a.shape) for a, at in zip(arrays, begins, strict=True)]


class EliasFano:
    """Growing 64-bit numbers: packed low bits, and high parts in unary."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.low_bits, self.size = (int(x) for x in parts["shape"])
        self.low, self.high, self.zeros = parts["low"], parts["high"], parts["zeros"]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(_U)
        most = int(values[-1]) if len(values) else 0
        bits = max(0, (most // max(1, len(values))).bit_length() - 1)
        low = np.zeros(len(values) * bits // 64 + 2, dtype=_U)
        if bits:
            at = np.arange(len(values), dtype=_U) * _U(bits)
            tail = values & _U((1 << bits) - 1)
            word, shift = (at >> _U(6)).astype(np.int64), at & _U(63)
            np.bitwise_or.at(low, word, tail << shift)
            over = shift + _U(bits) > 64
            np.bitwise_or.at(low, word[over] + 1, tail[over] >> (_U(64) - shift[over]))
        places = (values >> _U(bits)).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(((most >> bits) + len(values)) // 64 * 64 + 128, dtype=np.uint8)
        unary[places] = 1
        high = np.packbits(unary, bitorder="little").view(_U)
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))
        return cls({"shape": np.array([bits, len(values)]), "low": low, "high": high, "zeros": zeros})

    def _zero(self, rank: int) -> int:
        """Place of the zero with ``rank`` zeros before it."""
        word = int(np.searchsorted(self.zeros, rank, "right")) - 1
        bits = np.unpackbits(self.high[word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits == 0)[rank - int(self.zeros[word])])

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index.astype(_U) * _U(self.low_bits)
        word, shift = (at >> _U(6)).astype(np.int64), at & _U(63)
        both = (self.low[word] >> shift) | (self.low[word + 1] << _U(1) << (_U(63) - shift))
        return both & _U((1 << self.low_bits) - 1)

    def _between(self, least: int, most: int) -> tuple[int, np.ndarray]:
        """The index of the first number with a high part from ``least`` to ``most``, and all of these numbers."""
        begin, end = self._zero(least - 1) + 1 if least else 0, self._zero(most)
        word = begin // 64
        bits = np.unpackbits(self.high[word:end // 64 + 1].view(np.uint8), count=end - word * 64, bitorder="little")
        index = np.arange(begin - least, end - most)
        high = np.flatnonzero(bits[begin - word * 64:].view(bool)) + begin - index
        return begin - least, high.astype(_U) << _U(self.low_bits) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1. The part of the code that they span is read
        once, so it is best to ask for many values that lie close together."""
        found, values = np.full(len(values), -1, dtype=np.int64), values.astype(_U)
        parts = values >> _U(self.low_bits)
        on = parts < _U(self.zeros[-1])
        if not self.size or not on.any():
            return found
        first, keys = self._between(int(parts[on].min()), int(parts[on].max()))
        if len(keys):
            at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
            found = np.where(keys[at] == values, at + first, -1)
        return found
