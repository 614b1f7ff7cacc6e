"""A Huffman-shaped wavelet matrix ("The wavelet matrix", Information Systems 47, 2015).

Bit plane ``d`` stores bit ``d`` of every token's code that is long enough to have one, stably
sorted by the preceding bits. Frequent tokens have short codes, so the total size is close to the
entropy of the sequence, and queries run directly on the compressed representation.
"""

import heapq
from bisect import bisect_right

import numpy as np

from longshot.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A bit vector of 64-bit ``words``, with a rank ``directory`` entry per 512-bit block."""

    def __init__(self, words: np.ndarray, directory: np.ndarray):
        self.words, self.directory = words, directory
        self._blocks = words.reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a bit plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed)
        words = np.pad(packed, (0, padding)).view(np.uint64)
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(words, lengths_to_offsets(popcounts)[:-1].astype(np.uint32))

    def bits(self, count: int) -> np.ndarray:
        """Return the first ``count`` bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=count, bitorder="little"
        ).view(bool)

    def bit(self, pos: int) -> int:
        """Return the bit at position ``pos``."""
        return int(self.words[pos // 64]) >> pos % 64 & 1

    def rank(self, bit: int, end: int) -> int:
        """Count the occurrences of ``bit`` before position ``end``."""
        block, offset = divmod(end, _BLOCK_BITS)
        prefix = int.from_bytes(self._blocks[block].tobytes(), "little") & (
            (1 << offset) - 1
        )
        ones = int(self.directory[block]) + prefix.bit_count()
        return ones if bit else end - ones

    def select(self, bit: int, nth: int) -> int:
        """Return the position of the ``nth`` (zero-based) occurrence of ``bit``."""

        def block_rank(block: int) -> int:
            ones = int(self.directory[block])
            return ones if bit else block * _BLOCK_BITS - ones

        block = bisect_right(range(len(self.directory)), nth, key=block_rank) - 1
        bits = np.unpackbits(self._blocks[block].view(np.uint8), bitorder="little")
        return block * _BLOCK_BITS + int(
            np.flatnonzero(bits == bit)[nth - block_rank(block)]
        )


def _huffman_depths(counts: np.ndarray) -> np.ndarray:
    heap = [(count, node) for node, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parents = {}
    for parent in range(len(counts), 2 * len(counts) - 1):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        heapq.heappush(heap, (left_weight + right_weight, parent))
    depths = {}
    for node, parent in reversed(parents.items()):
        depths[node] = depths.get(parent, 0) + 1
    return np.array([depths.get(node, 1) for node in range(len(counts))], np.uint8)


def _codes(depths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes for ascending ``depths``. Leaves sort last at each depth."""
    codes = np.zeros(len(depths), np.uint64)
    internal = np.zeros(1, np.uint64)
    for level in range(depths.max(initial=0)):
        children = np.concatenate([internal, internal | 1 << level])
        is_leaf = depths == level + 1
        internal, codes[is_leaf] = np.split(children, [len(children) - is_leaf.sum()])
    return codes


class WaveletMatrix:
    """A compressed token id sequence. ``symbols``, ``counts`` and ``depths`` are in depth order."""

    def __init__(
        self,
        symbols: np.ndarray,
        counts: np.ndarray,
        depths: np.ndarray,
        planes: list[BitPlane],
    ):
        self.symbols = symbols
        self.counts = counts
        self.depths = depths
        self.planes = planes
        self._length = int(counts.sum())
        self._sizes = [
            int(counts[depths > level].sum()) for level in range(len(planes))
        ]
        self._zeros = [plane.rank(0, size) for plane, size in zip(planes, self._sizes)]
        self._code_of = dict(
            zip(symbols.tolist(), zip(_codes(depths).tolist(), depths.tolist()))
        )
        self._symbol_of = {code: symbol for symbol, code in self._code_of.items()}

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of fewer than 2**32 token ids."""
        frequencies = np.bincount(ids)
        symbols = np.flatnonzero(frequencies)
        depths = _huffman_depths(frequencies[symbols])
        order = np.argsort(depths, kind="stable")
        symbols = symbols[order].astype(np.uint32)
        depths = depths[order]
        counts = frequencies[symbols].astype(np.uint32)
        n_levels = depths.max(initial=0)

        code_table = np.zeros(
            len(frequencies), np.uint32 if n_levels <= 32 else np.uint64
        )
        code_table[symbols] = _codes(depths)
        codes, planes = code_table.take(ids), []
        for level in range(n_levels):
            codes = codes[: counts[depths > level].sum()]
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(symbols, counts, depths, planes)

    def __len__(self) -> int:
        return self._length

    def _down(self, level: int, bit: int, pos: int) -> int:
        return bit * self._zeros[level] + self.planes[level].rank(bit, pos)

    def _leaf_position(self, token: int, pos: int) -> int:
        code, depth = self._code_of[token]
        pos = min(max(int(pos), 0), len(self))
        for level in range(depth):
            pos = self._down(level, code >> level & 1, pos)
        return pos

    def access(self, at: int) -> int:
        """Return the token id at the given position."""
        if not 0 <= at < len(self):
            raise IndexError(f"position {at} is outside {len(self)} tokens")
        at, code, level = int(at), 0, 0
        while (code, level) not in self._symbol_of:
            bit = self.planes[level].bit(at)
            at = self._down(level, bit, at)
            code = code | bit << level
            level = level + 1
        return self._symbol_of[code, level]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        if token not in self._code_of:
            return 0
        end = len(self) if end is None else end
        return max(
            0, self._leaf_position(token, end) - self._leaf_position(token, start)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        if token not in self._code_of:
            return np.empty(0, np.int64)
        code, depth = self._code_of[token]
        positions = range(
            self._leaf_position(token, 0), self._leaf_position(token, len(self))
        )
        for level in reversed(range(depth)):
            plane, bit = self.planes[level], code >> level & 1
            positions = [
                plane.select(bit, pos - bit * self._zeros[level]) for pos in positions
            ]
        return np.array(positions, np.int64)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable sort, last plane first."""
        ids = np.empty(0, np.uint32)
        for level in reversed(range(len(self.planes))):
            is_leaf = self.depths == level + 1
            ordered = np.concatenate(
                [ids, np.repeat(self.symbols[is_leaf], self.counts[is_leaf])]
            )
            bits = self.planes[level].bits(self._sizes[level])
            ids = np.empty_like(ordered)
            ids[np.flatnonzero(~bits)] = ordered[: self._zeros[level]]
            ids[np.flatnonzero(bits)] = ordered[self._zeros[level] :]
        return ids
