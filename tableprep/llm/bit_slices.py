"""Bit-sliced indexing and arithmetic for integer vectors.

Each bit of each component has a bitmap over the rows, called a *slice*. An inner product is a sum
of shifted slices, computed with full adders on 64 rows per machine word. The sum is also
bit-sliced, and the top-k rows are found by scanning from its most significant slice down (Rinfret,
O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD, INTEGER = np.dtype("<u8"), np.dtype("<i8")


@dataclass
class Segment:
    """A bit-sliced index segment for vectors of the same dimension, sorted by ``ids``.

    Components are stored as non-negative offsets from ``minima``. ``slices`` holds one bitmap per
    component and bit, least significant bit first.
    """

    ids: np.ndarray
    minima: np.ndarray
    slices: np.ndarray

    def __post_init__(self) -> None:
        is_nonzero = self.slices.any(axis=2)
        self._components, self._bits = np.nonzero(is_nonzero)
        # Subtracting a slice is equivalent to adding its complement and subtracting a constant.
        self._addends = np.concatenate(
            [self.slices[is_nonzero], ~self.slices[is_nonzero]]
        )

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Segment":
        order = np.argsort(ids, kind="stable")
        minima = vectors.min(axis=0)
        offsets = np.ascontiguousarray((vectors[order] - minima).T)
        num_bits = int(offsets.max(initial=0)).bit_length()
        slices = np.zeros((len(minima), num_bits, _words(len(ids))), WORD)
        for bit in range(num_bits):
            slices[:, bit] = _pack_bitmap(offsets & (1 << bit) != 0)
        return cls(ids[order], minima, slices)

    @classmethod
    def from_bytes(cls, ids: bytes, minima: bytes, slices: bytes) -> "Segment":
        ids = np.frombuffer(ids, INTEGER)
        minima = np.frombuffer(minima, INTEGER)
        slices = np.frombuffer(slices, WORD)
        num_words = _words(len(ids))
        num_bits = len(slices) // max(len(minima) * num_words, 1)
        return cls(ids, minima, slices.reshape(len(minima), num_bits, num_words))

    def to_bytes(self) -> tuple[bytes, bytes, bytes]:
        buffers = (
            values.astype(INTEGER).tobytes() for values in (self.ids, self.minima)
        )
        return *buffers, self.slices.tobytes()

    def top(
        self, query: np.ndarray, k: int, without: int | None = None
    ) -> list[tuple[int, int]]:
        """Return (id, inner product) for the top ``k`` rows, excluding the id ``without``.

        If the query and row dimensions differ, missing components are treated as zero.
        """
        weights = np.zeros(len(self.minima), INTEGER)
        weights[: len(query)] = query[: len(weights)]
        score_slices, constant = self._weighted_sum(weights)
        positions = _top_k_positions(score_slices, _pack_bitmap(self.ids != without), k)
        bits = (score_slices[:, positions // 64] >> (positions % 64).astype(WORD)) & 1
        packed_scores = np.packbits(bits.T.astype(bool), axis=1, bitorder="little")
        scores = [
            int.from_bytes(packed.tobytes(), "little") + constant
            for packed in packed_scores
        ]
        return list(zip(self.ids[positions].tolist(), scores))

    def _weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each row's inner product as bit slices and a shared constant to add to them."""
        digits = _to_signed_digits(weights)[self._components]
        slice_indices, shifts = np.nonzero(digits)
        is_negative = digits[slice_indices, shifts] < 0
        bit_positions = self._bits[slice_indices] + shifts
        addend_indices = slice_indices + is_negative * len(self._bits)
        negative_counts = np.bincount(bit_positions[is_negative]).tolist()
        constant = sum(map(int.__mul__, weights.tolist(), self.minima.tolist()))
        constant -= sum(count << bit for bit, count in enumerate(negative_counts))
        columns = (
            self._addends[addend_indices[bit_positions == p]]
            for p in range(bit_positions.max(initial=0) + 1)
        )
        return np.array(list(_sum_slices(columns))), constant


def _to_signed_digits(weights: np.ndarray) -> np.ndarray:
    """Encode each weight in non-adjacent form, least significant digit first.

    This signed binary form uses the digits -1, 0 and 1 and minimizes the number of nonzero digits.
    """
    magnitudes = np.abs(weights)[:, None]
    shifts = np.arange(1, int(magnitudes.max(initial=0)).bit_length() + 2)
    return (((3 * magnitudes >> shifts) & 1) - ((magnitudes >> shifts) & 1)) * np.sign(
        weights
    )[:, None]


def _sum_slices(columns: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Add the bitmaps at each bit position and yield the sum's slices, least significant first.

    A full adder reduces three bitmaps to a sum and a carry for the next bit position.
    """
    carries = []
    while (column := next(columns, None)) is not None or carries:
        stack = np.concatenate(carries if column is None else [column, *carries])
        carries = []
        while len(stack) > 2:
            third = len(stack) // 3
            a = stack[-3 * third : -2 * third]
            b = stack[-2 * third : -third]
            c = stack[-third:]
            carry = a & b
            a ^= b
            carry |= np.bitwise_and(a, c, out=b)
            a ^= c
            carries.append(carry)
            stack = stack[: -2 * third]
        if len(stack) == 2:
            carries.append(stack[:1] & stack[1:])
        yield np.bitwise_xor.reduce(stack)


def _top_k_positions(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the ``k`` eligible rows with the highest values.

    Each slice narrows the candidates by selecting or eliminating rows. Candidates left after the
    last slice are tied, and fill the remaining slots in position order.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    num_needed = k
    for bitmap in slices[::-1]:
        higher = candidates & bitmap
        count = int(np.bitwise_count(higher).sum())
        if count > num_needed:
            candidates = higher
        else:
            selected = selected | higher
            candidates = candidates ^ higher
            num_needed = num_needed - count
        if not num_needed:
            return _bitmap_to_positions(selected)
    return np.concatenate(
        [_bitmap_to_positions(selected), _bitmap_to_positions(candidates)[:num_needed]]
    )


def _words(num_rows: int) -> int:
    return -(-num_rows // 64)


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*flags.shape[:-1], _words(flags.shape[-1])), WORD)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _bitmap_to_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
