"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): a compact sequence of ids with random access.

Ids are assigned codes in descending order of frequency, and each code is split into one-byte chunks. Level 0 stores the
least significant chunk of every code, level 1 the next chunk of the codes that need one, and so on. Each level has a
continuation bitmap, and an entry's rank (the number of set bits before it) is its position in the next level. A rank
directory stores the rank at every 512th bit, so a lookup reads one byte and one bitmap block per level without decoding
any other id.

The layout is little-endian, with each section padded to a multiple of eight bytes::

    magic | uint64 level count, distinct id count | uint64 entries per level | uint32 distinct ids, most frequent first
    for each level:  uint8 chunks | except for the last level:  continuation bitmap | uint64 rank directory
"""

from typing import NamedTuple

import numpy as np

MAGIC = b"TOKDAC01"
BLOCK_BITS = 512

# Row n is a mask that selects the first n bits of a bitmap block.
_BLOCK_MASKS = np.packbits(
    np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")


class _Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def rank(self, positions: np.ndarray | int) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_bits = (
            self.bitmap.view("<u8").reshape(len(self.directory), -1)[blocks]
            & _BLOCK_MASKS[bit_offsets]
        )
        return (
            self.directory[blocks] + np.bitwise_count(prefix_bits).sum(axis=-1)
        ).astype(np.int64)


def _build_rank_sections(has_next: np.ndarray) -> list[np.ndarray]:
    bitmap = np.packbits(
        np.pad(has_next, (0, BLOCK_BITS - len(has_next) % BLOCK_BITS)),
        bitorder="little",
    )
    popcounts = (
        np.bitwise_count(bitmap.view("<u8")).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
    )
    return [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u8")]


def encode_ids(sequences: list[np.ndarray]) -> bytes:
    """Concatenate and encode one or more sequences of non-negative ids."""
    id_range = max(int(ids.max(initial=0)) for ids in sequences) + 1
    counts = sum(np.bincount(ids, minlength=id_range) for ids in sequences)
    distinct_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(id_range, np.min_scalar_type(len(distinct_ids)))
    id_to_code[distinct_ids] = np.arange(len(distinct_ids))

    codes = np.concatenate([id_to_code[ids] for ids in sequences])
    sizes = [len(codes)]
    levels = [codes.astype(np.uint8)]
    while (has_next := codes > 0xFF).any():
        codes = codes[has_next] >> 8
        sizes.append(len(codes))
        levels += [*_build_rank_sections(has_next), codes.astype(np.uint8)]
    sections = [
        np.array([len(sizes), len(distinct_ids), *sizes], "<u8"),
        distinct_ids.astype("<u4"),
        *levels,
    ]
    return b"".join(
        [
            MAGIC,
            *(section.tobytes() + bytes(-section.nbytes % 8) for section in sections),
        ]
    )


class AddressableIds:
    """A zero-copy view of encoded ids, so the buffer can be a memory-mapped file."""

    def __init__(self, buffer):
        if bytes(memoryview(buffer)[: len(MAGIC)]) != MAGIC:
            raise ValueError("Not a file of directly addressable codes")
        offset = len(MAGIC)

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(buffer, dtype, count, offset)
            offset += values.nbytes + -values.nbytes % 8
            return values

        n_levels, n_distinct = read_section("<u8", 2).tolist()
        *upper_sizes, last_size = read_section("<u8", n_levels).tolist()
        self._distinct = read_section("<u4", n_distinct)
        self._levels = []
        for size in upper_sizes:
            n_blocks = size // BLOCK_BITS + 1
            chunks, bitmap = read_section("u1", size), read_section(
                "u1", n_blocks * BLOCK_BITS // 8
            )
            self._levels.append(_Level(chunks, bitmap, read_section("<u8", n_blocks)))
        self._levels.append(_Level(read_section("u1", last_size)))

    def __len__(self) -> int:
        return len(self._levels[0].chunks)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given zero-based positions, in constant time per id."""
        return self._distinct[self._numbers_at(0, np.asarray(positions, np.int64))]

    def run(self, start: int, count: int) -> np.ndarray:
        """Return `count` consecutive ids from `start`, using one rank query per level."""
        return self._distinct[self._numbers_from(0, start, count)]

    def _numbers_at(self, depth: int, positions: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        codes = level.chunks[positions].astype(np.int64)
        if level.bitmap is not None:
            continued_idx = np.flatnonzero(
                level.bitmap[positions // 8] >> (positions % 8) & 1
            )
            codes[continued_idx] |= (
                self._numbers_at(depth + 1, level.rank(positions[continued_idx])) << 8
            )
        return codes

    def _numbers_from(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        codes = level.chunks[start : start + count].astype(np.int64)
        if level.bitmap is not None:
            bits = np.unpackbits(
                level.bitmap[start // 8 : (start + count) // 8 + 1], bitorder="little"
            )
            continued_idx = np.flatnonzero(bits[start % 8 :][:count].view(bool))
            codes[continued_idx] |= (
                self._numbers_from(
                    depth + 1, int(level.rank(start)), len(continued_idx)
                )
                << 8
            )
        return codes
