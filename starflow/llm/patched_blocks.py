"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers, with random access by block.

Each block stores 128 values as deltas from its minimum, bit-packed at a width that by default fits
90% of them. The high bits of the rest go in an exception list. All numbers are little-endian:

    header               3 x u32: value count, bytes per exception, format version
    minimums             u32 per block
    plane offsets        u32 per block, plus one: consecutive differences give the bit widths
    exception offsets    u32 per block, plus one
    bit planes           16 bytes each: one bit of every value of a block, lowest plane first
    exception bits       u8, u16 or u32 each: the high bits that exceed the bit width
    exception positions  u8 each: the value's index in its block
"""

import numpy as np

from starflow.llm.batches import sizes_to_offsets

BLOCK_SIZE = 128

_FORMAT_VERSION = 1
_PLANE_BYTES = BLOCK_SIZE // 8


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode ``values``, choosing each block's bit width to fit ``percentile`` percent of its deltas."""
    count = len(values)
    blocks = np.pad(values.astype(np.uint32), (0, -count % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    cutoff_rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1)
    widths = np.frexp(np.sort(deltas, axis=1)[:, cutoff_rank - 1])[1].astype(np.uint32)

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        packed = np.packbits(deltas & np.uint32(1 << bit) != 0, bitorder="little")
        planes[:, bit] = packed.reshape(-1, _PLANE_BYTES)
    high_bits = (deltas >> widths[:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits != 0)
    exception_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = (
        [count, exception_dtype.itemsize, _FORMAT_VERSION],
        minimums,
        sizes_to_offsets(widths),
        np.searchsorted(exception_indices, np.arange(len(blocks) + 1) * BLOCK_SIZE),
    )
    sections = (
        np.concatenate(index).astype("<u4"),
        planes[np.arange(planes.shape[1]) < widths[:, None]],
        high_bits[exception_indices].astype(exception_dtype),
        (exception_indices % BLOCK_SIZE).astype(np.uint8),
    )
    return b"".join(section.tobytes() for section in sections)


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start:stop]``, decoding only the blocks that contain them."""
    count, exception_bytes, version = np.frombuffer(data, "<u4", 3).tolist()
    if version != _FORMAT_VERSION:
        raise ValueError(f"Cannot read blocks of format version {version}")
    offset = 12

    def read_section(dtype: str, num_items: int) -> np.ndarray:
        nonlocal offset
        values = np.frombuffer(data, dtype, num_items, offset)
        offset += values.nbytes
        return values

    num_blocks = -(-count // BLOCK_SIZE)
    minimums, plane_offsets = read_section("<u4", num_blocks), read_section(
        "<u4", num_blocks + 1
    )
    exception_offsets = read_section("<u4", num_blocks + 1)
    stored_planes = read_section("u1", int(plane_offsets[-1]) * _PLANE_BYTES).reshape(
        -1, _PLANE_BYTES
    )
    high_bits = read_section(f"<u{exception_bytes}", exception_offsets[-1])
    positions = read_section("u1", exception_offsets[-1])

    start, stop, _ = slice(start, stop).indices(count)
    start_block, stop_block = start // BLOCK_SIZE, -(-max(start, stop) // BLOCK_SIZE)
    widths = np.diff(plane_offsets[start_block : stop_block + 1])
    planes = np.zeros((len(widths), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    is_stored = np.arange(planes.shape[1]) < widths[:, None]
    planes[is_stored] = stored_planes[
        plane_offsets[start_block] : plane_offsets[stop_block]
    ]
    deltas = np.zeros((len(widths), BLOCK_SIZE), "<u4")
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], bitorder="little").reshape(
            -1, BLOCK_SIZE
        )

    exceptions = slice(exception_offsets[start_block], exception_offsets[stop_block])
    block_ids = np.repeat(
        np.arange(len(widths)), np.diff(exception_offsets[start_block : stop_block + 1])
    )
    deltas[block_ids, positions[exceptions]] |= (
        high_bits[exceptions] << widths[block_ids]
    )
    deltas += minimums[start_block:stop_block, None]
    return deltas.ravel()[
        start - start_block * BLOCK_SIZE : max(start, stop) - start_block * BLOCK_SIZE
    ]
