"""Find words at edit distance 1 by comparing dense tiles of code points.

Two distinct words differ by one insertion, deletion or substitution if and only if the lengths of
their common prefix and common suffix sum to at least the longer word's length minus one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinefold.llm.batches import ColumnBatch
from cinefold.llm.words import flatten, lengths_to_offsets, concat_ranges

_MAX_CELLS_PER_BATCH = 2**22
_PADDING = -1


def compare_blocks(batch: pa.RecordBatch, tile: int) -> ColumnBatch:
    """Return each `word` with neighbours in its block, its neighbour count and its first neighbour.

    Each input row is a block: `members`, whose words have `length` or `length` - 1 code points, and
    a window [`low`, `high`). A pair is counted only if its longer word has that length and its first
    mismatch is in that window, so no pair is counted in two blocks. Only aggregates are returned.
    """
    members = batch["members"].flatten()
    words = members.field("word")
    block_sizes = pc.list_value_length(batch["members"]).to_numpy()
    block_widths, low, high = (
        batch[name].to_numpy() for name in ("length", "low", "high")
    )
    code_points = np.frombuffer(flatten(words)[0].decode().encode("utf-32-le"), "<i4")
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)

    def gather_code_points(rows: np.ndarray, width: int) -> np.ndarray:
        """Return the padded code points of the given words, in forward and reverse order."""
        positions = np.arange(width)
        length = lengths[rows, None]
        start = starts[rows, None]
        indices = np.stack([start + positions, start + length - 1 - positions])
        return np.where(
            positions < length, code_points.take(indices, mode="clip"), _PADDING
        )

    counts = np.zeros(len(words), np.int64)
    first_neighbours = np.full(len(words), len(words))
    for blocks, rows, columns in _iter_tile_pairs(block_sizes, block_widths, tile):
        width = block_widths[blocks[0]]
        mismatches = (
            gather_code_points(rows, width)[:, :, :, None]
            != gather_code_points(columns, width)[:, :, None]
        )
        prefix_len, suffix_len = mismatches.argmax(-1)
        left = rows[:, :, None]
        right = columns[:, None]
        block = blocks[:, None, None]
        is_neighbour = (prefix_len + suffix_len >= width - 1) & (
            np.maximum(lengths[left], lengths[right]) == width
        )
        is_neighbour &= (low[block] <= prefix_len) & (prefix_len < high[block])
        is_neighbour &= (left != right) & (left != _PADDING) & (right != _PADDING)
        np.add.at(counts, rows, is_neighbour.sum(2))
        np.minimum.at(
            first_neighbours, rows, np.where(is_neighbour, right, len(words)).min(2)
        )
    matched = np.flatnonzero(counts)
    return {
        "word": words.take(matched),
        "n_near": counts[matched],
        "best": members.take(first_neighbours[matched]),
    }


def _iter_tile_pairs(
    block_sizes: np.ndarray, widths: np.ndarray, tile: int
) -> Iterator[list[np.ndarray]]:
    """Yield batches of same-shape tile pairs as block indices and each side's padded member indices."""
    offsets = lengths_to_offsets(block_sizes)
    max_heights = np.clip(np.sqrt(_MAX_CELLS_PER_BATCH / widths), 1, tile)
    heights = np.minimum(2 ** np.ceil(np.log2(block_sizes)), max_heights).astype(
        np.int64
    )
    for height, width in np.unique([heights, widths], axis=1).T.tolist():
        same_shape_blocks = np.flatnonzero((heights == height) & (widths == width))
        tile_counts = -(-block_sizes[same_shape_blocks].astype(np.int64) // height)
        blocks = np.repeat(same_shape_blocks, tile_counts**2)
        tile_coords = np.divmod(
            concat_ranges(0 * tile_counts, tile_counts**2),
            np.repeat(tile_counts, tile_counts**2),
        )
        step = max(_MAX_CELLS_PER_BATCH // (height * height * width), 1)
        for chunk_start in range(0, len(blocks), step):
            chunk = slice(chunk_start, chunk_start + step)
            start, end = offsets[blocks[chunk], None], offsets[blocks[chunk] + 1, None]
            members = (
                start + coord[chunk, None] * height + np.arange(height)
                for coord in tile_coords
            )
            yield [
                blocks[chunk],
                *(np.where(rows < end, rows, _PADDING) for rows in members),
            ]
