"""Front coding and merging of sorted string runs, using longest common prefix (LCP) lengths.

Strings are stored as the zero-padded rows of a byte matrix. The method follows Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import numpy as np

from staymart.llm.arrays import offsets_to_segment_ids

_EXHAUSTED = -1


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """Return the rows as fixed-width byte strings, which sort and compare lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def prefix_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``sizes[i]`` cells of each row ``i``."""
    return np.arange(width, dtype=np.int16) < sizes.astype(np.int16)[:, None]


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's common prefix with the previous row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(
    matrix: np.ndarray, lcps: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip each row's common prefix and padding, and return the concatenated tails and their lengths."""
    tail_mask = _tail_mask(lcps, sizes, matrix.shape[1])
    return matrix[tail_mask], tail_mask.sum(axis=1)


def front_decode(
    tails: np.ndarray, lcps: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    matrix = np.zeros((len(lcps), width), np.uint8)
    matrix[_tail_mask(lcps, sizes, width)] = tails
    rows = np.arange(len(lcps))
    lcps = np.ascontiguousarray(lcps)
    for column in range(lcps.max(initial=0)):
        matrix[:, column] = matrix[
            np.maximum.accumulate(rows * (lcps <= column)), column
        ]
    return matrix


def merge_runs(
    matrix: np.ndarray, lcps: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted, non-empty runs of rows. Return the sorted row indices and the LCP lengths in that order.

    ``lcps`` holds each row's LCP with the previous row in its run, or zero for the first. Each node of the loser tree
    stores the losing row and its LCP with the winner. Along the path of the last emitted row, all LCPs are relative
    to that row. The row with the longer LCP therefore wins without a byte comparison, and on a tie only the bytes
    after the common prefix are compared.
    """
    row_count, width = matrix.shape
    content = matrix.tobytes()
    from_bytes = int.from_bytes
    run_count = len(offsets) - 1
    run_ids = offsets_to_segment_ids(offsets).tolist()
    run_offsets = offsets.tolist()
    lcps = lcps.tolist()
    # Fill the tree with sentinels that sort before every row. The first row of each run except the last evicts one.
    sentinel = width + 1
    losers = [0] * run_count
    loser_lcps = [sentinel] * run_count
    order, merged_lcps = [], []
    run = row = lcp = 0
    while len(order) < row_count:
        node = (run_count + run) >> 1
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                losers[node], loser_lcps[node], row, lcp = (
                    row,
                    lcp,
                    losers[node],
                    node_lcp,
                )
            elif node_lcp == lcp and _EXHAUSTED < lcp < width:
                node_row = losers[node]
                row_tail = from_bytes(content[row * width + lcp : (row + 1) * width])
                node_tail = from_bytes(
                    content[node_row * width + lcp : (node_row + 1) * width]
                )
                loser_lcps[node] = (
                    width - ((row_tail ^ node_tail).bit_length() + 7) // 8
                )
                if node_tail < row_tail:
                    losers[node], row = row, node_row
            node >>= 1
        if lcp == sentinel:
            run += 1
            row, lcp = run_offsets[run], 0
        else:
            order.append(row)
            merged_lcps.append(lcp)
            run, row = run_ids[row], row + 1
            lcp = lcps[row] if row < run_offsets[run + 1] else _EXHAUSTED
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)


def _tail_mask(lcps: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    return prefix_mask(sizes, width) & ~prefix_mask(lcps, width)
