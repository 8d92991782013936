"""Banded edit distance between two integer sequences."""

from collections import defaultdict

import numpy as np

_FIRST_BAND = 32
_STRIP_COLUMNS = 2048


def within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``max_distance``.

    Near-duplicates align close to the diagonal, so the band starts narrow and widens only if needed.
    """
    band = abs(len(first) - len(second))
    if band > max_distance:
        return False
    if band == 0 and np.count_nonzero(first != second) <= max_distance:
        return True
    while True:
        band = min(max(4 * band, _FIRST_BAND), max_distance)
        if banded_edit_distance(first, second, band) <= max_distance:
            return True
        if band == max_distance:
            return False


def banded_edit_distance(rows: np.ndarray, columns: np.ndarray, band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, and an upper bound otherwise.

    ``band`` must be at least the difference in length. Each column of the DP matrix is encoded as two
    bit vectors, ``vp`` and ``vn``, marking its positive and negative vertical deltas (Myers, "A fast
    bit-vector algorithm for approximate string matching based on dynamic programming", 1999). Each
    strip of columns keeps only the rows reachable within ``band`` edits.
    """
    rows, columns = _strip_common_affixes(rows, columns)
    length_diff = len(rows) - len(columns)
    upper_band = (band - length_diff) // 2
    lower_band = (band + length_diff) // 2
    vp = vn = top = bottom = top_distance = 0
    for strip_start in range(0, len(columns), _STRIP_COLUMNS):
        strip = columns[strip_start : strip_start + _STRIP_COLUMNS]
        new_bottom = min(len(rows), strip_start + len(strip) + lower_band)
        vp |= ((1 << (new_bottom - bottom)) - 1) << (bottom - top)
        num_dropped = max(0, strip_start - upper_band) - top
        dropped_mask = (1 << num_dropped) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        vp = vp >> num_dropped
        vn = vn >> num_dropped
        top = top + num_dropped
        bottom = new_bottom

        row_mask = (1 << (bottom - top)) - 1
        match_masks = _build_match_bitmasks(rows[top:bottom], strip)
        for symbol in strip.tolist():
            eq = match_masks[symbol]
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
            vp = ((vp & d0) << 1 | (d0 | hp) ^ row_mask) & row_mask
            vn = hp & d0 & row_mask
    return top_distance + vp.bit_count() - vn.bit_count() + len(rows) - bottom


def _strip_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("front", "back"):
        min_length = min(len(first), len(second))
        prefix_length = np.argmax(
            np.append(first[:min_length] != second[:min_length], True)
        )
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _build_match_bitmasks(rows: np.ndarray, columns: np.ndarray) -> dict[int, int]:
    column_symbols = set(columns.tolist())
    bitmasks = defaultdict(int)
    for position, symbol in enumerate(rows.tolist()):
        if symbol in column_symbols:
            bitmasks[symbol] |= 1 << position
    return bitmasks
