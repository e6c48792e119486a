"""Minimizer keys for sliding text windows. Equal windows share a key, and adjacent ones often do.

A window's key is the hash of its minimizer: its smallest fixed-width substring under a
pseudo-random ordering, taking the leftmost on ties (Roberts et al., 2004).
"""

from typing import NamedTuple

import numpy as np

from spokehouse.llm import arrays

# Process windows in blocks so the working arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 14


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that have the same minimizer."""

    text: np.ndarray
    start: np.ndarray  # offset of the run's first window within its text
    windows: np.ndarray
    key: np.ndarray


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, width: int
) -> MinimizerRuns:
    """Group all ``length``-byte windows of the concatenated texts into minimizer runs.

    Every text must be at least ``length`` bytes long.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    excess_bits = np.uint64(8 * max(8 - width, 0))
    span = length - width + 1
    num_windows = len(data) - length + 1
    position_mask = np.uint64((1 << (_BLOCK_SIZE + span).bit_length()) - 1)
    positions = np.arange(_BLOCK_SIZE + span, dtype=np.uint64)

    minimizer_positions = np.empty(num_windows, np.int64)
    for start in range(0, num_windows, _BLOCK_SIZE):
        end = min(start + _BLOCK_SIZE, num_windows)
        ranks = (
            arrays.mix64(words[start : end + span - 1] << excess_bits) & ~position_mask
        )
        minima = _sliding_minimum(ranks | positions[: len(ranks)], span)
        minimizer_positions[start:end] = (minima & position_mask).view(np.int64) + start

    stops = bounds[1:] - length + 1
    is_boundary = np.append(arrays.differs_from_previous(minimizer_positions), True)
    is_boundary[bounds[:-1]] = is_boundary[stops] = True
    run_bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    is_valid = run_bounds[:-1] < stops[rows]
    rows = rows[is_valid]
    starts = run_bounds[:-1][is_valid]
    counts = np.diff(run_bounds)[is_valid]

    keys = np.zeros(len(starts), np.uint64)
    key_positions = minimizer_positions[starts]
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        keys = arrays.mix64(keys + np.uint64(1)) ^ (
            words[key_positions + offset] << excess_bits
        )
    return MinimizerRuns(
        rows, starts - bounds[rows], counts, arrays.mix64(keys).view(np.int64)
    )
