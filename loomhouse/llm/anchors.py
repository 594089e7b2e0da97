"""Content-defined anchors: how equal passages in different places find each other.

Every window of ``length`` units picks one anchor inside it: the run of
``gram`` units with the smallest hash. The choice depends on the window's own
content only, so equal windows pick equal anchors at the same distance.
Rows keyed by anchor therefore bring all equal windows together, at a small
fraction of one row per window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loomhouse.llm.text import run_hashes

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)


class Anchored(NamedTuple):
    """Runs of consecutive windows of one row that share an anchor."""

    first: np.ndarray   # first window's start
    count: np.ndarray   # number of windows, each starting one unit later
    anchor: np.ndarray  # where the anchor starts
    key: np.ndarray     # hash of the anchor's units


def anchored_windows(values: np.ndarray, rows: np.ndarray, length: int, gram: int) -> Anchored:
    """All windows of ``length`` units that lie within one row, by their anchors.

    ``values`` are the hashed units of consecutive rows, ``rows`` their offsets.
    """
    starts = np.flatnonzero(np.repeat(rows[1:], np.diff(rows)) - np.arange(len(values)) >= length)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Anchored(none, none, none, none.astype(np.uint64))
    at = np.arange(len(values) - gram + 1)
    keys = run_hashes(values, at, at + gram, "word")
    # Positions in the low half make the leftmost of equal hashes the smallest.
    least, width, span = (keys & _HIGH) | at.astype(np.uint64), 1, length - gram + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    chosen = (np.minimum(least[starts], least[starts + span - width]) & _LOW).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(starts) != 1)])
    anchor = chosen[new]
    return Anchored(starts[new], np.diff(np.r_[new, len(starts)]), anchor, keys[anchor])
