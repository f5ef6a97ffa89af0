"""Alignment of two word sequences that are nearly the same."""

from __future__ import annotations

import numpy as np

#: Classes of words in a bag.
BAG = 128


def _within_band(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Edit distance of ``a`` and ``b``, ``a`` not being shorter, or a number above ``band`` if it is greater.

    The distance table's columns are bit vectors of the steps between
    neighbouring cells (Myers, 1999), of which only the ``band`` rows to either
    side of the diagonal are kept (Hyyrö, 2003). Their lowest row moves down by
    one with each column.
    """
    width = 2 * band + 1
    full = (1 << width) - 1
    distance = len(a) - len(b)
    corner = 1 << (band + distance)  # the diagonal that ends in the table's last cell
    rises, falls = full & ~((1 << band) - 1), 0
    for start in range(0, len(b), width):
        # rows where each word stands, for the next columns only
        first = max(start - band, 0)
        places: dict[int, int] = {}
        for row, word in enumerate(a[first : start + width + band].tolist(), first - start + band):
            places[word] = places.get(word, 0) | 1 << row
        for column, word in enumerate(b[start : start + width].tolist()):
            equal = places.get(word, 0) >> column & full
            level = (((equal & rises) + rises) ^ rises) | equal | falls
            if not level & corner:
                distance += 1
                if distance > band:
                    return distance
            right_rises = falls | full & ~(level | rises)
            right_falls = level & rises
            level = (level & full) >> 1
            rises = (right_falls | ~(level | right_rises)) & full
            falls = level & right_rises
    return distance


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``, or ``most`` + 1 if they are more.

    A narrow band is tried first and widened as long as the edits leave it, so
    long texts with few edits take little time.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    # equal words at both ends need no edits
    unlike = np.flatnonzero(a[: len(b)] != b)
    if not len(unlike):
        return len(a) - len(b)
    a, b = a[unlike[0] :], b[unlike[0] :]
    unlike = np.flatnonzero(a[len(a) - len(b) :] != b)
    if not len(unlike):
        return len(a) - len(b)
    equal = len(b) - 1 - int(unlike[-1])
    a, b = a[: len(a) - equal], b[: len(b) - equal]
    band = min(most, max(16, len(a) - len(b)))
    while (distance := _within_band(a, b, band)) > band:
        if band == most:
            return most + 1
        band = min(most, 4 * band)
    return distance


def bags(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many words of each text fall into each of ``BAG`` classes, up to 255; text i owns codes[offsets[i]:offsets[i + 1]]."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(text * BAG + (codes % BAG).astype(np.int64), minlength=(len(offsets) - 1) * BAG)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, BAG)


def fewest_edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number of word edits that the texts of two rows of :func:`bags` need at least."""
    surplus = a.astype(np.int16) - b
    difference = np.abs(surplus.sum(axis=1, dtype=np.int64))
    return (np.abs(surplus, out=surplus).sum(axis=1, dtype=np.int64) + difference) // 2


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether the edits between two sequences are at most ``1 - least`` of the longer one."""
    longer = max(len(a), len(b))
    most = int((1 - least) * longer + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    # each word that has no partner at all, wherever it may be, needs an edit
    values, counts = np.unique(np.concatenate((a, b)), return_counts=True)
    own = np.zeros(len(values), np.int64)
    np.add.at(own, np.searchsorted(values, a), 1)
    if longer - np.minimum(own, counts - own).sum() > most:
        return False
    return edit_distance(a, b, most) <= most
