"""Suffix arrays by induced sorting, on numpy arrays.

Suffixes are classified as smaller (S) or larger (L) than their right neighbour. Only the
leftmost S suffixes of each run are sorted outright: their pieces of text are named in
order, and the names are sorted by doubling. All other suffixes follow from them in two
sweeps over the alphabet, each placing whole batches of suffixes at once.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its right neighbour; the last one, the end mark, is."""
    step = np.sign(np.diff(text))
    place = np.where(step != 0, np.arange(len(step)), len(step))
    place = np.minimum.accumulate(place[::-1])[::-1]  # where the equal run ends
    return np.append(np.append(step, 1)[place] > 0, True)


def _induce(text: np.ndarray, smaller: np.ndarray, sorted_starts: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the leftmost smaller ones."""
    letters = int(text.max()) + 1
    counts = np.bincount(text, minlength=letters)
    tails = np.cumsum(counts)
    heads = tails - counts
    order = np.full(len(text), -1, np.int64)

    def place(found: np.ndarray, wanted_smaller: bool, free: np.ndarray) -> None:
        """Put the left neighbours of ``found`` at the free ends of their letters, in this order."""
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted_smaller]
        if not len(before):
            return
        letter = text[before]
        grouped = np.argsort(letter, kind="stable")
        before, letter = before[grouped], letter[grouped]
        many = np.bincount(letter, minlength=letters)
        nth = np.arange(len(letter)) - (np.cumsum(many) - many)[letter]
        if wanted_smaller:
            order[free[letter] - 1 - nth] = before
            free -= many
        else:
            order[free[letter] + nth] = before
            free += many

    seeds = np.split(sorted_starts, np.cumsum(np.bincount(text[sorted_starts], minlength=letters))[:-1])
    free = heads.copy()
    for letter in range(letters):
        done = heads[letter]
        while done < free[letter]:
            done, batch = free[letter], order[done : free[letter]].copy()
            place(batch, False, free)
        place(seeds[letter], False, free)
    larger_ends = free
    free = tails.copy()
    for letter in range(letters - 1, -1, -1):
        done = tails[letter]
        while done > free[letter]:
            done, batch = free[letter], order[free[letter] : done][::-1].copy()
            place(batch, True, free)
        place(order[heads[letter] : larger_ends[letter]][::-1].copy(), True, free)
    order[0] = len(text) - 1  # the end mark
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of their suffixes' first ``depth`` bytes at least."""
    text = np.append(data.astype(np.int64) + 1, 0)
    smaller = _is_smaller(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Sort the pieces from each start to the next by inducing from any order, then name them.
    by_letter = starts[np.argsort(text[starts], kind="stable")]
    order = _induce(text, smaller, by_letter)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    pieces = order[is_start[order]]
    ends = np.full(len(text), len(text))
    ends[starts[:-1]] = starts[1:] + 1
    lengths = ends[pieces] - pieces
    differs = lengths[1:] != lengths[:-1]
    same, offset = np.flatnonzero(~differs), 0
    while len(same):
        same = same[lengths[same] > offset]
        unlike = text[pieces[same] + offset] != text[pieces[same + 1] + offset]
        differs[same[unlike]] = True
        same, offset = same[~unlike], offset + 1
    rank_at = np.zeros(len(text), np.int64)
    rank_at[pieces] = np.append(0, np.cumsum(differs))
    ranks, width = rank_at[starts] + 1, 1
    while 2 * width < depth and ranks.max() < len(ranks):  # every piece has two bytes or more
        following = np.append(ranks[width:], np.zeros(min(width, len(ranks)), np.int64))
        _, ranks = np.unique(ranks * (len(ranks) + 2) + following, return_inverse=True)
        ranks, width = ranks + 1, width * 2
    return _induce(text, smaller, starts[np.argsort(ranks, kind="stable")])[1:]


def repeated_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Those of ``starts`` whose ``width`` bytes also begin at a smaller one of ``starts``."""
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data, width)
    order = order[wanted[order]]
    # Common prefixes are taken in text order: of each suffix and the one sorted before it.
    previous = np.full(len(data), -1)
    previous[order[1:]] = order[:-1]
    alike = np.flatnonzero(previous >= 0)
    for offset in range(width):
        alike = alike[data[alike + offset] == data[previous[alike] + offset]]
    joined = np.zeros(len(data), bool)
    joined[alike] = True
    firsts = np.flatnonzero(~joined[order])
    if not len(firsts):
        return order
    smallest = np.minimum.reduceat(order, firsts)
    repeated = np.ones(len(data), bool)
    repeated[smallest] = False
    return np.sort(order[repeated[order]])
