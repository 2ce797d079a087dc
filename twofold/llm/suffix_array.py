"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order; ``text`` holds integers from 0 to 65534.

    Suffixes are classed as smaller or larger than the next one.  Only the
    leftmost of each smaller run (one suffix in three or so) is sorted: first
    the pieces between them by induction, then the text of the pieces' ranks.
    One sweep up and one down the buckets then induce all other suffixes.
    """
    text = np.append(text.astype(np.int64) + 1, 0)  # an end below all else
    n = len(text)
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    at = np.searchsorted(change, np.arange(n))
    smaller = np.append(text[:-1] < text[1:], True)[change[at]]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_left = np.zeros(n, bool)
    is_left[leftmost] = True
    pieces = order[is_left[order]]
    ranks = np.zeros(n, np.int64)
    ranks[pieces] = np.cumsum(_differ(text, smaller, is_left, pieces))
    return _induce(text, smaller, leftmost[_sort_ranks(ranks[leftmost])])[1:]


def _differ(text: np.ndarray, smaller: np.ndarray, is_left: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each piece but the first: whether it differs from the one before."""
    differ = np.zeros(len(pieces), bool)
    a, b, at = pieces[:-1], pieces[1:], np.arange(1, len(pieces))
    step = 0
    while len(at):
        last = len(text) - 1
        x, y = np.minimum(a + step, last), np.minimum(b + step, last)
        unlike = (text[x] != text[y]) | (smaller[x] != smaller[y])
        differ[at[unlike]] = True
        ended = is_left[x] & is_left[y] if step else np.zeros(len(at), bool)
        going = ~unlike & ~ended
        a, b, at, step = a[going], b[going], at[going], step + 1
    return differ


def _sort_ranks(ranks: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of ranks, comparing twice as many each time."""
    width = 1
    while True:
        after = np.append(ranks[width:], np.full(min(width, len(ranks)), -1)) + 1
        pair = ranks * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.empty_like(ranks)
        new[order] = np.cumsum(np.append(False, pair[order][1:] != pair[order][:-1]))[: len(ranks)]
        ranks, width = new, 2 * width
        if ranks.max(initial=0) == len(ranks) - 1 or len(ranks) <= 1:
            return order


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Place all suffixes from those of ``leftmost``, which are in order within their buckets."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    found = np.full(len(text), -1)
    symbols = np.flatnonzero(sizes)
    seeds = np.split(leftmost, np.searchsorted(text[leftmost], symbols[1:]))

    def spread(batch: np.ndarray, free: np.ndarray, kind: bool, way: int) -> None:
        """Put what precedes the batch into the next free places of its buckets."""
        before = batch[batch > 0] - 1
        before = before[smaller[before] == kind]
        symbol = text[before].astype(np.uint16)
        order = np.argsort(symbol, kind="stable")
        before, symbol = before[order], symbol[order]
        heads = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])) if len(symbol) else np.empty(0, int)
        counts = np.diff(np.append(heads, len(symbol)))
        found[free[symbol] + way * (np.arange(len(symbol)) - np.repeat(heads, counts))] = before
        free[symbol[heads]] += way * counts

    free = starts.copy()
    for c, seed in zip(symbols, seeds):
        done = starts[c]
        while done < free[c]:
            done, batch = free[c], found[done : free[c]]
            spread(batch, free, False, 1)
        spread(seed, free, False, 1)
    larger = free.copy()  # where each bucket's larger suffixes end
    free = ends - 1
    for c in symbols[::-1]:
        if c == 0:
            found[0] = len(text) - 1
            break
        done = ends[c] - 1
        while done > free[c]:
            done, batch = free[c], found[free[c] + 1 : done + 1][::-1]
            spread(batch, free, True, -1)
        spread(found[starts[c] : larger[c]][::-1], free, True, -1)
    return found


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, starts: np.ndarray) -> np.ndarray:
    """For each suffix, by position: the symbols it shares with the suffix before it in order.

    A suffix whose preceding symbol equals that of its neighbour shares one
    symbol less than the suffix before it in the text, so only the others and
    those at ``starts`` are compared, up to ``most`` symbols.
    """
    n = len(text)
    neighbour = np.empty(n, np.int64)
    neighbour[order[1:]], neighbour[order[:1]] = order[:-1], -1
    fresh = np.ones(n, bool)
    fresh[1:] = (neighbour[1:] <= 0) | (text[:-1] != text[neighbour[1:] - 1])
    fresh[starts] = True
    at = np.flatnonzero(fresh)
    shared = np.zeros(n, np.int64)
    a, b = at[neighbour[at] >= 0], neighbour[at[neighbour[at] >= 0]]
    padded = np.append(text, np.full(most + 1, -1))
    padded = padded.astype(np.int32)
    step = 0
    going = np.arange(len(a))
    while step < most and len(going):
        same = (padded[a[going] + step] == padded[b[going] + step]) & (np.maximum(a[going], b[going]) + step < n)
        going = going[same]
        shared[a[going]] += 1
        step += 1
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return np.maximum(shared[last] - (np.arange(n) - last), 0)
