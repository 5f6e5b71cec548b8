"""Suffix arrays by induced sorting, and common prefixes in text order.

Suffixes are classified by whether they are smaller than their right neighbour
(S) or larger (L). Sorting the substrings between leftmost S suffixes, recursively
where some are equal, gives the order from which all others are induced in two
linear sweeps.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

# Up to this many symbols a sweep handles one symbol's suffixes at a time in NumPy;
# larger alphabets arise only in the shorter texts of the recursion.
FEW_SYMBOLS = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order. The last symbol must be 0 and occur nowhere else."""
    size = len(text)
    if size == 1:
        return np.zeros(1, np.int64)
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    induce = _induce_by_symbol if int(text.max()) < FEW_SYMBOLS else _induce_in_turn
    names = _names(text, smaller, leftmost)
    order = suffix_array(names) if names.max() + 1 < len(names) else np.argsort(names)
    return induce(text, smaller, leftmost[order])


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; runs of one symbol go with what ends them."""
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(len(text), bool)
    smaller[change] = text[change] < text[change + 1]
    smaller[-1] = True
    ends = np.append(change, len(text) - 1)
    return np.repeat(smaller[ends], np.diff(ends, prepend=-1))


def _names(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Rank of each substring between leftmost S suffixes; equal ones share a rank.

    Groups of substrings that agree so far are split by their next symbol, where of
    equal symbols an L suffix comes first. Equal substrings end together.
    """
    symbols = 2 * text + smaller
    last = np.append(leftmost[1:], len(text) - 1)
    rank = np.zeros(len(leftmost), np.int64)
    open_ = np.arange(len(leftmost))
    at = 0
    while len(open_):
        before, symbol = rank[open_], symbols[leftmost[open_] + at]
        order = np.argsort(before * (int(symbol.max()) + 1) + symbol, kind="stable")
        open_, before, symbol = open_[order], before[order], symbol[order]
        other_group = np.append(True, before[1:] != before[:-1])
        split = other_group | np.append(True, symbol[1:] != symbol[:-1])
        here = np.arange(len(open_))
        own = np.maximum.accumulate(np.where(split, here, 0))
        rank[open_] = before + own - np.maximum.accumulate(np.where(other_group, here, 0))
        alone = split & np.append(split[1:], True)
        open_ = open_[~alone & (leftmost[open_] + at < last[open_])]
        at += 1
    used = np.zeros(len(leftmost), np.int64)
    used[rank] = 1
    return (np.cumsum(used) - 1)[rank]


def _induce_by_symbol(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Induce the whole order from that of the leftmost S suffixes, one symbol's suffixes at a time."""
    symbols = np.unique(text).tolist()
    seeds = _by_symbol(text, leftmost)

    def sweep(order: list[int], wanted: np.ndarray, later: dict) -> dict:
        """``later`` holds what follows the induced suffixes of a symbol in this direction."""
        gathered, done = defaultdict(list), {}
        gathered[int(text[-1])] = []
        for symbol in order:
            own = []
            wave = np.concatenate(gathered.pop(symbol, []) or [np.zeros(0, np.int64)])
            while len(wave):
                own.append(wave)
                left = wave[wave > 0] - 1
                left = left[wanted[left]]
                same = text[left] == symbol
                for other, found in _by_symbol(text, left[~same]).items():
                    gathered[other].append(found)
                wave = left[same]
            left = later.get(symbol, np.zeros(0, np.int64))
            left = left[left > 0] - 1
            for other, found in _by_symbol(text, left[wanted[left]]).items():
                gathered[other].append(found)
            done[symbol] = np.concatenate(own or [np.zeros(0, np.int64)])
        return done

    larger = sweep(symbols, ~smaller, seeds)
    rest = sweep(symbols[::-1], smaller, {symbol: found[::-1] for symbol, found in larger.items()})
    rest[symbols[0]] = np.array([len(text) - 1])
    return np.concatenate([part for symbol in symbols for part in (larger[symbol], rest[symbol][::-1])])


def _by_symbol(text: np.ndarray, places: np.ndarray) -> dict[int, np.ndarray]:
    """Places by the symbol that stands there, each group in the given order."""
    if not len(places):
        return {}
    found = text[places].astype(np.uint16)
    order = np.argsort(found, kind="stable")
    found = found[order]
    cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
    return dict(zip(found[np.append(0, cuts)].tolist(), np.split(places[order], cuts)))


def _induce_in_turn(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The same with one step per suffix, for large alphabets."""
    ends = np.cumsum(np.bincount(text))
    heads, tails = np.concatenate([[0], ends[:-1]]).tolist(), (ends - 1).tolist()
    symbols, is_smaller = text.tolist(), smaller.tolist()
    order = [-1] * len(symbols)
    for place in leftmost[::-1].tolist():
        symbol = symbols[place]
        order[tails[symbol]] = place
        tails[symbol] -= 1
    for i in range(len(order)):
        left = order[i] - 1
        if left >= 0 and not is_smaller[left]:
            symbol = symbols[left]
            order[heads[symbol]] = left
            heads[symbol] += 1
    tails = (ends - 1).tolist()
    for i in range(len(order) - 1, -1, -1):
        left = order[i] - 1
        if left >= 0 and is_smaller[left]:
            symbol = symbols[left]
            order[tails[symbol]] = left
            tails[symbol] -= 1
    order[0] = len(symbols) - 1
    return np.array(order, np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length it shares with the one sorted before it.

    Where the symbols to the left of both agree, the length is one less than that of
    the suffix to the left; only the others are compared symbol by symbol.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    here = np.arange(size)
    inherits = (here > 0) & (before > 0)
    inherits[inherits] = text[here[inherits] - 1] == text[before[inherits] - 1]
    shared = np.zeros(size, np.int64)
    open_ = np.flatnonzero(~inherits & (before >= 0))
    at = 0
    while len(open_):
        open_ = open_[text[open_ + at] == text[before[open_] + at]]
        at += 1
        shared[open_] = at
    source = np.maximum.accumulate(np.where(inherits, 0, here))
    return shared[source] - (here - source)
