"""Re-Pair grammars: token ids stored as a short sequence plus pair rules.

Frequent neighbouring symbols are replaced by a new symbol, again and again,
until no pair is frequent.  Each rule keeps the length of its expansion, so a
range of tokens can be decoded without expanding what lies before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from strata.llm.texts import ragged


class Grammar(NamedTuple):
    """``symbols`` from ``first`` on stand for a pair of earlier symbols."""

    first: int
    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def _places(pairs: np.ndarray, slots: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to replace which of the ``chosen`` pairs (most frequent first), without overlaps.

    Of two overlapping places the more frequent pair wins; in a run of one
    symbol every second place is taken.  Of two pairs that share a slot of the
    hash table the less frequent one is left for the next pass.
    """
    table = np.zeros(1 << 18, np.int64)
    table[_slots(chosen[::-1])] = np.arange(len(chosen))[::-1]
    which = table[slots]
    at = np.flatnonzero(chosen[which] == pairs)
    which = which[at]
    joined = np.diff(at) == 1
    alike = np.concatenate(([False], joined & (which[1:] == which[:-1])))
    run = np.maximum.accumulate(np.where(alike, 0, np.arange(len(at))))
    take = (np.arange(len(at)) - run) % 2 == 0
    beaten = np.zeros(len(at), bool)
    both = joined & take[1:] & take[:-1]
    beaten[1:] |= both & (which[:-1] < which[1:])
    beaten[:-1] |= both & (which[1:] < which[:-1])
    take &= ~beaten
    return at[take], which[take]


def _spans(first: int, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """How many tokens each symbol stands for."""
    out = np.ones(len(symbols), np.int64)
    ruled = symbols >= first
    out[ruled] = lengths[symbols[ruled] - first]
    return out


def compress(ids: np.ndarray, first: int, least: int = 16) -> Grammar:
    """The grammar of ``ids`` (all below ``first``).

    Each pass takes all pairs at least a hundredth as frequent as the most
    frequent one, most frequent first.  After a pass that has shortened the
    sequence by less than a hundredth, the next one takes all frequent pairs.
    It ends when no pair occurs ``least`` times.
    """
    symbols = np.asarray(ids, np.int64)
    lengths = np.zeros(0, np.int64)
    lefts, rights = [symbols[:0]], [symbols[:0]]
    before = 2 * len(symbols)
    while len(symbols) > 1:
        share, before = 100 if len(symbols) < 0.99 * before else least * len(symbols), len(symbols)
        pairs = symbols[:-1] << 32 | symbols[1:]
        # Most pairs are rare, and so are most slots of the hash table.
        slots = _slots(pairs)
        ordered = np.sort(pairs[(np.bincount(slots) >= least)[slots]])
        if not len(ordered):
            break
        heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(heads, append=len(ordered))
        frequent = counts >= max(least, counts.max() // share)
        if not frequent.any():
            break
        chosen = ordered[heads[frequent]][np.argsort(-counts[frequent], kind="stable")]
        at, which = _places(pairs, slots, chosen)
        used, which = np.unique(which, return_inverse=True)
        left, right = chosen[used] >> 32, chosen[used] & 0xFFFFFFFF
        symbols = symbols.copy()
        symbols[at] = first + len(lengths) + which
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        lengths = np.concatenate((lengths, _spans(first, lengths, left) + _spans(first, lengths, right)))
        lefts.append(left)
        rights.append(right)
    return Grammar(first, symbols, np.concatenate(lefts), np.concatenate(rights), lengths)


def expand(grammar: Grammar, symbols: np.ndarray | None = None) -> np.ndarray:
    """The token ids of ``symbols``, by default of the whole sequence."""
    symbols = grammar.symbols if symbols is None else symbols
    first, spans = grammar.first, grammar.lengths
    # All tokens, then each rule's expansion, which starts as its pair.
    rules = np.column_stack((grammar.left, grammar.right)).ravel()
    while (ruled := rules >= first).any():
        where = np.cumsum(ruled) - ruled + np.arange(len(rules))
        longer = np.empty(len(rules) + int(ruled.sum()), np.int64)
        longer[where] = rules
        inner = rules[ruled] - first
        longer[where[ruled]], longer[where[ruled] + 1] = grammar.left[inner], grammar.right[inner]
        rules = longer
    texts = np.concatenate((np.arange(first), rules))
    starts = np.concatenate((np.arange(first), first + np.cumsum(spans) - spans))
    lengths = np.concatenate((np.ones(first, np.int64), spans))
    return texts[ragged(starts[symbols], lengths[symbols])]


def tokens_between(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Tokens ``start .. stop - 1``, expanding only the symbols that cover them."""
    ends = np.cumsum(_spans(grammar.first, grammar.lengths, grammar.symbols))
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    return expand(grammar, grammar.symbols[low:high])[start - before : stop - before]
