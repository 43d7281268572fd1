"""The merges of a byte-level BPE tokenizer, applied to many words at once."""

from __future__ import annotations

import numpy as np

_NONE = np.iinfo(np.int64).max

# Byte-level tokenizers write each byte as a printed character: Latin-1's own,
# and for the others those from U+0100 on, in order.
_OWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = dict(zip([b for b in range(256) if b not in _OWN], range(0x100, 0x200), strict=False))


class Merges:
    """Merge rules of a tokenizers model (the ``model`` of its file)."""

    def __init__(self, model: dict):
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        characters = [chr(_WRITTEN.get(b, b)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in characters])
        self.last = np.array([vocabulary[c + end] for c in characters])
        rules = [r.split(" ") if isinstance(r, str) else r for r in model["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in rules])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in rules])[order]

    def _rules(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rule for the symbols ``at`` and after it in the same word, or -1."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] << 32 | symbols[after]
        rule = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[rule] == pairs) & (word[at] == word[after]) & (at < after), rule, -1)

    def __call__(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after another, and each word's number of ids.

        ``data`` holds the words' bytes and ``lengths`` (1 or more) how many each has.
        Each pass merges every word's first rule that applies, and puts words
        that none applies to aside.
        """
        symbols, word = self.inner[data], np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        rule, done = self._rules(symbols, word, np.arange(len(symbols))), []
        while len(symbols):
            ranks = np.where(rule >= 0, self.ranks[rule], _NONE)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            first = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            at = np.flatnonzero((ranks == first) & (ranks < _NONE))
            # Of a run of one symbol, every second pair is merged.
            joined = np.concatenate(([False], np.diff(at) == 1))[: len(at)]
            run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rule[at]]
            kept = first < _NONE
            done.append((word[~kept], symbols[~kept]))
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            word, symbols, rule = word[kept], symbols[kept], rule[kept]
            # Only pairs with a merged symbol are new.
            changed = np.concatenate((at, at[at > 0] - 1))
            rule[changed] = self._rules(symbols, word, changed)
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, symbols = map(np.concatenate, zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))
