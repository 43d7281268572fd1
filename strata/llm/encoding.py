"""Token ids by the tokenizers library, with each distinct piece of text encoded once.

Most of a corpus's words repeat.  Where a tokenizer's file shows that it
splits texts at certain places anyway, texts are cut there and the pieces' ids
are remembered.  Texts for any other tokenizer are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.merges import Merges
from strata.llm.texts import Words, ragged, split_words, utf8, word_codes

#: Distinct pieces of text whose ids a worker keeps, and their bytes.
KNOWN_PIECES, KNOWN_BYTES = 400_000, 32 << 20

# ASCII letters, digits and signs are split from each other.  Apostrophes
# (contractions), bars (special tokens) and bytes of other characters (0)
# stay with their neighbours.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 3
_KINDS[48:58] = 2
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[[ord("'"), ord("|")]] = 0
# Printed ASCII characters, and these with the first bytes of others that
# can't be white space.
_PRINTED = np.zeros(256, bool)
_PRINTED[33:127] = True
_SEEN = _PRINTED.copy()
_SEEN[0xC3:0xF5] = True
_SEEN[0xE1:0xE4] = False
_BREAKS = np.zeros(256, bool)
_BREAKS[[9, 10, 13]] = True

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


#: Splits off contractions, letters, single digits and signs, and drops the rest.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _drops_space(settings: dict) -> bool:
    """Whether texts are lower-cased and split into words without white space."""
    normalizer, splitter = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [])
    split = (splitter.get("pretokenizers") or [{}])[0]
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
        and (split.get("pattern"), split.get("behavior"), split.get("invert")) == ({"Regex": _WORD_PATTERN}, "Removed", True)
        and splitter["pretokenizers"][1:] == [{"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
    )


def _joins_space(settings: dict) -> bool:
    """Whether texts are split as they are, each word with the space before it."""
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )


def spaced_pieces(data: np.ndarray, bounds: np.ndarray) -> Words:
    """All bytes of each text in pieces that the tokenizer splits as well.

    It splits between letters, digits and signs, before the single space that
    a word takes along, and around a single line end or tab.
    """
    if not len(data):
        return Words(*np.zeros((2, 0), np.int64), np.zeros(len(bounds), np.int64))
    kind, seen = _KINDS[data], _SEEN[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    inner = np.ones(len(data) + 1, bool)  # no look beyond a text's ends
    inner[bounds] = False
    edge[:-2] |= (data[:-1] == 32) & seen[1:] & inner[1:-1]
    single = _PRINTED[data[:-2]] & _BREAKS[data[1:-1]] & seen[2:] & inner[1:-2] & inner[2:-1]
    edge[1:-2] |= single
    edge[2:-1] |= single
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    return Words(cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], bounds))


class Encoder:
    """A tokenizer's ids of whole Arrow columns of text, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        settings = json.loads(self.tokenizer.to_str())
        added = all(not (x["lstrip"] or x["rstrip"] or x["normalized"]) and "|" in x["content"] for x in settings["added_tokens"])
        self.drops_space = added and _drops_space(settings)
        self.joins_space = added and _joins_space(settings)
        model = settings["model"]
        plain = model["type"] == "BPE" and not (model["dropout"] or model["continuing_subword_prefix"] or model["ignore_merges"])
        self.merges = Merges(model) if plain and (self.drops_space or self.joins_space) else None
        # Pieces met so far, and where each one's ids are among all of theirs.
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.lengths = (np.zeros(0, np.int32) for _ in range(3))

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        if self.drops_space:
            return split_words(data, bounds, kinds=_KINDS)
        if self.joins_space:
            return spaced_pieces(data, bounds)
        return Words(bounds[:-1], bounds[1:], np.arange(len(bounds)))

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the merges see, and which pieces are one word of Latin-1 letters, perhaps after a space."""
        after = np.concatenate(([False], data[:-1] == 0xC3))  # second bytes of Latin-1's accented letters
        letters = _LETTERS[data] | (data == 0xC3) | (after & (data != 0x97) & (data != 0xB7))  # but for the signs × and ÷
        lengths = np.diff(bounds)
        if self.drops_space:
            capital = ((data >= 65) & (data <= 90)) | (after & (data >= 0x80) & (data <= 0x9E))
            data = data + np.where(capital, np.uint8(32), np.uint8(0))
            spaced = np.zeros(len(lengths), bool)
        else:
            spaced = (lengths > 1) & (np.append(data, np.uint8(0))[bounds[:-1]] == 32)
        others = np.concatenate(([0], np.cumsum(~letters)))
        return data, (lengths > 0) & (others[bounds[1:]] - others[bounds[:-1]] == spaced)

    def _learn(self, pieces: pa.Array) -> None:
        data, bounds = utf8(pieces)
        lengths = np.zeros(len(pieces), np.int32)
        ids, word = np.zeros(0, np.int64), np.zeros(len(pieces), bool)
        if self.merges:
            data, word = self._words(data, bounds)
            sizes = np.diff(bounds)[word]
            ids, lengths[word] = self.merges(data[ragged(bounds[:-1][word], sizes)], sizes)
        rest = self.tokenizer.encode_batch_fast(pieces.filter(pa.array(~word)).to_pylist(), add_special_tokens=False)
        rest = [x.ids for x in rest]
        lengths[~word] = np.fromiter(map(len, rest), np.int32, len(rest))
        # Words come first among the ids, then the other pieces.
        ids = np.concatenate((ids, np.fromiter(chain.from_iterable(rest), np.int64))).astype(np.int32)
        order = np.concatenate((np.flatnonzero(word), np.flatnonzero(~word)))
        starts = np.empty(len(pieces), np.int32)
        starts[order] = np.cumsum(lengths[order], dtype=np.int32) - lengths[order]
        self.known = pa.concat_arrays([self.known, pieces])
        self.starts = np.concatenate((self.starts, starts + np.int32(len(self.ids))))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids))

    def _forget(self, used: np.ndarray) -> None:
        """Keep only the pieces ``used`` last."""
        lengths = self.lengths[used]
        self.known, self.ids = self.known.take(pa.array(used)), self.ids[ragged(self.starts[used], lengths)]
        self.starts, self.lengths = np.cumsum(lengths, dtype=np.int32) - lengths, lengths

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice's texts one after another, and each text's number of ids."""
        data, bounds = utf8(column)
        words = self._cut(data, bounds)
        codes, pieces = word_codes(data, words)
        places = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy()
        new = np.flatnonzero(places < 0)
        if len(new):
            places = places.copy()
            places[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn(pieces.take(pa.array(new)))
        which = places[codes]
        each = self.lengths[which]
        ids = self.ids[ragged(self.starts[which], each)]
        ends = np.concatenate(([0], np.cumsum(each)))
        if len(self.known) > KNOWN_PIECES or self.known.nbytes > KNOWN_BYTES:
            self._forget(places if pieces.nbytes < KNOWN_BYTES // 2 else places[:0])
        return ids, np.diff(ends[words.bounds])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer file."""
    return Encoder(path)
