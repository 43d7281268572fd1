"""SentencePiece encoding and decoding with numpy.

Pieces with log scores lie in a double-array trie over UTF-8 bytes.  Of all
ways to cut a text into pieces, Viterbi's method finds the one with the highest
total score.  A character without a piece becomes one token for each byte.  As
a space stands for the whitespace marker inside the trie, and a marker in the
text itself for three bytes, decoding gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import ragged, ranges, slices, utf8

MARKER = "▁"
#: Text bytes that are encoded together; each distinct stretch among them is cut once.
SLICE_BYTES = 1 << 20
#: Token ids that are decoded together.
SLICE_IDS = 1 << 20
#: How far a character without a piece scores below the rarest piece.
FALLBACK = 10.0


class Trie(NamedTuple):
    """From state ``s`` byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``; ``piece[t]`` ends there or is -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


class Vocabulary(NamedTuple):
    """Pieces as bytes (empty for control symbols), their scores, and the ids of the 256 byte pieces."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie
    #: 256 x 256 flags: whether some piece or character has these two bytes side by side.
    joined: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """The double array of ``pieces`` by id, placed state by state at the first free fit."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for piece, number in pieces.items():
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 2 * len(children) + 1024
    base, check, piece_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0], lowest, roomy, queue = False, 256, 1, [(0, 0)]
    for node, state in queue:
        if not children[node]:
            continue
        codes = np.array(sorted(children[node]))
        if max(lowest, roomy) + 2048 >= size:
            grow = lambda x, fill: np.concatenate((x, np.full(size, fill, x.dtype)))
            base, check, piece_at, free = grow(base, 0), grow(check, -1), grow(piece_at, -1), grow(free, True)
            size *= 2
        if len(codes) == 1:
            # A single child fills the first gap.
            while not free[lowest]:
                lowest += 1
            base[state] = lowest - codes[0]
        else:
            while not (fits := free[np.arange(roomy, roomy + 64)[:, None] + codes].all(axis=1)).any():
                roomy += 64
            roomy += int(fits.argmax())
            base[state] = roomy
        for byte, child in children[node].items():
            at = int(base[state]) + byte
            free[at], check[at], piece_at[at] = False, state, ends[child]
            queue.append((child, at))
    return Trie(base, check, piece_at)


def vocabulary(pieces: list[bytes], scores: np.ndarray, byte_ids: np.ndarray) -> Vocabulary:
    """``pieces`` have a space for the whitespace marker; empty ones and byte pieces match no text."""
    single = set(byte_ids.tolist())
    matched = {piece: k for k, piece in enumerate(pieces) if piece and k not in single}
    joined = np.zeros((256, 256), bool)
    joined[0x80:, 0x80:0xC0] = True
    for piece in matched:
        joined[list(piece[:-1]), list(piece[1:])] = True
    return Vocabulary(pieces, np.asarray(scores, float), byte_ids, build_trie(matched), joined)


@lru_cache(maxsize=2)
def read_vocabulary(path: str, ranked: bool = False) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte fallback.

    ``ranked`` is for models that give merge ranks, not log probabilities: the
    piece of rank ``r`` then has the log probability by Zipf's law, that of
    ``1 / (r + 2)`` up to a constant.

    A model that changes texts before it cuts them is an error: its ids would
    differ from those found here, and no text could be had back exactly.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    sample = "\ufb01  \uff21 "
    if model.normalize(sample) != MARKER + sample.replace(" ", MARKER):
        raise ValueError(f"{path} normalises texts; only models that keep them as they are can be used")
    numbers = range(model.vocab_size())
    pieces = [b"" if model.is_control(k) or model.is_unknown(k) else model.id_to_piece(k).replace(MARKER, " ").encode() for k in numbers]
    byte_ids = np.array([k for k in numbers if model.is_byte(k)])
    for byte, k in enumerate(byte_ids):
        pieces[k] = bytes([byte])
    scores = np.array([model.get_score(k) for k in numbers])
    if ranked:
        scores = -np.log(np.arange(len(pieces)) - int(byte_ids.max()) + 1.0, where=np.arange(len(pieces)) > byte_ids.max(), out=np.zeros(len(pieces)))
    return vocabulary(pieces, scores, byte_ids)


def best_cuts(data: np.ndarray, bounds: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best pieces of each of many short texts, one after another, and each text's number of ids.

    ``data`` are their bytes and ``bounds`` the places between them.  All texts
    are searched at once, position by position.  Of equal scores the longest
    last piece wins.
    """
    trie, sizes = words.trie, np.diff(bounds)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    end = bounds[1:][text]
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    lengths = np.diff(heads, append=len(data))

    # Walk the trie from all characters at once.
    starts, stops, ids = [], [], []
    at, state, covered, step = heads, np.zeros(len(heads), np.int64), np.zeros(len(data), bool), 0
    char_length = np.zeros(len(data), np.int64)
    char_length[heads] = lengths
    while len(at):
        inside = at + step < end[at]
        at, state = at[inside], state[inside]
        following = trie.base[state] + data[at + step].astype(np.int64)
        found = trie.check[following] == state
        at, state, step = at[found], following[found], step + 1
        ended = trie.piece[state] >= 0
        starts.append(at[ended])
        stops.append(at[ended] + step)
        ids.append(trie.piece[state[ended]].astype(np.int64))
        covered[at[ended & (char_length[at] == step)]] = True
    bare = heads[~covered[heads]]
    starts, stops = np.concatenate((*starts, bare)), np.concatenate((*stops, bare + char_length[bare]))
    ids = np.concatenate((*ids, np.full(len(bare), -1)))
    scores = np.append(words.scores, words.scores.min() - FALLBACK)[ids]

    # Each text has one place more than bytes; edges go from place to place.
    places = bounds + np.arange(len(bounds))
    begin = starts - bounds[text[starts]]
    order = np.argsort(begin, kind="stable")
    low, high = (starts + text[starts])[order], (stops + text[starts])[order]
    ids, scores = ids[order], scores[order]
    best, last = np.full(len(data) + len(sizes), -np.inf), np.zeros(len(data) + len(sizes), np.int64)
    best[places[:-1]] = 0.0
    steps = np.flatnonzero(np.diff(begin[order], prepend=-1))
    for a, b in zip(steps, np.append(steps[1:], len(low)), strict=True):
        total = best[low[a:b]] + scores[a:b]
        better = np.flatnonzero(total > best[high[a:b]])
        best[high[a:b][better]] = total[better]
        last[high[a:b][better]] = a + better

    # Back from the ends; the pieces come out last first.
    live = np.flatnonzero(sizes)
    at, owners, edges = places[1:][live] - 1, [], []
    while len(live):
        edge = last[at]
        owners.append(live)
        edges.append(edge)
        at = low[edge]
        going = at > places[live]
        at, live = at[going], live[going]
    owners, edges = np.concatenate(owners[::-1]), np.concatenate(edges[::-1])
    order = np.argsort(owners, kind="stable")
    owners, edges = owners[order], edges[order]
    out = ids[edges]
    missing = out < 0
    width = np.where(missing, high[edges] - low[edges], 1)
    spread = np.repeat(out, width)
    spread[np.repeat(missing, width)] = words.byte_ids[data[ragged((low[edges] - owners)[missing], width[missing])]]
    return spread, np.bincount(owners, weights=width, minlength=len(sizes)).astype(np.int64)


def encode_texts(column: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a slice's texts one after another, and each text's number of ids.

    A text that isn't empty gets one space in front.  Cuts between bytes that no
    piece joins are certain, so each distinct stretch between them is searched once.
    """
    data, bounds = utf8(column)
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], 32)
    bounds = bounds + np.concatenate(([0], np.cumsum(filled)))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(column), np.int64)
    cut = np.ones(len(data), bool)
    cut[1:] = ~words.joined[data[:-1], data[1:]]
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    codes, parts = stretches(data, starts)
    ids, lengths = best_cuts(*utf8(parts), words)
    each = lengths[codes]
    ends = np.concatenate(([0], np.cumsum(each)))
    return ids[ragged((np.cumsum(lengths) - lengths)[codes], each)], np.diff(ends[np.searchsorted(starts, bounds)])


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each stretch from one start to the next, and the distinct stretches by number."""
    cuts = np.append(starts, len(data)).astype(np.int64)
    found = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def encode(text: Column, words: Vocabulary) -> Column:
    """Token ids of a text as an array of int; null and the empty text have none."""

    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for part in slices(column, SLICE_BYTES):
                found, lengths = encode_texts(part, words)
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32())))
            yield pa.concat_arrays(parts)

    ids.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(ids, "array<int>")(text.cast("string"))


def decode(ids: Column, words: Vocabulary) -> Column:
    """The text of an array of token ids; null gives the empty text.

    Control symbols have no text, and bytes that form no character become the
    replacement character.
    """
    sizes = np.array([len(piece) for piece in words.pieces])
    places, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words.pieces), np.uint8)

    def joined(column: pa.Array) -> list[str]:
        numbers = column.flatten().to_numpy(zero_copy_only=False)
        counts = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))
        raw = letters[ragged(places[numbers], sizes[numbers])].tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes[numbers])))[counts].tolist()
        return [raw[a:b][1:].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]

    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            column = column.fill_null([]) if column.null_count else column
            parts = [pa.array([], pa.large_string())]
            for start, stop in ranges(column.value_lengths().to_numpy(zero_copy_only=False), SLICE_IDS):
                parts.append(pa.array(joined(column.slice(start, stop - start)), pa.large_string()))
            yield pa.concat_arrays(parts)

    texts.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(texts, "string")(ids)


def tokenize(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and ``decoded`` for ``text``; columns of these names are replaced."""
    encoded = docs.withColumn("ids", encode(F.col("text"), words))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).withColumn("decoded", decode(F.col("ids"), words))
