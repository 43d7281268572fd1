"""Mix a corpus to target weights when documents belong to domains by degrees.

A word model learned from a table of labelled documents gives each document a
probability for each domain.  Projected gradient descent then finds how often
each document is taken, so that the expected tokens of every domain match the
targets by least squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.notices import GAP
from strata.llm.simhash import LOWER
from strata.llm.texts import labelled_texts, row_keys, slices, split_words, stored, utf8, word_codes

#: Labelled documents that the word model is learned from at most.
LEARN_ROWS = 20_000
#: Slots that words are hashed to; they bound the model at any size of the corpus.
SLOTS = 1 << 16
#: Rates this close to a whole number from 1 on count as it, so that noise of the fit drops no document.
ROUNDING = 0.05
PASSES = 30
#: Rounds in which the number of telling slots is estimated.
ESTIMATES = 10


class WordModel(NamedTuple):
    """What the words of each slot say about a text's domain.

    ``present`` has for each slot the evidence for each domain of having its
    words over lacking them, and ``absent`` that of a text that lacks them all.
    ``prior`` is each domain's share before any word is seen.
    """

    present: np.ndarray
    absent: np.ndarray
    prior: np.ndarray


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each word of a slice, and each text's range of words."""
    data, bounds = utf8(column)
    data = LOWER[data]
    words = split_words(data, bounds, GAP)
    codes, texts = word_codes(data, words)
    slots = np.array([zlib.crc32(word.encode()) % SLOTS for word in texts.to_pylist()], np.int64)
    return (slots[codes] if len(codes) else codes), words.bounds


def word_model(texts: np.ndarray, having: np.ndarray) -> WordModel:
    """The model from each domain's number of ``texts`` and of those ``having`` words of each slot.

    A slot's evidence counts by the probability that its words tell the domains
    apart, so a few labelled texts give weak words some weight and chance
    differences next to none.  If no slot does so more likely than not, the
    texts don't tell the domains apart, and each has the prior shares.
    """
    known, seen = texts[:, None] + 0.0, having.any(axis=0)
    apart = log_chance(having, known).sum(axis=0) - log_chance(having.sum(axis=0), known.sum(axis=0))
    telling = 1.0
    # How many slots tell domains apart follows from their probabilities, and these from it.
    for _ in range(ESTIMATES):
        weight = seen / (1 + seen.sum() / telling * np.exp(-np.minimum(apart, 500)))
        telling = max(1.0, weight.sum())
    weight *= weight.max() > 0.5
    # Half a text more on either side keeps all probabilities from 0 and 1.
    odds = (having + 0.5) / (known + 1)
    prior = (texts + 0.5) / (texts + 0.5).sum()
    absent = np.log(prior) + (weight * np.log(1 - odds)).sum(axis=1)
    return WordModel((weight * np.log(odds / (1 - odds))).T, absent, prior)


def log_chance(having: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log probability that just these of ``texts`` have a word whose share is unknown (Jeffreys prior)."""
    numbers = np.arange(int(texts.max()))
    halves, wholes = (np.concatenate(([0.0], np.cumsum(np.log(numbers + x)))) for x in (0.5, 1.0))
    return halves[having.astype(int)] + halves[(texts - having).astype(int)] - wholes[texts.astype(int)]


def learn_words(labelled: DataFrame, domains: list[str]) -> WordModel:
    """Learn from ``text`` and ``domain`` by how many texts of each domain have a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts texts.
        totals = np.zeros((len(domains), SLOTS + 1), np.int64)
        for batch in batches:
            for k, name in enumerate(domains):
                chosen = batch.filter(pa.compute.equal(batch.column("domain"), name))
                totals[k, SLOTS] += len(chosen)
                for part in slices(chosen.column("text")):
                    slots, bounds = _slots(part)
                    text = np.repeat(np.arange(len(part)), np.diff(bounds))
                    totals[k, :SLOTS] += np.bincount(np.unique(text * SLOTS + slots) % SLOTS, minlength=SLOTS)
        k, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(slot), pa.array(totals[k, slot])], names=["k", "slot", "n"])

    counted = labelled.select("domain", "text").mapInArrow(count, "k bigint, slot bigint, n bigint")
    # At most one row for each domain and slot.
    rows = counted.groupBy("k", "slot").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros((len(domains), SLOTS + 1))
    for row in rows:
        totals[row["k"], row["slot"]] = row["n"]
    return word_model(totals[:, SLOTS], totals[:, :SLOTS])


def memberships(text: Column, model: WordModel) -> Column:
    """A struct of a text's number of words and its probability for each domain."""
    domains = len(model.absent)

    def belong(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_tokens", pa.int64()), ("shares", pa.list_(pa.float64()))])
        for column in columns:
            parts = [pa.array([], kind)]
            for part in slices(column):
                slots, bounds = _slots(part)
                counts = np.diff(bounds)
                found = np.unique(np.repeat(np.arange(len(part)), counts) * SLOTS + slots)
                text, said = found // SLOTS, model.present[found % SLOTS]
                log = model.absent + np.column_stack([np.bincount(text, x, len(part)) for x in said.T])
                odds = np.exp(log - log.max(axis=1, keepdims=True))
                shares = odds / odds.sum(axis=1, keepdims=True)
                ends = pa.array(np.arange(len(part) + 1) * domains, pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))
                parts.append(pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], ["n_tokens", "shares"]))
            yield pa.concat_arrays(parts)

    belong.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(belong, "struct<n_tokens: bigint, shares: array<double>>")(text.cast("string"))


def fit_rates(placed: DataFrame, targets: list[float], anchor: int, most: float | None, prior: np.ndarray) -> Column:
    """Each document's rate as an expression of ``shares``, fitted over all of ``placed`` (n_tokens, shares).

    Minimises the squared misses of the domains' totals, each over the domain's
    own tokens, from rates of 1 on.  Rates stay from 0 to ``most``.  A domain
    moves only documents whose share in it exceeds its ``prior``, so those that
    no word places keep rate 1.  A pass sends one number for each domain to the
    driver; the rates follow from these.
    """
    domains = range(len(targets))
    beyond = [F.greatest(F.lit(0.0), F.col("shares")[k] - F.lit(float(prior[k]))) for k in domains]

    def rates(steps: list[np.ndarray]) -> Column:
        """The rate after all ``steps``, each of which moves it along the document's shares beyond the prior."""

        def move(rate: Column, step: Column) -> Column:
            moved = F.greatest(F.lit(0.0), rate - reduce(add, [step[k] * beyond[k] for k in domains]))
            return moved if most is None else F.least(F.lit(float(most)), moved)

        taken = [F.array(*[F.lit(float(x)) for x in step / (1 - prior)]) for step in steps]
        return F.aggregate(F.array(*taken), F.lit(1.0), move) if steps else F.lit(1.0)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        rated = placed.select((F.col("n_tokens") * rates(steps)).alias("taken"), "shares")
        sums = rated.agg(*[F.sum(F.col("taken") * F.col("shares")[k]).alias(str(k)) for k in domains]).first()
        return np.array([x or 0.0 for x in sums])

    steps: list[np.ndarray] = []
    own = totals(steps)
    goal = np.array(targets) / targets[anchor] * own[anchor]
    now, missed = own, np.inf
    for _ in range(PASSES):
        step = (now - goal) / np.maximum(own, 1e-9)
        if np.abs(step).max() < 1e-3 or np.abs(step).max() > 0.999 * missed:
            break
        missed = np.abs(step).max()
        steps.append(step)
        now = totals(steps)
    return rates(steps)


def mix_sources(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], anchor: str, most: float | None = None
) -> DataFrame:
    """How often to take each of ``docs`` (doc_id, text) for domains to have the weights of ``targets``.

    ``labelled`` has doc_id and domain; domains without a target aren't learned.
    All tokens of the domain ``anchor`` stay, and the others' targets follow
    from its own.  Returns for each row: doc_id, n_tokens, shares (its
    probability for each domain, in the order of ``targets``), rate (from 0 to
    ``most``), copies (the rate rounded up or down at random by a hash of the
    row), and the row's keys (key, tie).
    """
    domains = list(targets)
    known = labelled.where(F.col("domain").isin(domains))
    model = learn_words(labelled_texts(docs, known, "domain", LEARN_ROWS), domains)
    belongs = docs.select(F.col("doc_id").cast("bigint"), *row_keys(), memberships(F.col("text"), model).alias("m"))
    placed = stored(belongs.select("doc_id", "key", "tie", "m.*"), "memberships")
    rate = fit_rates(placed, [targets[d] for d in domains], domains.index(anchor), most, model.prior)
    # Rates near 0 are left to the draw, or a domain with a small target would be lost.
    near = (F.round("rate") >= 1) & (F.abs(F.col("rate") - F.round("rate")) <= ROUNDING)
    chance = F.pmod(F.xxhash64("tie", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + chance)).cast("int")
    return placed.withColumn("rate", rate).withColumn("copies", copies)
