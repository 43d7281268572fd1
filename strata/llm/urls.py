"""URL filter by host rules and a character model of accepted and rejected URLs.

Most URLs that a rule decides train two Markov models, one of accepted and one
of rejected URLs; the others set the threshold.  URLs without a rule are judged
by which model makes them likelier.  A
context of two characters falls back to one and to none where it is rare.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Decides URLs at ``host`` and below whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)

#: Characters that the model tells apart: digits count as 0, all others as one more.
ALPHABET = string.ascii_lowercase + "0./:-_?=&#%^"
SYMBOLS = len(ALPHABET) + 1
#: Share of accepted URLs that the threshold may reject.
LOSS = 0.01
#: One in so many of the URLs that rules decide sets the threshold instead of training the models.
HELD_OUT = 5


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and where ``://`` is missing."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Text and verdict of the longest rule that fits, else null; of equally long ones the first."""
    chain = F
    for rule in sorted(rules, key=lambda r: -len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chain = chain.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.allow).alias("allow")))
    return chain if rules else F.lit(None).cast("struct<rule: string, allow: boolean>")


def grams(url: Column) -> Column:
    """Each character of a URL with the two before it, as numbers below ``SYMBOLS ** 3``."""
    plain = F.translate(lower_ascii(F.coalesce(url, F.lit(""))), "123456789", "0" * 9)
    # "^" marks the start; splitting "" gives one empty text, which isn't a character.
    codes = F.transform(F.filter(F.split(F.concat(F.lit("^^"), plain), ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    triples = F.arrays_zip(codes.alias("a"), F.slice(codes, 2, 1 << 30).alias("b"), F.slice(codes, 3, 1 << 30).alias("c"))
    return F.transform(
        F.filter(triples, lambda t: t["c"].isNotNull()), lambda t: (t["a"] * SYMBOLS + t["b"]) * SYMBOLS + t["c"]
    )


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log of accepted over rejected probability for every triple.

    ``counts`` has gram, accepted and rejected.  The table has ``SYMBOLS ** 3``
    rows (about 60,000) at any size of the input.
    """
    number = F.col("gram")
    table = (
        counts.sparkSession.range(SYMBOLS**3)
        .withColumnRenamed("id", "gram")
        .join(counts, "gram", "left")
        .na.fill(0)
        .select(
            "gram",
            "accepted",
            "rejected",
            F.floor(number / SYMBOLS**2).alias("a"),
            (F.floor(number / SYMBOLS) % SYMBOLS).alias("b"),
            (number % SYMBOLS).alias("c"),
        )
    )
    some = lambda x: F.when(x > 0, 1.0).otherwise(0.0)
    both = ("accepted", "rejected")
    by = Window.partitionBy
    # Every pair and every single character occur once for each value of what stands before them.
    table = table.select("*", *[F.sum(n).over(by("b", "c")).alias(f"{n}_pair") for n in both])
    table = table.select("*", *[F.sum(n).over(by("c")).alias(f"{n}_one") for n in both])
    table = table.select("*", *[F.sum(n).over(by(F.lit(0))).alias(f"{n}_all") for n in both])
    for n in both:
        alone = (F.col(f"{n}_one") + 1) / (F.col(f"{n}_all") + SYMBOLS)
        kinds = F.sum(some(F.col(f"{n}_pair"))).over(by("b")) / SYMBOLS
        after_one = (F.col(f"{n}_pair") + (kinds + 1) * alone) / (F.sum(n).over(by("b")) + kinds + 1)
        table = table.withColumn(f"{n}_short", after_one)
        kinds = F.sum(some(F.col(n))).over(by("a", "b"))
        after_two = (F.col(n) + (kinds + 1) * F.col(f"{n}_short")) / (F.sum(n).over(by("a", "b")) + kinds + 1)
        table = table.withColumn(f"{n}_long", after_two)
    return table.select("gram", F.log(F.col("accepted_long") / F.col("rejected_long")).alias("ratio"))


def likelihood_difference(pages: DataFrame, accepted: Column) -> Column:
    """Learn from the ``grams`` of pages that ``accepted`` marks true or false, and score a page by them.

    The score is the mean log ratio for each character, 0 for an empty URL.
    """
    counts = (
        pages.where(accepted.isNotNull())
        .select(accepted.alias("good"), F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count_if("good").alias("accepted"), F.count_if(~F.col("good")).alias("rejected"))
    )
    model = log_ratios(counts).orderBy("gram").collect()
    # One constant array, looked up by number.
    ratios = F.split(F.lit(",".join(f"{row['ratio']:.5f}" for row in model)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda total, gram: total + F.get(ratios, gram))
    return total / F.greatest(F.size("grams"), F.lit(1))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, loss: float = LOSS) -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url).

    Returns for each row: page_id, host, path, rule (the longest that fits,
    else null), verdict (``allow`` or ``block``: the rule's, else the model's)
    and score.  The model blocks scores under a threshold that lets pass all
    but the share ``loss`` of accepted URLs that the models haven't seen (of all
    accepted ones, if they have seen each).  If rules accept none or
    reject none, there is nothing to tell apart and the model allows all.  A
    null URL counts as empty.
    """
    host, path = url_parts(F.col("url").cast("string"))
    placed = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"))
    placed = placed.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"), grams(F.col("url")).alias("grams"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    scored = placed.withColumn("score", likelihood_difference(placed, F.when(~held_out, F.col("found.allow"))))
    lowest = lambda accepted: F.percentile_approx(F.when(accepted, F.col("score")), loss, 10_000)
    known = scored.where("found IS NOT NULL").agg(
        F.coalesce(lowest(F.col("found.allow") & held_out), lowest(F.col("found.allow"))).alias("least"),
        F.count_if(~F.col("found.allow")).alias("rejected"),
    )
    least, rejected = known.first()
    likely = F.lit(True) if least is None or not rejected else F.col("score") >= least
    return scored.select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.when(F.coalesce("found.allow", likely), "allow").otherwise("block").alias("verdict"),
        "score",
    )
