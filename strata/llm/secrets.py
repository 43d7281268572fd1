"""Secret scan with the corpus-wide ownership of each value.

Patterns find candidates with their places.  Each candidate's hash is counted
over the whole corpus by distinct repositories and owners: what many of either
have is a copied example, what fewer have looks like a live credential.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import stored


class Kind(NamedTuple):
    """A pattern whose last group is the secret value, of ``least`` characters or more."""

    name: str
    pattern: str
    least: int


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Kind("access", r"(AKIA[A-Z0-9]{16,})", 20),
    Kind("hex", r"([0-9a-f]{24,})", 24),
)
#: Long values with capitals, small letters and digits; reported only where they look live.
OPAQUE = Kind("opaque", r"((?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,})", 24)
#: Owners from which on a value counts as copied.
COPIED_OWNERS = 3
#: Repositories from which on it does so with any number of owners; a live value may be in a few of its owner's.
COPIED_REPOSITORIES = 10


def find_matches(text: Column, kind: Kind, rank: int) -> Column:
    r"""Leftmost non-overlapping matches of a kind, in order.

    Spark's functions give matched texts, not places.  So each match is taken
    with the text since the last one (``\G``), and the lengths add up to places.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{kind.pattern})"), F.lit(0))
    whole = rf"(?s)^.*?({kind.pattern})\z"
    return F.transform(
        pieces,
        lambda x: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            F.length(x).cast("bigint").alias("size"),
            F.length(F.regexp_extract(x, whole, 1)).alias("matched"),
            (F.length(F.regexp_extract(x, whole, 2)) >= kind.least).alias("long"),
            F.sha2(F.regexp_extract(x, whole, 2), 256).alias("digest"),
        ),
    )


def placed_spans(found: DataFrame) -> DataFrame:
    """A row for each match that is long enough: start, end and what ``found`` knows of it.

    Opaque values that overlap a span of another kind are left out.  Running
    sums and extremes per text take time in proportion to its matches.
    """
    matches = found.select("row", "copy", "owner", "repository", F.posexplode("matches").alias("at", "match")).select("*", "match.*")
    in_order = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = matches.withColumn("end", F.sum("size").over(in_order)).withColumn("start", F.col("end") - F.col("matched")).where("long")
    base = F.col("rank") < len(KINDS)
    upward, downward = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    reach = (Window.unboundedPreceding, Window.currentRow)
    before = F.max(F.when(base, F.col("end"))).over(upward.rangeBetween(*reach))
    after = F.min(F.when(base, F.col("start"))).over(downward.rangeBetween(*reach))
    overlaps = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return (
        spans.withColumn("overlaps", overlaps)
        .where(base | ~F.col("overlaps"))
        .select("row", "copy", "owner", "repository", "start", "rank", "end", "kind", "digest")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    copied_owners: int = COPIED_OWNERS,
    copied_repositories: int = COPIED_REPOSITORIES,
) -> DataFrame:
    """Find secrets in every text of ``docs`` (doc_id, text and the columns ``owner`` and ``repository``).

    Returns for each row: doc_id; n_assign, n_access and n_hex; base_sha256
    (SHA-256 of the list of these spans, each as kind:start:end); spans (the
    same list with live ``opaque`` values); n_live and n_copied (spans whose
    value is live or copied); owners and repositories (how many have the value
    of each of ``spans``, in their order).  A value is copied if it has
    ``copied_owners`` or ``copied_repositories``, or more, and else live.  For
    owners, copies of one text count as one, with one owner; each repository
    counts.  A null text has no span; null is an owner and a repository of its
    own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("copy"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.flatten(F.array(*[find_matches(text, kind, k) for k, kind in enumerate((*KINDS, OPAQUE))])).alias("matches"),
    )
    found = stored(found, "secrets")
    spans = stored(placed_spans(found), "spans")
    # Repeats go in each step before the shuffle, so a value in a third of all texts is no large group.
    owners = (
        spans.groupBy("digest", "copy")
        .agg(F.min(F.xxhash64("owner")).alias("owner"))
        .select("digest", "owner")
        .distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("owners"))
    )
    repositories = (
        spans.select("digest", "owner", "repository").distinct().groupBy("digest").agg(F.count("*").alias("repositories"))
    )
    # Stored, so that Spark splits the rows of a value that many texts have.
    counts = stored(owners.join(repositories, "digest"), "ownership")
    copied = (F.col("owners") >= copied_owners) | (F.col("repositories") >= copied_repositories)
    base = F.col("rank") < len(KINDS)
    judged = (
        spans.join(counts, "digest")
        .groupBy("row")
        .agg(
            F.count_if(~copied).alias("n_live"),
            F.count_if(copied).alias("n_copied"),
            F.array_sort(F.collect_list(F.when(base, F.struct("start", "rank", "end", "kind")))).alias("base"),
            F.array_sort(
                F.collect_list(F.when(base | ~copied, F.struct("start", "rank", "end", "kind", "owners", "repositories")))
            ).alias("reported"),
        )
    )
    number = lambda kind: F.coalesce(F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint"), F.lit(0)).alias(f"n_{kind}")
    return found.join(judged, "row", "left").select(
        "doc_id",
        *[number(kind.name) for kind in KINDS],
        F.sha2(F.coalesce(_listed(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("reported")), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        *[F.coalesce(f"reported.{x}", F.array().cast("array<bigint>")).alias(x) for x in ("owners", "repositories")],
    )
