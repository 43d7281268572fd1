"""Dimensional-modelling operators: projection, version filters, joins and
windowed numbering.

Joins on business keys compare :func:`strata.functions.match_key` forms, so
case and trailing-space variants of a key match.  No join is forced to
broadcast: Spark's size-checked auto-broadcast and adaptive execution pick
the strategy (and split skewed partitions) from real sizes at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.session import run_dir

ColumnLike = str | Column

#: Hash slots for rows without a join key, so that no shuffle partition gets them all.
NULL_KEY_SLOTS = 1024


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, mapping: Mapping[str, ColumnLike]) -> DataFrame:
    """Select, order and rename columns: ``{new_name: source column}``."""
    return df.select(*[_c(src).alias(new) for new, src in mapping.items()])


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the versions that are still valid (end date NULL)."""
    return df.where(F.col(end_col).isNull())


def _left_match(
    df: DataFrame, key: Column, sources: Sequence[tuple[DataFrame, Column, Sequence[str]]], row_id: ColumnLike
) -> DataFrame:
    """Left-join the columns of each source by one key; both sides of the joins share its partitioning.

    Rows without a key match nothing.  ``row_id`` spreads them over the tasks.
    """
    slot = F.when(key.isNull(), F.pmod(F.xxhash64(_c(row_id)), F.lit(NULL_KEY_SLOTS)) + 1).otherwise(F.lit(0))
    out = df.select("*", key.alias("__key"), slot.alias("__slot"))
    for table, table_key, columns in sources:
        right = table.select(table_key.alias("__match"), F.lit(0).alias("__at"), *columns).where("__match IS NOT NULL")
        found = (F.col("__key") == F.col("__match")) & (F.col("__slot") == F.col("__at"))
        out = out.join(right, found, "left").drop("__match", "__at")
    return out.drop("__key", "__slot")


def enrich(
    master: DataFrame,
    master_key: ColumnLike,
    sources: Sequence[tuple[DataFrame, ColumnLike, Sequence[str]]],
    row_id: ColumnLike,
) -> DataFrame:
    """Left-join attributes from several sources onto a master table.

    ``sources`` holds ``(table, key, columns)``; keys are compared with
    :func:`match_key`.  Unmatched master rows get NULLs, and a key repeated in
    a source multiplies master rows, as a plain left join does.  ``row_id``
    tells master rows without a key apart.
    """
    keyed = [(table, match_key(key), columns) for table, key, columns in sources]
    return _left_match(master, match_key(master_key), keyed, row_id)


def lookup(
    df: DataFrame, table: DataFrame, on: tuple[ColumnLike, ColumnLike], columns: Mapping[str, str], row_id: ColumnLike
) -> DataFrame:
    """Add attributes from a reference table: ``columns`` maps new name to source name."""
    renamed = [F.col(source).alias(name) for name, source in columns.items()]
    return enrich(df, on[0], [(table, on[1], renamed)], row_id)


def resolve_keys(
    fact: DataFrame, dimensions: Sequence[tuple[DataFrame, Column, Column, Sequence[str]]], row_id: ColumnLike
) -> DataFrame:
    """Add the surrogate keys of dimensions to fact lines with left joins.

    ``dimensions`` holds ``(dimension, fact key, dimension's business key,
    columns)``; the columns are the surrogate key and any attributes that
    reports need, which saves them a second join.  Keys compare as given.
    Orphan lines keep a NULL surrogate key; a business key present twice in a
    dimension repeats the line.  ``row_id`` tells lines without a key apart.
    """
    for dimension, fact_key, business_key, columns in dimensions:
        fact = _left_match(fact, fact_key, [(dimension, business_key, columns)], row_id)
    return fact


def unmatched_keys(
    df: DataFrame,
    other: DataFrame,
    on: tuple[ColumnLike, ColumnLike],
    null_aware: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose key occurs in no row of ``other``.

    Keys compare with :func:`match_key`.  By default a NULL key matches
    nothing (so it is listed) and NULLs in ``other`` are ignored.  With
    ``null_aware`` the SQL ``NOT IN`` rule applies: a NULL in ``other``
    empties the result and NULL keys of ``df`` are never listed.
    """
    left_key, right_key = on
    rk = other.select(match_key(_c(right_key)).alias("__ok"))
    lk = df.withColumn("__uk", match_key(_c(left_key)))
    if not null_aware:
        return lk.join(rk.distinct(), lk["__uk"] == rk["__ok"], "left_anti").drop("__uk")
    # At most one row: present exactly when ``other`` holds a NULL key, in
    # which case NOT IN is unknown for every row and nothing is listed.
    any_null = rk.where(F.col("__ok").isNull()).limit(1).select(F.lit(1).alias("__null"))
    found = lk.where(F.col("__uk").isNotNull()).join(
        rk.where(F.col("__ok").isNotNull()).distinct(), F.col("__uk") == F.col("__ok"), "left_anti"
    )
    return found.join(any_null, how="left_anti").drop("__uk")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    tie_break: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Keep one row per key: the newest by ``order_by`` (NULL loses).

    Remaining ties go to the smallest row by ``tie_break`` (ascending, NULL
    first).  Spark plans this as a window group limit, so each map task keeps
    only its own best row per key before the shuffle.
    """
    orders = [_c(c).desc_nulls_last() for c in order_by] + [
        _c(c).asc_nulls_first() for c in tie_break
    ]
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(*orders)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def validity_end(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    start: str,
    out: str,
    tie_break: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Set each version's end to the next version's start (no day subtracted).

    Versions of one key are ordered by ``start`` ascending with NULL first,
    then ``tie_break``; the last version gets NULL.
    """
    orders = [F.col(start).asc_nulls_first()] + [_c(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(*orders)
    return df.withColumn(out, F.lead(F.col(start)).over(w))


def in_force(
    df: DataFrame,
    versions: DataFrame,
    on: tuple[ColumnLike, ColumnLike],
    date: str,
    start: str,
    order: Sequence[str],
) -> DataFrame:
    """Each row of ``df`` with the version that was in force on its ``date``, or NULLs.

    ``versions`` have a key, a ``start`` date (NULL: always in force), and the
    columns ``order``, which rank versions that start on one day; the last one
    counts.  A version is in force from its start until the next one starts.
    No row is dropped or repeated.

    The versions are cut to periods that don't overlap and stored, so Spark
    knows their size: it broadcasts few, and else splits the rows of a hot key.
    """
    left_key, right_key = on
    picked = versions.select(match_key(_c(right_key)).alias("__vk"), F.struct(start, *order).alias("__v")).where("__vk IS NOT NULL")
    days = picked.groupBy("__vk", F.col(f"__v.{start}").alias("__from")).agg(F.max("__v").alias("__v"))
    following = F.lead("__from").over(Window.partitionBy("__vk").orderBy(F.col("__from").asc_nulls_first()))
    path = run_dir(df.sparkSession, "versions")
    days.withColumn("__until", following).write.parquet(path)
    periods = df.sparkSession.read.parquet(path)
    day = F.col(date)
    valid = day.isNotNull() & (F.col("__from").isNull() | (F.col("__from") <= day)) & (F.col("__until").isNull() | (day < F.col("__until")))
    joined = df.join(periods, (match_key(_c(left_key)) == F.col("__vk")) & valid, "left")
    return joined.select(*[df[c] for c in df.columns], *[F.col(f"__v.{c}").alias(c) for c in (start, *order)])


def _range_stage(df: DataFrame, order_by: Sequence[ColumnLike], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df``, tag rows with ``__pos`` and store them.

    ``__pos`` holds the partition index in its high bits and the position in
    the sorted partition in its low 33 bits.  A unique tie column joins the
    sort order, so the range boundaries can split even a single hot value.
    Stored rows (in the shared checkpoint folder) make every later pass see the
    same partitioning, whatever the range sampling would pick anew.  Spark also
    knows the size of their files, so it can broadcast a small table.
    """
    spark = df.sparkSession
    path = run_dir(spark, "ranges")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [_c(c).asc_nulls_first() for c in order_by] + [F.col("__tie").asc()]
    # The input is computed once for both the boundary sample and the
    # stored rows; persisted blocks lost with an executor are recomputed.
    source = df.withColumn("__tie", F.monotonically_increasing_id()).persist()
    ranges = source.repartitionByRange(n, *orders).sortWithinPartitions(*orders)
    ranges.withColumn("__pos", F.monotonically_increasing_id()).drop("__tie").write.parquet(path)
    source.unpersist()
    return spark.read.parquet(path)


def _part() -> Column:
    return F.shiftright(F.col("__pos"), 33)


def _index() -> Column:
    return F.col("__pos").bitwiseAND(F.lit((1 << 33) - 1))


def _partition_offsets(staged: DataFrame, weight: Column) -> DataFrame:
    """Per range partition: total weight of all earlier partitions and the grand total.

    One row per partition, so the result is bounded by the partition count.
    """
    counts = staged.groupBy(_part().alias("__part")).agg(F.sum(weight).alias("__w"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "__part",
        F.coalesce(F.sum("__w").over(before), F.lit(0)).alias("__off"),
        F.sum("__w").over(Window.partitionBy()).alias("__total"),
    )


def surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[ColumnLike],
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in the global order ``order_by`` (ascending, NULL first).

    Equivalent to ``row_number() OVER (ORDER BY ...)`` but without moving all
    rows into one partition: rows are range-partitioned and sorted, each
    partition's row count becomes a running offset (one number per partition),
    and the key is offset + position + 1.  The keys are gapless and unique
    under any partitioning.  The offsets are part of the expression: a join
    with them would hide the table's size from Spark.
    """
    staged = _range_stage(df, order_by, num_partitions)
    offsets = {row["__part"]: row["__off"] for row in _partition_offsets(staged, F.lit(1)).collect()}
    before = F.lit([offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)]).cast("array<bigint>")
    key = F.get(before, _part().cast("int")) + _index() + F.lit(1)
    return staged.select(key.cast("bigint").alias(name), *df.columns)


def prefix_sum(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    weight: str,
    out: str,
    total_out: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before this one in ``order_by``.

    Distributed like :func:`surrogate_key`: a running sum inside each range
    partition plus the offset of the partitions before it.  ``total_out``
    optionally adds the grand total of ``weight``.
    """
    staged = _range_stage(df, order_by, num_partitions)
    offsets = _partition_offsets(staged, F.col(weight))
    within = Window.partitionBy(_part()).orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    running = staged.withColumn("__in", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    joined = running.join(F.broadcast(offsets), _part() == F.col("__part"))
    extra = [F.col("__total").alias(total_out)] if total_out else []
    return joined.select(*df.columns, (F.col("__off") + F.col("__in")).alias(out), *extra)
