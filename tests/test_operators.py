"""Modelling and quality operators on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.cleanse import fill_missing, null_future_dates, prefer_source, remove_separator, split_key, trim_columns
from strata.operators.model import (
    current_versions,
    enrich,
    latest_per_key,
    lookup,
    prefix_sum,
    project_rename,
    resolve_keys,
    surrogate_key,
    unmatched_keys,
    validity_end,
)
from strata.operators.quality import key_violations, repeated_rows, untrimmed_rows


def test_surrogate_key_is_gapless_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") * 7 % 1001).alias("b"))
    hot = spark.range(0, 3000).select(F.lit(5).cast("bigint").alias("a"), F.lit(1).cast("bigint").alias("b"))
    df = base.unionByName(hot)
    for parts in (1, 3, 16):
        keyed = surrogate_key(df.repartition(parts), "k", ["a", "b"], num_partitions=parts)
        stats = keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k"), F.count(F.lit(1))).first()
        assert tuple(stats) == (1, 8000, 8000, 8000)
        # keys follow the requested order
        ordered = keyed.orderBy("k").select("a", "b").collect()
        assert ordered == sorted(ordered)


def test_prefix_sum_matches_running_total(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(200)], "g int, w int")
    out = prefix_sum(df, ["g", "w"], "w", "before", total_out="total", num_partitions=4).collect()
    rows = sorted((r.g, r.w, r.before, r.total) for r in out)
    running, expect = 0, []
    for g, w, _, _ in rows:
        expect.append((g, w, running, sum(range(200))))
        running += w
    assert rows == expect


def test_latest_per_key_null_date_loses(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, "2020-01-01", "b"), (1, "2020-01-01", "a"), (2, None, "q")],
        "id int, d string, t string",
    ).withColumn("d", F.col("d").cast("date"))
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], ["d"], ["t"]).select("id", "t").collect())
    assert got == [(1, "a"), (2, "q")]


def test_validity_end_takes_next_start(spark):
    df = spark.createDataFrame(
        [("k", 1, "2020-01-01"), ("K ", 2, "2021-01-01"), ("k", 3, None), ("other", 4, "2020-05-05")],
        "key string, id int, s string",
    ).withColumn("s", F.col("s").cast("date"))
    out = validity_end(df, [F.upper(F.rtrim("key"))], "s", "e", ["id"])
    got = {r.id: (str(r.e) if r.e else None) for r in out.collect()}
    assert got == {3: "2020-01-01", 1: "2021-01-01", 2: None, 4: None}


def test_unmatched_keys_null_aware(spark):
    cats = spark.createDataFrame([("A",), ("b ",), (None,), ("C",)], "id string")
    used = spark.createDataFrame([("a",), ("B",)], "cid string")
    plain = {r.id for r in unmatched_keys(cats, used, ("id", "cid")).collect()}
    assert plain == {"C", None}
    aware = [r.id for r in unmatched_keys(cats, used, ("id", "cid"), null_aware=True).collect()]
    assert aware == ["C"]
    with_null = used.unionByName(spark.createDataFrame([(None,)], "cid string"))
    assert unmatched_keys(cats, with_null, ("id", "cid"), null_aware=True).count() == 0


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, " a"), (1, " a"), (2, "b "), (None, "c"), (3, "\td")], "id int, t string")
    kv = sorted((r.id, r.row_count) for r in key_violations(df, ["id"]).collect() if r.id is not None)
    assert kv == [(1, 2)]
    assert key_violations(df, ["id"]).where(F.col("id").isNull()).count() == 1
    padded = {r.value: r.row_count for r in untrimmed_rows(df, ["t"]).collect()}
    assert padded == {" a": 2, "b ": 1}
    leading = {r.value for r in untrimmed_rows(df, ["t"], trailing=False).collect()}
    assert leading == {" a"}
    rep = repeated_rows(df, "t").first()
    assert (rep.total_rows, rep.distinct_rows, rep.surplus_rows, rep.repeated_groups) == (5, 4, 1, 1)


def values(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_row_wise_cleaning(spark):
    df = spark.createDataFrame([(" a\t ", "CA-TE-X-1", None, "2025-01-02"), (None, "CA", 3, "2025-01-01")], "t string, k string, n int, d string")
    df = null_future_dates(df.withColumn("d", F.col("d").cast("date")), ["d"], "2025-01-01")
    df = fill_missing(trim_columns(split_key(df, "k", "code", "k"), ["t"]), {"n": 0})
    got = values(df.select("t", "k", "n", F.col("d").cast("string"), "code"))
    assert got == values(spark.createDataFrame([("a\t", "X-1", 0, None, "CA_TE"), (None, "", 3, "2025-01-01", "CA")], "a string, b string, c int, d string, e string"))
    assert values(remove_separator(spark.createDataFrame([("-a--b",), (None,)], "k string"), "k")) == [("ab",), (None,)]


def test_joins_keep_rows_without_key_and_repeat_rows_of_repeated_keys(spark):
    people = spark.createDataFrame([(1, "a"), (2, "B "), (3, None), (4, "z")], "id int, k string")
    ages = spark.createDataFrame([("A", 30), ("b", 40), ("b", 41), (None, 99)], "k string, age int")
    towns = spark.createDataFrame([("a ", "Ulm"), (None, "?")], "k string, town string")
    joined = enrich(people, "k", [(ages, "k", ["age"]), (towns, "k", ["town"])], "id")
    assert values(joined.select("id", "age", "town")) == [(1, 30, "Ulm"), (2, 40, None), (2, 41, None), (3, None, None), (4, None, None)]
    named = lookup(people, towns, ("k", "k"), {"place": "town"}, "id")
    assert values(project_rename(named, {"who": "id", "place": "place"})) == [(1, "Ulm"), (2, None), (3, None), (4, None)]
    keyed = resolve_keys(people, [(ages, F.col("k"), F.lower("k"), ["age"])], "id")
    assert values(keyed.select("id", "age")) == [(1, 30), (2, None), (3, None), (4, None)]


def test_preferred_values_and_current_versions(spark):
    df = spark.createDataFrame([("F", "M", None), ("n/a", "M", "x"), (None, None, None)], "a string, b string, until string")
    assert values(prefer_source(df, "out", "a", "b", "n/a").select("out")) == [("F",), ("M",), ("n/a",)]
    assert current_versions(df, "until").count() == 2
