"""Statistical models over the sales fact: customer clusters and a sales forecast.

Both start from aggregated rows (one per customer, one per category and
month), so the modelling input is far smaller than the order lines and the
heavy lifting is ordinary partial-then-final aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.schemas import DEFAULT_AS_OF
from strata.session import shared_dir

#: Numbers that a repeat purchase is predicted from.
HABITS = ["silent", "known", "days", "recent_lines", "spent", "overdue"]


def customer_features(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (sales) per buying customer."""
    lines = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy("customer_key").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("monetary"),
    )


def customer_kmeans_segments(
    fact: DataFrame, k: int = 4, seed: int = 7, as_of: dt.date = DEFAULT_AS_OF, max_iter: int = 30
) -> DataFrame:
    """Cluster buying customers by recency, frequency and spend with k-means.

    Frequency and spend are log-scaled (both are heavy-tailed) and all three
    features standardised, so no single feature dominates the distance.
    Spark ML's k-means (k-means|| initialisation) runs distributed: each
    iteration is one pass over the customer rows that sums points per
    centre.  Returns one row per customer with its ``segment`` (0..k-1)
    and its distance to the segment centre in standard units.  The table of
    customers is written once, as scaling, clustering and scoring all read it.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    shared_dir(fact.sparkSession)
    feats = customer_features(fact, as_of).checkpoint(eager=True).select(
        "*",
        F.col("recency_days").cast("double").alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        (F.signum("monetary") * F.log1p(F.abs(F.col("monetary").cast("double")))).alias("__m"),
    )
    feats = feats.na.fill(0.0, ["__r", "__f", "__m"])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
            KMeans(featuresCol="__x", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(feats)
    centers = model.stages[-1].clusterCenters()
    spark = fact.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "segment int, __c array<double>"
    )
    scored = model.transform(feats).withColumn("__xa", vector_to_array("__x"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("__xa", "__c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    return scored.join(F.broadcast(centre_rows), "segment").select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        F.col("segment").cast("int"),
        dist.alias("distance"),
    )


def monthly_category_sales(fact: DataFrame) -> DataFrame:
    """Sales amount per category and calendar month (fact carries ``category``)."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("category", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("sales"))
    )


def monthly_sales_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each category's sales for the ``horizon`` months after the history.

    Model: a least-squares linear trend over the month index plus a
    month-of-year seasonal offset (the mean residual of that calendar month).
    The fit uses only sums per category (n, sum t, sum y, sum t*t, sum t*y),
    so it is two small aggregations over the monthly table.  Months without
    sales inside a category's span count as zero sales.
    """
    t = (F.year("month") * 12 + F.month("month")).cast("int")
    monthly = monthly_category_sales(fact).select("category", t.alias("ti"), "sales")
    bounds = monthly.agg(F.min("ti").alias("t0"), F.max("ti").alias("t1"))
    # Dense month grid per category between its first month and the last month overall.
    span = monthly.groupBy("category").agg(F.min("ti").alias("first_t")).crossJoin(bounds)
    grid = span.select(
        F.col("category").alias("g_category"),
        "t0",
        F.explode(F.sequence(F.col("first_t"), F.col("t1"))).alias("g_ti"),
    )
    observed = monthly.select(
        F.col("category").alias("o_category"), F.col("ti").alias("o_ti"), F.col("sales").alias("o_sales")
    )
    cat_eq = F.col("g_category").eqNullSafe(F.col("o_category"))
    series = grid.join(observed, cat_eq & (F.col("g_ti") == F.col("o_ti")), "left").select(
        F.col("g_category").alias("category"),
        (F.col("g_ti") - F.col("t0")).cast("double").alias("x"),
        F.col("g_ti").alias("ti"),
        F.coalesce(F.col("o_sales"), F.lit(0.0)).alias("y"),
    )
    fit = series.groupBy("category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"),
        F.max("ti").alias("last_ti"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.select(
        "category", "last_x", "last_ti", slope.alias("slope"), "n", "sx", "sy"
    ).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    moy = ((F.col("ti") - 1) % 12 + 1).alias("moy")
    coef = fit.select(F.col("category").alias("f_category"), "slope", "intercept")
    resid = series.join(coef, F.col("category").eqNullSafe(F.col("f_category")))
    seasonal = resid.select(
        "category",
        moy,
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("r"),
    ).groupBy("category", "moy").agg(F.avg("r").alias("seasonal"))
    steps = fit.select(
        "category",
        "slope",
        "intercept",
        "last_x",
        "last_ti",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    future_ti = F.col("last_ti") + F.col("step")
    ahead = steps.select(
        "category",
        "step",
        future_ti.alias("ti"),
        ((future_ti - 1) % 12 + 1).alias("moy"),
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + F.col("step"))).alias("trend"),
    )
    seasonal = seasonal.select(
        F.col("category").alias("s_category"), F.col("moy").alias("s_moy"), "seasonal"
    )
    out = ahead.join(
        seasonal,
        F.col("category").eqNullSafe(F.col("s_category")) & (F.col("moy") == F.col("s_moy")),
        "left",
    )
    month_start = F.make_date(((F.col("ti") - 1) / 12).cast("int"), ((F.col("ti") - 1) % 12 + 1).cast("int"), F.lit(1))
    season = F.coalesce(F.col("seasonal"), F.lit(0.0))
    return out.select(
        "category",
        month_start.alias("forecast_month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.col("trend"),
        season.alias("seasonal"),
        F.greatest(F.col("trend") + season, F.lit(0.0)).alias("forecast_sales"),
    )


def purchase_habits(lines: DataFrame, day: Column, months: int) -> DataFrame:
    """What the lines before ``day`` tell about each customer who had some.

    Returns customer_key, the numbers named in :data:`HABITS`, and
    ``bought_again``: whether the customer bought in the ``months`` from
    ``day`` on, the only thing that later lines tell.
    """
    date = F.col("order_date")
    past = F.when(date < day, date)
    habits = lines.groupBy("customer_key").agg(
        F.datediff(day, F.max(past)).alias("silent"),
        F.datediff(day, F.min(past)).alias("known"),
        F.count_distinct(past).alias("days"),
        F.count_if(past >= F.add_months(day, -12)).alias("recent_lines"),
        F.greatest(F.sum(F.when(date < day, F.col("sales_amount"))), F.lit(0)).alias("spent"),
        (F.count_if((date >= day) & (date < F.add_months(day, months))) > 0).alias("bought_again"),
    )
    # How long the customer has been silent beside the usual time between two purchases.
    overdue = F.log1p(F.col("silent") * F.col("days") / F.col("known"))
    logs = [F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(c) for c in HABITS[:-1]]
    return habits.where("known IS NOT NULL").select("customer_key", *logs, overdue.alias("overdue"), "bought_again")


def predict_repeat_purchase(fact: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1), horizon_months: int = 12) -> DataFrame:
    """How likely each customer who bought before ``cutoff`` is to buy again within ``horizon_months``.

    A logistic regression learns from the period of equal length that ends at
    the cutoff: from habits before it, and whether the customer bought in it.
    Where the history is too short to show both outcomes, everyone gets the
    share of buyers in it, drawn towards one half.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    at = F.lit(cutoff).cast("date")
    lines = fact.where("customer_key IS NOT NULL AND order_date IS NOT NULL")
    earlier = purchase_habits(lines.where(F.col("order_date") < at), F.add_months(at, -horizon_months), horizon_months)
    known = earlier.withColumn("label", F.col("bought_again").cast("double")).persist()
    customers, buyers = known.agg(F.count("*"), F.count_if(F.col("bought_again"))).first()
    scored = purchase_habits(lines, at, horizon_months)
    if 0 < buyers < customers:
        regression = LogisticRegression(featuresCol="habits", regParam=1e-3)
        model = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="habits"), regression]).fit(known)
        scored = model.transform(scored).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("chance", F.lit((buyers + 1) / (customers + 2)))
    known.unpersist()
    return scored.select("customer_key", "bought_again", F.col("chance").alias("probability"))


__all__ = [
    "customer_features",
    "customer_kmeans_segments",
    "monthly_category_sales",
    "monthly_sales_forecast",
    "predict_repeat_purchase",
    "purchase_habits",
]

