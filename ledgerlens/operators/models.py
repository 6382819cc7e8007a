"""Learned models on customer and catalogue data, with Spark MLlib.

* ``rfm_kmeans``: k-means on standardized recency, frequency and monetary
  value, refined until every customer sits with its nearest cluster mean.
* ``churn_scores``: logistic regression predicting that a customer buys
  nothing in the last months, from behaviour before that window.
* ``revenue_forecast``: seasonal forecast of monthly revenue (same month a
  year earlier, scaled by the latest year-over-year growth).
* ``impute_categories``: logistic regression on product-name words
  predicting a missing catalogue category.
* ``lifetime_value``: regression of the next months' revenue on past
  behaviour, trained on an earlier cut-off and applied to today's history.

Training and held-out rows are split by id so evaluation never leaks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arith import money
from ledgerlens.operators.order_stats import running_totals
from ledgerlens.session import cut_lineage, stored

SEED = 42
HOLDOUT_MODULUS = 5


def is_held_out(id_col: str) -> F.Column:
    """Rows whose id modulo 5 is 0 are held out from training."""
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


# RFM clusters ------------------------------------------------------------------

def rfm_measures(totals: DataFrame, ref: DataFrame) -> DataFrame:
    """Recency (days to the reference date), frequency and monetary value per customer."""
    return (totals.crossJoin(F.broadcast(ref))
            .select("customer_id",
                    F.datediff("ref_date", "last_purchase").cast("double").alias("recency_days"),
                    F.col("total_transactions").cast("double").alias("frequency"),
                    F.col("total_revenue").cast("double").alias("monetary")))


def rfm_kmeans(measures: DataFrame, k: int = 4) -> DataFrame:
    """Cluster customers (all three measures present) into ``k`` groups on standardized RFM."""
    feats = ["recency_days", "frequency", "monetary"]
    rows = measures.where(F.col(feats[0]).isNotNull() & F.col(feats[1]).isNotNull() & F.col(feats[2]).isNotNull())
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in feats],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in feats]).first()
    z = rows.select("customer_id", *[
        ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in feats])
    z = cut_lineage(z)
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=0.0, featuresCol="features", predictionCol="cluster").fit(
        VectorAssembler(inputCols=feats, outputCol="features").transform(z))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = cut_lineage(z.withColumn("cluster", _nearest(centers, feats)))
    # Lloyd refinement on the exact cluster means until assignments settle.
    while True:
        means = {r["cluster"]: [r[c] for c in feats] for r in
                 assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in feats]).collect()}
        centers = [means.get(i, centers[i]) for i in range(k)]
        moved = assigned.withColumn("_new", _nearest(centers, feats))
        if moved.where(F.col("_new") != F.col("cluster")).limit(1).count() == 0:
            break
        assigned = cut_lineage(moved.select("customer_id", *feats, F.col("_new").alias("cluster")))
    return assigned.select("customer_id", F.col("cluster").cast("int"))


def _nearest(centers: list[list[float]], feats: list[str]) -> F.Column:
    dists = [sum((F.col(c) - F.lit(ctr[j])) ** 2 for j, c in enumerate(feats)) for ctr in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dists[i])
    return best


# Churn ---------------------------------------------------------------------------

def is_held_out_customer(id_col: str) -> F.Column:
    """Customers held out from training: every fifth block of ten ids, as ids may all end alike."""
    return F.pmod(F.floor(F.col(id_col) / 10), F.lit(HOLDOUT_MODULUS)) == 0


CHURN_FEATURES = ["recency_days", "tenure_days", "orders", "line_count", "revenue", "avg_line_value",
                  "orders_90d", "orders_180d", "revenue_180d"]


def customer_features(lines: DataFrame, cutoff_col: str) -> DataFrame:
    """Behaviour per customer from its dated lines strictly before the row's cut-off date."""
    before = lines.where(F.col("transaction_date") < F.col(cutoff_col))
    per_order = (before.groupBy("customer_id", "transaction_id", cutoff_col)
                 .agg(F.max("transaction_date").alias("_d"), F.count(F.lit(1)).alias("_lines"),
                      F.sum(money("selling_amount")).alias("_rev"),
                      F.min("transaction_date").alias("_first")))
    feats = per_order.groupBy("customer_id", cutoff_col).agg(
        F.datediff(F.col(cutoff_col), F.max("_d")).cast("double").alias("recency_days"),
        F.datediff(F.col(cutoff_col), F.min("_first")).cast("double").alias("tenure_days"),
        F.count("transaction_id").cast("double").alias("orders"),
        F.sum("_lines").cast("double").alias("line_count"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.count_if(F.col("_d") >= F.date_sub(F.col(cutoff_col), 90)).cast("double").alias("orders_90d"),
        F.count_if(F.col("_d") >= F.date_sub(F.col(cutoff_col), 180)).cast("double").alias("orders_180d"),
        F.coalesce(F.sum(F.when(F.col("_d") >= F.date_sub(F.col(cutoff_col), 180), F.col("_rev"))), F.lit(0))
        .cast("double").alias("revenue_180d"),
    )
    return feats.withColumn("avg_line_value", F.col("revenue") / F.greatest(F.col("line_count"), F.lit(1.0)))


def _log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in cols})


def churn_scores(lines: DataFrame, months: int = 3) -> DataFrame:
    """Per customer active before the cut-off (latest sale date minus ``months``): churned and its probability.

    The probability is 0.5 for everyone if no customer is left to learn from.
    """
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    cutoff = lines.agg(F.add_months(F.max("transaction_date"), -months).alias("cutoff"))
    with_cut = dated.crossJoin(F.broadcast(cutoff))
    feats = customer_features(with_cut, "cutoff").drop("cutoff")
    later = (with_cut.where(F.col("transaction_date") >= F.col("cutoff"))
             .select("customer_id").distinct().withColumn("_back", F.lit(True)))
    data = (feats.join(later, "customer_id", "left")
            .withColumn("churned", F.col("_back").isNull()).drop("_back")
            .withColumn("label", F.col("churned").cast("double")))
    data = cut_lineage(_log_features(data, CHURN_FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    known = data.where(~is_held_out_customer("customer_id"))
    if known.isEmpty():
        return data.select("customer_id", "churned", F.lit(0.5).alias("churn_probability"))
    model = pipeline.fit(known)
    scored = model.transform(data)
    return scored.select("customer_id", "churned",
                         vector_to_array("probability")[1].alias("churn_probability"))


def holdout_auc(scores: DataFrame) -> DataFrame:
    """One row over the held-out customers of ``churn_scores``: how well the probability ranks those who churned first.

    ``auc`` is the share of pairs of one churned and one other customer in which
    the churned one has the higher probability, ties counting half; null if
    there are no such pairs.
    """
    held = scores.where(is_held_out_customer("customer_id"))
    counts = held.groupBy("churn_probability").agg(F.count_if("churned").alias("gone"), F.count_if(~F.col("churned")).alias("stayed"))
    ranked = running_totals(counts, [], "churn_probability", ["gone", "stayed"])
    return ranked.agg(
        F.expr("coalesce(sum(gone + stayed), 0) AS held_out"), F.expr("coalesce(sum(gone), 0) AS held_out_churned"),
        # Counted in half pairs, so the sum is exact.
        F.expr("sum(CAST(gone AS DECIMAL(19,0)) * (2 * stayed_upto - stayed)) / nullif(2D * max(gone_all) * max(stayed_all), 0D) AS auc")).selectExpr(
        "held_out", "held_out_churned", "CAST(auc AS DOUBLE) AS auc")


# Revenue forecast -------------------------------------------------------------------

def _month_idx(col: str) -> F.Column:
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int") - 1


def revenue_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the ``horizon`` months after the last one of a (month, total_revenue) series.

    Each forecast is the same month a year earlier times the growth of the
    latest twelve months over the twelve before; without a year of history it
    is the mean of the last three months.  Forecasts are never negative.
    """
    # Used several times below, and one row per month.
    s = cut_lineage(monthly.select(_month_idx("month").alias("idx"), F.col("total_revenue").alias("rev")))
    last = s.agg(F.max("idx").alias("last"))
    ctx = s.crossJoin(F.broadcast(last)).agg(
        F.first("last").alias("last"),
        F.sum(F.when(F.col("idx") > F.col("last") - 12, F.col("rev"))).alias("recent"),
        F.sum(F.when((F.col("idx") > F.col("last") - 24) & (F.col("idx") <= F.col("last") - 12), F.col("rev")))
        .alias("prior"),
        F.count_if(F.col("idx") <= F.col("last") - 12).alias("n_prior"),
        F.avg(F.when(F.col("idx") > F.col("last") - 3, F.col("rev"))).alias("fallback"))
    steps = monthly.sparkSession.range(1, horizon + 1).withColumnRenamed("id", "h")
    targets = steps.crossJoin(F.broadcast(ctx)).withColumn("target", F.col("last") + F.col("h"))
    base = s.select(F.col("idx").alias("base_idx"), F.col("rev").alias("base"))
    growth = F.when((F.col("n_prior") >= 12) & (F.col("prior") > 0), F.col("recent") / F.col("prior")).otherwise(1.0)
    joined = targets.join(base, F.col("base_idx") == F.col("target") - 12, "left")
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("base") * growth, F.col("fallback"), F.lit(0.0)))
    month = F.format_string("%04d-%02d", F.floor(F.col("target") / 12).cast("int"),
                            (F.pmod(F.col("target"), F.lit(12)) + 1).cast("int"))
    return joined.select(month.alias("month"), forecast.cast("double").alias("forecast_revenue"))


# Category imputation ----------------------------------------------------------------

def category_label(col: str) -> F.Column:
    """Trimmed text with the first letter upper-case and the rest lower-case."""
    t = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def category_model(train: DataFrame):
    """Fit name words -> category (multinomial logistic regression on TF-IDF of lower-cased words).

    Returns (feature pipeline model, classifier, label list).
    """
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="_name", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
    ]).fit(train)
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                                    family="multinomial").fit(
        indexer.transform(featurize.transform(train)))
    return featurize, classifier, list(indexer.labels)


def predict_category(model, rows: DataFrame, out: str) -> DataFrame:
    featurize, classifier, labels = model
    scored = classifier.transform(featurize.transform(_with_name(rows)))
    return IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)


def _with_name(df: DataFrame) -> DataFrame:
    return df.withColumn("_name", F.coalesce(F.col("product_name"), F.lit("")))


def _labelled(clean_products: DataFrame) -> DataFrame:
    return (_with_name(clean_products).where(F.col("category").isNotNull())
            .withColumn("label_text", category_label("category")))


def impute_categories(clean_products: DataFrame) -> DataFrame:
    """Predict a category for catalogue rows without one, trained on labelled rows not held out."""
    held = F.coalesce(is_held_out("product_id"), F.lit(False))
    model = category_model(_labelled(clean_products).where(~held))
    missing = clean_products.where(F.col("category").isNull())
    return predict_category(model, missing, "predicted_category").select(
        "product_id", "product_name", "predicted_category")


def category_holdout_accuracy(clean_products: DataFrame) -> DataFrame:
    """Accuracy on held-out labelled rows of the model trained on the others (one row).

    It is null if no row is held out or none is left to learn from.
    """
    rows = _labelled(clean_products)
    held = F.coalesce(is_held_out("product_id"), F.lit(False))
    if rows.where(~held).isEmpty():
        return rows.where(held).agg(F.count(F.lit(1)).alias("held_out"), F.lit(None).cast("double").alias("accuracy"))
    model = category_model(rows.where(~held))
    scored = predict_category(model, rows.where(held), "predicted")
    return scored.agg(F.count(F.lit(1)).alias("held_out"),
                      F.avg((F.col("predicted") == F.col("label_text")).cast("double")).alias("accuracy"))


# Lifetime value ------------------------------------------------------------------------

CLV_FEATURES = ["recency_days", "tenure_days", "orders", "revenue", "orders_180d", "revenue_180d",
                "avg_line_value"]


def lifetime_value(lines: DataFrame, horizon_months: int = 6) -> DataFrame:
    """Predicted revenue of each customer over the next ``horizon_months``.

    A regression is trained on customers' behaviour before (latest sale date
    minus the horizon) against what they spent after it, then applied to
    their behaviour up to the latest sale date.
    """
    # Every step below reads the lines again.
    lines = stored(lines.select("customer_id", "transaction_id", "transaction_date", "selling_amount"), "customer-lines")
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    ref = lines.agg(F.max("transaction_date").alias("ref"))
    train_cut = ref.select(F.add_months("ref", -horizon_months).alias("cut"))
    hist = dated.crossJoin(F.broadcast(train_cut))
    train = customer_features(hist, "cut")
    target = (hist.where(F.col("transaction_date") >= F.col("cut")).groupBy("customer_id")
              .agg(F.sum(money("selling_amount")).cast("double").alias("future_revenue")))
    train = (train.join(target, "customer_id", "left")
             .withColumn("label", F.coalesce("future_revenue", F.lit(0.0))))
    train = cut_lineage(_log_features(train, CLV_FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLV_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    now = dated.crossJoin(F.broadcast(ref.select(F.date_add("ref", 1).alias("now"))))
    current = _log_features(customer_features(now, "now"), CLV_FEATURES)
    scored = model.transform(current)
    history = (dated.groupBy("customer_id")
               .agg(F.sum(money("selling_amount")).cast("double").alias("historical_revenue")))
    return (scored.join(history, "customer_id", "left")
            .select("customer_id", "historical_revenue",
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias(f"predicted_revenue_{horizon_months}m")))
