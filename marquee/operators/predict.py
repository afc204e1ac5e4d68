"""Revenue prediction from catalogue attributes.

A linear model on log-scaled money, votes and popularity plus rating,
runtime, year, credit sizes, genre count and franchise membership, fitted
with Spark ML (normal equations computed in one distributed pass).  Rows are
split into training and held-out sets by a hash of the film id, so every copy
of a film lands on the same side and the split does not depend on
partitioning.  The model predicts log(1 + revenue in millions).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.quantiles import interpolated_quantiles
from marquee.session import new_run_dir

FEATURES = ("log_budget", "budget_known", "log_votes", "log_popularity", "rating", "runtime_min",
            "year", "cast_n", "crew_n", "genre_n", "franchise")


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def revenue_features(m: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Model inputs per catalogue row: features, the label (when revenue is known) and the split."""
    bucket = F.pmod(F.xxhash64(F.col("id")), F.lit(1000))
    return m.select(
        "id", "title", "revenue_musd", "budget_musd",
        _log1p(F.col("budget_musd")).alias("log_budget"),
        F.col("budget_musd").isNotNull().cast("double").alias("budget_known"),
        _log1p(F.col("vote_count")).alias("log_votes"),
        _log1p(F.col("popularity")).alias("log_popularity"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("runtime_min"),
        F.coalesce(F.col("release_year").cast("double"), F.lit(2000.0)).alias("year"),
        F.coalesce(F.col("cast_size").cast("double"), F.lit(0.0)).alias("cast_n"),
        F.coalesce(F.col("crew_size").cast("double"), F.lit(0.0)).alias("crew_n"),
        F.when(F.coalesce("genres", F.lit("")) == "", F.lit(0.0))
        .otherwise(F.size(F.split(F.col("genres"), "\\|")).cast("double")).alias("genre_n"),
        F.col("belongs_to_collection").isNotNull().cast("double").alias("franchise"),
        F.when(F.col("revenue_musd") > 0, F.log1p(F.col("revenue_musd"))).alias("label"),
        F.when(bucket < F.lit(int(holdout_fraction * 1000)), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def _fit(rows: DataFrame, reg: float) -> LinearRegressionModel | None:
    """The model learned from the rows with a label; None when there are none."""
    train = rows.filter(F.col("label").isNotNull())
    if train.isEmpty():
        return None
    return LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, solver="normal").fit(train)


def _predicted(rows: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add `predicted_revenue_musd`, NULL without a model."""
    if model is None:
        return rows.withColumn("predicted_revenue_musd", F.lit(None).cast("double"))
    return model.transform(rows).withColumn("predicted_revenue_musd", F.expm1("prediction")).drop("prediction")


def predict_revenue(m: DataFrame, holdout_fraction: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Fit on the training rows with known revenue and predict every row.

    Returns id, title, split, revenue_musd (actual, may be NULL) and
    predicted_revenue_musd, which is NULL where no training row has a revenue.
    """
    feats = _assembled(revenue_features(m, holdout_fraction))
    model = _fit(feats.filter(F.col("split") == "train"), reg)
    return _predicted(feats, model).select("id", "title", "split", "revenue_musd", "predicted_revenue_musd")


def fold_weights(known: DataFrame, folds: int, reg: float) -> dict[int, list[float]]:
    """For each fold the intercept and weights learned from all other folds, as `LinearRegression` finds them.

    One pass sums the products of all columns per fold; a model needs the total
    less its own fold.  Folds that no other row with a label can teach are left out."""
    columns = [F.lit(1.0), *map(F.col, FEATURES), F.col("label")]
    size = len(columns)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    rows = known.filter("label IS NOT NULL").groupBy("fold").agg(
        *(F.sum(columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in upper)).collect()
    sums = np.zeros((folds, size, size))
    for row in rows:
        for i, j in upper:
            sums[row["fold"], i, j] = sums[row["fold"], j, i] = row[f"s{i}_{j}"]
    found = {}
    for k in range(folds):
        products = np.delete(sums, k, axis=0).sum(axis=0)
        if products[0, 0] < 1:
            continue
        mean = products[0] / products[0, 0]
        spread = products / products[0, 0] - np.outer(mean, mean)
        deviation = np.sqrt(np.maximum(np.diag(spread), 0))
        varied = np.flatnonzero(deviation[:-1] > 1e-6)
        weights = np.zeros(size - 1)
        if deviation[-1] > 1e-6 and len(varied):
            scaled = spread[np.ix_(varied, varied)] / np.outer(deviation[varied], deviation[varied])
            scaled += reg / deviation[-1] * np.eye(len(varied))
            weights[varied] = np.linalg.solve(scaled, spread[varied, -1] / deviation[varied]) / deviation[varied]
        weights[0] = mean[-1] - weights[1:] @ mean[1:-1]
        found[k] = weights.tolist()
    return found


def revenue_model_quality(films: DataFrame, folds: int = 5, reg: float = 0.01) -> DataFrame:
    """Error of the revenue model on films it has not seen, by budget band.

    `films` has one row per film; those with known revenue are split into
    `folds` parts by a hash of the id, and each part is predicted by a model
    learned from the others.  Returns band (`unknown`, `under_10`, `10_to_100`
    or `100_up` million dollars), films, mean_revenue_musd, mae_musd (mean
    absolute error) and baseline_mae_musd, the error of always predicting the
    median revenue.  mae_musd skips films that no other film can predict.
    """
    spark = films.sparkSession
    path = new_run_dir(spark, "revenue-features")  # read for the fit, the median and the predictions, so stored once
    fold = F.pmod(F.xxhash64("id"), F.lit(folds))
    revenue_features(films.filter(F.col("revenue_musd").isNotNull())).withColumn("fold", fold).write.parquet(path)
    known = spark.read.parquet(path)
    predicted = F.lit(None).cast("double")
    for k, (intercept, *weights) in fold_weights(known, folds, reg).items():
        line = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)), F.lit(intercept))
        predicted = F.when(F.col("fold") == k, F.expm1(line)).otherwise(predicted)
    scored = known.select("budget_musd", "revenue_musd", predicted.alias("predicted_revenue_musd"))
    median = interpolated_quantiles(known, "revenue_musd", (0.5,)).select(F.col("_q0_5").alias("_median"))
    budget, revenue = F.col("budget_musd"), F.col("revenue_musd")
    band = (F.when(budget.isNull(), "unknown").when(budget < 10, "under_10")
            .when(budget < 100, "10_to_100").otherwise("100_up"))
    return (scored.withColumn("_one", F.lit(1)).join(F.broadcast(median.withColumn("_one", F.lit(1))), "_one")
            .groupBy(band.alias("band")).agg(
                F.count(F.lit(1)).alias("films"),
                F.avg(revenue).alias("mean_revenue_musd"),
                F.avg(F.abs(F.col("predicted_revenue_musd") - revenue)).alias("mae_musd"),
                F.avg(F.abs(F.col("_median") - revenue)).alias("baseline_mae_musd")))


def holdout_r2(predictions: DataFrame) -> DataFrame:
    """R^2 of log revenue on the held-out rows with known revenue (1 is perfect, 0 is the mean)."""
    rows = predictions.filter((F.col("split") == "test") & (F.col("revenue_musd") > 0))
    y = F.log1p(F.col("revenue_musd"))
    p = F.log1p(F.greatest(F.col("predicted_revenue_musd"), F.lit(-0.999999)))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
                     F.var_pop(y).alias("var"))
    return stats.select("n", (F.lit(1.0) - F.col("sse") / (F.col("n") * F.col("var"))).alias("r2"))
