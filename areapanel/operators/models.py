"""Scaling, clustering and the ridge trend.

* The z-score of each area total uses the sample standard deviation, taken
  as scalar aggregates over the totals.
* Areas are clustered with MLlib k-means on that one scaled feature, with a
  fixed seed and a fixed input layout so labels repeat run to run; clusters
  are then renumbered by ascending centre.
* The ridge trend (L2 penalty 0.3, features and label standardised, with
  intercept) has a closed form in one feature, so it is fitted as one
  aggregation -- per group when a group column is given -- rather than one
  MLlib fit per group in a driver loop.  :func:`ridge_fit_mllib` fits the
  same line with MLlib's ``LinearRegression`` for a model object.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.session import materialize

REG_PARAM = 0.3
CLUSTERS = 5
SEED = 20140101
# Fixed layout of the k-means input, so sampling in k-means|| sees the same partitions each run.
KMEANS_PARTITIONS = 8
# Fits tried, with consecutive seeds, until no cluster is empty.
RESTARTS = 5


def standard_scale(totals: DataFrame, value: str = "total_crimes", out: str = "scaled") -> DataFrame:
    """``(value - mean) / s`` with the sample standard deviation ``s`` over all rows.

    0 when ``s`` is 0 or undefined (fewer than two rows), as MLlib's
    ``StandardScaler(withMean=True, withStd=True)`` does for a constant column.
    """
    totals = materialize(totals)
    mean = totals.agg(F.avg(value)).scalar()
    sd = totals.agg(F.stddev_samp(value)).scalar()
    scaled = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(value) - mean) / sd)
    return totals.withColumn(out, scaled)


def assemble_features(df: DataFrame, columns: list[str], out: str = "_features") -> DataFrame:
    """Pack numeric columns into one ML vector column; a null input fails the job."""
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def _features(df: DataFrame, column: str, out: str) -> DataFrame:
    return assemble_features(df, [column], out)


def standard_scale_mllib(totals: DataFrame, value: str = "total_crimes", out: str = "scaled") -> DataFrame:
    """The same z-score through MLlib: ``VectorAssembler`` then ``StandardScaler(withMean, withStd)``."""
    vec = _features(totals, value, "_scale_in")
    model = StandardScaler(inputCol="_scale_in", outputCol="_scale_out", withMean=True, withStd=True).fit(vec)
    return model.transform(vec).withColumn(out, vector_to_array("_scale_out")[0]).drop("_scale_in", "_scale_out")


def kmeans_fit(scaled: DataFrame, feature: str = "scaled", k: int = CLUSTERS, seed: int = SEED,
               max_iter: int = 100, key: str = "state") -> KMeansModel:
    """Fit MLlib k-means on one feature, input laid out by ``key`` so the fit repeats run to run."""
    laid_out = scaled.repartition(KMEANS_PARTITIONS, key).sortWithinPartitions(key)
    vec = _features(laid_out, feature, "_kmeans_features")
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_kmeans_features",
                  predictionCol="_raw_cluster", initMode="k-means||").fit(vec)


def kmeans_assign(df: DataFrame, model: KMeansModel, feature: str = "scaled", out: str = "_raw_cluster") -> DataFrame:
    """Add the id of the nearest centre of a fitted model."""
    vec = _features(df, feature, "_kmeans_features")
    return model.transform(vec).drop("_kmeans_features").withColumnRenamed("_raw_cluster", out)


def kmeans_clusters(scaled: DataFrame, key: str = "state", feature: str = "scaled", k: int = CLUSTERS,
                    seed: int = SEED, out: str = "cluster", max_iter: int = 100) -> DataFrame:
    """Cluster rows on one feature with MLlib k-means; clusters numbered by ascending centre.

    ``k`` is capped at the number of distinct feature values.  Should a fit
    leave a centre without points, the fit is repeated with the next seed (a
    fixed sequence, so runs still repeat) until every cluster is non-empty.  Iterations run until no centre moves (tolerance 0), which
    makes the result a k-means local optimum: each row lies nearest its own
    cluster's mean.  The input is laid out by key before fitting, so neither
    input partitioning nor row order changes the labels for a given seed.
    """
    distinct_values = scaled.select(feature).distinct().count()
    k_eff = max(1, min(k, distinct_values))
    for attempt in range(RESTARTS):
        model = kmeans_fit(scaled, feature, k_eff, seed + attempt, max_iter, key)
        assigned = materialize(kmeans_assign(scaled, model, feature, "_raw_cluster"))
        if assigned.select("_raw_cluster").distinct().count() == k_eff:
            break
    else:
        raise RuntimeError(f"k-means left one of {k_eff} clusters empty for {RESTARTS} seeds")
    return renumber_by_centre(assigned, "_raw_cluster", feature, out)


def renumber_by_centre(assigned: DataFrame, raw: str, feature: str, out: str = "cluster") -> DataFrame:
    """Replace arbitrary cluster ids by 0..k-1 in ascending order of cluster mean."""
    centres = assigned.groupBy(raw).agg(F.avg(feature).alias("_centre"))
    numbered = centres.select(
        raw, (F.row_number().over(Window.orderBy("_centre", raw)) - 1).cast("int").alias(out))
    return assigned.join(F.broadcast(numbered), raw).drop(raw)


def kmeans_default_labels(totals: DataFrame, value: str = "total_crimes", k: int = CLUSTERS,
                          out: str = "cluster") -> DataFrame:
    """Assemble, scale with MLlib's ``StandardScaler`` and cluster with k-means at its defaults.

    No seed is set (20 iterations, tolerance 1e-4): the default seed comes
    from the estimator's class name through Python's string hashing, so labels
    follow ``PYTHONHASHSEED`` and the input partitioning, and are not renumbered.
    Returns the totals with ``scaled`` and ``cluster``.
    """
    vec = _features(totals, value, "features")
    scaled = StandardScaler(inputCol="features", outputCol="scaledFeatures", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, featuresCol="scaledFeatures", predictionCol=out).fit(scaled)
    return (model.transform(scaled).withColumn("scaled", vector_to_array("scaledFeatures")[0])
            .drop("features", "scaledFeatures"))


def cluster_profiles(clustered: DataFrame, cluster: str = "cluster", total: str = "total_crimes",
                     feature: str = "scaled") -> DataFrame:
    """Per cluster: number of areas, total range and centre (mean scaled value)."""
    return clustered.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
        F.avg(feature).alias("centre"),
    )


def ridge_slope(x: str, y: str, reg_param: float) -> Column:
    """Slope of ridge regression in one standardised feature, with intercept.

    Minimising ``1/(2n) * sum(r^2) + reg/2 * w_std^2`` on standardised x and y
    gives ``slope = cov(x, y) / (var(x) * (1 + reg / sd(y)))`` with population
    moments; a constant x or y gives slope 0.
    """
    var_x = F.var_pop(x)
    sd_y = F.stddev_pop(y)
    return F.when((var_x == 0) | (sd_y == 0), F.lit(0.0)).otherwise(
        F.covar_pop(x, y) / (var_x * (F.lit(1.0) + F.lit(reg_param) / sd_y)))


def ridge_lines(train: DataFrame, x: str = "year", y: str = "total_crimes", by: list[str] | None = None,
                reg_param: float = REG_PARAM, with_means: bool = False) -> DataFrame:
    """Fit one ridge line per group of ``by`` (one pooled line when ``by`` is empty).

    Returns ``(*by, slope, intercept, n_train)``, plus ``mean_x`` and
    ``mean_y`` with ``with_means``.  Spark's moment aggregates
    update running co-moments, so large years lose no precision; each task
    sends one partial state per group, then one row per group is finished.
    """
    by = by or []
    typed = train.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    fitted = typed.groupBy(*by).agg(
        ridge_slope("_x", "_y", reg_param).alias("slope"),
        F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        F.count(F.lit(1)).alias("n_train"))
    means = [F.col("_mx").alias("mean_x"), F.col("_my").alias("mean_y")] if with_means else []
    return fitted.select(*by, "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
                         "n_train", *means)


def require_training_rows(line: DataFrame) -> DataFrame:
    """Fail the job when a line was fitted on no rows, instead of returning nulls."""
    failure = F.raise_error(F.lit("ridge trend: empty training set"))
    return line.withColumns({c: F.when(F.col("n_train") == 0, failure).otherwise(F.col(c))
                             for c in ("slope", "intercept", "n_train")})


def pooled_ridge_line(train: DataFrame, x: str = "year", y: str = "total_crimes",
                      reg_param: float = REG_PARAM) -> DataFrame:
    """The pooled line over all training rows: ``(slope, intercept, n_train)``; empty input fails."""
    return require_training_rows(ridge_lines(train, x, y, None, reg_param))


def ridge_fit(train: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """Fit the pooled ridge line of total against year: ``(slope, intercept, n_train)``."""
    return pooled_ridge_line(train, "year", "total_crimes", reg_param)


def forecast(lines: DataFrame, first: int = 2015, last: int = 2020, by: list[str] | None = None) -> DataFrame:
    """``prediction = intercept + slope * year`` for every line and each year ``first..last``.

    The years are generated next to each line (``explode(sequence(...))``),
    so no join is needed; negative predictions stay.
    """
    by = by or []
    return (lines.select(*by, "slope", "intercept", "n_train",
                         F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
            .select(*by, F.col("year").cast("int").alias("year"),
                    (F.col("intercept") + F.col("slope") * F.col("year")).alias("prediction"),
                    "n_train"))


def actual_and_predicted(panel: DataFrame, forecast_rows: DataFrame, area: str = "state",
                         total: str = "total_crimes") -> DataFrame:
    """History as ``(area, year, actual, predicted = actual)`` plus forecast rows with null area and actual."""
    history = panel.select(area, "year", F.col(total).alias("actual"), F.col(total).alias("predicted"))
    future = forecast_rows.select(F.lit(None).cast("string").alias(area), "year",
                                  F.lit(None).cast("double").alias("actual"), F.col("prediction").alias("predicted"))
    return history.unionByName(future)


def ridge_fit_mllib(train: DataFrame, x: str = "year", y: str = "total_crimes",
                    reg_param: float = REG_PARAM) -> LinearRegressionModel:
    """MLlib's ``LinearRegression(regParam=0.3)`` on the centred year, as a model object."""
    vec = _features(train.select((F.col(x).cast("double") - F.lit(2000.0)).alias("_x"),
                                 F.col(y).cast("double").alias("_y")), "_x", "_year_features")
    return LinearRegression(featuresCol="_year_features", labelCol="_y", regParam=reg_param,
                            maxIter=10).fit(vec)
