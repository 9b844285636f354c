"""Learned models over the load history: expected load duration and risk of stalling.

Both models are Spark ML pipelines trained on features built with DataFrame
operations, so feature building, training and scoring all run distributed.

Rows are split deterministically by a hash of ``load_id`` (80% train, 20%
holdout). Every row is scored; the holdout rows measure accuracy. A missing
feature value (an unknown request type, say) counts as 0.

Tenant and period effects enter as shrunk mean encodings. The encodings are
computed from training rows only, out of fold for the training rows
themselves, so the model cannot learn a row's label from its own encoding.
The encodings are aggregates per tenant or per (tenant, period), joined back
by key; adaptive execution broadcasts them when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import boundary_diff, epoch_micros, floor_div, ntz
from ledgerlake.session import cut_lineage

HOLDOUT_BUCKETS = 2  # of 10
EARLY_MINUTES = 10
LOCK_LOOKBACK_MINUTES = 60
STALL_GAP_SECONDS = 1800


def split_of(key: str = "load_id") -> Column:
    """'holdout' for a fixed fifth of the keys (by hash), else 'train'."""
    return F.when(F.pmod(F.xxhash64(key), F.lit(10)) < HOLDOUT_BUCKETS, "holdout").otherwise("train")


def profile_count(c: str = "profile_key") -> Column:
    return F.coalesce(F.size(F.split(F.col(c), ",")), F.lit(0)).cast("double")


def shrunk_encoding(df: DataFrame, keys: list[str], label: str, name: str, prior: float, weight: float,
                    train: Column, folds: int = 5) -> DataFrame:
    """Add ``name``: the mean of ``label`` over training rows sharing ``keys``, shrunk toward ``prior``.

    Training rows are dealt into ``folds`` folds by a hash of ``load_id``;
    a training row's encoding uses only the other folds (out-of-fold), so it
    never sees its own label. Other rows use every training row.
    """
    fold = F.pmod(F.xxhash64("load_id", F.lit("fold")), F.lit(folds))
    rows = df.withColumn("_fold", F.when(train, fold))
    by_fold = rows.where(train & F.col(label).isNotNull()).groupBy(*keys, "_fold").agg(
        F.sum(label).alias("_fs"), F.count(F.lit(1)).alias("_fn"))
    totals = by_fold.groupBy(*keys).agg(F.sum("_fs").alias("_s"), F.sum("_fn").alias("_n"))
    joined = rows.join(totals, keys, "left").join(by_fold, [*keys, "_fold"], "left")
    s = F.coalesce(F.col("_s"), F.lit(0.0)) - F.coalesce(F.col("_fs"), F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)) - F.coalesce(F.col("_fn"), F.lit(0))
    return joined.withColumn(name, (s + F.lit(prior * weight)) / (n + F.lit(weight))).drop(
        "_s", "_n", "_fs", "_fn", "_fold")


# ---------------------------------------------------------------------------
# Load duration.

DURATION_FEATURES = ["tenant_mean", "period_mean", "request_type_1", "universe", "log_profiles", "log_size",
                     "window_days"]


def duration_features(headers: DataFrame) -> DataFrame:
    """Per load: the log-duration label (finished loads only) and the inputs known when it starts.

    Size is the load's own summary row count when recorded, else the row
    count of the newest earlier finished load of the same tenant and period.
    """
    seconds = boundary_diff("second", "started_at", "ended_at")
    prior = Window.partitionBy("tenant_id", "period_id").orderBy("started_at", "load_id")
    recorded = F.when(F.col("summary_rows") > 0, F.col("summary_rows"))
    base = headers.select(
        "load_id", "tenant_id", "period_id", "request_type", "is_universe", "state", "started_at", "profile_key",
        "window_from", "window_to",
        F.when(F.col("ended_at").isNotNull() & (F.col("state") != "LOADING"), seconds).alias("actual_seconds"),
        recorded.alias("_recorded"),
    ).withColumn("_size", F.coalesce(F.col("_recorded"), F.last("_recorded", ignorenulls=True).over(
        prior.rowsBetween(Window.unboundedPreceding, -1))))
    return base.select(
        "load_id", "tenant_id", "period_id", "request_type", "state", "started_at", "actual_seconds",
        F.when(F.col("actual_seconds") >= 0, F.log1p(F.col("actual_seconds").cast("double"))).alias("label"),
        (F.col("request_type") == 1).cast("double").alias("request_type_1"),
        F.coalesce(F.col("is_universe").cast("double"), F.lit(0.0)).alias("universe"),
        F.log1p(profile_count()).alias("log_profiles"),
        F.log1p(F.coalesce(F.col("_size"), F.lit(0)).cast("double")).alias("log_size"),
        F.coalesce((boundary_diff("day", "window_from", "window_to")).cast("double"), F.lit(0.0)).alias(
            "window_days"),
        split_of().alias("split"),
    )


def load_duration_model(headers: DataFrame, slow_quantile: float = 0.9) -> DataFrame:
    """Predicted seconds for every load, its actual seconds when finished, and a slow-load warning.

    ``slow`` marks a load whose prediction reaches the ``slow_quantile`` of
    finished training durations.
    """
    feats = duration_features(headers)
    train = F.col("split") == "train"
    summary = feats.where(train & F.col("label").isNotNull()).agg(
        F.avg("label").alias("g"), F.percentile_approx("actual_seconds", slow_quantile).alias("slow")).first()
    prior, slow = float(summary.g or 0.0), float(summary.slow or 0.0)
    feats = shrunk_encoding(feats, ["tenant_id"], "label", "tenant_mean", prior, 10.0, train)
    feats = shrunk_encoding(feats, ["tenant_id", "period_id"], "label", "period_mean", prior, 5.0, train)
    feats = cut_lineage(feats.fillna(0.0, subset=DURATION_FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=DURATION_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_pred", regParam=0.01,
                         elasticNetParam=0.0),
    ])
    model = pipeline.fit(feats.where(train & F.col("label").isNotNull()))
    scored = model.transform(feats)
    predicted = F.expm1(F.col("log_pred"))
    return scored.select(
        "load_id", "tenant_id", "period_id", "request_type", "state", "started_at", "actual_seconds",
        predicted.alias("predicted_seconds"),
        (predicted >= F.lit(slow)).alias("slow"),
        F.when(F.col("label").isNull(), "score").otherwise(F.col("split")).alias("split"),
    )


def duration_accuracy(predictions: DataFrame) -> DataFrame:
    """Holdout error in log seconds of the model and of the training mean, and the holdout R squared."""
    y = F.log1p(F.col("actual_seconds").cast("double"))
    p = F.log1p(F.col("predicted_seconds"))
    mean = predictions.where(F.col("split") == "train").agg(F.avg(y)).first()[0]
    held = predictions.where(F.col("split") == "holdout")
    return held.agg(
        F.sqrt(F.avg((y - p) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((y - F.lit(mean)) ** 2)).alias("rmse_mean"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("r2", 1 - (F.col("rmse_model") / F.col("rmse_mean")) ** 2)


# ---------------------------------------------------------------------------
# Stall risk.

STALL_FEATURES = ["early_events", "early_attempts", "early_stages", "early_max_gap", "lock_waits",
                  "tenant_stall_rate", "request_type_1", "universe", "log_profiles"]


def stalled_label(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Finished loads with ``stalled`` = failed, or silent for ``STALL_GAP_SECONDS`` at some point."""
    gap = boundary_diff("second", F.lag("logged_at").over(Window.partitionBy("load_id").orderBy("log_id")),
                        "logged_at")
    gaps = events.where(F.col("load_id").isNotNull()).select("load_id", gap.alias("gap")).groupBy("load_id").agg(
        F.max("gap").alias("max_gap"))
    finished = headers.where(F.col("state").isin("COMPLETE", "FAILED")).select("load_id", "state")
    return finished.join(gaps, "load_id", "left").select(
        "load_id",
        ((F.col("state") == "FAILED") | (F.coalesce(F.col("max_gap"), F.lit(0)) >= STALL_GAP_SECONDS))
        .cast("double").alias("label"))


def early_activity(headers: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per load, what its log shows in its first ``EARLY_MINUTES`` (or until ``as_of``)."""
    until = F.least(F.timestamp_add("MINUTE", F.lit(EARLY_MINUTES), F.col("started_at")), ntz(as_of))
    spans = headers.select("load_id", "started_at", until.alias("_until"))
    early = events.where(F.col("load_id").isNotNull()).join(spans, "load_id").where(
        (F.col("logged_at") >= F.col("started_at")) & (F.col("logged_at") <= F.col("_until")))
    gap = boundary_diff("second", F.lag("logged_at").over(Window.partitionBy("load_id").orderBy("log_id")),
                        "logged_at")
    return early.select("load_id", "stage", gap.alias("gap")).groupBy("load_id").agg(
        F.count(F.lit(1)).cast("double").alias("early_events"),
        F.count_if(F.col("stage") == "ATTEMPT_START").cast("double").alias("early_attempts"),
        F.count_distinct("stage").cast("double").alias("early_stages"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("double").alias("early_max_gap"),
    )


def lock_pressure(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Per load, its tenant's lock waits from an hour before its start to the end of its early window.

    Lock waits are tenant-level rows. Each is copied to the (at most three)
    hour buckets of load starts it can concern, and loads join on (tenant,
    hour), so a busy tenant never pairs every load with every lock wait.
    """
    hour = 3_600_000_000
    locks = events.where(F.col("stage") == "LOCK_WAIT").select("tenant_id", F.col("logged_at").alias("lock_at"))
    first = floor_div(epoch_micros(F.timestamp_add("MINUTE", F.lit(-EARLY_MINUTES), F.col("lock_at"))), hour)
    last = floor_div(epoch_micros(F.timestamp_add("MINUTE", F.lit(LOCK_LOOKBACK_MINUTES), F.col("lock_at"))), hour)
    bucketed = locks.select("tenant_id", "lock_at", F.explode(F.sequence(first, last)).alias("bucket"))
    starts = headers.select("load_id", "tenant_id", "started_at",
                            floor_div(epoch_micros("started_at"), hour).alias("bucket"))
    near = starts.join(bucketed, ["tenant_id", "bucket"]).where(
        (F.col("lock_at") >= F.timestamp_add("MINUTE", F.lit(-LOCK_LOOKBACK_MINUTES), F.col("started_at")))
        & (F.col("lock_at") <= F.timestamp_add("MINUTE", F.lit(EARLY_MINUTES), F.col("started_at"))))
    return near.groupBy("load_id").agg(F.count(F.lit(1)).cast("double").alias("lock_waits"))


def stall_features(headers: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    labels = stalled_label(headers, events)
    base = headers.select(
        "load_id", "tenant_id", "period_id", "state", "started_at",
        (F.col("request_type") == 1).cast("double").alias("request_type_1"),
        F.coalesce(F.col("is_universe").cast("double"), F.lit(0.0)).alias("universe"),
        F.log1p(profile_count()).alias("log_profiles"),
        split_of().alias("split"),
    )
    feats = (
        base.join(labels, "load_id", "left")
        .join(early_activity(headers, events, as_of), "load_id", "left")
        .join(lock_pressure(headers, events), "load_id", "left")
        .fillna(0.0, subset=["early_events", "early_attempts", "early_stages", "early_max_gap", "lock_waits"])
    )
    return feats


def stall_risk_model(headers: DataFrame, events: DataFrame, as_of: dt.datetime,
                     include_history: bool = False) -> DataFrame:
    """Risk of stalling for every load still loading, from a model fit on finished loads.

    ``risk`` is the predicted probability that the load fails or goes silent
    for half an hour. ``include_history`` also returns the scored finished loads with their
    label, for measuring accuracy.
    """
    feats = stall_features(headers, events, as_of)
    train = (F.col("split") == "train") & F.col("label").isNotNull()
    prior = feats.where(train).agg(F.avg("label")).first()[0] or 0.0
    feats = cut_lineage(shrunk_encoding(feats, ["tenant_id"], "label", "tenant_stall_rate", float(prior), 10.0,
                                        F.col("split") == "train").fillna(0.0, subset=STALL_FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=STALL_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(feats.where(train))
    scored = model.transform(feats).withColumn("risk", vector_to_array("probability")[1])
    cols = ["load_id", "tenant_id", "period_id", "started_at", "risk", *STALL_FEATURES]
    if include_history:
        return scored.select(*cols, "label", "split", "state")
    return scored.where(F.col("state") == "LOADING").select(*cols)


def stall_accuracy(history: DataFrame) -> DataFrame:
    """Holdout area under the ROC curve of the stall risk, and the holdout stall rate."""
    held = history.where((F.col("split") == "holdout") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    return held.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("stall_rate")).withColumn(
        "auc", F.lit(auc))
