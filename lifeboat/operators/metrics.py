"""Exact quality metrics of scored rows, per group of rows.

A scored row carries ``label`` (0/1), ``prediction`` (0/1) and
``probability`` (of class 1). Every metric here is computed per group keys
(for example a served model version) or over all rows when no key is given.

Confusion counts are one map-side combined aggregation. The exact ROC AUC
first collapses rows to one row per distinct score, then ranks scores in two
levels: running totals over score buckets (a bounded table per group) and a
running sum within each (group, bucket). Buckets are equally wide in log odds,
so scores crowded near 0 or 1 are told apart too. No group, however large, is
ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]

# Acceptance thresholds per environment preset.
THRESHOLD_PRESETS = {
    "dev": {"accuracy": 0.70, "precision": 0.65, "recall": 0.60, "f1_score": 0.65, "roc_auc": 0.75},
    "staging": {"accuracy": 0.75, "precision": 0.70, "recall": 0.65, "f1_score": 0.70, "roc_auc": 0.80},
    "prod": {"accuracy": 0.80, "precision": 0.75, "recall": 0.70, "f1_score": 0.75, "roc_auc": 0.85},
}

BINNED_AUC_BUCKETS = 10_000


def thresholds_for(preset: str | Mapping[str, float]) -> dict[str, float]:
    """Thresholds of a named preset, or the given mapping itself."""
    if isinstance(preset, str):
        if preset not in THRESHOLD_PRESETS:
            raise ValueError(f"unknown threshold preset {preset!r}; use one of {sorted(THRESHOLD_PRESETS)}")
        return dict(THRESHOLD_PRESETS[preset])
    return dict(preset)


def evaluable(scored: DataFrame, status_col: str | None = "status") -> DataFrame:
    """Rows usable for metrics: status ok (when present), label, prediction and a real probability."""
    cond = F.col("label").isNotNull() & F.col("prediction").isNotNull() & F.col("probability").isNotNull() \
        & ~F.isnan(F.col("probability"))
    if status_col and status_col in scored.columns:
        cond = cond & (F.col(status_col) == F.lit("ok"))
    return scored.where(cond)


def _tally(cond: Column | None, weight: str | None) -> Column:
    """Rows meeting ``cond`` (all rows when None), or the sum of their weights."""
    if weight is None:
        return F.count_if(cond) if cond is not None else F.count(F.lit(1))
    w = F.col(weight) if cond is None else F.when(cond, F.col(weight))
    return F.coalesce(F.sum(w), F.lit(0)).cast("bigint")


def confusion_counts(rows: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """tp, fp, fn, tn and n per group of evaluable rows (``weight``: rows stand for that many requests)."""
    label, pred = F.col("label"), F.col("prediction")
    return rows.groupBy(*keys).agg(
        _tally((label == 1) & (pred == 1), weight).alias("tp"),
        _tally((label == 0) & (pred == 1), weight).alias("fp"),
        _tally((label == 1) & (pred == 0), weight).alias("fn"),
        _tally((label == 0) & (pred == 0), weight).alias("tn"),
        _tally(None, weight).alias("n"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def accuracy_expr() -> Column:
    return (F.col("tp") + F.col("tn")).cast("double") / F.col("n").cast("double")


def precision_expr() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_expr() -> Column:
    return _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def classification_metrics(rows: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """accuracy, precision, recall and f1_score per group (0 where undefined)."""
    return confusion_counts(rows, keys, weight).select(
        *keys, accuracy_expr().alias("accuracy"), precision_expr().alias("precision"),
        recall_expr().alias("recall"), f1_expr().alias("f1_score"),
    )


def _score_bucket(buckets: int) -> Column:
    p = F.col("probability")
    return F.least(F.greatest(F.floor(p * buckets), F.lit(-1)), F.lit(buckets + 1)).cast("int")


def _below_window(keys: Sequence[str], extra: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*keys, *extra).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _odds_bucket() -> Column:
    """A bucket that never falls as the probability rises: 1/256 of log odds wide, at most some 20,000 in all.

    It is never null: a join on a nullable bucket would test it on one side first, which would score rows again.
    """
    p = F.col("probability")
    bucket = F.when(p <= 0, -100_000).when(p >= 1, 100_000).otherwise(F.floor(F.log(p / (1 - p)) * 256)).cast("int")
    return F.coalesce(bucket, F.lit(-100_001))


def ranked_scores(rows: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """One row per group and distinct probability: how many positive and negative rows have it, score lower, and are in the group.

    Columns: keys, probability, p, n, p_below, n_below, p_all, n_all.
    """
    keys = list(keys)
    label = F.col("label")
    scores = rows.groupBy(*keys, "probability").agg(
        _tally(label == 1, weight).alias("p"), _tally(label == 0, weight).alias("n"),
    ).withColumn("_bucket", _odds_bucket())
    # Both branches read the same per-score counts, so Spark computes them once and reuses the exchange.
    group = Window.partitionBy(*keys)
    before = _below_window(keys, [], "_bucket")
    buckets = scores.groupBy(*keys, "_bucket").agg(F.sum("p").alias("_p"), F.sum("n").alias("_n")).select(
        *keys, "_bucket", F.sum("_p").over(before).alias("_p_before"), F.sum("_n").over(before).alias("_n_before"),
        F.sum("_p").over(group).alias("p_all"), F.sum("_n").over(group).alias("n_all"))
    within = _below_window(keys, ["_bucket"], "probability")

    def below(c: str) -> Column:
        return (F.coalesce(F.col(f"_{c}_before"), F.lit(0)) + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below")

    return scores.join(buckets, [*keys, "_bucket"]).select(*keys, "probability", "p", "n", below("p"), below("n"), "p_all", "n_all")


def roc_auc(rows: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Null when a group has no positive or no negative row. Pair counts are
    summed as exact decimals, so the value does not depend on row order.
    """
    dec = "decimal(38,0)"
    twice_pairs = F.col("p").cast(dec) * (2 * F.col("n_below") + F.col("n")).cast(dec)
    return ranked_scores(rows, keys, weight).groupBy(*keys).agg(
        # Totals of the buckets, not sums of p and n: so both sides of the join read the same counts, and rows are scored once.
        F.sum(twice_pairs).alias("_num"), F.max("p_all").alias("_p"), F.max("n_all").alias("_n"),
    ).select(
        *keys,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num").cast("double") / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")))
        .alias("roc_auc"),
    )


def best_threshold(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The cutoff with the highest class-1 F1 of each group that has a positive row, and what it gains.

    A row counts as predicted 1 when its probability is the cutoff or more. Every distinct probability is tried; of
    equally good ones the largest wins. Columns: keys, threshold, precision, recall, f1_score, and default_f1, the F1 of
    predicting 1 above 0.5.
    """
    keys = list(keys)
    at = {"tp": F.col("p_all") - F.col("p_below"), "fp": F.col("n_all") - F.col("n_below"), "fn": F.col("p_below")}
    tried = ranked_scores(rows, keys).where("p_all > 0").withColumns(at).select(
        *keys, "probability", "p", "n", "p_all", precision_expr().alias("precision"), recall_expr().alias("recall"), f1_expr().alias("f1_score"))
    above = F.col("probability") > 0.5
    best = tried.groupBy(*keys).agg(
        F.max(F.struct("f1_score", "probability", "precision", "recall")).alias("_best"), F.first("p_all").alias("_p"),
        F.coalesce(F.sum(F.when(above, F.col("p"))), F.lit(0)).alias("tp"), F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).alias("fp"))
    return best.withColumn("fn", F.col("_p") - F.col("tp")).select(
        *keys, F.col("_best.probability").alias("threshold"), "_best.precision", "_best.recall", "_best.f1_score", f1_expr().alias("default_f1"))


def roc_auc_binned(rows: DataFrame, keys: Sequence[str] = (), buckets: int = BINNED_AUC_BUCKETS) -> DataFrame:
    """ROC AUC from score buckets: one aggregation and a running sum over the buckets.

    Scores sharing a bucket count as tied, so the error is at most half the
    share of (positive, negative) pairs that share a bucket; with the default
    10,000 buckets scores that differ by 1e-4 or more are never merged. Also
    returns ``n``, the exact row count of the group.
    """
    keys = list(keys)
    label = F.col("label")
    per_bucket = rows.withColumn("bucket", _score_bucket(buckets)).groupBy(*keys, "bucket").agg(
        F.count_if(label == 1).alias("p"), F.count_if(label == 0).alias("n"), F.count(F.lit(1)).alias("rows"),
    )
    per_bucket = per_bucket.withColumn(
        "below", F.coalesce(F.sum("n").over(_below_window(keys, [], "bucket")), F.lit(0)))
    dec = "decimal(38,0)"
    twice_pairs = F.col("p").cast(dec) * (2 * F.col("below") + F.col("n")).cast(dec)
    return per_bucket.groupBy(*keys).agg(
        F.sum("rows").alias("n"), F.sum(twice_pairs).alias("_num"), F.sum("p").alias("_p"), F.sum("n").alias("_n"),
    ).select(
        *keys, "n",
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num").cast("double") / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")))
        .alias("roc_auc_approx"),
    )


def metric_table(rows: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """The five metrics per group, wide: keys, accuracy, precision, recall, f1_score, roc_auc."""
    keys = list(keys)
    if not keys:
        tagged = rows.withColumn("_all", F.lit(0))
        return metric_table(tagged, ["_all"], weight).drop("_all")
    # Both sides read the same counts, so that rows are scored once.
    counts = rows.groupBy(*keys, "label", "prediction", "probability").agg(_tally(None, weight).alias("_rows"))
    return classification_metrics(counts, keys, "_rows").join(roc_auc(counts, keys, "_rows"), keys, "left")


def to_long(wide: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Wide metric columns to ``(metric, value)`` rows, in the project's metric order."""
    return wide.unpivot(list(keys), METRICS, "metric", "value")


def metric_report(rows: DataFrame, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """The five metrics per group in long form: keys, metric, value."""
    return to_long(metric_table(rows, keys, weight), keys)


def gate(report: DataFrame, thresholds: Mapping[str, float], keys: Sequence[str] = ()) -> DataFrame:
    """Compare long-form metrics with thresholds.

    A metric passes when its unrounded value is at least its threshold; a null
    or NaN value, or a metric without threshold, fails. ``all_passed`` is true
    only when every metric of the group passes. Every metric is reported.
    """
    keys = list(keys)
    tmap = F.create_map(*[x for m, t in thresholds.items() for x in (F.lit(m), F.lit(float(t)))])
    value = F.col("value")
    checked = report.withColumn("threshold", F.element_at(tmap, F.col("metric"))).withColumn(
        "passed",
        F.coalesce(value.isNotNull() & ~F.isnan(value) & F.col("threshold").isNotNull() & (value >= F.col("threshold")),
                   F.lit(False)),
    )
    w = Window.partitionBy(*keys)
    return checked.withColumn("all_passed", F.min(F.col("passed").cast("int")).over(w) == 1)


def calibration(rows: DataFrame, keys: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Per group and equal-width probability bin: rows, mean probability and observed positive rate.

    Bin b holds probabilities in [b / bins, (b + 1) / bins); a probability of
    exactly 1 falls in the last bin. A well calibrated model has a mean
    probability close to the positive rate in every bin.
    """
    p = F.col("probability")
    b = F.least(F.greatest(F.floor(p * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return rows.groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_probability"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"))


def latency_percentiles(requests: DataFrame, keys: Sequence[str], percents: Mapping[str, int]) -> DataFrame:
    """Per group: n_requests, n_failed (status other than 'ok'), failure_rate, and exact percentiles of the ok requests' latency.

    ``percents`` names each percentile column. A percentile is the least latency that at least so many percent of the ok
    requests don't exceed, null without any. Only counts of distinct latencies are ordered, never the requests themselves.
    """
    keys = list(keys)
    ok = F.col("status").eqNullSafe("ok")
    counts = requests.groupBy(*keys, ok.alias("_ok"), F.when(ok, F.col("latency_ms")).alias("_ms")).agg(F.count(F.lit(1)).alias("_n"))
    timed = F.when(F.col("_ms").isNotNull(), F.col("_n"))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(F.col("_ms").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_up_to": F.sum(timed).over(up_to), "_timed": F.sum(timed).over(group)})
    failed = F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0))
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n_requests"), failed.alias("n_failed"), (failed / F.sum("_n")).alias("failure_rate"),
        *[F.min(F.when(F.col("_up_to") * 100 >= F.col("_timed") * percent, F.col("_ms"))).alias(name) for name, percent in percents.items()])
