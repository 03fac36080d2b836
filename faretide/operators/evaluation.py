"""Evaluate Buy/Wait predictions and scores against the label. Wait is the positive class.

Curves and AUC are exact: scores are counted per distinct value, not approximated by binning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from faretide.functions.numeric import divide_or_zero
from faretide.operators.features import DROP, LABEL, has_price_drop
from faretide.operators.joins import join_null_safe
from faretide.operators.running import with_running
from faretide.operators.skew import apply_by_group_size
from faretide.scratch import materialize

BUY, WAIT = "Buy", "Wait"

# The seasonal-naive baseline predicts that the price returns to its trailing seven-day minimum.
RECENT_LOW = {"recent_low": (-6, 0)}

# Number of score bands between 0 and 1 used by `roc_auc`. Affects performance only, not the result.
_BANDS = 2**14


def baseline_calls(drop_threshold: float = DROP) -> dict[str, Column]:
    """Return a boolean Wait prediction per rule-based baseline. Requires the `RECENT_LOW` column."""
    return {
        "always_buy": lit(False),
        "seasonal_naive": has_price_drop("recent_low", drop_threshold),
    }


def seasonal_naive_score() -> Column:
    """Return the relative drop from the current price to its recent low."""
    return (col("price") - col("recent_low")) / col("price")


def confusion_matrix(scored: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Count rows per model, label and prediction in one pass, including zero counts.

    `predictions` maps each model name to a boolean column that is true where it predicts Wait.
    """
    classes = {BUY: False, WAIT: True}
    cells = [
        struct(
            lit(model).alias("model"),
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            count_if((col(LABEL) == int(is_wait)) & (pred_col == predicts_wait)).alias(
                "n"
            ),
        )
        for model, pred_col in predictions.items()
        for label, is_wait in classes.items()
        for prediction, predicts_wait in classes.items()
    ]
    return scored.agg(array(*cells).alias("cells")).select(inline("cells"))


def classification_report(
    scored: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus their averages and accuracy."""
    label = col("label")
    prediction = col("prediction")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")))

    def compute_class_metrics(name: str) -> dict[str, Column]:
        true_positives = count_where((label == name) & (prediction == name))
        n_predicted = count_where(prediction == name)
        n_actual = count_where(label == name)
        return {
            "precision": divide_or_zero(true_positives, n_predicted),
            "recall": divide_or_zero(true_positives, n_actual),
            "f1": divide_or_zero(2 * true_positives, n_predicted + n_actual),
        }

    def build_row(
        name: str,
        buy_weight: Column | float,
        wait_weight: Column | float,
        support: Column,
    ) -> Column:
        weighted = [
            (buy_metrics[m] * buy_weight + wait_metrics[m] * wait_weight).alias(m)
            for m in buy_metrics
        ]
        return struct(lit(name).alias("label"), *weighted, support.alias("support"))

    buy_metrics = compute_class_metrics(BUY)
    wait_metrics = compute_class_metrics(WAIT)
    n_buy = count_where(label == BUY)
    n_wait = count_where(label == WAIT)
    total = F.sum("n")
    report_rows = array(
        build_row(BUY, 1.0, 0.0, n_buy),
        build_row(WAIT, 0.0, 1.0, n_wait),
        build_row("macro avg", 0.5, 0.5, total),
        build_row(
            "weighted avg",
            divide_or_zero(n_buy, total),
            divide_or_zero(n_wait, total),
            total,
        ),
    )
    accuracy = divide_or_zero(count_where(label == prediction), total)
    return (
        confusion_matrix(scored, predictions)
        .groupBy("model")
        .agg(report_rows.alias("lines"), accuracy.alias("accuracy"))
        .select("model", inline("lines"), "accuracy")
    )


def always_buy_baseline(test: DataFrame) -> DataFrame:
    """Return the `classification_report` for a baseline that always predicts Buy."""
    return classification_report(test, {"always_buy": lit(False)})


def _counts_by_threshold(scored: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Count Wait and Buy rows per distinct score, with descending cumulative counts and totals."""
    counts = scored.groupBy(*by, col(score).alias("threshold")).agg(
        count_if(col(LABEL) == 1).alias("wait"),
        count_if(col(LABEL) == 0).alias("buy"),
    )
    return _with_cumulative_counts(counts, by)


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    points = counts.withColumn("points", lit(1))
    return with_running(points, by, desc("threshold"), sums=["wait", "buy", "points"])


def _auc_expr() -> Column:
    """Return an expression that aggregates threshold counts into AUC. Tied pairs count as half."""
    concordant_pairs = col("buy") * (col("cum_wait") - col("wait") / 2)
    return try_divide(
        F.sum(concordant_pairs),
        F.max(col("total_wait").cast("double") * col("total_buy")),
    )


def roc_curve(
    scored: DataFrame, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return every point of the ROC and precision-recall curves. Point 0 has no Wait predictions."""
    threshold_counts = _counts_by_threshold(scored, score, by).select(
        *by, "threshold", "cum_points", "cum_wait", "cum_buy", "total_wait", "total_buy"
    )
    start_point = scored.groupBy(*by).agg(
        count_if(col(LABEL) == 1).alias("total_wait"),
        count_if(col(LABEL) == 0).alias("total_buy"),
        *[lit(0).alias(name) for name in ("cum_points", "cum_wait", "cum_buy")],
    )
    return start_point.unionByName(threshold_counts, allowMissingColumns=True).select(
        *by,
        col("cum_points").alias("point_no"),
        "threshold",
        col("cum_wait").alias("n_true_pos"),
        col("cum_buy").alias("n_false_pos"),
        try_divide("cum_wait", "total_wait").alias("tpr"),
        try_divide("cum_buy", "total_buy").alias("fpr"),
        try_divide("cum_wait", col("cum_wait") + col("cum_buy")).alias("precision"),
    )


def roc_auc(
    scored: DataFrame, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ROC AUC of each group, or null if the group is missing either class.

    Wait/Buy pairs are compared by score within narrow bands and by aggregate counts across bands,
    so rows are shuffled only once. `scored` should be cheap to scan.
    """
    return _auc_from_bands(_bands(scored, score, by), by)


def _band(score: str) -> Column:
    return floor(least(greatest(score, lit(0.0)), lit(1.0)) * _BANDS).alias("_band")


def _bands(scored: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Return the `wait` and `buy` counts and the Mann-Whitney U statistic (`won`) of each band."""
    # Spark sorts fastest on the first key, so put the high-cardinality key first.
    keys = ["_band", *by]
    wait = col("wait")
    buy = col("buy")
    totals = [F.sum(name).alias(name) for name in ("wait", "buy")]

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        # Each row counts the rows of the opposite class with an equal or higher score.
        window = Window.partitionBy(*keys).orderBy(desc(score))
        net_concordant = buy * F.sum(wait).over(window) - wait * F.sum(buy).over(window)
        indicators = {
            "wait": (col(LABEL) == 1).cast("int"),
            "buy": (col(LABEL) == 0).cast("int"),
        }
        u_statistic = (F.sum("lead") + F.sum(wait) * F.sum(buy)) / 2
        pair_counts = df.withColumns(indicators).withColumn("lead", net_concordant)
        return pair_counts.groupBy(*keys).agg(*totals, u_statistic.alias("won"))

    def aggregate_by_threshold(df: DataFrame) -> DataFrame:
        u_statistic = F.sum(buy * (col("cum_wait") - wait / 2))
        return (
            _counts_by_threshold(df, score, keys)
            .groupBy(*keys)
            .agg(*totals, u_statistic.alias("won"))
        )

    banded = scored.select(*by, _band(score), score, LABEL)
    return apply_by_group_size(
        banded, keys, aggregate_with_window, aggregate_by_threshold, gathered=True
    )


def _auc_from_bands(bands: DataFrame, by: Sequence[str]) -> DataFrame:
    wait, buy = col("wait"), col("buy")
    n_wait_above = (
        F.sum(wait).over(Window.partitionBy(*by).orderBy(desc("_band"))) - wait
    )
    pair_counts = bands.withColumn(
        "won", col("won") + buy * n_wait_above.cast("double")
    )
    return pair_counts.groupBy(*by).agg(
        *[zeroifnull(F.sum(name)).alias(f"n_{name}") for name in ("wait", "buy")],
        try_divide(F.sum("won"), F.sum(wait).cast("double") * F.sum(buy)).alias("auc"),
    )


def roc_auc_with_overall(
    scored: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Return `roc_auc` per group plus an overall row with null keys, from the same score counts."""
    threshold_counts = _counts_by_threshold(scored, score, by)
    pooled = threshold_counts.groupBy("threshold").agg(
        *[F.sum(name).alias(name) for name in ("wait", "buy")]
    )
    overall = _aggregate_auc(_with_cumulative_counts(pooled, by=()), by=())
    return _aggregate_auc(threshold_counts, by).unionByName(
        overall, allowMissingColumns=True
    )


def _aggregate_auc(threshold_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    class_counts = [
        zeroifnull(F.sum(name)).alias(f"n_{name}") for name in ("wait", "buy")
    ]
    return threshold_counts.groupBy(*by).agg(*class_counts, _auc_expr().alias("auc"))


def roc_grid(
    scored: DataFrame, score: str = "score", by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return the maximum TPR at each integer FPR percentage, along with the exact AUC.

    Groups missing either class are omitted. Per-score cumulative counts are computed only for bands
    where the curve crosses an integer percentage; any other band reaches its maximum TPR at its end.
    """
    scored = materialize(scored.select(*by, score, LABEL))
    running_window = Window.partitionBy(*by).orderBy(desc("_band"))
    group_window = Window.partitionBy(*by)
    labels, keys = ("wait", "buy"), ["_band", *by]
    bands = materialize(
        _bands(scored, score, by)
        .withColumns(
            {f"above_{c}": F.sum(c).over(running_window) - col(c) for c in labels}
        )
        .withColumns({f"all_{c}": F.sum(c).over(group_window) for c in labels})
        .filter((col("all_wait") > 0) & (col("all_buy") > 0))
    )

    def ceil_fpr_pct(buy_expr: str) -> Column:
        return expr(f"(100 * (above_buy + {buy_expr}) + all_buy - 1) div all_buy")

    def to_roc_points(counts: DataFrame, wait_col: str, buy_col: str) -> DataFrame:
        tpr = (col("above_wait") + col(wait_col)) / col("all_wait")
        return counts.select(
            *by, ceil_fpr_pct(buy_col).alias("first_pct"), tpr.alias("tpr")
        )

    boundary_bands = bands.filter(ceil_fpr_pct("0") < ceil_fpr_pct("buy")).drop(*labels)
    boundary_rows = join_null_safe(
        scored.select("*", _band(score)), boundary_bands, keys, "semi"
    )
    threshold_counts = join_null_safe(
        _counts_by_threshold(boundary_rows, score, keys), boundary_bands, keys, "inner"
    )
    curve = to_roc_points(bands, "wait", "buy").unionByName(
        to_roc_points(threshold_counts, "cum_wait", "cum_buy")
    )
    attainable_tpr = when(col("first_pct") <= col("fpr_pct"), col("tpr")).otherwise(0.0)
    grid = (
        curve.groupBy(*by, "first_pct")
        .agg(F.max("tpr").alias("tpr"))
        .unionByName(
            _auc_from_bands(bands, by).dropna(subset="auc"), allowMissingColumns=True
        )
        .withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
    )
    return grid.groupBy(*by, "fpr_pct").agg(
        F.max(attainable_tpr).alias("tpr"), F.max("auc").alias("auc")
    )
