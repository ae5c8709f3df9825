"""Binary classification metrics, grouped by the ``by`` columns or over the whole DataFrame.

Labels and predictions must be 0 or 1, and scores must not be null or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.recoding import flag, safe_ratio
from canvass.operators.joins import lookup_join
from canvass.operators.ranking import SortedRanges, number_rows, running_totals
from canvass.workspace import materialize

THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) classes.
_CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]; false for null and NaN."""
    return F.coalesce(score.between(0, 1), F.lit(False))


def predicted(score: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return flag(score > threshold)


def class_prior(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, the number of ``positives`` and the positive rate ``class_prior``."""
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.avg(label).alias("class_prior"),
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts and the metrics derived from them.

    Precision, recall and accuracy are 0 when their denominator is zero.
    """
    counts = df.groupBy(*by).agg(
        *(
            F.count_if((F.col(label) == y_true) & (F.col(prediction) == y_pred)).alias(
                cell
            )
            for cell, (y_true, y_pred) in _CONFUSION_MATRIX_CELLS.items()
        )
    )
    tp, fp, fn, tn = map(F.col, _CONFUSION_MATRIX_CELLS)
    row_count = tp + fp + fn + tn
    return counts.withColumns(
        {
            "row_count": row_count,
            "class_prior": F.try_divide(tp + fn, row_count),
            "precision_rate": safe_ratio(tp, tp + fp),
            "recall_rate": safe_ratio(tp, tp + fn),
            "accuracy": safe_ratio(tp + tn, row_count),
        }
    )


def precision_recall(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall for the positive class."""
    metrics = classification_metrics(df, label, prediction, by)
    return metrics.select(*by, "precision_rate", "recall_rate")


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return classification_metrics(df, label, prediction, by).select(*by, "accuracy")


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group, with the ``row_count`` of each (actual, predicted) pair."""
    cells = (
        F.struct(
            F.lit(y_true).alias(label),
            F.lit(y_pred).alias(prediction),
            F.col(cell).alias("row_count"),
        )
        for cell, (y_true, y_pred) in _CONFUSION_MATRIX_CELLS.items()
    )
    return classification_metrics(df, label, prediction, by).select(
        *by, F.inline(F.array(*cells))
    )


def counts_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the positive (``pos``) and negative (``neg``) rows for each distinct ``score``."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_curve(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute the exact ROC curve: the origin, then one point per distinct score, descending.

    ``drop_intermediate`` drops points that lie midway between their two neighbours.
    """
    steps = SortedRanges.cut(
        counts_by_score(df, label, score, by), by, [F.desc("score")]
    )
    keep_point = F.lit(True)
    if drop_intermediate:
        step = F.struct("neg", "pos")
        steps = steps.with_neighbours(step)
        keep_point = F.col("before").isNull() | ~F.col("after").eqNullSafe(step)
    counts = {"neg": F.col("neg"), "pos": F.col("pos"), "kept": flag(keep_point)}
    points = steps.running_totals(counts).filter(keep_point)

    point_schema = "struct<point_no:bigint,threshold:double,fp:bigint,tp:bigint>"
    point = F.struct("kept_so_far", "score", "neg_so_far", "pos_so_far").cast(
        point_schema
    )
    origin = F.struct(F.lit(0), F.lit(None), F.lit(0), F.lit(0)).cast(point_schema)
    point_array = F.when(F.col("kept_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        points.select(*by, F.inline(point_array), "neg_total", "pos_total")
        .withColumn("fpr", F.try_divide("fp", "neg_total"))
        .withColumn("tpr", F.try_divide("tp", "pos_total"))
        .drop("neg_total", "pos_total")
    )


def _area_under_curve() -> Column:
    """Compute AUC as the normalized Mann-Whitney U, from running totals by ascending score."""
    u_statistic = F.sum(F.col("pos") * (F.col("neg_so_far") - F.col("neg") / 2))
    return F.try_divide(u_statistic, F.sum("pos").cast("double") * F.sum("neg"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half; null if either class is absent.

    ``auc_score`` ranks by score. ``auc_label`` ranks by the 0/1 prediction, which makes it the
    balanced accuracy (the mean recall of the two classes).
    """
    cumulative = running_totals(
        counts_by_score(df, label, score, by), by, ["score"], ["neg"]
    )
    prediction = predicted(F.col("score"))
    sensitivity = F.try_divide(F.sum(F.col("pos") * prediction), F.sum("pos"))
    specificity = F.try_divide(F.sum(F.col("neg") * (1 - prediction)), F.sum("neg"))
    return cumulative.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        _area_under_curve().alias("auc_score"),
        ((sensitivity + specificity) / 2).alias("auc_label"),
    )


def approx_roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    num_quantiles: int = 500,
) -> DataFrame:
    """Estimate ROC AUC to within ``2 / num_quantiles`` in a single scan with bounded memory.

    Each class is approximated by evenly spaced quantiles of its scores. Unlike fixed bins,
    quantiles preserve the error bound however tightly the scores cluster.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    sketches = df.groupBy(*by, label).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(score, midpoints, 5 * num_quantiles).alias("scores"),
    )
    is_positive = F.col(label) == 1
    quantile_counts = (
        sketches.select(*by, label, "rows", F.explode("scores").alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(is_positive).alias("pos"),
            F.count_if(~is_positive).alias("neg"),
            F.max(F.when(is_positive, F.col("rows")).otherwise(0)).alias("positives"),
            F.max(F.when(~is_positive, F.col("rows")).otherwise(0)).alias("negatives"),
        )
    )
    # Each group has at most 2 * num_quantiles rows at this point.
    cumulative = quantile_counts.withColumn(
        "neg_so_far", F.sum("neg").over(Window.partitionBy(*by).orderBy("score"))
    )
    return cumulative.groupBy(*by).agg(
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        _area_under_curve().alias("auc_estimate"),
    )


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute target list size, precision and recall for the rows above each threshold."""
    num_exceeded = sum(
        (flag(F.col(score) > pct / 100) for pct in threshold_pcts), F.lit(0)
    )
    buckets = df.groupBy(*by, num_exceeded.alias("cleared")).agg(
        F.count("*").alias("rows"), F.sum(label).alias("pos")
    )
    thresholds = F.posexplode(F.lit(sorted(threshold_pcts))).alias(
        "cutoff_no", "threshold_pct"
    )
    is_above = flag(F.col("cleared") > F.col("cutoff_no"))
    targeted = F.sum(F.col("rows") * is_above)
    responders = F.sum(F.col("pos") * is_above)
    return (
        buckets.select("*", thresholds)
        .groupBy(*by, "threshold_pct")
        .agg(
            targeted.alias("targeted"),
            responders.alias("responders"),
            safe_ratio(responders, targeted).alias("precision_rate"),
            safe_ratio(responders, F.sum("pos")).alias("recall_rate"),
        )
    )


def lift_by_decile(
    df: DataFrame, label: str, score: str, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute responders, lift and cumulative gain per decile, highest scores first."""
    ranked = number_rows(
        df.select(*by, label, score, row_id), by, [F.desc(score), row_id]
    )
    decile = F.expr("cast(10 * (row_no - 1) div group_rows + 1 as int)").alias("decile")
    deciles = ranked.groupBy(*by, decile).agg(
        F.count("*").alias("row_count"), F.sum(label).alias("responders")
    )
    window = Window.partitionBy(*by)
    total_responders = F.sum("responders").over(window)
    base_rate = total_responders / F.sum("row_count").over(window)
    cumulative_responders = F.sum("responders").over(window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("responders") / F.col("row_count"), base_rate),
            "captured_share": F.try_divide(cumulative_responders, total_responders),
        }
    )


def score_summary(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Count scored, rejected and targeted rows, and report the highest valid score.

    Null, NaN and out-of-range scores are allowed and count as rejected.
    """
    valid_score = F.when(is_probability(F.col(score)), F.col(score))
    max_score = F.max(valid_score)
    return df.groupBy(*by).agg(
        F.count(valid_score).alias("scored"),
        F.count_if(valid_score.isNull()).alias("rejected"),
        F.count_if(predicted(valid_score) == 1).alias("targeted"),
        max_score.alias("max_score"),
        max_score.cast("decimal(7,6)").cast("string").alias("max_text"),
    )


def score_histogram(
    df: DataFrame, score: str, row_id: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Count scores in equal-width bins from the minimum to the maximum score.

    The last bin includes its upper edge. If all scores are equal, the range is widened by 0.5 on
    each side.
    """
    # A struct gives a single null-safe join key for any number of grouping columns.
    scores = df.select(F.struct(F.lit(0), *by).alias("group"), row_id, score)
    padding = F.when(F.min(score) == F.max(score), 0.5).otherwise(0.0)
    low = F.min(score) - padding
    high = F.max(score) + padding
    edges = F.array(*(low + k * ((high - low) / bins) for k in range(bins)), high)
    group_edges = materialize(scores.groupBy("group").agg(edges.alias("edges")))

    # Compare against the edges directly so floating-point error cannot put counts in the wrong bin.
    bin_no = sum(
        (flag(F.col(score) >= F.col("edges")[k]) for k in range(1, bins)), F.lit(1)
    )
    scores_with_edges = lookup_join(scores, group_edges, ["group"], row_id, "inner")
    counts = scores_with_edges.groupBy("group", bin_no.alias("bin_no")).count()
    all_bins = group_edges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    return all_bins.join(counts, ["group", "bin_no"], "left").select(
        *(f"group.{name}" for name in by),
        "bin_no",
        F.element_at("edges", F.col("bin_no")).alias("lower_edge"),
        F.element_at("edges", F.col("bin_no") + 1).alias("upper_edge"),
        F.zeroifnull("count").alias("row_count"),
    )
