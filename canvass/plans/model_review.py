"""Evaluation of deployed models: backtests, version comparisons and targeting fairness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.models.model import ResponseModel, probability
from canvass.operators.evaluation import predicted, roc_auc
from canvass.operators.frames import unpivot_categorical, create_literal_df
from canvass.workspace import materialize


def _log_odds(model: ResponseModel, stages: Sequence[int]) -> Column:
    if model.cleaning:
        raise ValueError(
            "Models that clean their input cannot share a pass; use predict on each."
        )
    return model.staged_log_odds(stages)


def backtest(
    models: Mapping[str, ResponseModel],
    labelled: DataFrame,
    label_col: str,
    tree_step: int = 50,
) -> DataFrame:
    """Evaluate each model on labelled rows every ``tree_step`` trees and with the full ensemble."""
    stages = {
        name: [
            *range(tree_step, len(model.forest.trees), tree_step),
            len(model.forest.trees),
        ]
        for name, model in models.items()
    }
    log_odds = F.concat(
        *(_log_odds(models[name], counts) for name, counts in stages.items())
    )
    scored = materialize(
        labelled.select(label_col, F.posexplode(log_odds).alias("stage", "log_odds"))
    )

    prediction = predicted(probability(F.col("log_odds")))
    neg_margin = F.when(F.col(label_col) == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    # Numerically stable softplus: computes log(1 + e^x) without overflow.
    log_loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    metrics = scored.groupBy("stage").agg(
        F.count("*").alias("row_count"),
        F.sum(prediction).alias("targeted"),
        F.avg((prediction == F.col(label_col)).cast("int")).alias("accuracy"),
        F.avg(log_loss).alias("log_loss"),
    )
    auc_scores = roc_auc(scored, label_col, "log_odds", ["stage"]).select(
        "stage", "auc_score"
    )
    indexed_stages = enumerate(
        (name, count) for name, counts in stages.items() for count in counts
    )
    stages_df = create_literal_df(
        labelled.sparkSession,
        [(stage, *entry) for stage, entry in indexed_stages],
        "stage int, model_name string, trees int",
    )
    report = stages_df.join(metrics, "stage", "left").fillna(
        {"row_count": 0, "targeted": 0}
    )
    return report.join(auc_scores, "stage", "left").drop("stage")


def compare_target_lists(
    previous: ResponseModel, current: ResponseModel, features: DataFrame
) -> DataFrame:
    """Summarize customers for all four combinations of previous and current model predictions."""
    scored = features.select(
        "campaign_id",
        *(
            probability(_log_odds(model, [len(model.forest.trees)])[0]).alias(name)
            for name, model in (("previous", previous), ("current", current))
        ),
    )
    response_cols = ["previous_response", "current_response"]
    summary = scored.groupBy(
        predicted(F.col("previous")).alias(response_cols[0]),
        predicted(F.col("current")).alias(response_cols[1]),
    ).agg(
        F.count("*").alias("customers"),
        F.count("campaign_id").alias("linked"),
        F.avg("previous").alias("mean_previous"),
        F.avg("current").alias("mean_current"),
    )
    combinations = create_literal_df(
        features.sparkSession,
        product((0, 1), repeat=2),
        "previous_response int, current_response int",
    )
    return combinations.join(summary, response_cols, "left").fillna(
        {"customers": 0, "linked": 0}
    )


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the logged rows whose score is in [0, 1]."""
    return score_log.filter(F.col("score").between(0, 1))


def labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return valid scores with a known outcome, adding the ``predicted`` class."""
    labelled = filter_valid_scores(score_log).filter(F.col("outcome").isin(0, 1))
    return labelled.withColumn("predicted", predicted(F.col("score")))


def targeting_by_group(
    score_log: DataFrame, mortgage: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Compare each run's targeting rate per level of ``cols`` with the run's overall rate."""
    sum_exprs = [F.sum("scored").alias("scored"), F.sum("targeted").alias("targeted")]
    customer_counts = (
        filter_valid_scores(score_log)
        .groupBy("run_name", "mortgage_id")
        .agg(
            F.count("*").alias("scored"),
            F.sum(predicted(F.col("score"))).alias("targeted"),
        )
    )
    group_counts = materialize(
        customer_counts.join(mortgage, "mortgage_id")
        .groupBy("run_name", *cols)
        .agg(*sum_exprs)
    )
    level_rates = (
        unpivot_categorical(group_counts, cols, ["run_name", "scored", "targeted"])
        .groupBy("run_name", "feature", "level_text")
        .agg(*sum_exprs)
        .withColumn("target_rate", F.col("targeted") / F.col("scored"))
    )
    run_rates = group_counts.groupBy("run_name").agg(
        (F.sum("targeted") / F.sum("scored")).alias("overall")
    )
    rate_ratio = F.try_divide("target_rate", "overall").alias("rate_ratio")
    return level_rates.join(run_rates, "run_name").select(
        *level_rates.columns, rate_ratio
    )
