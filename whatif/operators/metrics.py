"""Evaluation metrics that compare predictions with observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from whatif.functions.outcomes import is_relapse
from whatif.schema import LABEL

# Number of equal-width probability buckets. Ranking runs within each bucket, then across buckets.
_RANGES = 4096


def _preceding_negatives(window: WindowSpec) -> Column:
    """Return the cumulative count of negatives (non-relapses) before the current row."""
    return F.sum("others").over(window) - F.col("others")


def compute_prediction_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``brier`` and ``auc`` per group of scored outcomes.

    ``auc`` is the exact one-vs-rest ROC AUC for relapse: the fraction of positive-negative pairs in
    which the positive has the higher probability, with ties counting half. It is null if a group
    has only one class. No group is sorted in a single task, and sums use decimals so that results
    are exactly reproducible.
    """
    p = F.col("p_relapse")
    n_pos, n_neg = F.col("relapses"), F.col("others")
    per_probability = predictions.groupBy(*by, "p_relapse").agg(
        F.count_if(is_relapse()).alias("relapses"),
        F.count_if(~is_relapse()).alias("others"),
        F.count_if(F.col("predicted_label") == F.col(LABEL)).alias("correct"),
    )

    def sum_terms(df: DataFrame, *keys: str) -> DataFrame:
        sum_cols = ("relapses", "others", "correct", "squared_error", "doubled_wins")
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sum_cols])

    n_pos_decimal = n_pos.cast("decimal(19,0)")
    n_neg_preceding = _preceding_negatives(
        Window.partitionBy(*by, "range").orderBy("p_relapse")
    )
    terms = per_probability.withColumn("range", F.floor(p * _RANGES)).withColumns(
        {
            "squared_error": (n_pos * (1 - p) ** 2 + n_neg * p**2).cast(
                "decimal(38,18)"
            ),
            "doubled_wins": n_pos_decimal * (2 * n_neg_preceding + n_neg),
        }
    )
    n_neg_lower_buckets = _preceding_negatives(Window.partitionBy(*by).orderBy("range"))
    per_bucket = sum_terms(terms, *by, "range").withColumn(
        "doubled_wins",
        F.col("doubled_wins") + n_pos_decimal * (2 * n_neg_lower_buckets),
    )

    n_rows = n_pos + n_neg
    return sum_terms(per_bucket, *by).select(
        *by,
        n_rows.alias("n_rows"),
        (F.col("correct") / n_rows).alias("accuracy"),
        (F.col("squared_error").cast("double") / n_rows).alias("brier"),
        F.try_divide(F.col("doubled_wins").cast("double"), 2.0 * n_pos * n_neg).alias(
            "auc"
        ),
    )
