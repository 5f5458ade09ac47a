"""Expressions over outcomes and predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from whatif.schema import LABEL, RELAPSED


def is_relapse(column: str = LABEL) -> Column:
    """Check for an exact match with the relapse label; other spellings are separate classes."""
    return F.col(column) == RELAPSED


def mean_probability(probability: Column) -> Column:
    """Aggregate values in [0, 1] to a deterministic mean, independent of row order.

    A floating-point sum is order-dependent, so reruns could break ties differently. Summing as
    decimals avoids this. The result is clamped to the range of the inputs.
    """
    total = F.sum(probability.cast("decimal(38,20)")).cast("double")
    mean = F.try_divide(total, F.count(probability))
    return F.least(F.greatest(mean, F.min(probability)), F.max(probability))
