"""Count the historical outcomes of other subjects that are comparable to each candidate.

A subject's own counts are subtracted from the peer group totals, which avoids a row-level join to
peers. The counts for all options are packed into one map, so joins run before options are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whatif.functions.nulls import all_not_null, coalesce_zero
from whatif.functions.outcomes import is_relapse
from whatif.operators.options import (
    LazyCandidates,
    active_options,
    cross_join_options,
    map_option_chunks,
)
from whatif.operators.partitioning import lookup_join, repartition_for_parallelism
from whatif.schema import CANDIDATE_KEY, LABEL
from whatif.sources.scratch import materialize

# Columns, besides the option, on which a historical outcome must match a candidate to be a peer.
_PEER_KEY = ("classification", "theme_id", "score")
_OWN_KEY = ("subject_id", *_PEER_KEY)


def _collect_option_counts(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Group by ``keys`` and build a map from each option id to its counts."""
    entries = F.collect_list(F.struct("option_id", F.struct("rows", "relapses")))
    return counts.groupBy(*keys).agg(F.map_from_entries(entries).alias(output_col))


def _count_excluding_self(field: str) -> Column:
    total, own = (
        F.try_element_at(name, "option_id")[field] for name in ("everyone", "own")
    )
    return coalesce_zero(total) - coalesce_zero(own)


def peer_counts(candidates: LazyCandidates, history: DataFrame) -> DataFrame:
    """Compute ``peer_rows``, ``peer_relapses`` and the peer relapse rate for each candidate."""
    situations = materialize(candidates.situations.select("case_id", *_OWN_KEY))
    peers = history.filter(
        (F.col("goal_reached") == 1) & all_not_null([*_OWN_KEY, LABEL])
    )

    def join_peer_counts(options: DataFrame) -> DataFrame:
        own_counts = materialize(
            lookup_join(peers, active_options(options), ["option_id"], "left_semi")
            .groupBy(*_OWN_KEY, "option_id")
            .agg(F.count("*").alias("rows"), F.count_if(is_relapse()).alias("relapses"))
        )
        totals = own_counts.groupBy(*_PEER_KEY, "option_id").agg(
            F.sum("rows").alias("rows"), F.sum("relapses").alias("relapses")
        )
        # Materialize so the broadcast check uses the aggregate's size, not the full history's.
        totals = materialize(_collect_option_counts(totals, _PEER_KEY, "everyone"))

        df = repartition_for_parallelism(situations, "subject_id", "case_id")
        for counts, keys in (
            (_collect_option_counts(own_counts, _OWN_KEY, "own"), _OWN_KEY),
            (totals, _PEER_KEY),
        ):
            df = lookup_join(df, counts, keys, "left", keys_as_in=situations)
        return cross_join_options(df, options)

    return map_option_chunks(candidates.options, join_peer_counts).select(
        *CANDIDATE_KEY,
        _count_excluding_self("rows").alias("peer_rows"),
        _count_excluding_self("relapses").alias("peer_relapses"),
        F.try_divide(
            _count_excluding_self("relapses"), _count_excluding_self("rows")
        ).alias("peer_rate"),
    )
