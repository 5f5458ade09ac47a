"""Score subjects with forests trained without their rows, using a holdout group or k folds."""

import logging
from collections import Counter
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whatif.functions.nulls import all_not_null
from whatif.model.bootstrap import PackedPatterns
from whatif.model.forest import Forest, ForestSettings
from whatif.model.training import (
    find_frequent_cases,
    count_patterns,
    fit_forests,
    is_large,
    pool_rare_cases,
)
from whatif.model.vocabulary import MAX_SLOTS, Vocabulary
from whatif.operators.counting import aggregate_by_feature_value, value_counts
from whatif.operators.holdout import (
    distinct_subjects,
    assign_fold,
    mark_held_out,
    require_disjoint,
    filter_to_subjects,
)
from whatif.operators.model_input import (
    union_history_and_candidates,
    complete_rows,
    require_complete,
    with_age,
)
from whatif.operators.options import LazyCandidates, active_options
from whatif.operators.partitioning import (
    KeySkewProfile,
    is_small,
    split_by_bloom_filter,
)
from whatif.operators.register import Register
from whatif.schema import (
    CANDIDATE_KEY,
    LABEL,
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    NOT_RELAPSED,
    conform,
)
from whatif.sources.scratch import materialize
from whatif.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Model input row counts. ``total_rows`` is training plus scored, excluding dropped rows."""

    total_rows: int
    training_rows: int
    scored_rows: int
    dropped_rows: int


@dataclass(frozen=True)
class HeldOutRun:
    """A forest, its null-free held-out outcomes and candidates, and the row counts."""

    forest: Forest
    outcomes: DataFrame
    offers: LazyCandidates
    counts: RowCounts

    def scores(self, *extra_outputs: str) -> DataFrame:
        """Score candidates and outcomes, with their keys, ``goal_reached`` and ``is_candidate``."""

        def score_rows(data: DataFrame | LazyCandidates) -> DataFrame:
            is_candidate = F.lit(data is self.offers).alias("is_candidate")
            columns = [
                *CANDIDATE_KEY,
                "goal_reached",
                is_candidate,
                "p_relapse",
                "predicted_label",
            ]
            return self.forest.score(data, *extra_outputs).select(
                *columns, *extra_outputs
            )

        return score_rows(self.offers).unionByName(score_rows(self.outcomes))


def _build_shared_vocabulary(
    patterns: DataFrame, candidates: LazyCandidates, settings: ForestSettings
) -> Vocabulary:
    """Build one vocabulary from outcomes and candidates, giving candidates a placeholder label."""
    columns = [*settings.categories, LABEL]
    candidates = replace(
        candidates,
        situations=candidates.situations.withColumn(LABEL, F.lit(NOT_RELAPSED)),
    )
    counts = value_counts(patterns, columns, "copies").unionByName(
        candidates.value_counts(columns)
    )
    totals = counts.groupBy("feature", "category").agg(F.sum("n_rows").alias("n_rows"))
    return Vocabulary.from_counts(totals, settings.categories)


def _train_excluding_held_out(
    history: DataFrame,
    held_out_history: DataFrame,
    register: Register,
    settings: ForestSettings,
    as_of: date,
    on_null: str,
) -> HeldOutRun:
    """Train on the ``history`` rows whose ``held_out`` flag is false.

    ``held_out_history`` and ``register`` cover the held-out subjects. The history is aggregated
    directly into patterns, and candidates are counted from their situations, so neither is ever
    fully materialized.
    """
    if on_null not in ("drop", "fail"):
        raise ValueError(f"on_null must be 'drop' or 'fail', got {on_null!r}")
    situations = materialize(register.situations())
    if on_null == "fail":
        require_complete(
            union_history_and_candidates(
                history, register.as_candidates(situations), as_of
            )
        )

    # Incomplete rows get a null flag, so the pass that aggregates patterns also counts them.
    held_out = F.col("held_out")
    flagged = history.withColumn(
        "held_out", F.when(all_not_null(MODEL_COLUMNS), held_out)
    )
    frequent_cases = find_frequent_cases(flagged.filter(~held_out), settings)
    patterns = count_patterns(
        pool_rare_cases(flagged, frequent_cases), settings, by=["held_out"]
    )

    is_complete = all_not_null(situations.columns)
    n_options = active_options(register.options).count()
    candidate_counts = situations.select(F.when(is_complete, True), F.lit(n_options))
    all_counts = patterns.select(held_out, "copies").union(candidate_counts)
    sizes = Counter(dict(all_counts.groupBy(held_out).sum("copies").collect()))
    counts = RowCounts(
        sizes[False] + sizes[True], sizes[False], sizes[True], sizes[None]
    )

    candidates = register.offers(as_of, situations.filter(is_complete))
    candidates = replace(
        candidates, situations=pool_rare_cases(candidates.situations, frequent_cases)
    )
    vocabulary = _build_shared_vocabulary(
        patterns.filter(held_out.isNotNull()), candidates, settings
    )
    (forest,) = fit_forests(patterns.filter(~held_out), [settings], as_of, vocabulary)
    outcomes = materialize(
        pool_rare_cases(complete_rows(held_out_history), frequent_cases)
    )
    return HeldOutRun(forest, outcomes, candidates, counts)


def _history_with_age(tables: Tables, as_of: date) -> DataFrame:
    return with_age(conform(tables["outcome_history"], MODEL_SCHEMA), as_of)


def hold_out_subject(
    tables: Tables,
    subject_id: int,
    settings: ForestSettings,
    as_of: date,
    on_null: str = "drop",
) -> HeldOutRun:
    """Train a forest with one subject held out.

    The vocabulary also covers the subject's rows, so none of their values is unseen. Rows with a
    null are dropped and counted, or with ``on_null="fail"`` raise an error that names the column.
    """
    history = _history_with_age(tables, as_of).withColumn(
        "held_out", F.col("subject_id") == subject_id
    )
    register = Register.of(tables).for_subject(subject_id)
    return _train_excluding_held_out(
        history, history.filter("held_out"), register, settings, as_of, on_null
    )


def hold_out_cohort(
    tables: Tables, settings: ForestSettings, as_of: date, on_null: str = "drop"
) -> HeldOutRun:
    """Like ``hold_out_subject``, but hold out all ``cohort_members`` and check for leakage."""
    history = _history_with_age(tables, as_of)
    members = tables["cohort_members"]
    skew = KeySkewProfile(history, ["subject_id"])
    possible_matches = history
    unmatched = history.limit(0)
    if not is_small(members):
        # Prefilter with a Bloom filter so only rows that may belong to a member are shuffled.
        possible_matches, unmatched = split_by_bloom_filter(
            history, members, F.col("subject_id").cast("bigint")
        )
    unmatched = unmatched.withColumn("held_out", F.lit(False))
    flagged = mark_held_out(possible_matches, members, skew).unionByName(unmatched)
    matched = filter_to_subjects(possible_matches, members, skew)
    register = Register.of(tables).for_subjects(members)
    run = _train_excluding_held_out(
        flagged, matched, register, settings, as_of, on_null
    )

    subjects = mark_held_out(distinct_subjects(history), members, skew)
    scored_subjects = run.outcomes.select("subject_id").union(
        run.offers.situations.select("subject_id")
    )
    require_disjoint(subjects.filter(~F.col("held_out")), scored_subjects)
    return run


class FoldTrainer:
    """Trains a forest for any fold of subjects, using the outcomes of all other folds.

    The history is aggregated and materialized once for all folds. Each forest has its own
    vocabulary and bins, so not even its slot or class order depends on the subjects it scores.
    """

    def __init__(
        self, outcomes: DataFrame, settings: ForestSettings, as_of: date, folds: int
    ):
        self.settings = settings
        self.as_of = as_of
        outcomes = outcomes.withColumn("fold", assign_fold(folds=folds))
        pooled = pool_rare_cases(outcomes, find_frequent_cases(outcomes, settings))
        self.patterns = count_patterns(pooled, settings, by=["fold"])
        self._subjects = materialize(outcomes.select("subject_id", "fold").distinct())
        columns = [*settings.categories, LABEL]
        counts = aggregate_by_feature_value(
            self.patterns, columns, ["fold"], n_rows=F.sum("copies")
        )
        self._counts = materialize(counts)
        self._packed = None
        # The combined folds may exceed the vocabulary size limit. Each is then packed separately.
        if is_large(self.patterns) and self._counts.count() <= MAX_SLOTS:
            self._packed = PackedPatterns.of(
                self.patterns, self._vocabulary(self._counts), "fold"
            )

    def _vocabulary(self, counts: DataFrame) -> Vocabulary:
        totals = counts.groupBy("feature", "category").agg(
            F.sum("n_rows").alias("n_rows")
        )
        return Vocabulary.from_counts(totals, self.settings.categories)

    def forest_for(self, fold: int, scoring_df: DataFrame) -> Forest:
        """Train the fold's forest, after checking that no training subject is in ``scoring_df``."""
        is_training = F.col("fold") != fold
        require_disjoint(self._subjects.filter(is_training), scoring_df)
        patterns = self.patterns.filter(is_training)
        vocabulary = self._vocabulary(self._counts.filter(is_training))
        packed = self._packed and self._packed.without(fold)
        (forest,) = fit_forests(
            patterns, [self.settings], self.as_of, vocabulary, packed
        )
        log.info("fold %d: trained on %d rows", fold, forest.training_rows)
        return forest
