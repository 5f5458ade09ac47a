"""Build the what-if rows to score from the register of subjects and cases.

A *situation* is a subject, one of their reported cases and one distinct score of that case. A
*candidate* is a situation paired with an active intervention. Inputs are deduplicated before each
join and options are added last, so that only situations are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whatif.functions.nulls import all_not_null, coalesce_zero
from whatif.operators.counting import aggregate_by_feature_value
from whatif.operators.holdout import distinct_subjects
from whatif.operators.model_input import with_age
from whatif.operators.options import LazyCandidates, active_options, cross_join_options
from whatif.operators.partitioning import (
    KeySkewProfile,
    is_small,
    lookup_join,
    repartition_for_parallelism,
)
from whatif.schema import (
    CASE_ATTRIBUTES,
    LABEL,
    MODEL_COLUMNS,
    NOT_RELAPSED,
    REGISTER_COLUMNS,
    SUBJECT_ATTRIBUTES,
)
from whatif.sources.scratch import materialize
from whatif.sources.tables import Tables

# These must be non-null to generate a candidate. Nulls in other attributes only prevent scoring.
REQUIRED_OF_SUBJECT = ("marital_status_id", "residence_id")
REQUIRED_OF_CASE = ("theme_id",)


def with_scenario(df: DataFrame, goal_reached: int = 1) -> DataFrame:
    """Set the what-if scenario on all rows. By default the intervention reaches its goal."""
    return df.withColumn("goal_reached", F.lit(goal_reached))


@dataclass(frozen=True)
class Register:
    """The five register tables. Subjects, cases and options have one row per id."""

    subjects: DataFrame
    reports: DataFrame
    cases: DataFrame
    scores: DataFrame
    options: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Register:
        return cls(
            *[
                tables[name].select(*columns)
                for name, columns in REGISTER_COLUMNS.items()
            ]
        )

    def for_subject(self, subject_id: int) -> Register:
        """Filter the register to a single subject."""
        is_subject = F.col("subject_id") == subject_id
        filtered = replace(self, subjects=self.subjects.filter(is_subject))
        return filtered.for_reports(self.reports.filter(is_subject))

    def for_subjects(self, cohort: DataFrame) -> Register:
        """Filter the register to the ids in ``cohort``, ignoring duplicate, null or unknown ids."""
        ids = distinct_subjects(cohort)
        filtered = replace(
            self, subjects=self.subjects.join(ids, "subject_id", "left_semi")
        )
        return filtered.for_reports(
            lookup_join(self.reports, ids, ["subject_id"], "left_semi")
        )

    def for_reports(self, reports: DataFrame) -> Register:
        """Return a copy of the register with only the given reports.

        If they reference few cases of a large register, cases and scores are filtered during the
        scan. This avoids shuffling all scores when only a few are needed.
        """
        if is_small(self.scores):
            return replace(self, reports=reports)
        reports = materialize(reports)
        if not is_small(reports):
            return replace(self, reports=reports)
        case_ids = reports.select("case_id")
        cases = self.cases.join(case_ids, "case_id", "left_semi")
        scores = self.scores.join(
            case_ids.toDF("score_parent_id"), "score_parent_id", "left_semi"
        )
        return replace(
            self, reports=reports, cases=materialize(cases), scores=materialize(scores)
        )

    def score_values(self) -> DataFrame:
        """Count rows (``score_rows``) per ``case_id`` and score, including null scores."""
        grouped = self.scores.groupBy(
            F.col("score_parent_id").alias("case_id"), "score"
        )
        return grouped.agg(F.count("*").alias("score_rows"))

    def eligible_subjects(self, complete: bool = False) -> DataFrame:
        """Return subjects that can have candidates, or only scorable ones if ``complete``."""
        required_cols = SUBJECT_ATTRIBUTES if complete else REQUIRED_OF_SUBJECT
        return self.subjects.filter(all_not_null(required_cols))

    def eligible_cases(self, complete: bool = False) -> DataFrame:
        """Return one row per eligible case and ``score``, or only scorable ones if ``complete``."""
        required_cols = (*CASE_ATTRIBUTES, "score") if complete else REQUIRED_OF_CASE
        case_scores = self.cases.join(self.score_values().drop("score_rows"), "case_id")
        return case_scores.filter(all_not_null(required_cols))

    def situations(self, complete: bool = False) -> DataFrame:
        """Return one row per subject, case and score, with subject and case attributes.

        If ``complete``, keep only rows without null attributes, which the forest can score. Extra
        columns in ``reports`` are passed through.
        """
        links = self.reports.distinct()
        links = self._join(links, self.eligible_subjects(complete), "subject_id")
        return self._join(links, self.eligible_cases(complete), "case_id")

    def with_options(self, situations: DataFrame) -> DataFrame:
        """Cross join situations with active options, repartitioning small inputs across cores."""
        return cross_join_options(
            repartition_for_parallelism(situations, "subject_id", "case_id"),
            self.options,
        )

    def as_candidates(self, situations: DataFrame) -> DataFrame:
        """Build one candidate per situation and active option, in the 13-column history schema."""
        candidates = with_scenario(self.with_options(situations))
        # The label is a placeholder to match the history schema; it is never used for training.
        extra_cols = {"score_parent_id": F.col("case_id"), LABEL: F.lit(NOT_RELAPSED)}
        return candidates.withColumns(extra_cols).select(*MODEL_COLUMNS)

    def candidates(self, complete: bool = False) -> DataFrame:
        """Build candidates for all situations, or only those without nulls if ``complete``."""
        return self.as_candidates(self.situations(complete))

    def offers(
        self,
        as_of: date | None,
        situations: DataFrame | None = None,
        goal_reached: int = 1,
    ) -> LazyCandidates:
        """Return lazy candidates with every model feature. Defaults to all complete situations."""
        if situations is None:
            situations = self.situations(complete=True)
        enriched = with_scenario(with_age(situations, as_of), goal_reached)
        return LazyCandidates(
            enriched.withColumn("score_parent_id", F.col("case_id")), self.options
        )

    def candidate_values(
        self, features: Sequence[str], as_of: date | None = None
    ) -> DataFrame:
        """Count ``n_candidates`` and ``n_subjects`` per feature value of the complete candidates.

        Every situation pairs with every option, so rows are aggregated before the cross join.
        """
        situations = self.offers(as_of).situations.withColumn("option_id", F.lit(None))
        counts = aggregate_by_feature_value(
            situations,
            features,
            n_rows=F.count("*"),
            n_subjects=F.count_distinct("subject_id"),
        )
        category = F.coalesce("category", F.col("option_id").cast("string")).alias(
            "category"
        )
        return (
            cross_join_options(counts, self.options)
            .groupBy("feature", category)
            .agg(
                F.sum("n_rows").alias("n_candidates"),
                F.max("n_subjects").alias("n_subjects"),
            )
        )

    def coverage(self) -> DataFrame:
        """Count the rows that each join of the candidate query yields per subject.

        Multiplying pre-aggregated counts avoids join fan-out from duplicate reports of a case with
        many scores. In addition to the columns of ``subjects``, the result has:

        - ``reports``: the subject's reports;
        - ``case_reports``: reports whose case exists;
        - ``themed_reports``: reports whose case has a theme;
        - ``score_rows``, ``themed_score_rows``: the previous two, once per score row of the case;
        - ``n_options``: the number of active options;
        - ``n_candidates``, ``n_scorable``: all candidates, and those without nulls.
        """
        score_counts = (
            self.score_values()
            .groupBy("case_id")
            .agg(
                F.sum("score_rows").alias("case_score_rows"),
                F.count("*").alias("values"),
                F.count("score").alias("filled_values"),
            )
        )
        cases = self.cases.join(score_counts, "case_id", "left").select(
            *score_counts.columns,
            all_not_null(REQUIRED_OF_CASE).alias("themed"),
            all_not_null(CASE_ATTRIBUTES).alias("complete"),
        )
        report_counts = self.reports.groupBy("subject_id", "case_id").agg(
            F.count("*").alias("n")
        )
        n_reports, has_theme = F.col("n"), F.col("themed")
        sum_exprs = {
            "reports": n_reports,
            "case_reports": F.when(has_theme.isNotNull(), n_reports),
            "themed_reports": F.when(has_theme, n_reports),
            "score_rows": n_reports * F.col("case_score_rows"),
            "themed_score_rows": F.when(
                has_theme, n_reports * F.col("case_score_rows")
            ),
            "situations": F.when(has_theme, F.col("values")),
            "complete_situations": F.when(F.col("complete"), F.col("filled_values")),
        }
        per_subject = (
            self._join(report_counts, cases, "case_id", "left")
            .groupBy("subject_id")
            .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        )

        n_options = F.lit(active_options(self.options).count())
        eligible = F.when(all_not_null(REQUIRED_OF_SUBJECT), F.col("situations"))
        scorable = F.when(
            all_not_null(SUBJECT_ATTRIBUTES), F.col("complete_situations")
        )
        return self.subjects.join(per_subject, "subject_id", "left").select(
            *self.subjects.columns,
            *[
                coalesce_zero(name).alias(name)
                for name in sum_exprs
                if not name.endswith("situations")
            ],
            n_options.alias("n_options"),
            (coalesce_zero(eligible) * n_options).alias("n_candidates"),
            (coalesce_zero(scorable) * n_options).alias("n_scorable"),
        )

    @cached_property
    def _report_keys(self) -> KeySkewProfile:
        return KeySkewProfile(self.reports, ["subject_id"], ["case_id"])

    def _join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from ``reports`` to a lookup, reusing the reports' skew profile."""
        return lookup_join(df, lookup, [key], how, keys_as_in=self._report_keys)
