"""Input helpers shared by multiple jobs."""

from datetime import date

from pyspark.sql import DataFrame

from whatif.model.forest import Forest, ForestSettings
from whatif.model.training import train
from whatif.operators.holdout import exclude_subjects, filter_to_subjects
from whatif.operators.model_input import (
    union_history_and_candidates,
    complete_rows,
    usable_outcomes,
    with_age,
)
from whatif.operators.register import Register
from whatif.sources.tables import Tables


def cohort_register(tables: Tables) -> Register:
    """Return the register filtered to the subjects in ``cohort_members``."""
    return Register.of(tables).for_subjects(tables["cohort_members"])


def cohort_candidates(tables: Tables, as_of: date) -> DataFrame:
    """Return the cohort's scorable candidates with an age column."""
    return with_age(cohort_register(tables).candidates(complete=True), as_of)


def cohort_model_input(tables: Tables, as_of: date) -> DataFrame:
    """Union the full history with the cohort's candidates, dropping rows with null model inputs."""
    candidates = cohort_register(tables).candidates(complete=True)
    return union_history_and_candidates(
        complete_rows(tables["outcome_history"]), candidates, as_of
    )


def cohort_outcomes(tables: Tables, as_of: date) -> DataFrame:
    """Return the test set: the usable outcomes of cohort members."""
    history = tables["outcome_history"]
    members = tables["cohort_members"]
    return filter_to_subjects(
        usable_outcomes(history, as_of), members, keys_as_in=history
    )


def outsider_outcomes(tables: Tables, as_of: date) -> DataFrame:
    """Return the training set: the usable outcomes of subjects outside the cohort."""
    history = tables["outcome_history"]
    members = tables["cohort_members"]
    return exclude_subjects(
        usable_outcomes(history, as_of), members, keys_as_in=history
    )


def cohort_forest(
    tables: Tables,
    settings: ForestSettings,
    as_of: date,
    forest_path: str | None = None,
) -> Forest:
    """Train a forest with the cohort held out, or load the one saved by ``train_forest``."""
    if forest_path is not None:
        return Forest.load(tables.spark, forest_path)
    return train(outsider_outcomes(tables, as_of), settings, as_of)
