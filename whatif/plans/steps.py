"""Individual scoring pipeline steps, each exposed as a standalone job over full tables.

Use these to debug a score by inspecting intermediate results, from the register joins to the
forest's class probabilities.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.dates import (
    format_date,
    parse_date,
    parse_timestamp_date,
    register_sql_functions,
)
from whatif.functions.nulls import all_not_null
from whatif.functions.records import to_json_record
from whatif.functions.text import require_subject_id
from whatif.model.forest import DEFAULT_SETTINGS, ForestSettings
from whatif.model.inspection import read_trees
from whatif.model.training import train
from whatif.operators.encoding import CategoryIndex, index_column
from whatif.operators.holdout import mark_held_out, filter_to_subjects
from whatif.operators.model_input import (
    union_history_and_candidates,
    usable_outcomes,
    with_age,
)
from whatif.operators.options import active_options
from whatif.operators.partitioning import lookup_join, repartition_for_parallelism
from whatif.operators.register import (
    REQUIRED_OF_CASE,
    REQUIRED_OF_SUBJECT,
    Register,
    with_scenario,
)
from whatif.plans.candidates import EXAMPLE_SUBJECT
from whatif.plans.inputs import cohort_forest, cohort_model_input, cohort_outcomes
from whatif.schema import (
    ALL_CATEGORICAL_FEATURES,
    CANDIDATE_KEY,
    CASE_ATTRIBUTES,
    DOUBLE,
    INT,
    LABEL,
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    NUMERIC_FEATURES,
    REPORTING_DATE,
    SUBJECT_ATTRIBUTES,
    STRING,
    conform_by_position,
    struct_of,
)
from whatif.sources.literals import literal_table
from whatif.sources.tables import Data, Tables

_SUBJECT_CASE_COLUMNS = ("subject_id", *SUBJECT_ATTRIBUTES, "case_id", *CASE_ATTRIBUTES)


def history_columns(spark: SparkSession, data: Data) -> DataFrame:
    """Select the 13 model columns from the history, without casting."""
    return Tables.of(spark, data)["outcome_history"].select(*MODEL_COLUMNS)


def typed_history(spark: SparkSession, data: Data) -> DataFrame:
    """Conform the history's model columns to ``MODEL_SCHEMA`` by position."""
    return conform_by_position(history_columns(spark, data), MODEL_SCHEMA)


def history_records(spark: SparkSession, data: Data) -> DataFrame:
    """Serialize each historical outcome as a JSON record."""
    return typed_history(spark, data).select(
        to_json_record(MODEL_COLUMNS).alias("record")
    )


def outcomes_of_active_options(spark: SparkSession, data: Data) -> DataFrame:
    """Return the historical outcomes of active interventions."""
    active = active_options(Tables.of(spark, data)["intervention_options"])
    return lookup_join(typed_history(spark, data), active, ["option_id"], "left_semi")


def outcomes_of_cohort(spark: SparkSession, data: Data) -> DataFrame:
    """Return the historical outcomes of cohort members."""
    members = Tables.of(spark, data)["cohort_members"]
    return filter_to_subjects(typed_history(spark, data), members).select(
        *MODEL_COLUMNS
    )


def reported_cases(spark: SparkSession, data: Data) -> DataFrame:
    """Join each report to its subject and case attributes, dropping unmatched reports."""
    register = Register.of(Tables.of(spark, data))
    subject_reports = lookup_join(register.reports, register.subjects, ["subject_id"])
    joined = lookup_join(
        subject_reports, register.cases, ["case_id"], keys_as_in=register.reports
    )
    return joined.select(*_SUBJECT_CASE_COLUMNS)


def case_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Join each life-area score to its case attributes, dropping unmatched scores."""
    register = Register.of(Tables.of(spark, data))
    scores = register.scores.withColumn("case_id", F.col("score_parent_id"))
    joined = lookup_join(scores, register.cases, ["case_id"])
    return joined.select("case_id", *CASE_ATTRIBUTES, "score_parent_id", "score")


def eligible_links(spark: SparkSession, data: Data) -> DataFrame:
    """Filter ``reported_cases`` to rows with a non-null marital status, residence and theme."""
    return reported_cases(spark, data).filter(
        all_not_null(REQUIRED_OF_SUBJECT + REQUIRED_OF_CASE)
    )


def distinct_situations(spark: SparkSession, data: Data) -> DataFrame:
    """Return the deduplicated (subject, case, score) combinations of eligible reports."""
    situations = Register.of(Tables.of(spark, data)).situations()
    return situations.select(*_SUBJECT_CASE_COLUMNS, "score")


def offered_options(spark: SparkSession, data: Data) -> DataFrame:
    """Cross join situations with active interventions and return the candidate keys."""
    register = Register.of(Tables.of(spark, data))
    return register.with_options(register.situations()).select(*CANDIDATE_KEY)


def assumed_outcomes(
    spark: SparkSession, data: Data, *, goal_reached: int = 1
) -> DataFrame:
    """Return each candidate with its assumed ``goal_reached`` flag and placeholder label."""
    candidates = Register.of(Tables.of(spark, data)).candidates()
    return with_scenario(candidates, goal_reached).select(
        *CANDIDATE_KEY, "goal_reached", LABEL
    )


def history_and_candidates(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Union the history with all candidates, before rows with nulls are filtered out."""
    tables = Tables.of(spark, data)
    return union_history_and_candidates(
        tables["outcome_history"], Register.of(tables).candidates(), as_of
    )


def subject_holdout(
    spark: SparkSession, data: Data, *, subject: str = EXAMPLE_SUBJECT
) -> DataFrame:
    """Tag history rows with their ``side`` of the train/score split for one held-out subject."""
    is_held_out = F.col("subject_id") == require_subject_id(subject)
    history = typed_history(spark, data).filter(F.isnotnull("subject_id"))
    return history.withColumn("side", F.when(is_held_out, "score").otherwise("train"))


def cohort_row_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the total, training and scored rows of a cohort run in a single pass."""
    tables = Tables.of(spark, data)
    return mark_held_out(
        cohort_model_input(tables, REPORTING_DATE), tables["cohort_members"]
    ).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("held_out")).alias("training_rows"),
        F.count_if("held_out").alias("scored_rows"),
    )


def birth_dates_as_text(spark: SparkSession, data: Data) -> DataFrame:
    """Format each birth date in the history as a timestamp string and as a date string."""
    birth_date = F.col("birth_date")
    return history_columns(spark, data).select(
        "subject_id",
        birth_date.cast("string").alias("full_text"),
        format_date(birth_date).alias("date_text"),
    )


def dates_from_text(spark: SparkSession, data: Data) -> DataFrame:
    """Parse ``birth_text`` in the change log as a date-only string."""
    parsed = parse_date(F.col("birth_text")).alias("birth_date")
    return Tables.of(spark, data)["subject_updates"].select(
        "update_id", "birth_text", parsed
    )


def dates_from_timestamp_text(spark: SparkSession, data: Data) -> DataFrame:
    """Parse ``birth_text`` in the change log as a timestamp string and extract the date."""
    parsed = parse_timestamp_date(F.col("birth_text")).alias("birth_date")
    return Tables.of(spark, data)["subject_updates"].select(
        "update_id", "birth_text", parsed
    )


def ages_when_recorded(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the subject's age at each ``recorded_at`` with the ``age_in_years`` SQL function."""
    register_sql_functions(spark)
    return Tables.of(spark, data)["outcome_history"].selectExpr(
        "subject_id",
        "recorded_at",
        "age_in_years(date(birth_date), date(recorded_at)) AS age",
    )


def history_with_ages(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Add the age feature to each historical outcome, computed as of the run date."""
    return with_age(typed_history(spark, data), as_of)


def _encode_features_and_label(df: DataFrame) -> DataFrame:
    """Add the label index and the feature vector (all eight categoricals, with a slot per case)."""
    index = CategoryIndex.fit(df, [*ALL_CATEGORICAL_FEATURES, LABEL])
    return index.only(ALL_CATEGORICAL_FEATURES).with_vectors(
        index.with_indexes(repartition_for_parallelism(df)), NUMERIC_FEATURES
    )


def _vector_summary_columns() -> list[Column]:
    """Return the vector's size (``width``) and non-zero entries (``filled``, e.g. ``3:1 9:34``)."""

    def format_entry(i: int) -> Column:
        position = F.col("features.indices")[i]
        value = F.col("features.values")[i].cast("int")
        return F.when(value != 0, F.concat_ws(":", position, value))

    nonzero_entries = F.concat_ws(
        " ", *map(format_entry, range(len(ALL_CATEGORICAL_FEATURES + NUMERIC_FEATURES)))
    )
    return [F.col("features.size").alias("width"), nonzero_entries.alias("filled")]


def indicator_blocks(spark: SparkSession, data: Data) -> DataFrame:
    """Return the one-hot vector width, active position and row count for each category value."""
    outcomes = usable_outcomes(
        Tables.of(spark, data)["outcome_history"], REPORTING_DATE
    )
    index = CategoryIndex.fit(outcomes, ALL_CATEGORICAL_FEATURES)

    def describe_encoding(feature: str) -> Column:
        one_hot = index.indicator_block(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.col(feature).cast("string").alias("category"),
            one_hot["size"].alias("width"),
            one_hot["indices"][0].alias("position"),
        )

    indexed = index.with_indexes(repartition_for_parallelism(outcomes))
    encodings = indexed.select(
        F.inline(F.array(*map(describe_encoding, ALL_CATEGORICAL_FEATURES)))
    )
    return encodings.groupBy(encodings.columns).agg(F.count("*").alias("n_rows"))


def history_vectors(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize each usable outcome's feature vector, with encodings fitted on the history only."""
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    return _encode_features_and_label(outcomes).select(
        *CANDIDATE_KEY, *_vector_summary_columns()
    )


def encoded_model_input(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Encode the history and cohort candidates together as feature vectors and label indexes."""
    label_index = F.col(index_column(LABEL)).alias("label_index")
    encoded = _encode_features_and_label(
        cohort_model_input(Tables.of(spark, data), as_of)
    )
    return encoded.select(
        *CANDIDATE_KEY, "is_candidate", *_vector_summary_columns(), label_index
    )


def tree_summaries(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the full history and return each tree's size, depth, sample size and root split."""
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    summaries = []
    for tree_no, root in enumerate(read_trees(spark, train(outcomes, settings, as_of))):
        node_numbers = [node.node_no for node in root.walk()]
        depth = max(node_numbers).bit_length() - 1
        summaries.append((tree_no, len(node_numbers), depth, root.weight, root.feature))
    schema = struct_of(
        tree_no=INT, n_nodes=INT, depth=INT, sampled_rows=DOUBLE, first_split=STRING
    )
    return literal_table(spark, summaries, schema)


def class_probabilities(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
) -> DataFrame:
    """Return the predicted probability of every class for each historical outcome of the cohort."""
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    scored = forest.score(cohort_outcomes(tables, as_of), "probabilities")
    class_probs = F.map_from_arrays(F.lit(forest.vocabulary.labels), "probabilities")
    return scored.select(
        *CANDIDATE_KEY,
        LABEL,
        "predicted_label",
        F.explode(class_probs).alias("label", "probability"),
    )
