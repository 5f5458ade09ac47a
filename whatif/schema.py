"""Input table schemas and the model's key, feature and label columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns shared by historical outcomes and candidates.
_MODEL_TYPES = dict(
    option_id=LONG,
    subject_id=LONG,
    gender=STRING,
    birth_date=DATE,
    marital_status_id=LONG,
    residence_id=LONG,
    case_id=LONG,
    classification=STRING,
    theme_id=LONG,
    score_parent_id=LONG,
    score=INT,
    goal_reached=INT,
    relapsed=STRING,
)
MODEL_SCHEMA = struct_of(**_MODEL_TYPES)
MODEL_COLUMNS = tuple(_MODEL_TYPES)

TABLE_SCHEMAS = {
    "subjects": struct_of(
        subject_id=LONG,
        gender=STRING,
        birth_date=DATE,
        marital_status_id=LONG,
        residence_id=LONG,
    ),
    "cases": struct_of(case_id=LONG, classification=STRING, theme_id=LONG),
    "reports": struct_of(
        report_id=LONG,
        subject_id=LONG,
        case_id=LONG,
        reported_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        urgency=DOUBLE,
        keywords=ArrayType(STRING),
        narrative=STRING,
    ),
    "domain_scores": struct_of(
        score_id=LONG,
        score_parent_id=LONG,
        life_area_id=LONG,
        score=INT,
        scored_at=TIMESTAMP_NTZ,
    ),
    "intervention_options": struct_of(
        option_id=LONG, is_inactive=INT, option_name=STRING
    ),
    "outcome_history": struct_of(
        **_MODEL_TYPES | dict(birth_date=TIMESTAMP_NTZ, recorded_at=TIMESTAMP_NTZ)
    ),
    "history_lines": struct_of(
        file_name=STRING, line_no=LONG, line_text=STRING, delivered_at=TIMESTAMP_NTZ
    ),
    "subject_updates": struct_of(
        update_id=LONG,
        subject_id=LONG,
        is_deleted=BOOLEAN,
        gender=STRING,
        birth_text=STRING,
        marital_status_id=LONG,
        residence_id=LONG,
        changed_at=TIMESTAMP_NTZ,
    ),
    "score_requests": struct_of(
        request_id=LONG, subject_ref=STRING, requested_at=TIMESTAMP_NTZ
    ),
    "cohort_members": struct_of(subject_id=LONG),
}

SUBJECT_ATTRIBUTES = ("gender", "birth_date", "marital_status_id", "residence_id")
CASE_ATTRIBUTES = ("classification", "theme_id")

# Register columns used to build candidates.
REGISTER_COLUMNS = {
    "subjects": ("subject_id", *SUBJECT_ATTRIBUTES),
    "reports": ("case_id", "subject_id"),
    "cases": ("case_id", *CASE_ATTRIBUTES),
    "domain_scores": ("score_parent_id", "score"),
    "intervention_options": ("option_id", "is_inactive"),
}

CANDIDATE_KEY = ("subject_id", "case_id", "score", "option_id")

# Model features, in feature vector order. The case feature has one category per case, so its
# cardinality grows with the data and forests exclude it by default.
CASE_CATEGORY = "score_parent_id"
ALL_CATEGORICAL_FEATURES = (
    "option_id",
    "gender",
    "marital_status_id",
    "residence_id",
    "classification",
    "theme_id",
    CASE_CATEGORY,
    "score",
)
CATEGORICAL_FEATURES = tuple(
    name for name in ALL_CATEGORICAL_FEATURES if name != CASE_CATEGORY
)
NUMERIC_FEATURES = ("goal_reached", "age")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Prefixes for per-feature output columns, such as "marital_index".
SHORT_NAMES = {
    "option_id": "option",
    "gender": "gender",
    "marital_status_id": "marital",
    "residence_id": "residence",
    "classification": "classification",
    "theme_id": "theme",
    "score_parent_id": "parent",
    "score": "score",
    "goal_reached": "goal",
    "age": "age",
}

# The label column and its two usual values, Dutch for "yes" and "no". Other values also occur.
LABEL = "relapsed"
RELAPSED = "Ja"
NOT_RELAPSED = "Nee"

# Default job dates: the last two month-end runs, and the cutoff from which outcomes count as
# recent in out-of-time validation.
REPORTING_DATE = date(2025, 2, 28)
PREVIOUS_REPORTING_DATE = date(2025, 1, 31)
REVIEW_CUTOFF = date(2024, 7, 1)


def table_schema(table: str, columns: tuple[str, ...]) -> StructType:
    """Return the declared schema for a subset of a table's columns."""
    return StructType([TABLE_SCHEMAS[table][name] for name in columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types."""
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match the schema."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"expected {len(schema)} columns, got {len(df.columns)}: {df.columns}"
        )
    return conform(df.toDF(*schema.names), schema)


def require_columns(
    table: str, schema: StructType, required_schema: StructType
) -> None:
    """Raise ``ValueError`` unless ``schema`` has every required column with its exact type."""
    errors = []
    for field in required_schema:
        if field.name not in schema.names:
            errors.append(f"{field.name} is missing")
            continue
        actual = schema[field.name].dataType.simpleString()
        expected = field.dataType.simpleString()
        if actual != expected:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise ValueError(f"table {table}: {'; '.join(errors)}")
