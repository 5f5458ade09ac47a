"""Strict parsers for numeric strings and CSV fields.

Spark's casts trim whitespace and accept signs and other formats, so each parser first validates
the entire string against the one format it allows.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

INTEGER = "-?[0-9]++"
DECIMAL_PATTERN = INTEGER + r"(?:\.[0-9]++)?"

# A user-entered subject id. Eighteen digits always fit in 64 bits.
_SUBJECT_REF_PATTERN = " *[0-9]{1,18} *"

# One RFC 4180 field. The quantifiers are possessive, so long lines cannot cause backtracking.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign; null for other input or on overflow."""
    return F.when(is_full_match(text, INTEGER), text.try_cast(data_type))


def parse_subject_ref(text: Column) -> Column:
    """Parse a user-entered subject id, returning null if it is not a whole number."""
    return F.when(
        is_full_match(text, _SUBJECT_REF_PATTERN), F.trim(text).try_cast("bigint")
    )


def require_subject_id(subject_ref: str | int) -> int:
    """Parse a job argument like ``parse_subject_ref``, but raise ``ValueError`` if invalid."""
    if not re.fullmatch(_SUBJECT_REF_PATTERN, str(subject_ref)):
        raise ValueError(f"a subject id must be a whole number, got {subject_ref!r}")
    return int(subject_ref)


def split_csv_line(line: Column) -> Column:
    """Split an RFC 4180 line into fields, preserving quotes; null if the line is malformed.

    Spark's CSV parser tolerates stray and unclosed quotes, so it would accept malformed lines.
    """
    return F.when(is_full_match(line, r'[^"\r\n]*+'), F.split(line, ",", -1)).when(
        is_full_match(line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
        ),
    )


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a ``split_csv_line`` field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
