"""Cleaning rules for the users' text fields, and the user dimension's surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    date_format,
    left,
    lit,
    lower,
    regexp_extract_all,
    substr,
    transform,
    trim,
    upper,
)

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def capitalize_words(text: Column) -> Column:
    """Capitalize each alphanumeric token: ``o'NEIL-smith`` becomes ``O'Neil-Smith``.

    Spark's ``initcap`` does not treat apostrophes or hyphens as word boundaries.
    """
    tokens = regexp_extract_all(lower(text), lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return array_join(transform(tokens, _upper_first), "")


def _upper_first(text: Column) -> Column:
    return concat(upper(left(text, lit(1))), substr(text, lit(2)))


def state_code() -> Column:
    return upper(trim("state"))


def occupation() -> Column:
    return lower(trim("occupation"))


def clean_user_fields() -> dict[str, Column]:
    """Return expressions that normalize ``first_name``, ``last_name``, ``occupation`` and ``state``."""
    return {
        "first_name": capitalize_words(trim("first_name")),
        "last_name": capitalize_words(trim("last_name")),
        "occupation": occupation(),
        "state_code": state_code(),
    }


def user_key(user_id: Column | str, record_time: Column | str) -> Column:
    """Build the surrogate key from the user id and the record time at second precision; null if either is null."""
    return concat(user_id, lit("_"), date_format(record_time, "yyyyMMddHHmmss"))
