"""Row-level validation that separates valid rows from rows to quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows have an additional ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    df: DataFrame, rejection_rules: dict[str, Column]
) -> ValidationResult:
    """Reject rows matching any of ``rejection_rules``, using the first match's name as the reason."""
    reason = coalesce(
        *[when(condition, name) for name, condition in rejection_rules.items()]
    )
    rejected = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return ValidationResult(df.filter(reason.isNull()), rejected)
