"""Helpers for generating unique names."""

import uuid
from collections.abc import Iterable


def make_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, for use as a directory or table name."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_unused_column_name(name: str, existing_columns: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_columns``. Deterministic."""
    lowercase_columns = {column.lower() for column in existing_columns}
    while name.lower() in lowercase_columns:
        name += "_"
    return name
