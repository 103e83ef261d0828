"""Ordered string aggregation in bounded-size chunks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

# Maximum number of items sorted and rendered per group. Longer lists are built as consecutive
# chunks of this size in separate tasks, and only the rendered chunks are concatenated.
CHUNK_SIZE = 1 << 16


def concat_ordered(text: Column, order: Column, separator: str = "") -> Column:
    """Aggregate a group's ``text`` values, joined by ``separator`` in ascending ``order``."""
    items = sort_array(collect_list(struct(order.alias("order"), text.alias("text"))))
    return array_join(items["text"], separator)


def chunk_index(position_col: str, chunk_size: int) -> Column:
    """Return the zero-based chunk index for the zero-based position in ``position_col``."""
    return call_function("div", col(position_col), lit(chunk_size))
