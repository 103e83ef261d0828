"""Column expressions and small DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from wordloom.naming import make_unique_name

# A word is a run of characters other than space, tab, LF, vertical tab, form feed and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_RUN = 4096


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def identity(*values: Column, seed: int = 0) -> Column:
    """Return a seeded, null-aware 128-bit hash of ``values`` as a ``(high, low)`` struct."""
    hash_inputs = [expr for value in values for expr in (value.isNull(), value)]
    halves = [
        xxhash64(lit(seed), lit(half), *hash_inputs).alias(half)
        for half in ("high", "low")
    ]
    return struct(*halves)


def hash_uniform(*values: Column, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by ``values`` and ``seed``."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def count_below(sorted_array: Column, bound: Column) -> Column:
    """Count the elements of an ascending array that are less than ``bound``, using binary search.

    Both arguments are evaluated at every step, so pass plain columns or cheap expressions.
    """

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < bound, candidate).otherwise(acc)

    top_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0)), lit(0), search_step)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as the column ``name``, ensuring it is evaluated only once per row.

    Spark may inline a column into a downstream lambda or filter, which then recomputes it for every
    array element. Passing the column through a generator (``explode``) prevents this.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(column(name))))


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, key_col: str
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Counts must be at least 1. Copies are generated in batches, repartitioned by ``key_col`` and
    batch, so that a large count does not cause skew.
    """
    start_col = make_unique_name("first")
    last_index = col(count_col) - 1
    batches_df = df.withColumn(
        start_col, explode(sequence(lit(0), last_index, lit(_COPIES_PER_RUN)))
    )
    indices = sequence(
        start_col, least(col(start_col) + (_COPIES_PER_RUN - 1), last_index)
    )
    return (
        batches_df.repartition(key_col, start_col)
        .withColumn(index_col, explode(indices))
        .drop(start_col)
    )
