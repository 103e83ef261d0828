"""Minimum-cost structural repair of conversations.

Spark sorts the turns, detects faults and applies the edits. Python receives only one symbol per
turn, from which the survivor-coalescence Viterbi decoder in :mod:`wordloom.llm.viterbi` selects
the edits.

An oversized conversation is split into parts of bounded size. Each part is first reduced, in its
own task, to the minimum-cost transitions between every pair of states. The same decoder runs over
those summaries to determine the state at each part boundary. The parts are then repaired
independently, with exactly the edits that a single pass over the whole conversation would choose,
including how ties are broken.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    lag,
    lead,
    left,
    lit,
    octet_length,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from wordloom.llm import turn_grammar
from wordloom.llm.columns import with_column_evaluated_once, identity, null_to_empty
from wordloom.llm.turn_grammar import (
    DELETE,
    EMPTY,
    FAULTS,
    INSERT,
    EditCosts,
    TurnGrammar,
)
from wordloom.llm.viterbi import Transition
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.ranking import running_totals
from wordloom.plans.reuse import materialize, materialize_with_count

DEFAULT_COSTS = EditCosts()
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Added to each turn's size so that the byte limit also bounds the number of turns per part.
_TURN_OVERHEAD_BYTES = 1024
_ROWS_PER_BATCH = 256
_PLAN_SCHEMA = "struct<audit string, cost long, turns array<struct<edit string, source int, role string>>>"
_TRANSITION_COSTS_SCHEMA = "array<array<struct<target int, cost long>>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, *, part_bytes: int = 1 << 20
) -> DataFrame:
    """Repair conversations to an optional system turn, then alternating user and assistant turns.

    The input is ``(conv_id, turn, role, text)``. Each turn gets the first fault that applies:
    ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in one of ``.!?``). Blank and duplicate turns are deleted. Other
    turns are kept, relabeled or deleted, and empty turns may be inserted. Ties between minimum-cost
    repairs go to the one whose ``audit`` string (one letter per edit) sorts first in ASCII order.

    Returns ``(conv_id, part, turns, audit, cost, ...)``, where ``turns`` holds the repaired
    ``(turn, role, text, edit)`` structs. The remaining columns count each fault in the input,
    ``gaps`` in turn numbers and ``illegal`` role transitions. A conversation is normally one row
    with a null ``part``. One larger than ``part_bytes`` is never collected into a single row: it
    spans several rows ordered by ``part``, and a very long text gets its own part.

    Turns are sorted by ``turn`` (nulls first), then by role and text; repeated rows count as
    duplicates. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    grammar = TurnGrammar(costs)
    # Wrap the join key in a struct so that null ids match each other.
    keyed_turns = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        *[null_to_empty(name).alias(name) for name in ("role", "text")],
    )
    sizes = keyed_turns.groupBy("key").agg(F.sum(_estimate_turn_bytes()).alias("total"))
    oversized, n_oversized = materialize_with_count(
        sizes.where(col("total") > part_bytes)
    )
    if not n_oversized:
        return _apply_repairs(_group_whole_conversations(keyed_turns), grammar)
    flagged = join_size_aware(keyed_turns, oversized, "key")
    unsplit = _group_whole_conversations(flagged.where(col("total").isNull()))
    parts = materialize(
        _split_into_parts(flagged.where(col("total").isNotNull()), part_bytes)
    )
    return _apply_repairs(
        unsplit.unionByName(_with_boundary_states(parts, grammar)), grammar
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return each conversation's counts, audit string and the SHA-256 of its ``role:text`` lines.

    Hashing is sequential, so the parts of an oversized conversation are streamed through one task.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    parts = repaired.withColumn("lines", array_join(lines, "\n")).drop("turns")
    unsplit_report = parts.where(col("part").isNull()).select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )

    def merge_parts(conv_parts: Iterable[dict]) -> Iterator[dict]:
        totals = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for part in conv_parts:
            totals.update({name: part[name] for name in COUNT_COLUMNS})
            audits.append(part["audit"])
            if part["lines"]:
                digest.update((separator + part["lines"]).encode())
                separator = "\n"
        summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield {"conv_id": part["conv_id"], **totals, **summary}

    split_parts = parts.where(col("part").isNotNull())
    return unsplit_report.union(
        _stream_parts(split_parts, "conv_id", merge_parts, unsplit_report.schema)
    )


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    part_defaults = {
        "part": lit(None).cast("long"),
        "before": lit(None).cast("struct<turn long, initial string>"),
        "first_state": lit(EMPTY),
        "last_state": lit(None).cast("int"),
    }
    return _collect_turns(df.withColumn("is_repeat", lit(False)), "key").withColumns(
        part_defaults
    )


def _split_into_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations by byte size, first flagging duplicate turns across parts."""
    with_offsets = running_totals(
        df, {"end": _estimate_turn_bytes()}, ["turn", "role", "text"], ["key"]
    )
    content_key = identity(col("key.conv_id"), col("role"), col("text"))
    with_offsets = materialize(with_offsets.withColumn("said", content_key))
    first_offsets = with_offsets.groupBy("said").agg(F.min("end").alias("first_end"))
    part_columns = {
        "is_repeat": col("end") > col("first_end"),
        "part": floor((col("end") - _estimate_turn_bytes()) / part_bytes),
    }
    return _collect_turns(
        attach(with_offsets, first_offsets, "said").withColumns(part_columns),
        "key",
        "part",
    )


def _collect_turns(df: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's sorted ``turns``, adding a role code (``initial``) and a ``fault``."""

    def annotate_turn(turn: Column, index: Column) -> Column:
        last_char = right(rtrim(turn.text, lit(_WHITESPACE)), lit(1))
        is_duplicate = turn.is_repeat | (
            array_position("said", col("said")[index]) <= index
        )
        fault = (
            when(last_char == "", turn_grammar.BLANK)
            .when(is_duplicate, turn_grammar.DUPLICATE)
            .when(~last_char.isin(*".!?"), turn_grammar.TRUNCATED)
        )
        role_code = left(turn.role, lit(1))
        role_code = when(role_code.isin(*turn_grammar.ROLE_CODES), role_code)
        return struct(
            *[turn[name].alias(name) for name in ("turn", "role", "text")],
            role_code.otherwise(turn_grammar.OTHER_ROLE_CODE).alias("initial"),
            fault.alias("fault"),
        )

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text", "is_repeat")))
    grouped = df.groupBy(*group_cols).agg(sorted_turns.alias("turns"))
    grouped = with_column_evaluated_once(
        grouped, "said", arrays_zip("turns.role", "turns.text")
    )
    return with_column_evaluated_once(
        grouped, "turns", transform("turns", annotate_turn)
    ).drop("said")


def _encode_turn_symbols() -> Column:
    return transform("turns", lambda t: concat_ws("", t.initial, left(t.fault, lit(1))))


def _summarize_turn(turn: Column) -> Column:
    return struct(turn["turn"].alias("turn"), turn["initial"].alias("initial"))


def _with_boundary_states(parts: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """Add each part's preceding turn (``before``) and its ``first_state`` and ``last_state``."""
    transition_costs_type = to_arrow_type(DataType.fromDDL(_TRANSITION_COSTS_SCHEMA))

    @arrow_udf(_TRANSITION_COSTS_SCHEMA)
    def compute_transition_costs(symbols: pa.Array) -> pa.Array:
        stages = map(grammar.crossings, symbols.to_pylist())
        transition_costs = [
            [[step[:2] for step in steps] for steps in stage] for stage in stages
        ]
        return pa.array(transition_costs, transition_costs_type)

    def decode_states(conv_parts: Iterable[dict]) -> Iterator[dict]:
        decoder = grammar.decoder()
        pending_parts = deque()
        state = EMPTY
        for part in conv_parts:
            pending_parts.append(part)
            stage = [
                [Transition(**step) for step in steps]
                for steps in part.pop("crossings")
            ]
            decoded_steps = decoder.advance(stage)
            if part["is_last"]:
                decoded_steps += decoder.advance(grammar.ending())[:-1]
            for step in decoded_steps:
                decoded_part = pending_parts.popleft()
                last_state = None if decoded_part["is_last"] else step.target
                yield decoded_part | {"first_state": state, "last_state": last_state}
                state = step.target

    part_window = Window.partitionBy("key").orderBy("part")
    is_last = lead("part").over(part_window).isNull()
    summaries = parts.select(
        "key",
        "part",
        compute_transition_costs(_encode_turn_symbols()).alias("crossings"),
        _summarize_turn(element_at("turns", -1)).alias("before"),
    ).withColumns({"before": lag("before").over(part_window), "is_last": is_last})
    state_columns = [lit(EMPTY).alias(name) for name in ("first_state", "last_state")]
    schema = summaries.select(
        "key", "part", "before", *state_columns
    ).schema.toNullable()
    return join_size_aware(
        parts, _stream_parts(summaries, "key", decode_states, schema), ["key", "part"]
    )


def _stream_parts(
    parts: DataFrame, key: str, process_group: Callable, schema: StructType
) -> DataFrame:
    """Stream each conversation's parts in order through ``process_group`` and return its rows."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (
            row
            for _, group in groupby(rows, itemgetter(key))
            for row in process_group(group)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        parts.repartition(key)
        .sortWithinPartitions(key, "part")
        .mapInArrow(process_partition, schema)
    )


def _apply_repairs(parts: DataFrame, grammar: TurnGrammar) -> DataFrame:
    def apply_edit(step: Column) -> Column:
        source = get("turns", step.source)
        return struct(
            source["turn"].alias("turn"),
            coalesce(step.role, source["role"]).alias("role"),
            null_to_empty(source["text"]).alias("text"),
            step.edit.alias("edit"),
        )

    def sum_over_adjacent_turns(metric: Callable[[Column, Column], Column]) -> Column:
        summaries = transform("turns", _summarize_turn)
        values = zip_with(array_prepend(summaries, col("before")), summaries, metric)
        return aggregate(
            values, lit(0).cast("long"), lambda acc, x: acc + zeroifnull(x)
        )

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return greatest(current["turn"] - previous["turn"] - 1, lit(0))

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return (
            ~concat(previous["initial"], current["initial"]).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).cast("int")

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("turns", lambda turn: turn.fault == fault))
            .cast("long")
            .alias(fault)
        )

    return with_column_evaluated_once(
        parts, "plan", _build_repair_plan(grammar)
    ).select(
        "key.conv_id",
        "part",
        transform("plan.turns", apply_edit).alias("turns"),
        "plan.audit",
        "plan.cost",
        sum_over_adjacent_turns(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_adjacent_turns(is_illegal_transition).alias("illegal"),
    )


def _build_repair_plan(grammar: TurnGrammar) -> Column:
    """Return a part's audit and cost, plus each repaired turn's edit, source index and new role."""
    plan_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    def plan_part(symbols: str, first_state: int, last_state: int | None) -> tuple:
        edits, cost = grammar.cheapest_edits(symbols.split(), first_state, last_state)
        turns, source_index = [], 0
        for kind, role in edits:
            if kind != DELETE:
                turns.append((kind, None if kind == INSERT else source_index, role))
            source_index += kind != INSERT
        return "".join(edit.kind for edit in edits), cost, turns

    @arrow_udf(_PLAN_SCHEMA)
    def plan_batch(
        symbols: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        # Cache the plans, since most conversations share one of a few symbol sequences.
        arguments = (
            values.to_pylist() for values in (symbols, first_states, last_states)
        )
        return pa.array(map(cache(plan_part), *arguments), plan_type, size=len(symbols))

    return plan_batch(
        array_join(_encode_turn_symbols(), " "), "first_state", "last_state"
    )
