"""Naive pure-Python reference implementations that follow each operator's definition directly."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

from wordloom.llm.licenses import (
    GRANT_PHRASES,
    HOLDER_NAME_DELIMITERS,
    SPELLING_VARIANTS,
    LICENSE_TERM_KEYWORDS,
)
from wordloom.llm.turn_grammar import EditCosts


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and ``(role, text)`` turns of the minimum-cost repair.

    ``turns`` holds ``(role, text, fault)`` tuples. Edit scripts are explored in ``(cost, audit)``
    order. A script is pruned if an earlier one consumed the same turns and ended in the same role,
    since it cannot give a better result.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_consumed, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((n_consumed, initials[-1:]))
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        transitions = [
            (costs.insert, "I", 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        for role, text, fault in turns[n_consumed : n_consumed + 1]:
            transitions.append((costs.delete, "D", 1, ()))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                transitions.append((penalty, "K", 1, ((role, text),)))
                for new_role in ("user", "assistant"):
                    transitions.append(
                        (penalty + costs.rerole, "R", 1, ((new_role, text),))
                    )
        for edit_cost, edit, step, emitted in transitions:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, n_consumed + step, repaired + emitted),
            )


def build_repair_report_row(rows: list[tuple], costs: EditCosts) -> tuple:
    """Build the report row, excluding the id, from one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        words = split_words(text)
        faults = {
            "blank": not words,
            "duplicate": (role, text) in seen,
            "truncated": words and words[-1][-1] not in ".!?",
        }
        turns.append(
            (
                role,
                text,
                next((name for name, detected in faults.items() if detected), None),
            )
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = Counter(fault for _, _, fault in turns)
    n_illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
    counts = [fault_counts[name] for name in ("blank", "duplicate", "truncated")]
    return n_gaps, *counts, n_illegal_transitions, cost, audit, digest


def find_periodic_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return ``(start, length, period)`` for each run, trying every period in ascending order."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(words, words[period:])
        )
        for match in re.finditer("=+", match_mask):
            period_by_span.setdefault((match.start(), len(match[0]) + period), period)
    runs = [
        (start, n, p)
        for (start, n), p in period_by_span.items()
        if n >= max(min_length, min_repeats * p)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def build_run_report_row(words: list[str]) -> tuple:
    """Build the periodic-run report row for one text, excluding the id."""
    runs = find_periodic_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(
            " ".join(word for i, word in enumerate(words) if i not in dropped_positions)
        ),
    )


def build_quality_signal_row(text: str | None) -> tuple:
    """Return a text's five quality signals and whether it fails the heuristic rules."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def without_statements(line: str) -> str:
    """Strip leading copyright statements from a lowercase line, or otherwise its list item number."""
    start = re.match(r"(?:(?![(©])[\W_])*", line).end()
    copyright_pattern = (
        r"copyright[ \t:]*(\(c\)|[©\d\[<{])|(\(c\)|©)\s*(\d\d|copyright)"
    )
    if not re.match(copyright_pattern, line[start:]):
        return re.sub(r"^\(?\d\d?[.)](?=\s+[^\W\d])", "", line[start:])
    words, prev_word = line[start:].split(), ""
    while words:
        is_sentence_end = prev_word[-1:] in tuple(".!?;") and not re.search(
            r"(^|\.)[^\W\d]\.$", prev_word
        )
        is_license_keyword = (
            re.match(r"[\W_]*([^\W_]*)", words[0])[1] in LICENSE_TERM_KEYWORDS
        )
        if (
            is_license_keyword
            or is_sentence_end
            and not re.match(r"[<(&]|(and|or|inc|ltd)\b", words[0])
        ):
            break
        prev_word = words.pop(0)
    return without_statements(" ".join(words))


def normalize_text(text: str | None) -> str:
    lines = re.split(r"\r\n|\r|\n", (text or "").lower())
    normalized = " ".join(map(without_statements, lines)).replace("&", " and ")
    normalized = " ".join(re.findall(r"[^\W_]+", normalized))
    for grant in GRANT_PHRASES:
        normalized = normalized.replace(f"all rights reserved {grant}", grant)
    for prefix, suffix in HOLDER_NAME_DELIMITERS:
        head, *segments = normalized.split(f"{prefix} ")
        for i, segment in enumerate(segments):
            holder_words = segment.partition(suffix)[0].split()
            if (
                suffix in segment
                and len(holder_words) <= 16
                and not set(holder_words) & set(LICENSE_TERM_KEYWORDS)
            ):
                segments[i] = segment[segment.index(suffix) :]
        normalized = f"{prefix} ".join([head, *segments])
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = normalized.replace(variant, canonical)
    return normalized.replace(" ", "")
