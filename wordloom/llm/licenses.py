"""License detection by digest of the canonicalized text.

Copies of a license differ in case, punctuation, line breaks, copyright statements, holder name and
spelling, none of which changes its terms. These differences are normalized away, and the SHA-256 of
the result is hash-joined to the digests of known licenses. Matches are therefore exact: a text with
one term changed, or one that only mentions a license, does not match.

To find licenses embedded in longer documents, the scan looks up the full text as well as each line,
paragraph and span of paragraphs that could be a license. It uses only built-in Spark functions, and
no text is shuffled.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    from_json,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from wordloom.errors import RejectedInputError
from wordloom.llm.columns import with_column_evaluated_once, null_to_empty
from wordloom.plans.joins import join_size_aware
from wordloom.plans.reuse import materialize

# Keywords that indicate license terms. A holder name ends before any of them, so no term is stripped.
LICENSE_TERM_KEYWORDS = (
    "all are commercial confidential distributed except everyone forbidden is licence licenced"
    " license licensed may must no non noncommercial not only permission permitted prohibited"
    " proprietary redistribution released shall spdx this under unless use"
).split()
# The phrases before and after each occurrence of the holder name in license clauses.
HOLDER_NAME_DELIMITERS = (
    ("neither", "nor the names of"),
    ("nor the names of", "contributors may"),
    ("is provided by", "as is"),
    ("no event shall", "be liable"),
)
# Phrases that start a license grant. A preceding "all rights reserved" is treated as boilerplate.
GRANT_PHRASES = (
    "licenced under",
    "licensed under",
    "permission",
    "redistribution",
    "this source code",
)

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_SYMBOL_PATTERN = r"(?:\(c\)|©)"
_NOT_KEYWORD_PATTERN = rf"(?!(?:{'|'.join(LICENSE_TERM_KEYWORDS)})(?![\p{{L}}\p{{N}}]))"
# A sentence continues after an initial, or after an abbreviation followed by more of the name.
_CONTINUATION_PATTERN = (
    r"(?:(?<![.!?;])|(?<=[ .]\p{L}\.)|(?=[ \t]*+(?:[<(&]|(?:and|or|inc|ltd)\b)))"
)
_HOLDER_PATTERN = rf"(?:{_CONTINUATION_PATTERN}[ \t]*+(?=[^\s\p{{L}}\p{{N}}]*+{_NOT_KEYWORD_PATTERN})\S++)*+"
_COPYRIGHT_START_PATTERN = rf"copyright[ \t:]*+(?:{_COPYRIGHT_SYMBOL_PATTERN}|[\d\[<{{])|{_COPYRIGHT_SYMBOL_PATTERN}[ \t]*+(?:\d\d|copyright)"
_COPYRIGHT_PATTERN = rf"(?={_COPYRIGHT_START_PATTERN}){_HOLDER_PATTERN}"
_RIGHTS_RESERVED_PATTERN = rf"all{_SEPARATOR_PATTERN}rights{_SEPARATOR_PATTERN}reserved(?={_SEPARATOR_PATTERN}(?:{'|'.join(GRANT_PHRASES).replace(' ', _SEPARATOR_PATTERN)}))"
_ITEM_NUMBER_PATTERN = r"\(?\d{1,2}[.)](?=[ \t]+\p{L})"
_IGNORED_TEXT_PATTERN = rf"\n(?:(?:{_LINE_PREFIX_PATTERN}{_COPYRIGHT_PATTERN})++|{_LINE_PREFIX_PATTERN}{_ITEM_NUMBER_PATTERN})"

PREFIX_CHARS = 8
# Shorter licenses are one-sentence notices, which do not span paragraphs.
_MIN_SPAN_CHARS = 120
_MAX_OUTLINES = 20_000

# Maps spelling variants, matched as substrings of lower-case words, to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Scan ``(doc_id, text)`` for licenses and return ``(doc_id, digest, license, notices)``.

    ``known_licenses`` is the output of :func:`compute_license_digests`. ``digest`` is the hash of
    the full canonical text, and ``license`` is the license that the full text matches, or null.
    ``notices`` is the sorted list of licenses matching the full text, a line or a span of
    paragraphs; the rest of the text may restrict them. If several licenses have the same text, the
    name that sorts first is used.

    Null and empty texts, and those without letters or digits, match nothing. Known licenses without
    a name or digest are ignored. Texts are never truncated. Rows with the same id (including null)
    and the same canonical text are deduplicated. Other columns are ignored, and empty input returns
    no rows.
    """
    known_licenses = materialize(known_licenses)
    catalog = known_licenses.groupBy(col("digest").alias("unit")).agg(
        F.min("license").alias("found")
    )
    lines = col("lines")
    paragraphs = array_remove(transform(split(lines, "\n\n"), _join_lines), "")
    fragments = concat(
        "paragraphs",
        split(lines, "\n"),
        _find_candidate_spans(col("paragraphs"), known_licenses),
    )
    fragment_digests = transform(
        array_distinct(fragments), lambda fragment: sha2(fragment, 256)
    )
    lookup_keys = array_union(array("digest"), fragment_digests)
    texts = with_column_evaluated_once(
        docs.select("doc_id", "text"), "lines", canonicalize_lines("text")
    )
    digests = (
        with_column_evaluated_once(texts, "paragraphs", paragraphs)
        .withColumn("digest", sha2(_join_lines(lines), 256))
        .select("doc_id", "digest", explode(lookup_keys).alias("unit"))
    )
    is_full_text = col("unit") == col("digest")
    return (
        join_size_aware(digests, catalog, "unit")
        .filter(is_full_text | col("found").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, col("found"))).alias("license"),
            sort_array(collect_set("found")).alias("notices"),
        )
    )


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Return ``(license, digest, opening, length)`` for each ``(license, text)`` row.

    Rows whose canonical text is empty are dropped.
    """
    canonical = with_column_evaluated_once(
        texts, "terms", _join_lines(canonicalize_lines("text"))
    )
    return canonical.filter(col("terms") != "").select(
        "license",
        sha2("terms", 256).alias("digest"),
        left("terms", lit(PREFIX_CHARS)).alias("opening"),
        F.length("terms").alias("length"),
    )


def canonicalize_lines(text: Column | str) -> Column:
    """Reduce each line of ``text`` to lower-case letters and digits with normalized spelling.

    Strips list item numbers, holder names in clauses, and copyright statements at the start of a
    line, up to the end of the sentence or the first license term keyword. Newlines are preserved.
    """
    lines = regexp_replace(
        concat(lit("\n"), lower(null_to_empty(text))), r"\r\n?", "\n"
    )
    normalized = regexp_replace(
        regexp_replace(lines, _IGNORED_TEXT_PATTERN, "\n"), _RIGHTS_RESERVED_PATTERN, ""
    )
    name_pattern = rf"(?:{_NOT_KEYWORD_PATTERN}[\p{{L}}\p{{N}}]++ ){{0,16}}?"
    for before, after in HOLDER_NAME_DELIMITERS:
        clause_pattern = f"{before} {name_pattern}(?={after})".replace(
            " ", _SEPARATOR_PATTERN
        )
        normalized = regexp_replace(normalized, clause_pattern, f"{before} ")
    normalized = replace(normalized, lit("&"), lit("and"))
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def _join_lines(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))


def _find_candidate_spans(paragraphs: Column, known_licenses: DataFrame) -> Column:
    """Return paragraph spans that start with a known license's prefix and extend to its length."""
    prefix_lengths = (
        known_licenses.filter(col("length") >= _MIN_SPAN_CHARS)
        .select("opening", "length")
        .dropna()
    )
    prefix_lengths = prefix_lengths.distinct().limit(_MAX_OUTLINES + 1).collect()
    if len(prefix_lengths) > _MAX_OUTLINES:
        raise RejectedInputError(
            f"one scan takes at most {_MAX_OUTLINES} long licences"
        )
    lengths_by_prefix = defaultdict(list)
    for prefix, length in prefix_lengths:
        lengths_by_prefix[prefix].append(length)
    length_lookup = from_json(
        lit(json.dumps(lengths_by_prefix)), "map<string, array<int>>"
    )

    def build_span(first_paragraph: Column, index: Column, length: Column) -> Column:
        def append_paragraph(acc: Column, paragraph: Column) -> Column:
            return when(F.length(acc) < length, concat(acc, paragraph)).otherwise(acc)

        return aggregate(
            F.slice(paragraphs, index + 2, length), first_paragraph, append_paragraph
        )

    def build_spans_from(first_paragraph: Column, index: Column) -> Column:
        target_lengths = coalesce(
            length_lookup[left(first_paragraph, lit(PREFIX_CHARS))], array()
        )
        return transform(
            target_lengths, lambda length: build_span(first_paragraph, index, length)
        )

    return flatten(transform(paragraphs, build_spans_from))
