"""Builders for small test datasets. All data is synthetic, including the malformed records."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.frames import create_arrow_table
from wordloom.sources.datasets import SCHEMAS

# Edge cases for trimming, quoting, escaping, line splitting and UTF-16 ordering.
EDGE_CASE_WORDS = [
    "\\N",
    "null",
    '"',
    '"q',
    'q"',
    '""',
    "#hash",
    "back\\slash",
    "a:b",
    "a;",
    "%",
    "_",
    "*",
    "\ufeffmark",
    "\ufeff",
    "\x00",
    "\x00nul",
    "\x01",
    "v\x0bt",
    "\x0b",
    "n\x85l",
    "l\u2028s",
    "\u3000",
    "n\xa0b",
    "\uff5e",
    "\U00020b9f",
    "\xe9",
    "e\u0301",
    "Sword",
    "sword",
    "sword,",
]

EDGE_CASE_FILE_NAMES = [
    "a.txt.segment",
    "a.b.c",
    "a.b.c..",
    "a..txt.seg",
    "a1.txt.segment",
    "a10.txt.segment",
    "b02.x; y (2).txt.segment",
    "b03.p+q%20r.txt.segment",
    "b04.[x]{y}*?.txt.segment",
    "c1.l\u2028s.txt.segment",
    "c2.back\\slash#.txt.segment",
    "c3.plain.txt.gz",
    "c4.k=v.txt.ZST",
    "\uff5e1.t.txt.segment",
    "\U00020b9f1.t.txt.segment",
    "07.unsigned.txt.segment",
    "08.unsigned.txt.segment",
    ".txt.segment",
    "_hidden.txt.segment",
    "_k=v.txt.segment",
    " padded .txt.segment",
    "x" * 243 + ".txt.segment",
    "a.txt",
    "a.txt.",
    "bare",
    "gz",
    "...",
    "\xe9.txt.segment",
    "e\u0301.txt.segment",
]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def encode_double(number: float) -> bytes:
    """Encode ``number`` as a big-endian double, the storage format for averages."""
    return struct.pack(">d", number)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema_ddl),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_edge_case_tables(folder: Path) -> str:
    """Write a dataset with edge-case rows in every table."""
    return write_tables(
        folder,
        corpus_lines=_make_corpus_lines(),
        raw_files=_make_raw_files(),
        file_changes=_make_file_changes(),
        batch_counts=_make_batch_counts(),
        index_lines=_make_archived_lines(_make_index_lines()),
        stored_averages=_make_stored_averages(),
        average_puts=_make_average_puts(),
        store_cells=_make_store_cells(),
        export_lines=_make_archived_lines(_make_export_lines()),
        word_lookups=_make_word_lookups(),
        saved_searches=_make_saved_searches(),
        documents=_make_documents(),
    )


def _generate_text(rng: random.Random, n_words: int) -> str:
    vocabulary = ["the", "of", "river", "lake", "guest", "rain", *EDGE_CASE_WORDS]
    weights = [1 / rank**1.2 for rank in range(1, len(vocabulary) + 1)]
    separators = [" "] * 8 + ["  ", "\t", "\f"]
    return "".join(
        word + rng.choice(separators)
        for word in rng.choices(vocabulary, weights, k=n_words)
    )


def _make_corpus_lines() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i, name in enumerate([*EDGE_CASE_FILE_NAMES, "a.txt.segment"]):
        # Adjacent files share a "hero" token, which links them into connected components.
        shared_tokens = f"hero{i} " * 12 + (f"hero{i + 1} " * 10 if i % 9 else "")
        texts = [_generate_text(rng, rng.randint(1, 25)) for _ in range(6)] + [
            shared_tokens,
            None,
            "",
            " \r",
        ]
        file_id, batch_no = i * 10**10 - 5, (-1, 2, 3, 9, 2**31 - 1)[i % 5]
        timestamp = at(rng.choice([-0.5, 0, 23.99, 24, 100]))
        rows += [
            (file_id, 3 * n - 4, name, text, batch_no, timestamp)
            for n, text in enumerate(texts)
        ]
    rows += [
        (1, 1, "d1.wordless.txt.segment", None, 5, at(500)),
        (2, 1, "d2.long.txt.segment", "江" * 22_000 + " the\nof\rriver", 2, at(1)),
        (3, 1, "d3.refrain.txt.segment", "la " * 301 + "do " * 300, 2, at(-500_000)),
        (4, 1, "09.stranger.txt.segment", "unheard unseen", 3, at(2)),
        (5, 1, "nameless", "orphan orphan", 7, at(3)),
    ]
    duplicates = rng.sample(rows, 20) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows + duplicates


def _make_raw_files() -> list[tuple]:
    rng = random.Random(2)
    contents = [
        b"",
        b"\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf\xef\xbb\xbftwo marks\n",
        b"lone\rcr\r",
        b"cr\r\nlf\r\n\r\n\n\rend",
        b"bad \xff byte \xe4\xb8 cut \xed\xa0\x80 \xf0\x9f\n",
        "no\u2028break\x85here\x0bor\x0chere".encode(),
        b"\x00\n\x00",
    ]
    texts = [
        f"{_generate_text(rng, 9)}\n{_generate_text(rng, 9)}".encode()
        for _ in EDGE_CASE_FILE_NAMES
    ]
    return [
        *zip(EDGE_CASE_FILE_NAMES, texts),
        *[(f"e{n}.txt.segment", content) for n, content in enumerate(contents)],
        *[(f"f{n}.txt.bz2", content) for n, content in enumerate(contents)],
        ("b.txt._COPYING_", b"still being copied\r\nriver"),
        ("nameless._COPYING_", b"river"),
        ("_b.txt._COPYING_", b"hidden"),
        ("g [1]+%41.txt.GZ", b"not packed"),
        ("..", b"hidden"),
    ]


def _make_file_changes() -> list[tuple]:
    return [
        (1, "a.txt.segment", "write", "overruled", at(1)),
        (2, "a.txt.segment", "write", "the the\nrewritten", at(1)),
        (2, "a.txt.segment", "write", "the the\nrewritten", at(1)),
        (9, "a1.txt.segment", "write", "late notice", at(1)),
        (3, "a1.txt.segment", "delete", "ignored text", at(2)),
        (4, "a10.txt.segment", "write", None, at(2)),
        (5, "new1.txt.segment", "touch", "brand new the", at(2)),
        (6, "unknown.txt.segment", "delete", None, at(2)),
        (7, "bare", "write", "no book", at(2)),
        (8, "d3.refrain.txt.segment", "delete", None, at(-900_000)),
    ]


def _make_batch_counts() -> list[tuple]:
    return [
        ("the", "x", 2**31, 1),
        ("the", "x", 2**31, 1),
        ("the", "x", 5, 2),
        ("the", "y", 1, 2),
        ("The", "x", 1, 1),
        ("the ", "x ", 1, 1),
        ("", "", 4, 1),
        ("zero", "x", 0, 1),
        ("the", "z", -3, 1),
        (None, "x", 1, 1),
        ("the", None, 1, 1),
        ("the", "w", None, 1),
    ]


def _make_archived_lines(lines: list[str | None]) -> list[tuple]:
    sources = ["one.txt", "_two.txt", ".three", "k=v %41 江[x].gz", "y" * 255]
    rows = [(n, sources[n % len(sources)], line) for n, line in enumerate(lines)]
    return [*rows, (-1, "only empty lines", ""), (-2, "one line", "\ufeffalone\t7.0")]


def _make_index_lines() -> list[str | None]:
    return [
        "the\ta:1; z:2; ",
        "the\tz:3; a:007; z:1; ",
        "the\tcut:1; off:",
        "a:b\tx; y:2; ",
        " padded \t b\tc :0; ",
        "\ufeffmark\tx:999999999; x:999999999; x:999999999; ",
        "of\tx:2; ",
        "of\tx:2; ",
        "river\tx:3; y:4; ",
        "l\u2028s\tn\x85l:1; ",
        "ten\tx:1234567890; ",
        "cr\tx:1; \r",
        "tail\tx:1; \u2028",
        "space\tx:1;",
        "digits\tx:\u0663; ",
        "\tx:1; ",
        "nobook\t:1; ",
        "no tab x:1; ",
        "none\t",
        "colons\tx:y:1; ",
        "",
        None,
        "wide\t" + "".join(f"book{n}:{n}; " for n in range(20_000)),
    ]


def _make_stored_averages() -> list[tuple]:
    averages = {
        "the": 3.6666666666666665,
        "of": 2.0000001,
        "river": 3.6,
        "la": 301.0,
        "do": 300.0,
        "then": 2.0,
        "them": 2.0,
        "they": 9.0,
        "thee": 1.0,
        "theme": 2.0,
        "thermal": 1e7,
        "a": 1.0,
        "aa": 1.0,
        "ab": 5.0,
        "ba": 4.0,
        "": 1.0,
        "w" * 64: 1.0,
        "w" * 127 + "xyz": 2.5,
        "v" + "w" * 126 + "xyz": 2.5,
        "tab\tinside": 1.0,
    }
    return [
        *averages.items(),
        *[(word, 1.0 + n % 3) for n, word in enumerate(EDGE_CASE_WORDS)],
    ]


def _make_average_puts() -> list[tuple]:
    return [
        (1, "the", 1.0, at(5)),
        (3, "the", 3.0, at(5)),
        (4, "of", 2.0000001, at(1)),
        (5, "fresh", 7.0, at(1)),
        (6, "", 1.0, at(1)),
        (7, None, 1.0, at(1)),
        (8, "fresh", None, at(9)),
        (9, "The", 2.0, at(1)),
        (10, "river", None, at(1)),
        (2, "the", 2.0, at(5)),
        (11, "the", 11.0, at(4)),
        (1, "the", 1.0, at(5)),
    ]


def _make_store_cells() -> list[tuple]:
    numbers = [
        1.0,
        7 / 3,
        1e7,
        9999999.0,
        0.001,
        2.5e-4,
        -0.0,
        2e23,
        2.0**60,
        1e-310,
        -1.5e300,
    ]
    numbers += [float("nan"), float("inf"), float("-inf")]
    keys = [word.encode() for word in EDGE_CASE_WORDS]
    keys += [b"", b"\xff", b"\xfe", b"\xe4\xb8", b"t\tb", b"l\nf", b"c\r", b" pad "]
    average_column = ("Content", "average num")
    return [
        *[
            (key, *average_column, encode_double(numbers[n % len(numbers)]), at(5))
            for n, key in enumerate(keys)
        ],
        (b"sword", *average_column, encode_double(99.0), at(1)),
        (b"sword", "Content", "weight", encode_double(0.5), at(9)),
        (b"sword", "Content", "prior num", encode_double(0.5), at(1)),
        (b"sword", "content", "average num", encode_double(3.0), at(1)),
        (b"sword", "Average", "average num", encode_double(4.0), at(1)),
        (b"spoilt", *average_column, encode_double(2.0), at(1)),
        (b"spoilt", *average_column, b"123456789", at(2)),
        (b"mended", *average_column, b"", at(1)),
        (b"mended", *average_column, encode_double(2.0), at(2)),
        (b"noted", "Meta", "note", b"8 bytes!", at(1)),
    ]


def _make_export_lines() -> list[str | None]:
    numbers = [
        "1.5\r",
        "300",
        "300.00001",
        "1.0E7",
        "+4e2",
        "-.5",
        "5.",
        "1e999",
        "NaN",
        "Infinity",
    ]
    numbers += [
        " 1.5",
        "1.5 ",
        "1d",
        "0x1p3",
        "412,5",
        "\\N",
        "",
        ".",
        "1e",
        "\u0663",
        "7\u2028",
    ]
    return [
        *[f"{word}\t301.5" for word in EDGE_CASE_WORDS],
        *[f"n\t{number}" for number in numbers],
        *["tie\t2.0"] * 60,
        *["also\t2.0"] * 30,
        "\t2.0",
        "\t999",
        "lonely",
        " ",
        "\t",
        " pad \t1.0",
        "extra\t3.0\tmore",
        '"open\t2.0\t"',
        "\fform\ffeed\t1.0",
        "\uffffodd\uffff\t1.0",
        "odd\uffff\uffff\t1.0",
        "\uffff\t1.0",
        "",
        "\r",
        None,
        "江" * 30_000 + "\t1.0",
    ]


def _make_word_lookups() -> list[tuple]:
    terms = [
        "the",
        "t",
        "th",
        "The",
        "the ",
        "teh",
        "thex",
        "b",
        "aaa",
        "aba",
        "swor",
        "%",
        "_x",
    ]
    terms += [
        "\U00020b9f\U00020b9f",
        "e",
        "",
        None,
        "unknown",
        "w" * 63,
        "w" * 64,
        "w" * 65,
    ]
    terms += [
        "w" * 127 + "x",
        "w" * 127 + "xz",
        "u" + "w" * 126 + "xyz",
        "u" + "w" * 126 + "xyu",
    ]
    rows = [(n, word, at(1.5 * n - 6)) for n, word in enumerate(terms + ["the"] * 20)]
    return [*rows, rows[0], rows[3], (-1, "of", at(-500_000.1))]


def _make_saved_searches() -> list[tuple]:
    searches = [
        ("the", None),
        ("the", ""),
        (" the\t", "hero3 hero5"),
        ("the of", None),
        ("of the", None),
        ("the the", None),
        ("la la la", None),
        ("the of the", "unknown"),
        ("the", "the"),
        ("hero5 hero6", None),
        ("\\N", None),
        ("*", "\u3000"),
        ("l\u2028s", None),
        ("orphan", None),
        ("the unknown", None),
        ("la do", "the"),
        ("of river", None),
        ("", "the"),
        (" ", None),
        (None, None),
    ]
    return [(n, *search) for n, search in enumerate(searches)]


def _make_documents() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (n * 7 - 20, _generate_text(rng, 30), ("s1", "s10", "S1", "", None)[n % 5])
        for n in range(25)
    ]
    return [*rows, (1000, rows[0][1], "s1"), (1001, None, "s2"), (1002, " \n", "s2")]
