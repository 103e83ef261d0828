"""Tests that license detection ignores cosmetic changes but rejects modified terms."""

from __future__ import annotations

import hashlib
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tests.llm import plain
from tests.llm.support import DOCS_SCHEMA, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import final_plan, create_df
from wordloom.llm import queries
from wordloom.llm.license_catalog import read_licenses, load_standard_licenses
from wordloom.llm.licenses import scan_licenses
from wordloom.llm.tables import read_table

MIT, BSD, APACHE = (
    files("wordloom.llm").joinpath("license_texts", f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_matching_depends_only_on_license_terms(spark):
    # The copyright holders are fictional, and the last cases deliberately modify the terms.
    commented = textwrap.indent(textwrap.fill(MIT, 40), " * ").replace("\n", "\r\n")
    cases = [
        (f"The MIT License (MIT)\n\nCopyright (c) 2031 Quill & Ink\n\n{MIT}", "MIT"),
        (f"/* © 2031 Ana Ejemplo\r\n{commented} */", "MIT"),
        (MIT.upper().replace("SUBLICENSE", "Sub-Licence").replace('"', "“"), "MIT"),
        (f"Copyright 2031 Ink\nAll rights reserved.\n{BSD}", "BSD-3-Clause"),
        (BSD.replace("HOLDER", "OWNER"), "BSD-3-Clause"),
        (re.sub(r"\d\. ", "- ", BSD).replace(" and ", " & "), "BSD-3-Clause"),
        (APACHE.replace("http:", "https:"), "Apache-2.0"),
        (MIT.replace("without restriction", "with restriction"), None),
        (f"{MIT.strip()}\nNot for use on Tuesdays.", None),
        (APACHE.replace("2.0", "3.0"), None),
    ]
    docs = create_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)], DOCS_SCHEMA
    )
    actual = scan_licenses(docs, load_standard_licenses(spark)).select(
        "doc_id", "license", "notices"
    )
    expected = [
        (n, license_id, [license_id] if license_id else [])
        for n, (_, license_id) in enumerate(cases)
    ]
    assert_same_rows(actual, expected)
    assert not re.search("Python|Arrow", final_plan(actual))


def test_normalization_strips_only_copyright_statement_and_holder_name(spark):
    # The copyright holders and their additional terms are fictional.
    custom_bsd = BSD.replace("the copyright holder", "Quill & Ink, Inc.")
    custom_bsd = re.sub("THE COPYRIGHT HOLDERS?", "THE REGENTS", custom_bsd)
    cases = [
        ("Copyright (c) 2020 Ann. Licensed under the MIT License.", "MIT", ["MIT"]),
        (f"Copyright (c) 2020 Ann. {' '.join(MIT.split())}", "MIT", ["MIT"]),
        (
            f"Copyright 2020 A. B. Ink, Inc. <a@b.example>; (c) 2021 Bo\n{MIT}",
            "MIT",
            ["MIT"],
        ),
        (f"Copyright (c) 2020 Ann. Commercial use is forbidden.\n{MIT}", None, []),
        (f"Copyright (c) 2020 Ink Inc. Ask us first.\n{MIT}", None, []),
        (f"Copyright (c) 2020 Ann (non-commercial)\n\n{MIT}", None, ["MIT"]),
        (f"{MIT}\nNot for use on Tuesdays.", None, ["MIT"]),
        (
            "Copyright 2020 Ann. All rights reserved.",
            ALL_RIGHTS_RESERVED_ID,
            [ALL_RIGHTS_RESERVED_ID],
        ),
        (
            f"Copyright (c) Ink. All rights reserved.\n\n{custom_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (MIT.replace("THE AUTHORS", "ANYONE EXCEPT THE AUTHORS"), None, []),
        (f"#!/bin/sh\n\n{textwrap.indent(MIT, '# ', bool)}\necho hi\n", None, ["MIT"]),
    ]
    docs = create_df(spark, [(n, case[0]) for n, case in enumerate(cases)], DOCS_SCHEMA)
    digests = [plain.sha256(plain.normalize_text(case[0])) for case in cases]
    expected = [(n, digests[n], *case[1:]) for n, case in enumerate(cases)]
    assert_same_rows(scan_licenses(docs, load_standard_licenses(spark)), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_detects_long_licenses_regardless_of_formatting_or_appendix(spark):
    license_ids = {
        name: name for name in ("Apache-2.0", "GFDL-1.3", "LGPL-2.1", "MPL-2.0")
    }
    license_ids |= {"BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0"}
    cases = []
    for filename, license_id in license_ids.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.upper(), "# ").replace("\n", "\r\n")
        # Deliberately modify the terms so the text no longer matches.
        modified = text.replace("may", "must")
        cases += [
            (text, license_id),
            (terms, license_id),
            (commented, license_id),
            (modified, None),
        ]
    docs = create_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)], DOCS_SCHEMA
    )
    actual = scan_licenses(docs, load_standard_licenses(spark)).select(
        "doc_id", "license"
    )
    assert_same_rows(
        actual, [(n, license_id) for n, (_, license_id) in enumerate(cases)]
    )


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    texts = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            ",".join(
                sorted(NOTICES[line] for line in NOTICES.keys() & text.splitlines())
            ),
        )
        for doc_id, text in texts
    ]
    assert any(notices for _, notices in expected)
    actual = queries.document_licenses(spark, sample_dir)
    assert_same_rows(actual.select("doc_id", "notices"), expected)
    digests = [
        (doc_id, plain.sha256(plain.normalize_text(text))) for doc_id, text in texts
    ]
    assert_same_rows(actual.select("doc_id", "digest"), digests)


def test_scans_edge_case_rows_with_custom_license_catalog(spark, tmp_path):
    # Fictional licenses.
    for name, text in {
        "B": "Do as you\nplease.",
        "A": "DO AS YOU PLEASE",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalog = read_licenses(spark, str(tmp_path))
    cases = [
        (None, None, "", None, []),
        (1, "", "", None, []),
        (2, "Do as you please!", "doasyouplease", "A", ["A"]),
        (
            3,
            "x " * 10**6 + "\n\n\ndo as\nyou please",
            "x" * 10**6 + "doasyouplease",
            None,
            ["A"],
        ),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [case[:2] for case in cases] * 2, DOCS_SCHEMA)
    )
    expected = [
        (n, hashlib.sha256(normalized.encode()).hexdigest(), *rest)
        for n, _, normalized, *rest in cases
    ]
    assert_same_rows(scan_licenses(docs, catalog), expected)
    assert scan_licenses(docs, catalog.limit(0)).filter(
        "license IS NULL"
    ).count() == len(cases)
    assert scan_licenses(create_df(spark, [], DOCS_SCHEMA), catalog).isEmpty()
