"""Lookup tables of known license digests for license scanning."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from wordloom.llm.licenses import compute_license_digests

# Long licenses with the digest, prefix and length of their canonical text. Additional rows for the
# same license are variants without the "how to apply" appendix or without the closing line.
_LONG_LICENSES = """
Apache-2.0 9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3 apacheli 8279
Apache-2.0 e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5 apacheli 7434
Apache-2.0 7c883dc079800105a25b2e1d7bc153450aa6f295ef1ab11d100c64ac9336bbf6 apacheli 7411
Artistic-1.0-Perl 072bf4c90ccc93c1f11a7e3286c57d8cf392ea99942ddb3816c299cfebbc6100 theartis 4840
CC0-1.0 b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a creative 5606
GFDL-1.2 addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663 gnufreed 16252
GFDL-1.3 1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47 gnufreed 18267
GPL-1.0 22cd57c330e3867db471bc40873f1dde3e358ea266b32d20f344d759b23554c4 gnugener 9684
GPL-1.0 c68fc9ba69cfe5f2fbbe750dff1e44f42a959bb9ba9cc02029d1d93cb260f317 gnugener 7762
GPL-2.0 d1b6f1ad9f103bb3e13064789167f83386f52867f64064a3c360e4b3fe2d172e gnugener 14124
GPL-2.0 2a11f3c702bf3c671da9265de1409820da83b9d75424efe64a27cf55b5a23cc2 gnugener 11963
GPL-3.0 faae8f53b5b0d85bbfab239f3a26bc7873d4675cebff7ff85556f0a8882ae689 gnugener 27692
GPL-3.0 7e23c03f0708d4f0e799ac2e4057171644610b3969e0ad179b04e2fbb0ce4161 gnugener 25699
LGPL-2.0 23ea9e4eaaf4fc7e9f4e487ec5e40db438eb3506aad3c21bc596ee6d7b132056 gnulibra 19905
LGPL-2.0 d8cff56dd89207baf11140eb411994d37fa8b78d3d80297eb71d8da8b7e867bc gnulibra 18389
LGPL-2.1 e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685 gnulesse 20791
LGPL-2.1 f1a17f49391f81a345d7b732a3fd42883522eabdf4d27701a0baf4ff968cda76 gnulesse 19277
LGPL-3.0 b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59 gnulesse 5865
MPL-1.1 81e6fe3ce20913b247a9f945a2c7cbbf545a6fcfef6682b1765ea50e86cfd765 mozillap 18663
MPL-2.0 12e2f9723a39c7068d62673ab4fc24de1dd4bde44c56e64712b2eb6710130e15 mozillap 11908
"""

# Common license names, keyed by SPDX identifier.
_LICENSE_ALIASES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
# GNU licenses with their versions, and the Creative Commons license variants.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}
_CREATIVE_COMMONS_VARIANTS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
# Fragments that are combined into one-sentence license notices.
_NOTICE_PREFIXES = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed"]
_NOTICE_CONNECTORS = ["under", "under the", "under the terms of the"]


def load_standard_licenses(spark: SparkSession) -> DataFrame:
    """Load digests of common licenses' full texts, file headers and one-sentence notices."""
    licenses, texts = zip(*iter_standard_texts())
    short_texts = spark.createDataFrame(pa.table({"license": licenses, "text": texts}))
    names, digests, prefixes, lengths = zip(
        *map(str.split, _LONG_LICENSES.strip().splitlines())
    )
    lengths = pa.array(map(int, lengths), pa.int32())
    long_digests = pa.table(
        {"license": names, "digest": digests, "opening": prefixes, "length": lengths}
    )
    return compute_license_digests(short_texts).union(
        spark.createDataFrame(long_digests)
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Compute digests of the ``<license>.txt`` files in ``directory``, e.g. the SPDX license list."""
    texts = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return compute_license_digests(
        texts.select(license_name.alias("license"), col("value").alias("text"))
    )


def iter_standard_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license, text)`` for the short licenses, file headers and notices."""
    for file in files(__package__).joinpath("license_texts").iterdir():
        spdx_id, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles = [
            article + name
            for article, name in product(["", "The "], _LICENSE_ALIASES[spdx_id])
        ]
        yield from ((spdx_id, f"{title}\n{text}") for title in ["", *titles])
    for spdx_id, aliases in _get_license_aliases().items():
        sentences = product(
            _NOTICE_PREFIXES, _NOTICE_VERBS, _NOTICE_CONNECTORS, [spdx_id, *aliases]
        )
        yield from ((spdx_id, " ".join(parts)) for parts in sentences)
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."


def _get_license_aliases() -> dict[str, list[str]]:
    gnu_aliases = {
        f"{family}-{version}": [
            f"{name} {version_label} {version_number}"
            for version_label, version_number in product(
                ["version", "v"], [version, version.removesuffix(".0")]
            )
        ]
        for family, (name, versions) in _GNU_LICENSES.items()
        for version in versions
    }
    cc_aliases = {
        f"CC-{variant}-{version}": [f"CC {variant} {version} license"]
        for variant, version in product(_CREATIVE_COMMONS_VARIANTS, ["3.0", "4.0"])
    }
    return _LICENSE_ALIASES | gnu_aliases | cc_aliases
