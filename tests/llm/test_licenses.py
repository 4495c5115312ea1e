"""Tests for license matching and inheritance on a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from spokecast.llm.license_templates import TEMPLATES
from spokecast.llm.licenses import scan_licenses
from tests.compare import to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

FILE_SCHEMA = "repo STRING, path STRING, text STRING"
REWORDED_NOTICE = (
    "This little library is licenced under the Mozilla Public Licence, version 2.0"
)


def make_license_header(license_name: str) -> str:
    notice = textwrap.indent(textwrap.fill(TEMPLATES[license_name][-1], 70), "# ")
    return (
        f"# Copyright 2031 Nobody. All rights reserved.\n#\n{notice}\n\nprint('hello')"
    )


# (repo, path, text) -> expected (license, origin, path of the declaring file)
FILE_TREE_CASES = {
    ("r", "LICENSE", make_license_header("MIT")): ("MIT", "license_file", "LICENSE"),
    ("r", "a/b/c/deep.py", generate_text(50, 1)): ("MIT", "inherited", "LICENSE"),
    ("r", "./vendor//COPYING.txt", make_license_header("BSD-3-Clause")): (
        "BSD-3-Clause",
        "license_file",
        "vendor/COPYING.txt",
    ),
    ("r", "vendor/x/y.c", None): ("BSD-3-Clause", "inherited", "vendor/COPYING.txt"),
    ("r", "vendor/x/LICENSE", "See the licence on our site."): (
        "BSD-3-Clause",
        "inherited",
        "vendor/COPYING.txt",
    ),
    ("r", "vendored/z.c", ""): ("MIT", "inherited", "LICENSE"),
    ("r", "own/license_check.py", make_license_header("GPL-2.0")): (
        "GPL-2.0",
        "notice",
        "own/license_check.py",
    ),
    ("r", "own/three.py", make_license_header("LGPL-3.0")): (
        "LGPL-3.0",
        "notice",
        "own/three.py",
    ),
    ("r", "own/two.py", make_license_header("BSD-2-Clause")): (
        "BSD-2-Clause",
        "notice",
        "own/two.py",
    ),
    ("r", "own/beside.py", "A fishing licence needs permission."): (
        "MIT",
        "inherited",
        "LICENSE",
    ),
    ("r", "own/tag.c", "// SPDX-License-Identifier: Apache-2.0\nint x;"): (
        "Apache-2.0",
        "notice",
        "own/tag.c",
    ),
    ("r", None, "x"): ("MIT", "inherited", "LICENSE"),
    ("s", "a/b/c/deep.py", generate_text(50, 2)): (None, None, None),
    ("s", "long.txt", f"{EDGE_CASE_TEXTS[5]}\n\nLicensed under CC BY-NC 4.0."): (
        "CC-BY-NC-4.0",
        "notice",
        "long.txt",
    ),
    ("s", "closed.txt", "© Nobody. All rights reserved."): (
        "LicenseRef-Proprietary",
        "notice",
        "closed.txt",
    ),
    ("s", "reworded.txt", REWORDED_NOTICE): ("MPL-2.0", "notice", "reworded.txt"),
    (None, "LICENSE-A", "Released under the MIT License."): (
        "MIT",
        "license_file",
        "LICENSE-A",
    ),
    (None, "LICENSE-B", "Released under the ISC License."): (
        "ISC",
        "license_file",
        "LICENSE-B",
    ),
    (None, "tie.txt", "x"): ("ISC", "inherited", "LICENSE-B"),
}


@pytest.fixture(scope="module")
def scanned(spark, configured):
    large_dir_files = [("r", f"crowd/{i % 150}.txt", "x") for i in range(300)]
    with configured("spark.sql.autoBroadcastJoinThreshold", "-1"):
        return to_rows(
            scan_licenses(
                with_clashing_columns(
                    table(spark, [*FILE_TREE_CASES, *large_dir_files], FILE_SCHEMA)
                )
            )
        )


def test_files_use_declared_license_or_inherit_nearest(scanned):
    actual = {row[:2]: row[2:5] for row in scanned}
    assert {file[:2]: actual[file[:2]] for file in FILE_TREE_CASES} == {
        file[:2]: expected for file, expected in FILE_TREE_CASES.items()
    }
    assert len(scanned) == len(FILE_TREE_CASES) + 300 and actual[
        "r", "crowd/7.txt"
    ] == ("MIT", "inherited", "LICENSE")


def test_cosine_similarity_matches_tfidf_reference(scanned):
    def count_terms(text: str) -> Counter:
        tokens = re.findall(
            r"[a-z]+|\d+(?:\.\d+)?",
            text.lower().replace("licenc", "licens").replace(".0", ""),
        )
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    doc_freq = Counter(
        term
        for texts in TEMPLATES.values()
        for term in set().union(*map(count_terms, texts))
    )

    def compute_normalized_tfidf(text: str) -> dict:
        idf = {
            term: math.log((len(TEMPLATES) + 1) / max(doc_freq[term], 1))
            for term in count_terms(text)
        }
        vector = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*vector.values()) for term, value in vector.items()
        }

    template_vectors = [
        compute_normalized_tfidf(text) for texts in TEMPLATES.values() for text in texts
    ]
    max_similarity = max(
        sum(
            value * template.get(term, 0)
            for term, value in compute_normalized_tfidf(REWORDED_NOTICE).items()
        )
        for template in template_vectors
    )
    assert [row[5] for row in scanned if row[1] == "reworded.txt"] == [
        pytest.approx(max_similarity)
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_rows(scan_licenses(table(spark, [], FILE_SCHEMA))) == []
