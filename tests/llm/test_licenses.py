"""Tests for license scanning on variants of known license texts. The copyright holders are fictional."""

import hashlib
import textwrap

from fitloom.llm.license_texts import FULL_TEXTS, RIGHTS_RESERVED, iter_license_texts
from fitloom.llm.licenses import read_catalogue, scan_licenses, build_default_catalogue
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
# Each case is (text, expected licenses, whether the text contains only a license).
CASES = [
    (f"The MIT License (MIT)\n\nCopyright (c) 2031 Example Ltd.\n{MIT}", ["MIT"], True),
    (
        "© Example\r\n" + textwrap.fill(MIT.upper(), 23).replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    (
        textwrap.indent(
            MIT.replace("sublicense", "sub-licence").replace('"', "”"), " * "
        ),
        ["MIT"],
        True,
    ),
    (f"Copyright 2031 Example. All rights reserved.\n{BSD}", ["BSD-3-Clause"], True),
    (BSD.replace("1.", "*").replace("2.", "(b)"), ["BSD-3-Clause"], True),
    (
        BSD.replace("HOLDER OR", "\nOWNER OR").replace(" and use", " & use"),
        ["BSD-3-Clause"],
        True,
    ),
    (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), ["Apache-2.0"], True),
    (MIT.replace("free of charge", "for a fee"), [], False),
    (MIT + "Do no evil.", [], False),
    (f"{LONG_TEXT}\nreleased under the MIT licence", ["MIT"], False),
    (
        "Intro\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC\nEnd",
        ["CC-BY-NC-4.0", "ISC"],
        False,
    ),
    (
        "Some prose.\nCopyright © 2031 Example. All Rights Reserved.",
        [RIGHTS_RESERVED],
        False,
    ),
    ("This was never released under the MIT License.", [], False),
]


def test_matches_only_equivalent_license_variants(spark):
    result_df = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    assert_same_rows(
        result_df.drop("digest"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)],
    )


def test_each_known_text_matches_only_its_own_license(spark):
    known_texts = list(iter_license_texts())
    result_df = scan_licenses(
        documents(spark, [(i, text) for i, (_, text) in enumerate(known_texts)])
    )
    assert_same_rows(
        result_df.select("doc_id", "licenses"),
        [(i, [name]) for i, (name, _) in enumerate(known_texts)],
    )


def test_scans_edge_case_rows_with_custom_catalogue(spark):
    entries = [
        ("Own", "o-n-e"),
        ("Twin", "ONE!"),
        ("Blank", "..."),
        ("Null", None),
        (None, "12 34"),
    ]
    catalogue = create_dataframe(spark, entries, "license_id string, text string")
    results = {
        row.doc_id: row
        for row in scan_licenses(documents(spark, EDGE_CASE_ROWS), catalogue).collect()
    }

    assert set(results) == {row[0] for row in EDGE_CASE_ROWS}
    assert {
        key: row.licenses for key, row in results.items() if row.licenses
    } == dict.fromkeys([3, 4], ["Own", "Twin"])
    assert results[-7].digest == hashlib.sha256().hexdigest()
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_directory_extends_catalogue(spark, tmp_path):
    # Fictional license used only in this test.
    (tmp_path / "Tea-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nUse this freely,\nbut offer me tea.\n"
    )
    catalogue = build_default_catalogue(spark).union(
        read_catalogue(spark, str(tmp_path))
    )
    docs = documents(
        spark,
        [(1, "Copyright 2031 Example\nUSE THIS FREELY, but\noffer me tea!"), (2, MIT)],
    )

    assert_same_rows(
        scan_licenses(docs, catalogue).drop("digest"),
        [(1, ["Tea-1.0"], True), (2, ["MIT"], True)],
    )


def test_plan_uses_single_scan_and_broadcast_join_without_udfs(spark, tiny_dir, capsys):
    scan_licenses(spark.read.parquet(f"{tiny_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out

    assert "BroadcastHashJoin" in plan and plan.count("FileScan parquet [doc_id") == 1
    assert not [
        keyword for keyword in ("Python", "Arrow", "Pandas", "RDD") if keyword in plan
    ]
