"""Test license detection on notices held out from classifier training. All documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan
from tidymill.llm import license_scan, queries

HELD_OUT_NOTICES = {
    "Our code comes under the MIT license, as always.": ["MIT"],
    "# You may share it under the GNU General\n# Public License as published by the Foundation": [
        "GPL"
    ],
    "The library is covered by the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "The server uses the GNU Affero General Public License.": ["AGPL"],
    "APACHE LICENSE, VERSION 2.0, JANUARY 2004": ["Apache"],
    "Photo shared under CC BY-SA 3.0": ["CC-BY-SA"],
    "Figures may be reused under CC BY 4.0.": ["CC-BY"],
    "Kalo miru.\n© 2031 Zote Press. All rights reserved.\n\nCover art: CC BY-NC 4.0": [
        "CC-BY-NC",
        "proprietary",
    ],
    "Er kam mit der Bahn.": [],
    "The general said that the public has rights.": [],
    "Renew your fishing license at the harbour office.": [],
    "Licensed under the Orchard Cooperative License.": [],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return license_scan.train(queries.read_table(spark, sample_dir, "documents"))


def test_classifies_held_out_notices(spark, model):
    result = license_scan.scan_licenses(
        documents(spark, enumerate(HELD_OUT_NOTICES)), model
    )
    assert_rows_equal(
        result.select("doc_id", "families"), enumerate(HELD_OUT_NOTICES.values())
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs = documents(spark, [(1, "Kalo.\nLicense: Public, Affero, General, GNU")])
    result = license_scan.scan_licenses(docs, model, min_probability=0.01).select(
        F.inline("notices")
    )
    assert_rows_equal(result.select("paragraph", "confirmed"), [(1, False)])


def test_detects_all_corpus_notices_without_python_udfs_or_shuffle(
    spark, sample_dir, model
):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights",
    }
    docs = queries.read_table(spark, sample_dir, "documents")
    result = license_scan.scan_licenses(docs, model)
    expected = [
        (
            doc.doc_id,
            [family for family, keyword in keywords.items() if keyword in doc.text],
        )
        for doc in docs.collect()
    ]
    assert_rows_equal(result.select("doc_id", "families"), expected)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, "Kalo miru zote.\n" * 50_000 + notice),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = license_scan.scan_licenses(docs, license_scan.train(docs))
    assert_rows_equal(
        result.select("doc_id", "families"),
        [(i, ["MIT"] if text else []) for i, text in rows],
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert license_scan.scan_licenses(docs, license_scan.train(docs)).collect() == []
