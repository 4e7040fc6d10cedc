"""Tests for licence detection on synthetic statements held out from classifier training."""

from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import collect_rows
from tests.support.tables import read_rows
from trialframe.llm import jobs
from trialframe.llm.licenses import scan_licenses, train_classifier

HELD_OUT = {
    "This library is made available under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software"
    ' and associated documentation\nfiles (the "Software"), to deal in it freely.': "MIT",
    "Copyright 2021 Example Ltd, distributed under the Apache License 2.0.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our plugin is licensed under the GNU GPL, either version 2 or any later one.": "GPL",
    "These bindings are released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is published under the GNU Affero General Public License.": "AGPL",
    "All files are licensed under MPL-2.0.": "MPL",
    "Photos on this site are licensed under CC BY 2.0.": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "My essay is licensed under a Creative Commons Attribution-NonCommercial licence.": "CC-BY-NC",
    "The data set is released under CC0.": "public-domain",
    "© 2019 Example Press, ALL RIGHTS RESERVED.": "all-rights-reserved",
    "Licensed under the Frobnicate Community Terms 7.": "unknown",
    "This code is released under the Eclipse Public License 2.0.": "unknown",
    "My brother finally passed the test for his driving license.": None,
    "Researchers at MIT published a study of Apache history.": None,
    "The table was reserved, and all of us came.": None,
    "Is the GPL popular with lawyers?": None,
    "The new version of the software was released on Monday.": None,
}


def test_accuracy_on_held_out_statements(spark, license_classifier):
    results = scan_licenses(
        make_documents_df(spark, list(enumerate(HELD_OUT))), license_classifier
    ).collect()
    misclassified = [
        row for row in results if row.licenses != [*filter(None, [HELD_OUT[row.text]])]
    ]
    assert len(misclassified) <= 0.1 * len(results), misclassified


def test_scans_every_paragraph_of_long_text(spark, license_classifier):
    filler = "".join(f"{random_text(n, 40)}.\n" for n in range(3000))
    text = f"Released under the MIT License.\n{filler}{random_text(1, 900)} licensed under CC BY-NC 4.0"
    row = scan_licenses(
        make_documents_df(spark, [(1, text)]), license_classifier
    ).first()
    actual = [(finding.paragraph, finding.family) for finding in row.license_findings]
    assert actual == [(0, "MIT"), (3001, "CC-BY-NC")]
    assert all(f.probability > 0.9 and f.similarity == 1 for f in row.license_findings)


def test_prediction_without_template_match_is_unknown(spark, license_classifier):
    docs = make_documents_df(
        spark, [(1, "Permission is hereby granted, free of charge, to any person.")]
    )
    (finding,) = scan_licenses(docs, license_classifier).first().license_findings
    assert (finding.predicted, finding.family) == (
        "MIT",
        "unknown",
    ) and finding.similarity < 0.8


def test_classifier_trains_on_empty_corpus(spark):
    classifier = train_classifier(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, None), (2, ""), (3, "All rights reserved.")])
    actual = collect_rows(scan_licenses(docs, classifier).select("licenses"))
    assert actual == [([],), ([],), (["all-rights-reserved"],)]


def test_report_detects_licenses_in_sample_corpus(spark, larger_sample_dir):
    keyword_to_license = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    keyword_to_license["All rights"] = "all-rights-reserved"
    expected = {
        doc["doc_id"]: next(
            (
                keyword_to_license[key]
                for key in keyword_to_license
                if key in doc["text"]
            ),
            "none",
        )
        for doc in read_rows(larger_sample_dir, "documents")
    }
    report_df = jobs.license_scan(spark, larger_sample_dir).select("doc_id", "license")
    assert dict(collect_rows(report_df)) == expected
