"""Test the license scan on notices that differ from its templates and on a sample corpus."""

from pledgebook.llm import licenses, queries
from tests.llm.corpus import documents, make_prose, table_rows
from tests.support import collect_by_key, get_physical_plan, collect_sorted_tuples

# The copyright holders and works named here are fictional.
NOTICES = {
    "Widgets is open source software, offered under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software"
    ' and associated\ndocumentation files (the "Software"), to deal in it freely.': "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    " except in compliance with the License.": "Apache",
    "This program is free software: you can redistribute it and/or modify it\nunder the terms of"
    " the GNU General Public License as published by the Free Software Foundation.": "GPL",
    "You may copy it under the terms of the GNU Lesser General Public License, v2.1.": "LGPL",
    "Our server comes under the GNU Affero General Public License.": "AGPL",
    "Copyright 2019 Widgets. All rights reserved. Use of this source code is governed by a"
    " BSD-style license that can be found in the LICENSE file.": "BSD",
    "Photos on this page may be reused under CC BY-SA 3.0.": "CC-BY-SA",
    "Licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 License.": "CC-BY-NC",
    "© 2021 Widgets GmbH. Alle Rechte vorbehalten.": "proprietary",
    "Fotos mit Musik. All rights reserved.": "proprietary",
    "Sie kam mit dem Zug und studierte am MIT.": "unknown",
    "The Apache helicopter flew under the bridge without a license.": "unknown",
    "This library is not licensed under the GPL.": "unknown",
    "We discuss how the GNU General Public License changed the industry.": "unknown",
}
CORPUS_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


def test_distinguishes_notices_from_mentions_and_handles_edge_cases(spark):
    rows = [
        (n, f"{make_prose(40, n)}.\n{text}\n\n{make_prose(9, n)}")
        for n, text in enumerate(NOTICES)
    ]
    mit = "Released under the MIT License."
    gpl = "Released under the GPL."
    edge_cases = [
        (None, mit),
        (-1, None),
        (-2, ""),
        (-3, f"{make_prose(50_000, 1)} {mit}"),
    ]
    edge_cases += [(-4, mit), (-4, gpl)]
    results = collect_by_key(
        licenses.scan_licenses(documents(spark, rows + edge_cases * 2))
    )

    assert {text: results[n][0] for n, text in enumerate(NOTICES)} == NOTICES
    assert [results[doc_id][1] for doc_id in (None, -3, -4)] == [
        ["MIT"],
        ["MIT"],
        ["GPL", "MIT"],
    ]
    assert results[-1] == results[-2] == ("unknown", [], [])
    [finding] = results[0][2]
    assert (finding["paragraph"], finding["similarity"], finding["confirmed"]) == (
        1,
        1.0,
        True,
    )


def test_scan_avoids_python_udfs_and_handles_empty_input(spark):
    plan = get_physical_plan(
        licenses.extract_paragraph_ngrams(documents(spark, [(1, "text")]))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
    assert collect_sorted_tuples(licenses.scan_licenses(documents(spark, []))) == []


def test_detects_all_corpus_licenses_without_false_positives(spark, sample):
    detected = collect_by_key(
        queries.license_scan(spark, str(sample)), "doc_id", "licenses"
    )
    for row in table_rows(sample, "documents"):
        expected = {
            family for line, family in CORPUS_LINES.items() if line in row["text"]
        }
        assert expected <= set(detected[row["doc_id"]])
        if not any(keyword in row["text"] for keyword in (" under ", "reserved")):
            assert detected[row["doc_id"]] == []
