from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_rows, physical_plan, sample_data_dir, read_parquet_rows
from wardsight.llm import queries
from wardsight.llm.licence_scan import scan_licences

# The copyright holder is fictitious.
BSD = """ * Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.
"""
ENDORSEMENT = " * 3. The name of the holder may not be used to endorse or promote products derived from this software."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

CASES = {
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSEMENT: ["BSD-3-Clause"],
    f"{ENDORSEMENT}\n{BSD}": ["BSD-2-Clause"],
    MIT: ["MIT"],
    'Licensed under the Apache Licence,\n# Version 2.0 (the "License").': [
        "Apache-2.0"
    ],
    "You can redistribute it under the terms of the GNU Lesser General Public License v2.1.": [
        "LGPL-2.1"
    ],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Released under GPLv2": ["GPL-2.0"],
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": [
        "CC-BY-NC-SA-3.0"
    ],
    "x = 1\n// SPDX-License-Identifier: MIT\nint y;": ["MIT"],
    "Copyright 2020 Someone. All rights reserved.": ["all-rights-reserved"],
    "This work is dedicated to the public domain.": ["public-domain"],
    "We discussed the MIT License and the GPL at length.": [],
    "This file is not licensed under the MIT License.": [],
    f"{prose(0, 200_000)}\nReleased under the MIT License.": ["MIT"],
}


def test_detects_licences_by_sentence_content_and_order(spark):
    rows = (
        scan_licences(documents(spark, CASES))
        .orderBy("doc_id")
        .select("licences")
        .collect()
    )
    assert [row.licences for row in rows] == list(CASES.values())


def test_handles_edge_cases_and_selects_most_restrictive_licence(spark):
    mixed = "Released under the MIT License. Pictures are licensed under CC BY-NC 4.0."
    tied = (
        "Released under the MIT License. Also available under the Apache License 2.0."
    )
    docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, mixed), (None, mixed), (9, tied)]),
        "licence",
        "licences",
    )
    scanned_df = scan_licences(docs)
    expected = [(None, None, [])] * len(EDGE_CASE_TEXTS) + [
        ("Apache-2.0", "permissive", ["grant-MIT", "grant-Apache-2.0"])
    ]
    expected += [
        ("CC-BY-NC-4.0", "non-commercial", ["grant-MIT", "grant-CC-BY-NC-4.0"])
    ] * 2
    assert_rows(
        scanned_df.select("licence", "licence_family", "licence_sentences"), expected
    )
    assert scan_licences(scanned_df.limit(0)).columns == scanned_df.columns


def test_query_detects_sample_licences_without_python_udf_or_shuffle(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "all-rights-reserved",
    }
    sf_dir = sample_data_dir("sf0.01")
    expected = [
        (
            row["doc_id"],
            next(
                (
                    licence
                    for notice, licence in notices.items()
                    if notice in row["text"]
                ),
                None,
            ),
        )
        for row in read_parquet_rows(f"{sf_dir}/documents.parquet")
    ]
    scanned_df = queries.document_licences(spark, sf_dir)
    assert_rows(scanned_df.select("doc_id", "licence"), expected)
    assert not any(
        operator in physical_plan(scanned_df, "simple")
        for operator in ("Python", "Arrow", "Exchange")
    )
