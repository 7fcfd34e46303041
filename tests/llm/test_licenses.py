"""Tests for license scanning. All files, copyright holders and notices are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from dewline.llm import licenses
from dewline.llm.licenses import match_passages, scan_licenses
from dewline.llm.queries import read_documents
from tests.compare import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.rows import make_df, collect_records, values

FILES = {"doc_id": "bigint", "path": "string", "text": "string"}
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

NOTICES = (
    {
        "// SPDX-License-Identifier: MPL-2.0\nint x;": "MPL-2.0",
        "This file is released under the MIT licence": "MIT",
        f"{prose(1)} The end. Licensed under CC BY 4.0. And {prose(2)}": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the GPLv2": "GPL-2.0",
        f"{prose(3, 200_000)}\n{APACHE}": "Apache-2.0",
        """# This program is free software; you can redistribute it and/or modify it
       # under the terms of the GNU Lesser General Public License as published by
       # the Free Software Foundation; either version 3 of the License, or
       # (at your option) any later version.
       import os""": "LGPL-3.0",
        """/* Copyright 2020 Nobody. All rights reserved.
        * Redistribution and use in source and binary forms, with or without
        * modification, are permitted provided that the following conditions are met:
        * Redistributions of source code must retain the above copyright notice.
        */""": "BSD-2-Clause",
        "They lost their driving license and with it the rights to the van.": None,
        prose(4): None,
    }
    | dict.fromkeys(EDGE_CASE_TEXTS)
)


def tree(*files: tuple):
    return make_df(FILES, [(doc_id, *file) for doc_id, file in enumerate(files)])


def test_detects_notices_at_any_position_without_python_udfs(written_plans):
    scanned_df = scan_licenses(
        with_clashing_columns(tree(*(("file.txt", text) for text in NOTICES)))
    )
    assert values(scanned_df, "license", by="doc_id") == list(NOTICES.values())
    plans = "".join([*written_plans, explain_plan(scanned_df)])
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )


def test_files_inherit_from_nearest_license_file():
    expected = [
        ("p/LICENSE", MIT, "MIT", "license_file", "p/LICENSE"),
        ("p/a/b/c.py", "code", "MIT", "inherited", "p/LICENSE"),
        ("p/own.py", APACHE, "Apache-2.0", "notice", "p/own.py"),
        ("p/license.py", None, "MIT", "inherited", "p/LICENSE"),
        ("p/lib/LICENSE-MIT", MIT, "MIT", "license_file", "p/lib/LICENSE-MIT"),
        (
            "p/lib/Copying.txt",
            APACHE,
            "Apache-2.0",
            "license_file",
            "p/lib/Copying.txt",
        ),
        ("./p//lib/x/y", "", "Apache-2.0", "inherited", "p/lib/Copying.txt"),
        ("p/library/y", "", "MIT", "inherited", "p/LICENSE"),
        ("p/odd/LICENSE", "Ask first.", "NOASSERTION", "license_file", "p/odd/LICENSE"),
        ("p/odd/z", "", "NOASSERTION", "inherited", "p/odd/LICENSE"),
        ("q/z", "", None, None, None),
        ("", "", None, None, None),
        (None, "", None, None, None),
        (None, MIT, "MIT", "notice", None),
    ]
    files_df = tree(*(row[:2] for row in expected))
    actual = values(
        scan_licenses(files_df.union(files_df)),
        "license",
        "origin",
        "license_path",
        by="doc_id",
    )
    assert actual == [row[2:] for row in expected for _ in range(2)]


def test_root_license_applies_to_every_file_with_a_path():
    files_df = tree(("LICENCE", MIT), ("a/b", None), (None, None))
    assert values(scan_licenses(files_df), "license", by="doc_id") == [
        "MIT",
        "MIT",
        None,
    ]
    assert scan_licenses(tree()).isEmpty()


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_similarities_match_reference_tfidf_cosine(monkeypatch, max_broadcast):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WEIGHTS", max_broadcast)
    templates = [prose(n, 25) for n in range(8)]
    passages = [prose(n, 30) for n in range(5, 25)]
    doc_freq = Counter(
        term for text in templates for term in set(text.replace(".", "").split())
    )

    def vectorize(text: str) -> Counter:
        counts = Counter(text.replace(".", "").split())
        tfidf = {
            t: (1 + math.log(n)) * (1 + math.log(9 / (1 + doc_freq[t])))
            for t, n in counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*tfidf.values())
                for term, weight in tfidf.items()
            }
        )

    def cosine_similarity(a: str, b: str) -> float:
        return sum(weight * vectorize(b)[term] for term, weight in vectorize(a).items())

    matches_df = match_passages(
        make_df({"key": "int", "text": "string"}, list(enumerate(passages))),
        make_df({"license": "int", "text": "string"}, list(enumerate(templates))),
        min_similarity=0,
    )
    assert values(matches_df, "similarity", "license", by="key") == [
        pytest.approx(
            max(
                (cosine_similarity(passage, text), n)
                for n, text in enumerate(templates)
            )
        )
        for passage in passages
    ]


def test_detects_all_license_notices_in_sample_corpus(spark, medium_data):
    license_ids = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    files_df = read_documents(spark, medium_data).withColumn("path", col("source"))
    records = collect_records(scan_licenses(files_df), "doc_id")
    for row, doc in zip(
        records, read_table_rows(medium_data, "documents"), strict=True
    ):
        assert row["all_licenses"] == sorted(
            license_ids[notice] for notice in license_ids if notice in doc["text"]
        )
