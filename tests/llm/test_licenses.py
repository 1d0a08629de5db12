"""Licence notices: exact copies found by plain search, changed copies, and places."""

import os
import time

from pyspark.sql import functions as F

from membermart.llm import licenses
from membermart.llm.tables import read_table


def test_copies_with_changes(spark):
    mit = licenses.TEMPLATES["mit-permission"]
    texts = ["é before. " + mit + " after", mit.replace("hereby ", "").replace("person", "one").upper(),
             mit[:60], "licensed under the", None, "", "Released under the MIT License. x. Released under the MIT License.", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "mit-permission"), (1, "mit-permission"), (6, "mit"), (6, "mit")]
    assert rows[0].coverage == 1 and texts[0][rows[0].start:rows[0].end] == mit
    assert rows[1].coverage == 1 - 2 / len(mit.split())
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_similar_notices_keep_their_own_names(spark):
    work = "This work is licensed under"
    texts = {f"{work} the GNU General Public License, version 2": ["gpl-2.0"],
             f"{work} the GNU General Public License, version 1": [],
             f"{work} the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
             "Licensed under CC BY 4.0": ["cc-by-4.0-short"], "Licensed under CC BY-ND 4.0": [],
             f"{work} a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc-4.0-long"],
             "Released under the BSD License": [], "All rights reserved. All rights reserved.": ["all-rights-reserved"] * 2}
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    rows = licenses.find_licenses(docs).collect()
    assert {t: [r.license for r in rows if r.doc_id == t] for t in texts} == texts


def test_equals_plain_search(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = {tuple(r) for r in licenses.find_licenses(docs).where("coverage = 1").select("doc_id", "license").collect()}
    exact = {(r.doc_id, name) for name, text in licenses.TEMPLATES.items()
             for r in docs.where(F.contains("text", F.lit(text))).select("doc_id").collect()}
    assert exact and exact <= found


def test_standard_notices_and_tags(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = {gpl: ["gpl-3.0-notice"], gpl.replace("program", "library").replace("General", "Lesser General").replace("3", "2.1"): ["lgpl-2.1-notice"],
             "# SPDX-License-Identifier: MIT\n": ["tag:MIT"], "SPDX-License-Identifier: LGPL-3.0-only": ["tag:LGPL-3.0-only"],
             "SPDX-License-Identifier: XYZ": []}
    rows = licenses.find_licenses(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {t: [r.license for r in rows if r.doc_id == t] for t in texts} == texts


def test_a_text_full_of_notices_is_no_slower_for_each(spark):
    text = "é Released under the MIT License.\n" * 100_000
    start = time.time()
    rows = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).orderBy("start").collect()
    assert len(rows) == 100_000 and text[rows[-1].start:rows[-1].end] == "Released under the MIT License" and time.time() - start < 90
