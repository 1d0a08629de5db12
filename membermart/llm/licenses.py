"""Finding licence notices in texts.

Each template's word runs are fingerprinted, and of every few neighbouring fingerprints
the least is kept (winnowing) in an inverted index. Runs of a document that are in the
index point at a template and a place in it; there, a banded alignment of words allows
for words changed, added or left out, and reports how much of the template is covered.
Words that tell licences apart, such as version numbers, must be the same; where notices
overlap, the one with most words in common counts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from membermart.llm.tables import read_table, scan_texts
from membermart.llm.words import ALPHANUMERIC, mix, split_words

#: The standard notice of the GNU licences: what it covers, the licence's name and its version.
_FREE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
         "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Names that tags give to licences.
TAGS = ("0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 EPL-2.0 "
        "GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only "
        "LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib")
TAG = "tag:"
#: Notices to look for, by licence; other wordings of a licence's notice have a suffix.
TEMPLATES = {
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-4.0-short": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-4.0-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                         "License.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-sa-4.0-short": "Licensed under CC BY-SA 4.0.",
    "agpl-3.0-notice": _FREE.format("program", "Affero General", "3"),
    "gpl-2.0-notice": _FREE.format("program", "General", "2"),
    "gpl-3.0-notice": _FREE.format("program", "General", "3"),
    "lgpl-2.1-notice": _FREE.format("library", "Lesser General", "2.1"),
    "lgpl-3.0-notice": _FREE.format("library", "Lesser General", "3"),
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "mit": "Released under the MIT License.",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
TEMPLATES |= {f"{TAG}{name}": f"SPDX-License-Identifier: {name}" for name in TAGS.split()}
#: Words that tell licences apart: a notice has the same ones as its template, in the same order.
TELLING = ("0 1 2 3 4 5 affero alike apache bsd commercial isc lesser library mit mozilla nc nd noderivatives "
           "noncommercial sa sharealike")
RUN_WORDS = 3
WINNOW = 2
#: Words by which a copy may drift from its template.
BAND = 4
LEAST_COVERAGE = 0.8


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """A hash for every run of RUN_WORDS words."""
    n = max(len(hashes) - RUN_WORDS + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(RUN_WORDS):
        runs = mix(runs + hashes[i:i + n])
    return runs


def winnowed(runs: np.ndarray) -> list[int]:
    """Places of the least fingerprint in every WINNOW neighbouring ones."""
    width = min(WINNOW, len(runs))
    return sorted({i + int(np.argmin(runs[i:i + width])) for i in range(len(runs) - width + 1)}) if width else []


def align(template: list[int], words: list[int], start: int) -> tuple[int, int, int]:
    """Most template words matched in order by the words from about ``start``: (matched, first, end).

    Word ``i`` of the template may only meet words within BAND of ``start + i``. Of equal
    matches the first to end is taken, from its latest start.
    """
    row: dict[int, tuple[int, int, int]] = {}
    for i, wanted in enumerate(template):
        new, best = {}, (0, 0, 0)
        for j in range(start + i - BAND - 1, start + i + BAND + 1):
            over = row.get(j, (0, 0, 0))
            if 0 <= j < len(words) and words[j] == wanted:
                matched, first, _ = row.get(j - 1, (0, 0, 0))
                over = max(over, (matched + 1, first if matched else j, j + 1), key=lambda x: x[:2])
            best = max(best, over, key=lambda x: x[:2])
            new[j] = best
        row = new
    return max(row.values(), key=lambda x: (x[0], -x[2], x[1]), default=(0, 0, 0))


def best_apart(notices: list[tuple]) -> list[tuple]:
    """Notices (first word, end, matched, ...) without those that overlap one with more words matched."""
    kept: list[tuple] = []
    for notice in sorted(notices, key=lambda n: (-n[2], n)):
        i = bisect_left(kept, (notice[1],))
        if not i or kept[i - 1][1] <= notice[0]:
            insort(kept, notice)
    return kept


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """doc_id, license, coverage, start and end (in characters) of every notice found.

    Words are compared without case and punctuation. Documents without notices have no row, and
    neither have null texts; repeated rows are reported each time. A tag counts only if complete.
    """
    def scan():
        texts = {name: text.encode() for name, text in templates.items()}
        words = {name: split_words(t, np.array([0, len(t)]), ALPHANUMERIC).hashes() for name, t in texts.items()}
        index: dict[int, list[tuple[str, int]]] = {}
        for name, hashes in words.items():
            runs = fingerprints(hashes)
            for place in winnowed(runs):
                index.setdefault(int(runs[place]), []).append((name, place))
        keys = np.array(sorted(index), dtype=np.uint64)
        patterns = {name: hashes.tolist() for name, hashes in words.items()}
        telling = set(split_words(TELLING.encode(), np.array([0, len(TELLING)]), ALPHANUMERIC).hashes().tolist())
        told = {name: [w for w in pattern if w in telling] for name, pattern in patterns.items()}

        def one(ids, text, offsets):
            found = split_words(text, offsets, ALPHANUMERIC)
            hashes, notices, out = found.hashes(), [], []
            runs = fingerprints(hashes)
            hits = np.flatnonzero(np.isin(runs, keys))
            done: dict[tuple[int, str], int] = {}
            for at in hits.tolist():
                d = int(np.searchsorted(found.first, at, side="right")) - 1
                for name, place in index[int(runs[at])]:
                    start, pattern = at - place, patterns[name]
                    if start < done.get((d, name), 0):
                        continue
                    low = max(int(found.first[d]), start - BAND - 1, done.get((d, name), 0))
                    own = hashes[low:min(int(found.first[d + 1]), start + len(pattern) + BAND + 1)].tolist()
                    matched, first, end = align(pattern, own, start - low)
                    if (matched >= (1 if name.startswith(TAG) else LEAST_COVERAGE) * len(pattern)
                            and [w for w in own[first:end] if w in telling] == told[name]):
                        done[d, name] = low + end
                        notices.append((low + first, low + end, matched, name, d))
            place, characters = (-1, 0), 0  # how far the characters of which document are counted
            for first, end, matched, name, d in best_apart(notices):
                a, b, c = int(offsets[d]), int(found.starts[first]), int(found.ends[end - 1])
                if place[0] == d:
                    a = place[1]
                else:
                    characters = 0
                start = characters + len(text[a:b].decode())
                place, characters = (d, c), start + len(text[b:c].decode())
                out.append((d, name, matched / len(patterns[name]), start, characters))
            rows = list(zip(*out)) or [()] * 5
            return {"doc_id": ids.take(pa.array(rows[0], pa.int64())), "license": pa.array(rows[1], pa.string()),
                    "coverage": pa.array(rows[2], pa.float64()), "start": pa.array(rows[3], pa.int64()),
                    "end": pa.array(rows[4], pa.int64())}
        return one

    id_type = docs.schema[id_col].dataType.simpleString()
    return scan_texts(docs, scan, f"doc_id {id_type}, license string, coverage double, start long, end long", id_col, text_col)


def license_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_licenses(read_table(spark, source_dir, "documents"))
