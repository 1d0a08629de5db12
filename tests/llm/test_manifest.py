"""The Merkle manifest against a plain build of the whole tree."""

import hashlib
import zlib

from membermart.llm.manifest import folded, line_break_audit, merkle_manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, item int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """(root, siblings as (left, right) of every leaf)"""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            r = a - a % 3
            steps[i].append(("".join(nodes[r:a]), "".join(nodes[a + 1:r + 3])))
            at[i] = a // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def expected(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups, out = [], []
    for s in sources:
        mine = sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"], leaf(r, r["text"])))
        groups.append((mine, *tree([leaf(r, r["text"]) for r in mine])))
    root, upper = tree([g[1] for g in groups])
    for (mine, subroot, steps), last in zip(groups, upper):
        for r, way in zip(mine, steps):
            way = way + last
            text = r["text"]
            if text is not None and zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            top = leaf(r, text)
            for left, right in way:
                top = sha(left + top + right)
            out.append((r["doc_id"], leaf(r, r["text"]), subroot, root, sha("".join(a + b for a, b in way)), top, top == root))
    return sorted(out)


def documents(sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            text = None if i % 7 == 0 else "" if i % 11 == 0 else f"ligne é {i}\nx" if i % 3 else f"line {i}"
            rows.append(dict(doc_id=i * 37 % 1009, text=text, lang="en" if i % 5 else None, source=source,
                             n_chars=None if i % 13 == 0 else i, tree="x", item=1))
    return rows


def check(spark, rows):
    found = line_break_audit(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_equals_plain_tree(spark):
    check(spark, documents({None: 4, "a": 1, "Ä": 3, "b": 244, "": 10, "c": 81, "z": 740}))


def test_one_source_and_repeated_rows(spark):
    check(spark, documents({"only": 3}) * 2 + documents({"only": 1}))


def test_single_row_and_empty_table(spark):
    check(spark, documents({None: 1}))
    assert line_break_audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_groups(spark):
    check(spark, documents({f"s{i}": 1 + i % 2 for i in range(300)}))


def test_proof_fails_for_any_changed_column(spark):
    rows = spark.createDataFrame(documents({"a": 30}), SCHEMA)
    proofs = merkle_manifest(rows, columns=["doc_id", "lang"])
    bad = proofs.where(folded(F.sha2("leaf", 256), F.col("steps")) == F.col("root"))
    assert bad.isEmpty() and proofs.where(folded(F.col("leaf"), F.col("steps")) != F.col("root")).isEmpty()
