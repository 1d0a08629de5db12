"""A Merkle manifest: one digest that vouches for a dataset, and a proof for every row.

The rows of a group (a source, say) are the leaves of a tree in which every run of three
nodes is hashed into their parent; the groups' roots are the leaves of a last tree, whose
root stands for the dataset. A row's proof lists the siblings on its way up, so that one
row can be checked against the root without the others.

Trees are hashed in aligned blocks of 243 nodes. A block keeps each of its levels as one
string of hexadecimal digests, in which parents are hashes of fixed-width substrings and
siblings are the substrings beside a node. The blocks' roots are the nodes of the next
round, so no task holds more than a block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart.llm.tables import read_table
from membermart.session import written

ARITY = 3
BLOCK_LEVELS = 5
BLOCK = ARITY ** BLOCK_LEVELS
HEX = 64
STEPS = "array<struct<left:string,right:string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's byte count, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def siblings(steps: Column) -> Column:
    """All sibling digests of a proof, level by level, as one string."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its tree, from 0, and n, the tree's number of rows.

    One sort over all rows spreads a large tree over many partitions; only one short row for
    each tree and partition is needed to turn places in a partition into places in the tree.
    """
    keys = ["tree", *order]
    rows = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("row", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _parents(level: Column) -> Column:
    """The level above one: a hash for every run of digests."""
    width = ARITY * HEX
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, name: str) -> DataFrame:
    """Rows (tree, place, n, digest, item) as blocks with all members and levels, written."""
    powers = F.array(*[F.lit(ARITY ** j).cast("long") for j in range(BLOCK_LEVELS)])
    grouped = nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("members"))
    leaves = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")
    # A tree is hashed up until one node is left, so a small one has fewer levels than a block can have.
    levels = F.aggregate(F.filter(powers, lambda p: p < F.col("n")), F.array(leaves),
                         lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    return written(grouped.withColumn("levels", levels), name)


def _steps(levels: Column, place: Column) -> Column:
    """The siblings left and right of a node's way up through its block."""
    def step(level: Column, j: Column) -> Column:
        node = F.floor((place % BLOCK) / F.pow(F.lit(ARITY), j)).cast("int")
        k = node % ARITY
        return F.struct(F.substring(level, (node - k) * HEX + 1, k * HEX).cast("string").alias("left"),
                        F.substring(level, (node + 1) * HEX + 1, (ARITY - 1 - k) * HEX).cast("string").alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """tree, place, digest, item, steps and top of every member, given those of the blocks."""
    known = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("rest"), "top")
    member = F.explode(F.transform("members", lambda m: F.struct(
        m["place"].alias("place"), m["digest"].alias("digest"), m["item"].alias("item"),
        F.concat(_steps(F.col("levels"), m["place"]), F.col("rest")).alias("steps"))))
    return blocks.join(known, ["tree", "block"]).select("tree", "top", member.alias("m")).select("tree", "top", "m.*")


def _climbed(blocks: DataFrame) -> DataFrame:
    """tree, place, steps and top of every block: its way to the root of its tree."""
    roots = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
                          F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("int").alias("item"))
    if roots.where("n > 1").isEmpty():
        return roots.select("tree", "place", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("top"))
    upper = _blocks(roots, "manifest-upper")
    return _proofs(upper, _climbed(upper))


def merkle_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", columns=COLUMNS,
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """The id, leaf, subroot (of its group), root and steps (its proof) of every row.

    ``columns`` are those that the leaf vouches for, in order; others do not count. ``keep``
    names values of a row that are wanted beside its proof. Leaves are in order of the id,
    and groups in order of their value, both with null first and text by its bytes. Repeated
    rows are leaves of their own. An empty table has an empty manifest.
    """
    kept = F.struct(F.col(id_col).alias("id"), *[v.alias(k) for k, v in (keep or {}).items()])
    leaves = written(rows.select(F.struct(F.col(group_col).alias("group")).alias("tree"), kept.alias("item"),
                                 leaf_digest(*[F.col(c) for c in columns]).alias("digest")), "manifest-leaves")
    blocks = _blocks(_numbered(leaves, "item.id", "digest"), "manifest-blocks")
    groups = written(_climbed(blocks), "manifest-groups")
    subroots = groups.where("place = 0").select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("item"),
                                                F.col("top").alias("digest"))
    top = _blocks(_numbered(subroots, "item"), "manifest-top")
    whole = _proofs(top, _climbed(top)).select(F.col("item").alias("tree"), F.col("steps").alias("last"), F.col("top").alias("root"))
    above = groups.join(whole, "tree").select(
        "tree", "place", F.concat("steps", "last").alias("steps"), F.struct(F.col("top").alias("subroot"), "root").alias("top"))
    return _proofs(blocks, above).select(F.col("item.id").alias(id_col), *[F.col("item")[k].alias(k) for k in keep or {}],
                                         F.col("digest").alias("leaf"), "top.*", "steps")


def line_break_audit(docs: DataFrame) -> DataFrame:
    """Prove every document against the manifest, half of them after losing their line breaks.

    Those with an even CRC-32 of their id are checked as if a copy had dropped each ``\\n`` of the
    text: ``verified`` is false where that changed a document, and true everywhere else.
    """
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle_manifest(docs, keep={"copy": leaf_digest(*[copied if c == "text" else F.col(c) for c in COLUMNS])})
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"),
                        folded(F.col("copy"), F.col("steps")).alias("folded_root")).withColumn(
                            "verified", F.col("folded_root") == F.col("root"))


def line_break_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of the documents table."""
    return line_break_audit(read_table(spark, source_dir, "documents"))
