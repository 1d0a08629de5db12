"""Replacing tables: unfinished writes are never read, and every merge counts."""

import pytest
from pyspark.sql import functions as F

from membermart import schemas
from membermart.plans.members import upsert_member_current
from membermart.sources import storage
from membermart.sources.storage import current_path, is_complete, read_table, rewrite_table
from membermart.sources.warehouse import Warehouse

SCHEMA = schemas.text_schema(["uid", "website"])


def test_a_stopped_rewrite_leaves_the_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    rows = spark.createDataFrame([("1", "edu"), ("2", "mall")], SCHEMA)
    assert read_table(spark, path, SCHEMA).count() == 0
    rewrite_table(spark, rows, path, SCHEMA, ("website",))
    doubled = rewrite_table(spark, read_table(spark, path, SCHEMA).union(rows), path, SCHEMA, ("website",))
    assert doubled.count() == 4 and is_complete(spark, path)
    # A write that stopped midway: files, but no marker of success.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}.versions/99999999-stopped")
    assert not current_path(spark, path).endswith("stopped")
    assert read_table(spark, path, SCHEMA).count() == 4


def test_every_upsert_is_kept(spark):
    wh = Warehouse.fresh(spark, "upserts")
    member = lambda uid: spark.range(1).select(*[F.lit(uid if c == "uid" else "x").alias(c) for c in schemas.MEMBER_COLUMNS])
    for uid in ("1", "2", "3"):
        current = upsert_member_current(spark, wh, member(uid))
    assert {r.uid for r in current.collect()} == {"1", "2", "3"}


PARTS = ("website", "bucket")


def _files(spark, path):
    return {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()}


def _bucketed(spark, rows):
    return spark.createDataFrame(rows, "uid string, website string, bucket string")


def test_replacing_partitions_leaves_the_others(spark, tmp_path):
    path = f"{tmp_path}/table"
    rows = [("1", "a b", "0001"), ("2", "", "0001"), ("3", None, "0002"), ("4", "x=y/é%", "0002")]
    storage.write_table(_bucketed(spark, rows), path, PARTS)
    before = _files(spark, path)
    keys = {r.uid: r.key for r in _bucketed(spark, rows).select("uid", storage.partition_key(PARTS).alias("key")).collect()}
    new = [("5", None, "0002"), ("6", None, "0002"), ("7", "new", "0001")]
    touched = [keys["2"], keys["3"], keys["4"], '{"website":"new","bucket":"0001"}']
    storage.replace_partitions(spark, _bucketed(spark, new), path, SCHEMA, PARTS, touched)
    left = read_table(spark, path, SCHEMA, PARTS)
    assert left.columns == ["uid", "website"]
    assert {tuple(r) for r in left.collect()} == {("1", "a b"), ("5", None), ("6", None), ("7", "new")}
    assert len(before & _files(spark, path)) == 1


def test_a_stopped_replacement_is_read_and_finished(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    storage.write_table(_bucketed(spark, [("1", "a", "1"), ("2", "b", "1"), ("3", "c", "1")]), path, PARTS)
    key = '{{"website":"{}","bucket":"1"}}'.format
    with monkeypatch.context() as m:
        def stop(*_):  # as if the process ended when the files of a partition were gone
            spark.createDataFrame([], "uid string").write.mode("overwrite").parquet(f"{path}/website=a/bucket=1")
            raise InterruptedError
        m.setattr(storage, "_apply", stop)
        with pytest.raises(InterruptedError):
            storage.replace_partitions(spark, _bucketed(spark, [("9", "a", "1")]), path, SCHEMA, PARTS, [key("a"), key("b")])
    expected = {("9", "a"), ("3", "c")}
    assert {tuple(r) for r in read_table(spark, path, SCHEMA, PARTS).collect()} == expected
    storage.replace_partitions(spark, _bucketed(spark, []), path, SCHEMA, PARTS, [key("c")])
    assert {tuple(r) for r in read_table(spark, path, SCHEMA, PARTS).collect()} == expected - {("3", "c")}
    assert {r.uid for r in spark.read.parquet(path).collect()} == {"9"}


def test_compaction_goes_on_after_a_stop_and_keeps_good_partitions(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    for i in range(4):
        rows = [(str(i), "x:y %", "1"), (str(i), "", "1"), (str(i), "z+", "1")] + [("0", "few", "1")] * (i < 2)
        storage.write_table(_bucketed(spark, rows), path, PARTS, 1, replace="append")
    before, rows = _files(spark, path), sorted(map(tuple, read_table(spark, path, SCHEMA, PARTS).collect()))
    applied = storage._apply
    with monkeypatch.context() as m:
        def once(*args):
            m.setattr(storage, "_apply", lambda *_: 1 / 0)
            applied(*args)
        m.setattr(storage, "_apply", once)
        with pytest.raises(ZeroDivisionError):
            storage.compact_partitions(spark, path, SCHEMA, PARTS, bytes_at_once=1)
    assert sorted(map(tuple, read_table(spark, path, SCHEMA, PARTS).collect())) == rows
    assert 1 <= len(storage.compact_partitions(spark, path, SCHEMA, PARTS, bytes_at_once=1)) < 3
    assert sorted(map(tuple, read_table(spark, path, SCHEMA, PARTS).collect())) == rows
    assert max(r.files for r in storage.partition_file_counts(spark, path).collect()) <= 2
    assert len(before & _files(spark, path)) == 2
    assert storage.compact_partitions(spark, path, SCHEMA, PARTS) == []


def test_older_versions_do_not_pile_up(spark, tmp_path):
    path = f"{tmp_path}/table"
    for i in range(6):
        rewrite_table(spark, spark.createDataFrame([(str(i), "w")], SCHEMA), path, SCHEMA)
    assert len(list((tmp_path / "table.versions").iterdir())) == storage.KEPT_VERSIONS
    assert read_table(spark, path, SCHEMA).first().uid == "5"
