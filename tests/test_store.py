"""Tests for atomic publishing to the store and for scratch directory handling."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df, collect_sorted_rows
from toteflow.session import (
    run_in_parallel,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from toteflow.sources import store as store_module
from toteflow.sources.store import BucketSpec, Store, collect_distinct_days

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 12, day) for day in (15, 16, 17))


def make_dated_df(spark, *rows):
    return make_df(spark, "day date, note string", list(rows))


def local(url):
    return Path(url.removeprefix("file:"))


def test_replace_and_append(spark, store):
    for write_method, note in [("append", "a"), ("replace", "b"), ("append", "c")]:
        with store.publish() as txn:
            written_df = getattr(txn, write_method)(
                "notes", make_dated_df(spark, (MONDAY, note))
            )
        assert collect_sorted_rows(written_df) == [(MONDAY, note)]
    assert collect_sorted_rows(
        Store(spark, store.folder.path).read("notes"), "note"
    ) == ["b", "c"]


def test_uncommitted_writes_are_not_visible(spark, store):
    with store.publish() as txn:
        txn.replace("first", make_dated_df(spark, (MONDAY, "old")))
    with pytest.raises(InterruptedError), store.publish() as txn:
        txn.replace("first", make_dated_df(spark, (MONDAY, "new")))
        txn.replace("second", make_dated_df(spark, (MONDAY, "new")))
        txn.mark("done", True)
        assert collect_sorted_rows(store.read("first"), "note") == ["old"]
        raise InterruptedError
    assert (store.tables(), store.mark("done")) == (["first"], None)
    assert collect_sorted_rows(store.read("first"), "note") == ["old"]
    assert sorted(local(folder).parent.name for folder in store.unused_folders()) == [
        "first",
        "second",
    ]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, store):
    with store.publish() as txn:
        txn.replace("notes", make_dated_df(spark, (MONDAY, "a")))
    snapshot_df = store.read("notes")
    with store.publish() as txn:
        txn.replace("notes", snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), store.read("notes").count()) == (1, 2)


def test_replace_days_overwrites_or_clears_only_listed_partitions(spark, store):
    with store.publish() as txn:
        txn.replace(
            "notes",
            make_dated_df(
                spark,
                (MONDAY, "old"),
                (TUESDAY, "old"),
                (WEDNESDAY, "old"),
                (None, "old"),
            ),
            "day",
        )
    untouched_paths = [path for path in store.paths("notes") if str(MONDAY) in path]
    with store.publish() as txn:
        txn.replace_days(
            "notes", make_dated_df(spark, (TUESDAY, "new")), "day", [TUESDAY, WEDNESDAY]
        )

    assert collect_sorted_rows(store.read("notes")) == [
        (None, "old"),
        (MONDAY, "old"),
        (TUESDAY, "new"),
    ]
    assert set(untouched_paths) < set(store.paths("notes"))
    assert [local(folder).name for folder in store.unused_folders()] == [
        f"day={TUESDAY}",
        f"day={WEDNESDAY}",
    ]
    assert collect_sorted_rows(store.read("notes", [None, WEDNESDAY])) == [
        (None, "old")
    ]
    assert collect_sorted_rows(store.read("notes", [WEDNESDAY])) == []
    assert set(collect_distinct_days(store.read("notes"), "day")) == {
        None,
        str(MONDAY),
        str(TUESDAY),
    }


def test_replace_buckets_preserves_other_buckets_in_partition(spark, store):
    bucket_spec = BucketSpec("day", "note", 4)
    rows = [(day, note) for day in (MONDAY, None) for note in [*"abcdefgh", None]]
    with store.publish() as txn:
        txn.replace_buckets("notes", make_dated_df(spark, *rows), bucket_spec, None)
    new_df = make_dated_df(spark, (MONDAY, "a  "))
    paths_before = store.paths("notes")
    bucket_df = store.read_buckets("notes", bucket_spec.touched_by(new_df))
    assert (MONDAY, "a") in collect_sorted_rows(bucket_df) and bucket_df.count() < 6
    with store.publish() as txn:
        txn.replace_buckets(
            "notes",
            bucket_df.union(new_df),
            bucket_spec,
            bucket_spec.touched_by(new_df),
        )

    assert (
        set(collect_sorted_rows(store.read("notes"))) == {*rows, (MONDAY, "a  ")}
        and store.read("notes", [None]).count() == 9
    )
    assert len(store.unused_folders()) == 1 and set(store.unused_folders()) == set(
        paths_before
    ) - set(store.paths("notes"))
    with store.publish() as txn:
        txn.replace_days("notes", new_df, "day", [MONDAY])
    assert (store.buckets("notes"), store.read("notes").count()) == (bucket_spec, 10)
    with pytest.raises(ValueError, match="layout"), store.publish() as txn:
        txn.replace_buckets("notes", new_df, BucketSpec("day", "note", 5), [])


def test_append_rejects_schema_mismatch(spark, store):
    with store.publish() as txn:
        txn.replace("notes", make_dated_df(spark, (MONDAY, "a")))
    with pytest.raises(ValueError, match="differ"), store.publish() as txn:
        txn.append("notes", make_dated_df(spark, (MONDAY, "a")).drop("note"))


def test_later_of_two_concurrent_commits_fails(spark, store):
    with pytest.raises(FileExistsError), store.publish() as slow_txn:
        slow_txn.mark("winner", "slower")
        with store.publish() as fast_txn:
            fast_txn.mark("winner", "faster")
    assert store.mark("winner") == "faster"


def test_json_export_preserves_nulls_and_microseconds(spark, store):
    rows = [(None, 'ก "x"\n', datetime(2025, 9, 28, 3, 0, 0, 1))]
    notes_df = make_df(spark, "count long, note string, at timestamp_ntz", rows)
    with store.publish() as txn:
        assert collect_sorted_rows(txn.export_json("notes", notes_df)) == rows
    (folder,) = store.paths("notes")
    records = [
        json.loads(line)
        for part_file in local(folder).glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert records == [
        {"count": None, "note": 'ก "x"\n', "at": "2025-09-28T03:00:00.000001"}
    ]


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    session = SimpleNamespace(conf=conf, _jvm=spark._jvm, _jsc=spark._jsc)
    assert local(create_scratch_dir(session)).parent == tmp_path


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


@pytest.mark.parametrize("by_day", [None, "day"])
def test_repeated_appends_are_compacted(spark, store, monkeypatch, by_day):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_MERGE", 3)
    for i in range(10):
        with store.publish() as txn:
            assert (
                txn.append(
                    "notes",
                    make_dated_df(spark, (MONDAY, str(i)), (None, "undated")),
                    by_day,
                ).count()
                == 2
            )
    assert len(store.paths("notes")) == (4 if by_day else 2)
    assert collect_sorted_rows(store.read("notes")) == [(None, "undated")] * 10 + [
        (MONDAY, str(i)) for i in range(10)
    ]


def test_scratch_scope_cleans_up_except_retained_results(spark):
    with scratch_scope() as retain:
        (scratch_dir,) = run_in_parallel(
            spark, lambda: Path(create_scratch_dir(spark).removeprefix("file:"))
        )
        result_df = retain(materialize(spark.range(3)))
        assert scratch_dir.exists()
    assert not scratch_dir.exists() and result_df.count() == 3
