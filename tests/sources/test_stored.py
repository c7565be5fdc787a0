from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from tallyhouse.sources.folders import claim_number
from tallyhouse.sources.stored import StoredTable
from tests.support import assert_same_rows, simulate_crash

SCHEMA = "key int, version int, note string"
START = [(1, 1, "a"), (1, 1, "b"), (2, 5, "c"), (3, None, "d")]


@pytest.fixture(params=[(), ("key",)], ids=["plain", "divided"])
def stored(spark, frame, tmp_path, request):
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, keys=("key",), partition_by=request.param
    )
    table.replace(frame(SCHEMA, START))
    return table


def test_uninitialized_table_reads_as_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [
        ("key", "int"),
        ("version", "int"),
        ("note", "string"),
    ]
    assert table.read().isEmpty()


def test_merge_upserts_and_deletes_by_key(stored, frame):
    stored.merge(
        frame(SCHEMA, [(1, 2, "x"), (4, 1, "y")]),
        withdraw=frame("key int", [(1,), (2,)]),
    )
    assert_same_rows(
        stored.read().collect(), [(1, 2, "x"), (3, None, "d"), (4, 1, "y")]
    )


def test_older_version_does_not_overwrite_newer_version(stored, frame):
    stored.merge_unless_older(
        frame(SCHEMA, [(1, 1, "x"), (2, 4, "y"), (3, 0, "z")]), "version"
    )
    assert_same_rows(stored.read().collect(), [(1, 1, "x"), (2, 5, "c"), (3, 0, "z")])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(stored, frame):
    updates = frame(SCHEMA, [(9, 1, "x")])
    with simulate_crash(), pytest.raises(OSError):
        stored.merge(updates)
    assert_same_rows(stored.read().collect(), START)

    stored.merge(updates)
    assert_same_rows(stored.read().collect(), [*START, (9, 1, "x")])


def test_reader_keeps_snapshot_when_table_is_replaced(stored, frame):
    snapshot = stored.read()
    stored.replace(frame(SCHEMA, []))
    assert stored.read().isEmpty()
    assert_same_rows(snapshot.collect(), START)


def test_minor_compaction_skips_base_and_full_compaction_preserves_rows_and_batch_ids(
    stored, frame
):
    table = replace(stored, fold_after=2)
    base_files = set(table.read().inputFiles())
    table.merge(frame(SCHEMA, [(4, 1, "x")]), batch_id=0)
    assert table.superseded_folders() == []
    table.merge(frame(SCHEMA, []), withdraw=frame("key int", [(1,)]), batch_id=1)
    table.merge(frame(SCHEMA, [(4, 2, "y")]))

    assert len(table.superseded_folders()) == 4 and base_files < set(
        table.read().inputFiles()
    )
    assert_same_rows(table.read().collect(), [*START[2:], (4, 2, "y")])

    table.compact()
    assert base_files.isdisjoint(table.read().inputFiles())
    assert_same_rows(table.read().collect(), [*START[2:], (4, 2, "y")])
    assert table.has_batch(1) and not table.has_batch(2)


def test_exactly_one_concurrent_writer_commits(stored, frame):
    staged_commits = [stored.stage(frame(SCHEMA, [(key, 1, "x")])) for key in range(6)]
    with ThreadPoolExecutor(len(staged_commits)) as pool:
        futures = [pool.submit(stored.publish, commit) for commit in staged_commits]
    (committed_key,) = [
        key for key, future in enumerate(futures) if future.exception() is None
    ]
    assert sum("Another job" in str(future.exception()) for future in futures) == 5
    assert_same_rows(stored.read().collect(), [(committed_key, 1, "x")])


def test_writer_crash_after_claiming_commit_number_does_not_block_table(
    spark, stored, frame
):
    interrupted_commit = stored.stage(frame(SCHEMA, [(7, 1, "x")]))
    claim_number(spark, stored.path, interrupted_commit.number, interrupted_commit.name)
    with pytest.raises(RuntimeError, match="run this one again"):
        stored.merge(frame(SCHEMA, [(8, 1, "y")]))
    stored.merge(frame(SCHEMA, [(8, 1, "y")]))
    assert_same_rows(stored.read().collect(), [(7, 1, "x"), (8, 1, "y")])


def test_stale_commit_is_rejected(stored, frame):
    stale_commit = stored.stage(frame(SCHEMA, []))
    stored.merge(frame(SCHEMA, [(9, 1, "x")]))
    with pytest.raises(RuntimeError, match="Another job"):
        stored.publish(stale_commit)
    assert stored.read().count() == len(START) + 1
