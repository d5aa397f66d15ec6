from pathlib import Path
from shutil import copytree, ignore_patterns
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from remitlake.operators.key_set import KeySet
from remitlake.operators.merge import MAX_FOLDERS, merge
from remitlake.session import create_local_df
from remitlake.storage.catalog import Catalog
from remitlake.storage.scratch import CHECKPOINT_SETTING, scratch_dir
from remitlake.storage.store import Table, TableStore
from tests.support import collect_sorted_tuples

UNKEYED_TABLE = Table("layer", "plain")
OTHER_TABLE = Table("layer", "other")
KEYED_TABLE = Table("layer", "keyed", key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(
        spark, values, "id string, tag string, n bigint"
    )


def reopen_store(store):
    return TableStore(store.spark, store.root.location)


def upsert_batch(store, table, batch_df):
    store.publish(merge(store, table, store.write(table, batch_df)))


def test_writes_are_not_visible_until_published(store, rows):
    store.replace({UNKEYED_TABLE: rows(("a", "y1", 1))})
    snapshot_df = store.read(UNKEYED_TABLE)
    version = store.write(UNKEYED_TABLE, rows(("b", "y1", 2)))
    assert collect_sorted_tuples(reopen_store(store).read(UNKEYED_TABLE)) == [
        ("a", "y1", 1)
    ]
    reopen_store(store).publish(version)
    assert collect_sorted_tuples(store.read(UNKEYED_TABLE)) == [("b", "y1", 2)]
    assert collect_sorted_tuples(snapshot_df) == [("a", "y1", 1)]


def test_replace_publishes_no_tables_if_any_write_fails(store, rows):
    failing_df = store.spark.range(1).select(
        raise_error("disk full").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace({UNKEYED_TABLE: rows(("a", "y1", 1)), OTHER_TABLE: failing_df})
    with pytest.raises(LookupError, match="layer/plain"):
        reopen_store(store).read(UNKEYED_TABLE)


def test_manifest_is_never_overwritten(store):
    store.root.create_text("note", "first")
    with pytest.raises(FileExistsError):
        store.root.create_text("note", "second")
    assert store.root.read_text("note") == "first"


def test_merge_replaces_all_rows_of_matched_keys_without_rewriting_others(store, rows):
    store.replace(
        {
            KEYED_TABLE: rows(
                ("a", "y1", 1),
                ("b", "y2", 2),
                ("b", "y2", 3),
                (None, "y2", 4),
                ("c", "y2", 5),
            )
        }
    )
    (base_folder,) = store.current(KEYED_TABLE).folders
    upsert_batch(
        store,
        KEYED_TABLE,
        rows(("b", "y3", 6), (None, "y3", 7), ("d", "y3", 8), ("d", "y3", 9)),
    )
    assert sorted(row.n for row in reopen_store(store).read(KEYED_TABLE).collect()) == [
        1,
        5,
        6,
        7,
        8,
        9,
    ]
    assert base_folder in store.current(KEYED_TABLE).folders


def test_lookup_by_non_key_column_excludes_superseded_rows(store, rows):
    lookup_keys = KeySet(rows((None, "y1", None)), ["tag"])
    assert store.look_up(KEYED_TABLE, lookup_keys) is None
    upsert_batch(
        store, KEYED_TABLE, rows(("a", "y1", 1), ("b", "y1", 2), ("c", "y2", 3))
    )
    upsert_batch(store, KEYED_TABLE, rows(("b", "y2", 4), ("c", "y1", 5)))
    assert collect_sorted_tuples(store.look_up(KEYED_TABLE, lookup_keys)) == [
        ("a", "y1", 1),
        ("c", "y1", 5),
    ]


@pytest.mark.parametrize("step", [1, 7, 900, 10_000])
def test_sorted_table_lookup_handles_small_and_large_key_sets(store, rows, step):
    table = Table("layer", "sorted", key=("id",), sorted_by="id")
    edge_case_ids = [None, "", "it's \\", "～", "\U0001f600", "x" * 99]
    ids = [*edge_case_ids, *(f"claim-{n:05d}" for n in range(3000))]
    upsert_batch(store, table, rows(*((key, "old", 0) for key in ids)))
    upsert_batch(store, table, rows(*((key, "new", 0) for key in ids[::2])))
    lookup_keys = KeySet(
        rows(*((key, None, None) for key in [*edge_case_ids, *ids[::step], "absent"])),
        ["id"],
        nulls_match=True,
    )
    assert collect_sorted_tuples(
        store.look_up(table, lookup_keys)
    ) == collect_sorted_tuples(lookup_keys.keep(store.read(table)))
    assert store.look_up(table, lookup_keys).count() == len(
        {*edge_case_ids, *ids[::step]}
    )


@pytest.mark.parametrize(
    "table", [KEYED_TABLE, UNKEYED_TABLE], ids=lambda table: table.name
)
def test_small_batches_are_compacted_without_rewriting_base_folder(store, rows, table):
    batches = [[(str(n), f"first load {n}", n) for n in range(30_000)]]
    batches += [[(str(n % 3), "correction", n)] for n in range(MAX_FOLDERS + 2)]
    upsert_batch(store, table, rows(*batches[0]))
    (base_folder,) = store.current(table).folders
    for batch in batches[1:]:
        upsert_batch(store, table, rows(*batch))
        assert len(store.current(table).folders) <= MAX_FOLDERS
    assert store.current(table).folders[0] == base_folder
    all_rows = [row for batch in batches for row in batch]
    expected = {row[0]: row for row in all_rows}.values() if table.key else all_rows
    assert collect_sorted_tuples(store.read(table)) == sorted(expected, key=repr)


def test_table_is_fully_compacted_when_batches_exceed_base_size(
    store, rows, monkeypatch
):
    monkeypatch.setattr("remitlake.operators.merge.NEGLIGIBLE_BYTES", 0)
    upsert_batch(store, KEYED_TABLE, rows(("0", "old", 0), ("kept", "old", 0)))
    upsert_batch(store, KEYED_TABLE, rows(*((str(n), "new", n) for n in range(1000))))
    assert len(store.current(KEYED_TABLE).folders) == 1
    assert collect_sorted_tuples(store.read(KEYED_TABLE).groupBy("tag").count()) == [
        ("new", 1000),
        ("old", 1),
    ]


def test_dropped_and_readded_column_is_null_for_existing_rows(store, rows):
    for batch_df in (rows(("a", "y1", 1)), rows().drop("n"), rows(("b", "y2", 2))):
        upsert_batch(store, KEYED_TABLE, batch_df)
        assert store.read(KEYED_TABLE).columns == batch_df.columns
    assert collect_sorted_tuples(store.read(KEYED_TABLE)) == [
        ("a", "y1", None),
        ("b", "y2", 2),
    ]


@pytest.mark.parametrize(
    "table", [KEYED_TABLE, UNKEYED_TABLE], ids=lambda table: table.name
)
def test_catalog_view_matches_table_when_empty_and_after_merges(store, rows, table):
    catalog = Catalog(store, "storage_test")
    for batch_df in (
        rows(),
        rows(("a", "y1", 1), (None, "y2", 2)),
        rows((None, "y3", 3)),
    ):
        upsert_batch(store, table, batch_df)
        view_df = store.spark.table(catalog.expose(table))
        assert view_df.dtypes == batch_df.dtypes
        assert collect_sorted_tuples(view_df) == collect_sorted_tuples(
            store.read(table)
        )


def test_store_works_after_pruning_unused_paths(store, rows, tmp_path):
    for n in range(3):
        store.replace({UNKEYED_TABLE: rows(("a", "y1", n))})
    unused_names = [Path(path).name for path in store.unused_paths()]
    assert len(unused_names) == 4
    copytree(
        tmp_path / "store", tmp_path / "pruned", ignore=ignore_patterns(*unused_names)
    )
    pruned_store = TableStore(store.spark, str(tmp_path / "pruned"))
    upsert_batch(pruned_store, UNKEYED_TABLE, rows(("b", "y1", 3)))
    assert collect_sorted_tuples(pruned_store.read(UNKEYED_TABLE)) == [
        ("a", "y1", 2),
        ("b", "y1", 3),
    ]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_on_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:/shared/"}
    )
    assert scratch_dir(configured_session, "rows").startswith("hdfs:/shared/remitlake/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_dir(make_fake_cluster_session({}), "rows")
