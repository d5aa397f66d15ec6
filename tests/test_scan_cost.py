"""Check that the steps before and after a merge scan their input once, even when computing several results from it."""

import pytest

from remitlake.models import current_rows
from remitlake.models.dimensions import build_key_lookup
from remitlake.models.facts import add_dimension_keys
from remitlake.models.star import StarSchema
from remitlake.operators.key_set import KeySet
from remitlake.operators.merge import merge
from remitlake.session import create_local_df
from remitlake.sources.reader import Sources
from remitlake.storage.catalog import Catalog
from remitlake.storage.scratch import materialize
from remitlake.storage.store import Table
from tests.support import (
    EARLY,
    LATE,
    assert_same_rows,
    line,
    collect_sorted_tuples,
    write_rows,
)
from tests.test_batch_cost import counting_rows_read

ROW_COUNT = 60_000
LINES_TABLE = Table("layer", "lines", ("claim", "line"), sorted_by="claim")


@pytest.fixture(scope="module")
def session(spark):
    """Return a session where a few thousand rows exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


@pytest.fixture
def merged(spark, store):
    """Return a store with three merged batches of claim lines, including null line IDs."""
    for batch_id, keys in enumerate(
        [[("A", "1"), ("A", None), ("B", "1")], [("A", None), ("A", "2")], [("A", "2")]]
    ):
        batch_df = create_local_df(
            spark,
            ((*key, batch_id) for key in keys),
            "claim string, line string, batch int",
        )
        store.publish(merge(store, LINES_TABLE, store.write(LINES_TABLE, batch_df)))
    return store


def test_unmatched_ids_for_all_large_dimensions_are_found_in_one_scan(
    session, tmp_path, capsys
):
    # Synthetic IDs. Patient and provider IDs overlap, and a shared ID may exist in only one of the two dimensions.
    id_exprs = (
        "md5(string(nullif(id % 6000, 7))) AS patient_id",
        "md5(string(nullif(id % 3000, 9))) AS provider_id",
    )
    lines_df = materialize(session.range(ROW_COUNT).selectExpr(*id_exprs))
    key_lookups = {
        id_col: build_key_lookup(
            materialize(
                session.range(*id_range).selectExpr(f"md5(string(id)) AS {id_col}")
            ),
            id_col,
        )
        for id_col, id_range in {
            "patient_id": (2500, 5500),
            "provider_id": (3, 3003),
        }.items()
    }
    with counting_rows_read(session, tmp_path / "log") as rows_read:
        keyed_df = add_dimension_keys(lines_df, key_lookups, lines_df)
    assert ROW_COUNT < sum(rows_read) < 2 * ROW_COUNT
    assert_same_rows(
        keyed_df.toArrow(), add_dimension_keys(lines_df, key_lookups).toArrow()
    )
    keyed_df.explain()
    assert any(
        "BroadcastHashJoin" in plan_line and "provider_id" in plan_line
        for plan_line in capsys.readouterr().out.splitlines()
    )


def test_unique_key_lookup_scans_each_folder_once(spark, merged, capsys):
    lookup_keys = KeySet(
        create_local_df(spark, [["A"], ["A"], [None]], "claim string"),
        ["claim"],
        cached=True,
    )
    matched_df = merged.look_up(LINES_TABLE, lookup_keys, unique_keys=True)
    matched_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 3
    assert (
        collect_sorted_tuples(matched_df)
        == collect_sorted_tuples(merged.look_up(LINES_TABLE, lookup_keys))
        == [("A", "1", 0), ("A", "2", 2), ("A", None, 1)]
    )


def test_key_count_and_ranges_are_computed_in_one_scan(session, tmp_path):
    df = session.range(ROW_COUNT).selectExpr("md5(string(nullif(id, 0))) AS key", "id")
    key_set = KeySet(df.filter("id % 2 = 0"), ["key"]).with_ranges()
    with counting_rows_read(session, tmp_path / "log") as rows_read:
        filtered_df = key_set.keep(df)
    assert sum(rows_read) == ROW_COUNT / 2
    assert sorted(row.id for row in filtered_df.collect()) == list(
        range(2, ROW_COUNT, 2)
    )


def test_files_with_new_loads_are_discovered_once_per_run(spark, store, tmp_path):
    for name, loaded_at in (("old", EARLY), ("new", LATE)):
        write_rows(
            tmp_path / "claims.parquet" / f"{name}.parquet",
            "claims",
            [line(name, loaded_at)],
        )
    state_tables = current_rows.CurrentStateTables(
        store, StarSchema(Sources.from_folder(spark, str(tmp_path))), {}
    )
    state_tables.new_loads("stg_claims", str(EARLY))
    with counting_rows_read(spark, tmp_path / "log") as rows_read:
        second_call_df = state_tables.new_loads("stg_claims", str(EARLY))
    assert rows_read == []
    assert collect_sorted_tuples(second_call_df.select("claim_id")) == [("new",)]
    assert state_tables.new_loads("stg_claims", "2020-01-01 00:00:00").count() == 2


def test_view_references_each_folder_once(spark, merged):
    view = Catalog(merged, "named_once").expose(LINES_TABLE)
    view_ddl = spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
    assert [
        view_ddl.count(folder) for folder in merged.current(LINES_TABLE).folders
    ] == [1, 1, 1]
    assert_same_rows(spark.table(view).toArrow(), merged.read(LINES_TABLE).toArrow())
