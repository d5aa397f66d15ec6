"""Check that tables too large to broadcast produce the same results with minimal shuffling of wide rows."""

import re
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, upper

from remitlake.models.current_rows import CURRENT_TABLES
from remitlake.models.star import StarSchema
from remitlake.models.tables import MERGED_FACTS
from remitlake.models.warehouse import BUILT_AT, BuildRun, Warehouse
from remitlake.operators import distinct_counts
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import latest_loads
from remitlake.operators.merge import MAX_FOLDERS, merge
from remitlake.operators.skew import HOT_GROUP_ROWS_SETTING
from remitlake.plans import jobs
from remitlake.plans.gated import run_gated_build
from remitlake.plans.incremental import find_drifted_lines
from remitlake.plans.refresh import RefreshMode, refresh
from remitlake.quality.rules import run_tests, unique
from remitlake.session import create_local_df, overridden
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT
from remitlake.storage.store import Table, TableStore
from remitlake.streaming.totals import OpenReceivables
from tests.support import (
    EARLY,
    LATE,
    assert_same_rows,
    run_sql_definition,
    make_denial,
    line,
    make_payment,
    collect_sorted_tuples,
    write_tables,
)

CLAIM_COUNT = 6000
LOAD_TIMES = (EARLY, datetime(2025, 2, 1), LATE)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session where a few thousand rows exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    return session


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    """Write three periods of synthetic claims with reloads, reassigned payments, null line IDs and unmatched dimension IDs."""
    claims, payments = [], []
    for n in range(CLAIM_COUNT):
        ids = {
            "patient_id": f"P{n}" if n % 50 else None,
            "provider_id": f"V{n // 2}",
            "payer_id": f"Y{n % 5}",
        }
        fields = {
            "claim_line_id": (None, "1", "2")[n % 3],
            "service_date": date(2024, 1 + n % 7 // 6, 1),
            **ids,
        }
        claims.append(line(f"C{n // 2}", LOAD_TIMES[n % 3], **fields))
        payments.append(
            make_payment(
                f"R{n}", f"C{n // 2}", LOAD_TIMES[n % 4 % 3], payer_id=ids["payer_id"]
            )
        )
        if n % 11 == 0:
            claims.append(
                line(f"C{n // 2}", LATE.replace(day=9), claim_status="paid", **fields)
            )
            payments += [make_payment(f"R{n}", f"C{n // 3}", LATE.replace(day=9))] * 2
    return write_tables(
        tmp_path_factory.mktemp("large"),
        claims=claims,
        payments=payments,
        denials=[
            make_denial(f"D{n}", f"C{n}", LOAD_TIMES[n % 3])
            for n in range(0, CLAIM_COUNT, 2)
        ],
        patients=[
            {"patient_id": f"P{n}", LOADED_AT: EARLY if n > 20 else LATE}
            for n in range(9, CLAIM_COUNT)
        ],
        providers=[
            {"provider_id": f"V{n}", LOADED_AT: EARLY if n > 20 else LATE}
            for n in range(9, CLAIM_COUNT)
        ],
        payers=[
            {
                "payer_id": "Y1",
                "contracted_rate_pct": loaded_at.month,
                LOADED_AT: loaded_at,
            }
            for loaded_at in (EARLY, LATE)
        ],
    )


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffles(df, *columns: str) -> int:
    return sum(
        shuffle_columns.issuperset(columns)
        for shuffle_columns in get_shuffle_columns(df)
    )


@pytest.fixture(scope="module")
def written(session):
    """Capture the DataFrames the session writes, keyed by table directory and in write order."""
    dfs_by_table_dir = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "10k":
            dfs_by_table_dir[Path(path.removeprefix("file:")).parent].append(writer._df)
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield dfs_by_table_dir


@pytest.fixture(scope="module")
def built(session, source_dir, written, tmp_path_factory):
    """Run a full refresh and return the warehouse root directory."""
    root = tmp_path_factory.mktemp("built")
    refresh(
        Warehouse.at(session, str(root)),
        Sources.from_folder(session, source_dir),
        mode=RefreshMode.FULL,
    )
    return root


@pytest.mark.parametrize(
    "model",
    [
        "fct_claims",
        "fct_denials",
        "fct_payments",
        "mart_payer_performance",
        "mart_revenue_kpis",
    ],
)
def test_large_build_matches_sql_definition(session, source_dir, built, model):
    assert_same_rows(
        Warehouse.at(session, str(built)).model(model).toArrow(),
        run_sql_definition(model, source_dir),
    )


def test_table_is_read_without_shuffle_after_large_merges(session, tmp_path):
    store = TableStore(session, str(tmp_path))
    table = Table("layer", "keyed", ("key",))
    expected = {}
    large_batches = [range(90_000), range(0, 99_000, 7), range(0, 99_000, 5)]
    for batch_id, ids in enumerate(
        [*large_batches, *(range(n, n + 2) for n in range(MAX_FOLDERS - 2))]
    ):
        batch_df = session.range(ids.start, ids.stop, ids.step, 2).selectExpr(
            "nullif(id, 35) AS key", f"{batch_id} AS batch"
        )
        store.publish(merge(store, table, store.write(table, batch_df)))
        expected.update({None if n == 35 else n: batch_id for n in ids})
        df = TableStore(session, str(tmp_path)).read(table)
        assert collect_sorted_tuples(df) == sorted(expected.items(), key=repr)
        assert batch_id > len(large_batches) or count_shuffles(df, "batch") == 0
        scanned_folders = {Path(file).parent.name for file in df.inputFiles()}
        assert scanned_folders.isdisjoint(
            Path(path).name for path in store.unused_paths()
        )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_large_key_set_prefilters_rows_before_shuffle(session, capsys, nulls_match):
    df = session.range(40_000).selectExpr(
        "md5(string(nullif(id div 2, 0))) AS key", "id"
    )
    filtered_df = KeySet(
        df.filter("id % 20 = 0"), ["key"], nulls_match=nulls_match
    ).keep(df)
    filtered_df.explain()
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin.*Range",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert filtered_df.columns == df.columns
    assert sorted(row.id for row in filtered_df.collect()) == [
        n for n in range(0 if nulls_match else 2, 40_000) if n % 20 < 2
    ]


def test_marts_do_not_shuffle_partial_sums_with_distinct_count_ids(built, written):
    for mart in ("mart_payer_performance", "mart_revenue_kpis"):
        (df,) = written[built / "marts" / mart]
        assert count_shuffles(df, "claim_line_id") == 1
        assert count_shuffles(df, "claim_line_id", "sum") == 0


@pytest.mark.parametrize(
    "plan", [distinct_counts.of_few_groups, distinct_counts.of_many_groups]
)
def test_distinct_counts_match_single_pass_for_hot_and_null_groups(session, plan):
    group_expr = "CASE WHEN id < 500 THEN 0 WHEN id >= 1000 THEN id % 40 END AS grp"
    id_exprs = "nullif(id % 7, 0) AS a", "if(id % 40 = 3, NULL, id div 3) AS b"
    df = session.range(1400).selectExpr(group_expr, *id_exprs, "id")
    args = df, ["grp"], {"as": "a", "bs": "b"}, F.sum("id").alias("total")
    with overridden(session, HOT_GROUP_ROWS_SETTING, "100"):
        assert_same_rows(
            plan(*args).toArrow(), distinct_counts.in_one_pass(*args).toArrow()
        )


def test_gated_build_reuses_claim_fact_lines_for_payments_and_denials(
    session, written, tmp_path
):
    # The negative charge fails the claim fact's quality checks, so the build stops after the fact tables.
    events = {"payments": [make_payment("1", "A")], "denials": [make_denial("1", "A")]}
    input_dir = write_tables(
        tmp_path / "sources", claims=[line("A", billed_amount=-1)], **events
    )
    warehouse = Warehouse.at(session, str(tmp_path))
    run_gated_build(
        warehouse, Sources.from_folder(session, input_dir), mode=RefreshMode.INCREMENTAL
    )
    for fact in ("fct_payments", "fct_denials"):
        (df,) = written[tmp_path / "facts" / fact]
        assert not any("claims.parquet" in file for file in df.inputFiles())
        assert_same_rows(
            warehouse.model(fact).toArrow(), run_sql_definition(fact, input_dir)
        )


def test_claim_lines_are_not_shuffled_for_large_dimensions(
    session, source_dir, written, tmp_path
):
    fact_df = jobs.fct_claims_catch_up(session, source_dir, output_dir=str(tmp_path))
    assert_same_rows(fact_df.toArrow(), run_sql_definition("fct_claims", source_dir))
    batch_dfs = [
        df for df in written[tmp_path / "facts/fct_claims"] if "claim_key" in df.columns
    ]
    assert [
        count_shuffles(df, "patient_key") + count_shuffles(df, "provider_key")
        for df in batch_dfs
    ] == [0, 0, 0]
    assert count_shuffles(batch_dfs[0], "diagnosis_code_primary") == 1


def test_audit_compares_rebuilt_lines_without_extra_shuffle(session, source_dir):
    audit_df = jobs.stale_claim_audit(session, source_dir)
    assert count_shuffles(audit_df, "claim_line_id") == 2
    assert_same_rows(
        audit_df.toArrow(), run_sql_definition("stale_claim_audit", source_dir)
    )


@pytest.mark.parametrize("by_claim", [False, True])
def test_audit_detects_any_surrogate_key_change(session, built, by_claim):
    fact_df = (
        Warehouse.at(session, str(built)).model("fct_claims").filter("claim_id = 'C30'")
    )
    # These keys are deliberately corrupted for the test.
    corrupted_df = fact_df.withColumns(
        {"claim_key": lit(""), "provider_key": upper("provider_key"), "run_no": lit(1)}
    )
    drifted_df = find_drifted_lines(corrupted_df, fact_df, by_claim=by_claim).select(
        "claim_line_id", "changed_columns"
    )
    assert collect_sorted_tuples(drifted_df) == [
        ("1", "claim_key,provider_key"),
        (None, "claim_key,provider_key"),
    ]


def test_current_lines_are_written_with_one_shuffle(
    session, source_dir, written, tmp_path
):
    fact_df = jobs.fct_payments_catch_up(session, source_dir, output_dir=str(tmp_path))
    assert_same_rows(fact_df.toArrow(), run_sql_definition("fct_payments", source_dir))
    assert len(get_shuffle_columns(written[tmp_path / "state/current_lines"][0])) == 1


def test_uniqueness_check_is_exact_on_packed_values(session):
    # A synthetic hex key, plus strings that resemble it or its decoded bytes.
    key = "6a" * 16
    values = [
        key,
        key,
        key.upper(),
        "j" * 16,
        "k" + "j" * 16,
        key[:31] + "\n",
        key + "\n",
        "",
        "",
        None,
        None,
    ]
    df = create_local_df(
        session, ([value] for value in values), "id string"
    ).repartition(2)
    report_df = run_tests({"model": [unique("id")]}, lambda name: df)
    assert count_shuffles(report_df, "test_no", "value") == 0
    assert report_df.first().failures == 2


def test_denial_fact_shuffles_only_prefiltered_lines_once(built, written):
    (df,) = written[built / "facts/fct_denials"]
    assert count_shuffles(df, "patient_key") == 1


def test_stored_keys_compress_well_below_raw_size(built):
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in built.glob("facts/fct_claims/*/*.parquet")
    ]
    assert {row_group.column(0).path_in_schema for row_group in row_groups} == {
        "claim_key"
    }
    assert (
        sum(row_group.column(0).total_compressed_size for row_group in row_groups)
        < 24 * CLAIM_COUNT
    )


def test_latest_loads_shuffles_only_input_columns(session, source_dir):
    payments_df = Sources.from_folder(session, source_dir).read("payments")
    assert get_shuffle_columns(latest_loads(payments_df, ["payment_id"])) == [
        set(payments_df.columns)
    ]


def test_build_does_not_shuffle_payments_without_duplicates(
    session, source_dir, tmp_path
):
    star = BuildRun(
        Warehouse.at(session, str(tmp_path)), StarSchema.over(session, source_dir)
    ).star
    assert_same_rows(
        star.current_payments.toArrow(),
        latest_loads(star.stg_payments, ["payment_id"]).toArrow(),
    )
    # Unshuffled rows are in the first partition, still in source file order.
    payment_partitions = star.current_payments.select(
        "payment_id", spark_partition_id()
    ).collect()
    unshuffled_ids = [
        int(payment_id[1:])
        for payment_id, partition in payment_partitions
        if partition == 0
    ]
    assert unshuffled_ids == sorted(unshuffled_ids)
    assert len(unshuffled_ids) > 0.8 * CLAIM_COUNT


def test_large_claim_line_batch_is_shuffled_once(
    session, source_dir, written, tmp_path
):
    fact_df = jobs.fct_claims_incremental(session, source_dir, output_dir=str(tmp_path))
    assert_same_rows(
        fact_df.toArrow(), run_sql_definition("fct_claims_incremental", source_dir)
    )
    batch_dfs = [
        df for df in written[tmp_path / "facts/fct_claims"] if "claim_key" in df.columns
    ]
    assert [count_shuffles(df, "diagnosis_code_primary") for df in batch_dfs] == [
        1,
        1,
        1,
    ]


def test_payment_fact_does_not_shuffle_surrogate_keys_as_strings(
    session, source_dir, written, tmp_path
):
    fact_df = jobs.fct_payments_incremental(
        session, source_dir, output_dir=str(tmp_path)
    )
    assert not any(
        count_shuffles(df, "provider_key")
        for df in [fact_df, *written[tmp_path / "facts/fct_payments"]]
    )
    assert_same_rows(
        fact_df.toArrow(), run_sql_definition("fct_payments_incremental", source_dir)
    )


def test_first_receivables_batch_shuffles_each_state_table_once(
    session, source_dir, written, tmp_path
):
    job = OpenReceivables(TableStore(session, str(tmp_path)))
    sources = Sources.from_folder(session, source_dir)
    job.catch_up({feed: sources.pattern(feed) for feed in job.feeds})
    assert_same_rows(
        job.store.read(job.table).toArrow(),
        run_sql_definition("stream_open_receivables", source_dir),
    )
    for state_table in (
        "receivable_lines",
        "receivable_payments",
        "receivable_payments_by_id",
    ):
        (df,) = written[tmp_path / "live_state" / state_table]
        assert len(get_shuffle_columns(df)) == 1


def test_status_history_partition_count_scales_with_input_size(
    session, source_dir, monkeypatch
):
    monkeypatch.setattr("remitlake.plans.history.LOADS_PER_TASK", 200)
    periods_df = jobs.claim_status_history(session, source_dir)
    assert (
        max(
            row["count"]
            for row in periods_df.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )
    assert_same_rows(
        periods_df.toArrow(), run_sql_definition("claim_status_history", source_dir)
    )


def test_facts_read_current_state_tables_in_initial_incremental_and_restarted_runs(
    session, source_dir, written, tmp_path
):
    totals_df = jobs.warehouse_restart(session, source_dir, output_dir=str(tmp_path))
    assert_same_rows(
        totals_df.toArrow(), run_sql_definition("warehouse_restart", source_dir)
    )
    store = TableStore(session, str(tmp_path))
    raw_files = ("claims.parquet", "payments.parquet", "denials.parquet")
    for fact in MERGED_FACTS:
        assert_same_rows(
            store.read(fact).drop(BUILT_AT).toArrow(),
            run_sql_definition(f"{fact.name}_incremental", source_dir),
        )
        assert not any(
            file.endswith(raw_files)
            for df in written[tmp_path / fact.path]
            for file in df.inputFiles()
        )
    assert [len(store.current(table).folders) for table in CURRENT_TABLES.values()] == [
        3,
        3,
        3,
    ]
