"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from remitlake.cli import main
from remitlake.reports.dashboard import AGING_DISTRIBUTION
from remitlake.sources.schemas import TABLE_SCHEMAS, LOADED_AT
from remitlake.storage.store import Table
from remitlake.streaming.ingest import RemittanceIngest
from remitlake.streaming.totals import DailyCash
from tests.support import (
    make_denial,
    make_payment,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

# A minimal CSV delivery that passes every data quality test. All people, insurers and numbers are synthetic.
DELIVERY = {
    "claims": [
        "C1,1,M1,V1,Y1,A0001,Z00.0,,2025-05-01,2025-05-02,200,paid,11,2025-06-30 08:00:00",
        "C2,1,M1,V1,Y1,A0001,Z00.0,,2025-05-03,2025-05-04,300,appealed,11,2025-06-30 08:00:00",
    ],
    "denials": ["D1,C2,2025-05-20,16,,300,submitted,2025-05-25,,2025-06-30 08:00:00"],
    "payments": ["P1,C1,Y1,2025-05-22,120,140,60,20,eft,T1,2025-06-30 08:00:00"],
    "providers": [
        'V1,0000000001,"Example, Ann",individual,Pediatrics,000000001,Clinic,CA,true,2025-06-30 08:00:00'
    ],
    "payers": ["Y1,Example Mutual,ppo,commercial,2020-01-01,,70,2025-06-30 08:00:00"],
    "patients": ["M1,2015-01-01,female,00000,Y1,,2020-01-01,,2025-06-30 08:00:00"],
    "procedure_codes": [
        "A0001,Check-up,preventive,hcpcs,200,1,1,0.1,2025-06-30 08:00:00"
    ],
    "denial_codes": ["16,Information is missing,Records"],
}


def test_end_to_end_from_csv_to_warehouse_and_dashboard(spark, store, tmp_path):
    def write_delivery(name, delivery):
        (tmp_path / name).mkdir()
        for table, lines in delivery.items():
            (tmp_path / name / f"{table}_{name}.csv").write_text(
                "\r\n".join([",".join(TABLE_SCHEMAS[table]), *lines])
            )
        return str(tmp_path / name)

    def run_cli(*args):
        return main([*args, "--warehouse", store.root.location], spark)

    june_dir = write_delivery("june", DELIVERY)
    assert (
        run_cli("load-sources", june_dir)
        == run_cli("load-lookups", june_dir)
        == run_cli("load-sources", june_dir, "--append")
        == 0
    )
    assert run_cli("freshness", "--now", "2025-07-02T08:00") == 0
    assert (
        run_cli("freshness", "--now", "2025-07-02T08:00", "--error-hours", "47.5") == 1
    )
    assert run_cli("build", "--as-of", "2025-07-01", "--database", "cli") == 0
    assert (
        run_cli(
            "refresh",
            "--as-of",
            "2025-07-01",
            "--aging",
            "10",
            "20",
            "--database",
            "cli",
        )
        == 0
    )
    assert run_cli("test") == run_cli("dashboard") == run_cli("unused") == 0
    assert collect_sorted_tuples(store.read(AGING_DISTRIBUTION)) == [
        ("21+ days", 3, 1, 300)
    ]
    payers_df = spark.sql(
        "SELECT payer_name, collection_rate_pct FROM cli_marts.mart_payer_performance"
    )
    assert collect_sorted_tuples(payers_df) == [("Example Mutual", 24)]

    late_payment = "P2,C2,Y1,2025-05-30,30,30,0,0,eft,T2,2025-06-01 08:00:00"
    late_dir = write_delivery(
        "late",
        {
            "payments": [late_payment],
            "denial_codes": ["16,Information is missing,Coding"],
        },
    )
    options = ["--as-of", "2025-07-01", "--database", "cli"]
    assert (
        run_cli("backfill", late_dir, *options)
        == run_cli("restate-codes", late_dir, *options)
        == 0
    )
    assert run_cli("report", "--payer-categories", "government") == 0
    assert store.read(Table("request", "payer_quadrants")).isEmpty()
    assert (
        store.read(Table("request", "denials_by_category")).first().denial_category
        == "Coding"
    )
    assert (
        run_cli(
            "run",
            "payer_quadrants",
            "--payer-categories",
            "commercial",
            "--save",
            f"{tmp_path}/saved",
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/saved").select("collection_rate")
    ) == [(30,)]


def test_single_job_applies_settings_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--source-dir",
        awkward_dir,
        "--denial-category",
        "22=Ours",
        "--save",
        output_path,
    ]
    assert main(["run", "denial_category_rules", *options], spark) == 0
    overrides_df = (
        spark.read.parquet(output_path)
        .filter("is_override")
        .select("denial_reason_code", "denial_category")
    )
    assert collect_sorted_tuples(overrides_df.distinct()) == [("22", "Ours")]


def test_options_and_table_name_overrides_are_passed_to_job(spark, tmp_path):
    source_dir = write_tables(tmp_path, payments=[make_payment("1", "A", payer_id="Y")])
    write_rows(tmp_path / "refusals.parquet", "denials", [make_denial("1", "A")])

    def run_job(job, *options):
        assert (
            main(
                [
                    "run",
                    job,
                    "--source-dir",
                    source_dir,
                    "--save",
                    f"{tmp_path}/{job}",
                    *options,
                ],
                spark,
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{job}")

    table_override = ["--source-table", "denials=refusals"]
    assert collect_sorted_tuples(
        run_job("fct_denials", *table_override, "--denial-category", "16=Ours").select(
            "denial_category"
        )
    ) == [("Ours",)]
    forecast_df = run_job("cash_forecast", "--first-week", "2024-02-05", "--weeks", "1")
    assert collect_sorted_tuples(forecast_df.select("week_start")) == [
        (date(2024, 2, 5),)
    ]
    assert (
        run_job(
            "appeal_overturn_model", *table_override, "--split", "2024-01-01"
        ).count()
        == 1
    )
    with pytest.raises(LookupError, match="payment_delay_model"):
        run_job("payment_delay_model", "--no-retrain")


@pytest.mark.parametrize(
    "option",
    [["--as-of", "2025-07-01"], ["--split", "2025-01-01"], ["--store", "unused"]],
)
def test_rejects_option_not_supported_by_job(spark, capsys, option):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "ar_rollforward", "--source-dir", "unused", *option], spark)
    assert f"does not take {option[0]}" in capsys.readouterr().err


@pytest.mark.parametrize(
    "option",
    [["--aging", "60", "30"], ["--denial-category", "45"], ["--as-of", "July"]],
)
def test_invalid_settings_exit_with_usage_error(option):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--warehouse", "unused", *option])


def test_stream_stops_after_processing_available_data(spark, store, tmp_path):
    payment = {
        "payment_id": "P1",
        "paid_amount": Decimal(-5),
        LOADED_AT: datetime(2025, 1, 1),
    }
    write_rows(tmp_path / "payments" / "first.parquet", "payments", [payment])
    assert (
        main(
            [
                "stream",
                "daily-cash",
                "--landing",
                str(tmp_path),
                "--store",
                store.root.location,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(store.read(DailyCash.table)) == [
        (None, None, 1, 1, -5, 0)
    ]


def test_new_csv_files_are_ingested_exactly_once(spark, store, tmp_path):
    landing_dir = tmp_path / "payments_csv"
    landing_dir.mkdir()
    command = [
        "stream",
        "remittance-files",
        "--landing",
        str(tmp_path),
        "--store",
        store.root.location,
    ]
    for name in ("first.csv", "second.csv"):
        (landing_dir / name).write_text(
            "\n".join(
                [
                    ",".join(TABLE_SCHEMAS["payments"]),
                    *DELIVERY["payments"],
                    "too,short",
                ]
            )
        )
        assert main(command, spark) == 0
    loaded_df, rejected_df = store.read_together(
        RemittanceIngest.table, RemittanceIngest.rejects
    )
    assert collect_sorted_tuples(loaded_df.select("file_name", "paid_amount")) == [
        ("first.csv", 120),
        ("second.csv", 120),
    ]
    assert collect_sorted_tuples(rejected_df.select("file_name", "line")) == [
        ("first.csv", "too,short"),
        ("second.csv", "too,short"),
    ]
