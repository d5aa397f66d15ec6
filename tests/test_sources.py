import csv
import io
import random
from calendar import monthrange
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from remitlake.session import create_local_df
from remitlake.sources import loads
from remitlake.sources.csv_records import CsvLayout
from remitlake.sources.freshness import check_freshness
from remitlake.sources.onboarding import onboard
from remitlake.sources.reader import LOOKUP_LAYER, RAW_LAYER, Sources
from remitlake.sources.schemas import LOADED_AT, SOURCE_SCHEMAS
from remitlake.storage.store import Table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_tuples,
    write_tables,
)

COLUMN_TYPES = {
    "code": "string",
    "day": "date",
    "amount": "decimal(12,4)",
    "active": "boolean",
    "at": "timestamp_ntz",
}


def make_lines_df(spark, lines):
    return create_local_df(spark, zip(lines), "line string")


def test_valid_fields_are_cast_without_trimming(spark):
    record = ' 007 ,2024-02-29,"-12345678.1234",TRUE,2024-03-10 02:30:00'
    lines_df = make_lines_df(spark, [record, '"",,"",,', "", ",".join(COLUMN_TYPES)])
    assert collect_sorted_tuples(
        CsvLayout(COLUMN_TYPES).accepted(lines_df).drop("line")
    ) == [
        (
            " 007 ",
            date(2024, 2, 29),
            Decimal("-12345678.1234"),
            True,
            datetime(2024, 3, 10, 2, 30),
        ),
        (None,) * 5,
    ]
    assert CsvLayout(COLUMN_TYPES).rejected(lines_df).isEmpty()


def test_accepts_only_valid_calendar_dates(spark):
    candidates = [(year, 2, 29) for year in range(10_000)] + list(
        product((0, 1, 1582, 2023, 9999), range(14), range(33))
    )
    valid_dates = {
        date(y, m, d)
        for y, m, d in candidates
        if y > 0 and 1 <= m <= 12 and 1 <= d <= monthrange(y, m)[1]
    }
    accepted_df = CsvLayout({"day": "date"}).accepted(
        make_lines_df(spark, (f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in candidates))
    )
    assert set(accepted_df.toArrow()["day"].to_pylist()) == valid_dates


def test_length_limits_count_code_points_after_unquoting(spark):
    within_limit = ["\U0001f600" * 3, '"a"","']
    over_limit = ["\U0001f600" * 4, '"a"",b"']
    layout = CsvLayout({"code": "string"}, {"code": 3})
    lines_df = make_lines_df(spark, within_limit + over_limit)
    assert [row.line for row in layout.accepted(lines_df).collect()] == within_limit
    assert [row.line for row in layout.rejected(lines_df).collect()] == over_limit


def test_malformed_lines_are_rejected_with_reason(spark):
    # Synthetic lines, deliberately malformed.
    reason_by_line = {
        '"a,,,,': "broken quoting",
        'a"b,,,,': "broken quoting",
        '"a"b,,,,': "broken quoting",
        ' "a",,,,': "broken quoting",
        "a,,,": "wrong field count",
        "a,,,,,": "wrong field count",
        "abcd,,,,": "overlong code",
        "a,2023-02-29,,,": "malformed day",
        "a,2024-1-05,,,": "malformed day",
        "a,2024-01-05 ,,,": "malformed day",
        "a,,123456789,,": "malformed amount",
        "a,,1.23456,,": "malformed amount",
        "a,,١٢,,": "malformed amount",
        "a,,,1,": "malformed active",
        "a,,,,2024-01-05": "malformed at",
        "a,,,,2024-01-05 23:59:60": "malformed at",
        "a,,,,2024-01-05 10:00:00\r": "malformed at",
    }
    layout = CsvLayout(COLUMN_TYPES, {"code": 3})
    lines_df = make_lines_df(spark, reason_by_line)
    assert dict(layout.rejected(lines_df).collect()) == reason_by_line
    assert layout.accepted(lines_df).isEmpty()


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(0)
    alphabet = 'a", \\$\U0001f600'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in "abc"]
        for _ in range(500)
    ]
    records.append(['"quoted", ' * 50_000, "x" * 500_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    rows = (
        CsvLayout(dict.fromkeys("abc", "string"))
        .accepted(make_lines_df(spark, buffer.getvalue().splitlines()))
        .collect()
    )
    assert [[row.a, row.b, row.c] for row in rows] == [
        [field or None for field in record] for record in records
    ]


def test_reload_overwrites_sources_and_rejected_lines(spark, store, awkward_dir):
    lines_df = Sources.from_folder(spark, awkward_dir).read("extract_lines")
    for _ in range(2):
        loads.load_sources(lines_df, store, layer="inbox")
    assert_same_rows(
        loads.build_load_report(store, "inbox").toArrow(),
        run_sql_definition("source_extract_load", awkward_dir),
    )
    rejected_df = store.read(Table("inbox", loads.REJECTED_LINES)).drop("reject_reason")
    assert rejected_df.exceptAll(lines_df).isEmpty()


def test_lookup_tables_contain_only_accepted_lines(spark, store, awkward_dir):
    validated_df = loads.load_lookups(
        Sources.from_folder(spark, awkward_dir).read("lookup_lines"), store
    )
    contracts_df = Sources.from_store(store).read("payer_contracts")
    expected_df = validated_df.where(
        "accepted AND source_name = 'payer_contracts'"
    ).select(*contracts_df.columns)
    assert_same_rows(contracts_df.toArrow(), expected_df.toArrow())
    reject_reasons = store.read(Table(LOOKUP_LAYER, loads.REJECTED_LINES)).toPandas()[
        "reject_reason"
    ]
    assert (
        (reject_reasons != "unknown source").sum()
        == validated_df.where("NOT accepted").count()
        == len(reject_reasons) - 1
        > 0
    )
    with pytest.raises(LookupError, match="claims"):
        Sources.from_store(store).read("claims")


def test_catalog_sources_are_resolved_by_prefix_and_cast_to_schema(spark, awkward_dir):
    file_sources = Sources.from_folder(spark, awkward_dir)
    string_df = file_sources.read("payers").selectExpr(
        "1 AS extra", *(f"string({name})" for name in SOURCE_SCHEMAS["payers"])
    )
    string_df.createOrReplaceGlobalTempView("site_payers")
    catalog_sources = Sources.from_database(spark, "global_temp", prefix="site_")
    cutoff = date(2025, 1, 1)
    assert_same_rows(
        *(
            sources.loaded_before(cutoff).read("payers").toArrow()
            for sources in (catalog_sources, file_sources)
        )
    )


def test_freshness_uses_unrounded_age_across_dst_transition(spark, tmp_path):
    now = datetime(2025, 3, 10)
    epsilon = timedelta(microseconds=1)
    ages = {
        "claims": timedelta(hours=24),
        "denials": timedelta(hours=24) + epsilon,
        "payments": timedelta(hours=48),
        "providers": timedelta(hours=48) + epsilon,
        "payers": -epsilon,
    }
    source_dir = write_tables(
        tmp_path, **{name: [{LOADED_AT: now - age}] for name, age in ages.items()}
    )
    result = check_freshness(Sources.from_folder(spark, source_dir), now)
    assert {
        row.source_name: (row.age_seconds, row.status)
        for row in result.report.collect()
    } == {
        "claims": (86400, "pass"),
        "denials": (86400, "warn"),
        "payments": (172800, "warn"),
        "providers": (172800, "error"),
        "payers": (-1, "pass"),
        "patients": (None, "error"),
        "procedure_codes": (None, "error"),
    }
    assert (result.ok, result.passed, result.failed) == (False, 4, 3)


def test_unrecognized_file_name_fails_load(spark, tmp_path):
    for file_name in ("payers_1.csv", "Payers_2.csv", "payers.txt"):
        (tmp_path / file_name).write_text("Y1,,,,,,,2025-06-30 08:00:00")
    with pytest.raises(ValueError, match="Payers_2.csv, payers.txt"):
        loads.read_delivery(spark, str(tmp_path), SOURCE_SCHEMAS)


def test_raw_lines_are_scanned_once(spark, store, awkward_dir):
    lines_df = Sources.from_folder(spark, awkward_dir).read("extract_lines")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    loads.load_sources(lines_df.mapInArrow(count_rows, lines_df.schema), store)
    assert rows_scanned.value == lines_df.count()


def test_second_delivery_is_appended_exactly_once(spark, store):
    def append_delivery(*records):
        rows = (
            (line_id, "payers", "payers.csv", record)
            for line_id, record in enumerate(records)
        )
        lines_df = create_local_df(
            spark,
            rows,
            "line_id long, source_name string, file_name string, line string",
        )
        counts_df = loads.append_sources(
            loads.ValidatedLines(lines_df, loads.APPEND_LAYOUTS), store
        )
        return counts_df.where("source_name = 'payers'").first()[1:]

    june = "2025-06-01 00:00:00"
    july = "2025-07-01 00:00:00"
    assert append_delivery(f"Y,first,,,,,,{june}") == (1, 0, 0)
    second_delivery = [
        f"Y,known,,,,,,{june}",
        f"Y,second,,,,,,{july}",
        f"Y,repeated,,,,,,{july}",
        "Y,undated,,,,,,",
    ]
    assert [append_delivery(*second_delivery), append_delivery(*second_delivery)] == [
        (1, 2, 1),
        (0, 3, 1),
    ]
    assert collect_sorted_tuples(
        Sources.from_store(store).read("payers").select("payer_name")
    ) == [("first",), ("second",)]
    assert store.read(Table(RAW_LAYER, loads.REJECTED_LINES)).count() == 1


def test_onboarding_maps_and_profiles_site_tables(spark, store, awkward_dir, caplog):
    file_sources = Sources.from_folder(spark, awkward_dir)
    site_sources = Sources.from_database(
        spark, "global_temp", "clinic_", {"payers": "carriers"}
    )
    for source_name in SOURCE_SCHEMAS.keys() - {"payers"}:
        file_sources.read(source_name).createOrReplaceGlobalTempView(
            f"clinic_{source_name}"
        )
    with pytest.raises(AnalysisException, match="clinic_carriers"):
        onboard(site_sources, {}, store)
    assert not store.published()

    carriers_df = file_sources.read("payers").selectExpr(
        "1 AS extra", *(f"string({name})" for name in SOURCE_SCHEMAS["payers"])
    )
    carriers_df.drop("plan_type").withColumnRenamed(
        "payer_id", "no."
    ).createOrReplaceGlobalTempView("clinic_carriers")
    profile_df = onboard(site_sources, {"payers.payer_id": "no."}, store).where(
        "source_name = 'payers'"
    )
    expected = (
        file_sources.read("payers")
        .withColumn("plan_type", lit(None).cast("string"))
        .toArrow()
    )
    assert_same_rows(Sources.from_store(store).read("payers").toArrow(), expected)
    assert "missing columns ['plan_type'], extra columns ['extra']" in caplog.text
    ids = expected["payer_id"]
    column_stats = {row.column_name: row[2:] for row in profile_df.collect()}
    assert column_stats["payer_id"] == (
        "clinic_carriers",
        "no.",
        len(ids),
        ids.null_count,
        len(ids.drop_null().unique()),
    )
    assert column_stats["plan_type"] == ("clinic_carriers", None, len(ids), len(ids), 0)
