"""Tests for CSV ingestion. The data is synthetic, and much of it is intentionally malformed."""

import gzip
from datetime import date
from decimal import Decimal
from itertools import product as combinations

import pytest

from tests.rows import (
    make_df,
    line,
    make_staged_lines,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Workspace
from tillroll.plans import sales, warehouse
from tillroll.sources.landing import Landing, extract_records
from tillroll.sources.records import parse_valid_records, get_rejected_records
from tillroll.sources.schemas import INVENTORY, LINES, STORES


def make_staged_df(spark, *csv_lines: str):
    return make_df(spark, "staged_lines", make_staged_lines("file.csv", *csv_lines))


def sale(number: int, amount: str = "100") -> str:
    return f"T{number},B1,2026-10-01,09:30:15,C1,S1,P1,1,100,0,{amount},木"


def test_valid_records_preserve_field_text(spark):
    csv_lines = [
        'S1,"a, ""b"" \\",NULL,"NULL","",007,2024-02-29',
        'S2, x ,null,a"b,🌱,"-5",',
    ]
    assert values(parse_valid_records(make_staged_df(spark, *csv_lines), STORES)) == [
        ("S1", 'a, "b" \\', None, None, None, 7, date(2024, 2, 29)),
        ("S2", " x ", "null", 'a"b', "🌱", -5, None),
    ]


def test_parses_time_and_decimal_columns(spark):
    assert values(
        parse_valid_records(make_staged_df(spark, sale(1)), LINES), "transaction_time"
    ) == [34_215]
    staged_df = make_staged_df(
        spark,
        *(
            f"2026-10-01,S1,P1,,,,{days},"
            for days in ["-9999.9", "7", "1.25", "10000", ".5"]
        ),
    )
    assert values(parse_valid_records(staged_df, INVENTORY), "days_of_supply") == [
        Decimal("-9999.9"),
        Decimal("7.0"),
    ]


def test_reject_reason_is_first_failed_validation(spark):
    expected_reasons = {
        "S1,shop,,,,": "field_count",
        "S1,shop,,,,,,": "field_count",
        'S1,"shop,,,,,': "field_count",
        "\t": "field_count",
        "TOOLONG,,,,,x,": "bad_value",
        "S1,shop,,,,123456789,": "bad_value",
        "S1,shop,,,, 1,": "bad_value",
        "S1,shop,,,,１,": "bad_value",
        'TOOLONG,"NULL",,,,,': "missing_required",
        "🌱🌱🌱🌱🌱🌱,shop,,,,,": "too_long",
    }
    staged_df = make_staged_df(
        spark, *expected_reasons, "🌱🌱🌱🌱🌱,NULLS,,,,,", '"""""""""""",shop,,,,,'
    )
    assert (
        dict(values(get_rejected_records(staged_df, STORES), "line_text", "reason"))
        == expected_reasons
    )
    assert parse_valid_records(staged_df, STORES).count() == 2


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    candidates = list(
        combinations(
            [0, 1, 4, 1900, 2000, 2023, 2024, 2096, 2100, 2400], range(14), range(33)
        )
    )
    valid_dates = []
    for ymd in candidates:
        try:
            valid_dates.append(date(*ymd))
        except ValueError:
            continue
    staged_df = make_staged_df(
        spark, *("S1,shop,,,,,{:04d}-{:02d}-{:02d}".format(*ymd) for ymd in candidates)
    )
    assert (
        sorted(values(parse_valid_records(staged_df, STORES), "opening_date"))
        == valid_dates
    )


def test_header_is_skipped_per_file_not_per_split(spark, tmp_path, session_settings):
    csv_lines = [sale(number) for number in range(100)]
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a+b pos_transactions.csv").write_bytes(
        "\r\n".join(csv_lines).encode("utf-8-sig")
    )
    (tmp_path / "pos_transactions.csv.gz").write_bytes(
        gzip.compress(f"\n{sale(100)}\n".encode())
    )
    records_df = extract_records(Landing(spark, tmp_path).lines(LINES))
    # Change the input splits after the plan is built, as happens when a cluster gains or loses executors.
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    assert sorted(values(records_df, "line_text")) == sorted(
        [*csv_lines[1:], sale(100)]
    )
    assert set(values(records_df, "file_name")) == {
        "a+b pos_transactions.csv",
        "pos_transactions.csv.gz",
    }


def test_non_utf8_input_does_not_fail_load(spark, tmp_path):
    (tmp_path / "pos_transactions.csv").write_bytes(
        b"header\n" + "壊れた行\n".encode("shift_jis") + sale(1).encode()
    )
    records_df = extract_records(Landing(spark, tmp_path).lines(LINES))
    assert values(parse_valid_records(records_df, LINES), "transaction_id") == ["T1"]
    assert values(get_rejected_records(records_df, LINES), "reason") == ["field_count"]


def test_staging_splits_large_files_and_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.sources.landing.LINES_PER_PART", 4)
    lines = make_df(
        spark,
        "staged_lines",
        make_staged_lines("pos_transactions.csv", "header", *map(sale, range(10))),
    )
    landing = Landing(spark, tmp_path / "landing").stage(lines).stage(lines)
    assert len(list(tmp_path.rglob("part-*.txt"))) == 3
    assert values(landing.files(), "file_name") == ["pos_transactions.csv"] * 3
    assert sorted(values(extract_records(landing.lines(LINES)), "line_text")) == sorted(
        map(sale, range(10))
    )


def test_interrupted_full_load_can_be_retried_and_queried(
    spark, tmp_path, stop_before_publishing
):
    batch = make_staged_lines(
        "pos_transactions.csv", "header", sale(1), sale(1), sale(2, "x")
    )
    batch += make_staged_lines(
        "product_master.csv", "header", "P1,,bread,,maker,food,,,,,,,,,TRUE"
    )
    data_dir = write_tables(tmp_path / "data", staged_lines=batch)
    work_dir = str(tmp_path / "work")
    stop_before_publishing("load_rejects")
    with pytest.raises(OSError, match="stopped on purpose"):
        warehouse.load_staged_files(spark, data_dir, work_dir=work_dir)

    report = {
        name: counts
        for name, *counts in values(
            warehouse.load_staged_files(spark, data_dir, work_dir=work_dir)
        )
    }
    assert report["pos_transactions"] == [1, 2, 1]
    assert report["inventory"] == [0, 0, 0]
    assert values(sales.daily_sales(spark, work_dir)) == [(date(2026, 10, 1), 200, 2)]


def test_each_sales_file_is_appended_exactly_once(
    spark, tmp_path, stop_before_publishing
):
    history = [line(transaction_id="T0")]
    work_dir = str(tmp_path / "work")
    first_batch = make_staged_lines(
        "pos_transactions_1.csv", "header", sale(1), sale(2, "x")
    )
    data_dir = write_tables(
        tmp_path / "day1", pos_transactions=history, staged_lines=first_batch
    )
    stop_before_publishing("loaded_files")
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.load_sales_files(spark, data_dir, work_dir=work_dir)

    second_batch = first_batch + make_staged_lines(
        "resent_pos_transactions.csv", "header", sale(1), sale(3)
    )
    data_dir = write_tables(
        tmp_path / "day2", pos_transactions=history, staged_lines=second_batch
    )
    assert collect_sorted(
        warehouse.load_sales_files(spark, data_dir, work_dir=work_dir), "transaction_id"
    ) == ["T1", "T3"]
    assert warehouse.load_sales_files(spark, data_dir, work_dir=work_dir).isEmpty()

    workspace = Workspace(spark, work_dir)
    assert collect_sorted(
        workspace.table("pos_transactions").read(), "transaction_id"
    ) == ["T0", "T1", "T1", "T3"]
    assert workspace.table("load_rejects").read().count() == 1
    assert workspace.table("loaded_files").read().count() == 2


def test_incremental_load_skips_files_ingested_by_full_load(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    options = {"landing_dir": str(tmp_path / "landing"), "work_dir": str(tmp_path)}
    landing_dir.mkdir()
    (landing_dir / "pos_transactions_1.csv").write_text(
        f"header\n{sale(1)}\n", encoding="utf-8"
    )
    warehouse.load_staged_files(spark, str(tmp_path), **options)
    (landing_dir / "pos_transactions_2.csv").write_text(
        f"header\n{sale(2)}\n", encoding="utf-8"
    )
    assert values(
        warehouse.load_sales_files(spark, str(tmp_path), **options), "transaction_id"
    ) == ["T2"]


def test_conform_adds_defaults_for_missing_columns_and_preserves_nulls(spark):
    lines = make_df(spark, LINES.name, [line(quantity=None)])
    conformed_df = LINES.conform(lines.drop("discount_amount", "day_of_week"))
    assert values(conformed_df, "quantity", "discount_amount", "day_of_week") == [
        (None, 0, None)
    ]
    assert conformed_df.dtypes == lines.dtypes
    with pytest.raises(ValueError, match="basket_id"):
        LINES.conform(lines.drop("basket_id"))


def test_long_japanese_file_name_is_staged_and_reported_without_truncation(
    spark, tmp_path
):
    file_name = (
        "関東地方北部エリア全店舗マスタ最新版の再送_store_master_（本部確認済み）"
        + "再" * 30
        + ".csv"
    )
    batch = make_staged_lines(
        file_name, "header", "S1,shop,,,,,", "broken"
    ) + make_staged_lines("store_master.csv", "header")
    data_dir = write_tables(tmp_path / "data", staged_lines=batch)
    work_dir = tmp_path / "work"
    assert ("store_master", 2, 1, 1) in values(
        warehouse.load_staged_files(spark, data_dir, work_dir=work_dir)
    )
    assert values(
        Workspace(spark, work_dir).table("load_rejects").read(), "file_name"
    ) == [file_name]


def test_same_name_files_count_separately_and_validation_preserves_other_rejects(
    spark, tmp_path
):
    for path in (
        "sales/a/pos_transactions.csv",
        "sales/b/pos_transactions.csv",
        "stores/store_master.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(f"header\n{sale(1)}\nbroken\n", encoding="utf-8")
    report = warehouse.load_staged_files(
        spark, "", landing_dir=str(tmp_path / "sales"), work_dir=tmp_path
    )
    assert ("pos_transactions", 2, 2, 2) in values(report)
    for _ in range(2):
        rejects = warehouse.load_rejects(
            spark, "", landing_dir=str(tmp_path / "stores"), work_dir=tmp_path
        )
        assert (
            collect_sorted(rejects, "table_name")
            == ["pos_transactions"] * 2 + ["store_master"] * 2
        )


def test_retrying_interrupted_merge_is_idempotent(
    spark, tmp_path, stop_before_publishing
):
    history = [line(transaction_id="T1")] * 2 + [line(transaction_id="T0")]
    batch = make_staged_lines(
        "a_pos_transactions.csv",
        "header",
        sale(2, "1"),
        sale(2, "2"),
        sale(1, "3"),
        "broken",
        " ",
    )
    batch += make_staged_lines("b_pos_transactions.csv", "header", sale(1, "4"))
    batch += make_staged_lines("store_master.csv", "header", "S1,name of S1,,NULL,,,")
    data_dir = write_tables(
        tmp_path / "data", pos_transactions=history, staged_lines=batch
    )
    stop_before_publishing("work/pos_transactions", after=1)
    with pytest.raises(OSError, match="stopped on purpose"):
        warehouse.merge_delivery(spark, data_dir, work_dir=tmp_path / "work")
    for _ in range(2):
        assert collect_sorted(
            warehouse.merge_delivery(spark, data_dir, work_dir=tmp_path / "work")
        ) == [
            ("pos_transactions", "a_pos_transactions.csv", 3, "T2", 2, "inserted"),
            ("pos_transactions", "b_pos_transactions.csv", 2, "T1", 2, "updated"),
            ("store_master", "store_master.csv", 2, "S1", 1, "unchanged"),
        ]
    workspace = Workspace(spark, tmp_path / "work")
    merged_rows = collect_sorted(
        workspace.table(LINES.name).read(), "transaction_id", "sales_amount"
    )
    assert merged_rows == [("T0", 100), ("T1", 4), ("T2", 2)]
    assert values(workspace.table("load_rejects").read(), "line_text") == ["broken"]
