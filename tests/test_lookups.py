"""Tests that key, date and search term lookups avoid full table scans."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tests.compare import assert_same_table
from tests.plans import get_physical_plan, count_scanned_rows
from tests.rows import (
    arrow,
    make_df,
    line,
    product,
    make_staged_lines,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Mart, Scope, Table, Workspace
from tillroll.operators import catalog, search, search_index
from tillroll.operators.merging import MergeBatch
from tillroll.operators.search_index import SearchIndex
from tillroll.sources import footers, keyed_files
from tillroll.sources.keyed_files import (
    LookupKeys,
    build_key_pushdown_filter,
    filter_by_keys,
)
from tillroll.sources.schemas import LINES, SEARCH_REQUESTS

HISTORY_ROWS = 200_000
JANUARY, MARCH, MAY = (date(2026, month, 1) for month in (1, 3, 5))


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory) -> Table:
    """Build a sales table with 40 row groups from unsorted input with unordered basket IDs."""
    lines = spark.range(HISTORY_ROWS).orderBy(F.hash("id"))
    lines = lines.selectExpr(
        "format_string('T%09d', id) AS transaction_id",
        "format_string('B%09d', id * 7919 % 100003) AS basket_id",
        "date_add(DATE '2026-01-01', int(id % 2)) AS transaction_date",
        *(f"'{key[0].upper()}1' AS {key}" for key in LINES.foreign_keys),
    )
    lookup_keys = LookupKeys(LINES.lookup_keys, group_rows=5000)
    return Table(
        spark, tmp_path_factory.mktemp("sales"), LINES.partition_by, lookup_keys
    ).replace(LINES.conform(lines))


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        ({"transaction_id": "T000123456"}, 1),
        ({"basket_id": "B000054321"}, 2),
        ({"basket_id": "B000054321x"}, 0),
    ],
)
def test_lookup_skips_most_row_groups(sales, wanted, found):
    lines = catalog.lookup_transactions(sales.read(), **wanted)
    assert count_scanned_rows(lines) <= HISTORY_ROWS / 10 and lines.count() == found


def test_merge_scans_only_row_groups_with_matching_keys(spark, sales):
    transaction_numbers = [
        7,
        150_000,
        *range(HISTORY_ROWS - 500, HISTORY_ROWS + 12_000),
    ]
    records = (
        f"T{number:09d},B1,2026-01-03,,C1,S1,P1,1,1,0,1,"
        for number in transaction_numbers
    )
    batch = MergeBatch(
        make_df(
            spark,
            "staged_lines",
            make_staged_lines("pos_transactions.csv", "header", *records),
        ),
        LINES,
        sales,
    )
    matched_df = batch.stored_with_its_keys()
    assert (
        count_scanned_rows(matched_df) <= HISTORY_ROWS / 5 and matched_df.count() == 502
    )


def test_key_filter_retains_all_keys_when_range_count_is_limited(spark, monkeypatch):
    monkeypatch.setattr(keyed_files, "MAX_RANGES", 3)
    monkeypatch.setattr(keyed_files, "MAX_STRETCHES", 8)
    keys = [
        "",
        "a",
        "ab",
        "abcd",
        "abcdefg",
        "abd",
        "b'",
        "é",
        "ｚ",
        "😀",
        "茶",
        *(f"T{n:05d}" for n in range(0, 3000, 7)),
    ]
    df = spark.createDataFrame([(key,) for key in [*keys, None]], "key string")
    for keys_df in (
        df,
        df.filter("length(key) < 5"),
        df.filter("key = 'é'"),
        df.limit(0),
    ):
        assert collect_sorted(filter_by_keys(df, keys_df, "key")) == collect_sorted(
            keys_df.dropna()
        )
    assert (
        df.filter(
            build_key_pushdown_filter(df.filter("key IN ('a', '茶')"), "key")
        ).count()
        == 2
    )


def corrupt_parquet_pages(path: Path) -> None:
    """Intentionally corrupt a Parquet file, leaving only its magic bytes and footer intact."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )


def test_max_date_is_read_from_footer_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pos_transactions=[line(transaction_date=day) for day in (MARCH, MAY, JANUARY)],
    )
    corrupt_parquet_pages(tmp_path / "pos_transactions.parquet")
    mart = Mart(spark, data_dir)
    assert values(catalog.date_range(mart)) == [(JANUARY, MAY)]
    assert "2026-04-01" in get_physical_plan(Scope(days_back=30).lines(mart))
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        footers.scan_date_range(mart.lines, "transaction_date")


def test_date_range_falls_back_to_scan_without_statistics(spark, tmp_path):
    lines = arrow(
        "pos_transactions", [line(transaction_date=day) for day in (MARCH, MAY)]
    )
    pq.write_table(lines, tmp_path / "pos_transactions.parquet", write_statistics=False)
    assert Mart(spark, str(tmp_path)).sales_dates == (MARCH, MAY)


def test_date_range_reflects_table_updates(spark, tmp_path):
    history = [line(transaction_date=day) for day in (JANUARY, MARCH)]
    data_dir = write_tables(tmp_path / "data", pos_transactions=history)
    sales_table = Workspace(spark, tmp_path).working_copy(data_dir, LINES)
    assert Mart(spark, str(tmp_path)).sales_dates == (JANUARY, MARCH)
    sales_table.replace_partitions(sales_table.read().limit(0), [str(MARCH)])
    assert Mart(spark, str(tmp_path)).sales_dates == (JANUARY, JANUARY)
    sales_table.append(
        make_df(spark, "pos_transactions", [line(transaction_date=MAY)])
    ).compact()
    for path in (tmp_path / "pos_transactions").rglob("*.parquet"):
        corrupt_parquet_pages(path)
    assert Mart(spark, str(tmp_path)).sales_dates == (JANUARY, MAY)
    sales_table.replace(sales_table.read(()))
    assert Mart(spark, str(tmp_path)).sales_dates == (None, None)


@pytest.fixture(scope="module")
def indexed(spark, data_root, tmp_path_factory) -> tuple[Mart, SearchIndex]:
    mart = Mart(spark, str(data_root / "sf0.1"))
    return mart, SearchIndex(
        Workspace(spark, tmp_path_factory.mktemp("index")), mart.products
    )


@pytest.mark.parametrize("pruned", [False, True])
def test_indexed_search_matches_full_search(indexed, pruned):
    mart, index = indexed
    requests = mart.table(SEARCH_REQUESTS)
    expected = search.ranked_search(requests, mart.products, 7).toArrow()
    assert_same_table(
        index.search(requests, 7, pruned).select(expected.column_names).toArrow(),
        expected,
    )


def test_search_scans_only_query_terms_and_prunes_candidates(spark, indexed):
    mart, index = indexed
    request = make_df(
        spark,
        "search_requests",
        [{"request_id": 1, "query_text": "カシューナッツをどうぞ"}],
    )
    searches = search.deduplicate_searches(search.tokenize_requests(request))
    query_tokens = searches.withColumn("token", explode("terms"))
    terms, postings = index.postings(query_tokens)
    assert count_scanned_rows(postings) < index.entries.read().count() / 8

    candidate_count = search_index.find_top_k_candidates(
        query_tokens.join(terms, "token"), postings, mart.products, 10
    ).count()
    assert 10 <= candidate_count < postings.select("product_id").distinct().count() / 10
    assert index.terms().inputFiles() == terms.inputFiles()


def test_index_tracks_product_changes_without_reindexing_unchanged_text(
    spark, tmp_path
):
    def make_products(*rows):
        products = [
            product(key, product_description=text, unit_price=price)
            for key, text, price in rows
        ]
        return make_df(spark, "product_master", products)

    def search_product_ids(text: str, **filters) -> list:
        request = make_df(
            spark, "search_requests", [{"request_id": 1, "query_text": text, **filters}]
        )
        return collect_sorted(index.search(request), "product_id")

    index = SearchIndex(
        Workspace(spark, tmp_path),
        make_products(("P1", "tea", 9), ("P2", "tea", 1), ("P3", "tea", 1)),
    )
    index.follow(make_products(("P1", "tea", 2), ("P2", "tea", 1), ("P3", "tea", 1)))
    assert index.entries.revision() == 1 and search_product_ids("tea", max_price=2) == [
        "P1",
        "P2",
        "P3",
    ]
    for _ in range(2):
        index.follow(
            make_products(
                ("P1", "tea", 2),
                ("P2", "rice", 1),
                ("P4", "rice tea", None),
                ("P5", None, 1),
            )
        )
    assert (index.entries.revision(), index.indexed.revision()) == (2, 3)
    assert (search_product_ids("tea"), search_product_ids("rice")) == (
        ["P1", "P4"],
        ["P2", "P4"],
    )
