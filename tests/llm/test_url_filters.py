import pytest
from pyspark.sql.functions import format_string, lit

from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import make_df, table, with_conflicting_columns, write
from tests.plans import (
    assert_scalable,
    get_scanned_columns,
    get_physical_plan,
    find_file_scans,
)
from tillroll.llm import jobs, sql
from tillroll.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    build_rule_index,
    rule_table,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic URLs mapped to the matching site rule and expected verdict.
EXPECTED_DECISIONS = {
    "https://a.example.net/en/1": ("example.net/en/", ALLOW),
    "HTTP://EXAMPLE.NET/en/?q=/de/": ("example.net/en/", ALLOW),
    "https://example.net/EN/": ("net/", BLOCK),
    "https://notexample.net/en/": ("net/", BLOCK),
    "https://exampleXnet/en/": (None, ALLOW),
    "https://net/": ("net/", BLOCK),
    "https://example.net": (None, ALLOW),
    "https://example.net?/": (None, ALLOW),
    "https://example.net:8080/": (None, ALLOW),
    "https://example.net\n/": (None, ALLOW),
    "https://example.org/example.com/de/": (None, ALLOW),
    "x://É.example.com/de/\n#://example.org/fr/": ("example.com/de/", BLOCK),
    "https://casino-win.example.org/fr/": ("org/fr/", ALLOW),
    "https://casino-win.example.org/es/": (None, BLOCK),
    "https://roads.example.org/casino/": (None, ALLOW),
    "example.net/en/": (None, ALLOW),
    "https://example.net/" + "a/" * 50_000: ("net/", BLOCK),
    "://": (None, ALLOW),
    "": (None, ALLOW),
    None: (None, ALLOW),
}


def test_verdicts_match_sql_and_expected_cases_without_python_udfs(
    spark, data_root, tmp_path, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    urls = [
        *EXPECTED_DECISIONS,
        *run_sql("SELECT url FROM pages", data_root / "sf0.01")["url"].to_pylist(),
    ]
    data_dir = write(tmp_path, pages=table(enumerate(urls), PAGES_SCHEMA))
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    plan = get_physical_plan(verdicts_df)
    assert_scalable(plan)
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    assert {
        frozenset(get_scanned_columns(scan)) for scan in find_file_scans(plan, "pages")
    } == {frozenset({"page_id", "url"})}

    actual = verdicts_df.toArrow().sort_by("page_id")
    assert_same_table(actual, run_sql(sql.read_sql("url_verdicts"), data_dir))
    assert [
        (row["rule"], row["verdict"])
        for row in actual.to_pylist()[: len(EXPECTED_DECISIONS)]
    ] == list(EXPECTED_DECISIONS.values())


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = {"com": 9, "shop": 4, "rare": 1, "/cart": 2, "/c": 0, "": 10}
    tokens_df = make_df(
        spark,
        [(token,) for token, count in token_counts.items() for _ in range(count)],
        "token string",
    )
    expected = {
        Rule(BLOCK, "shop.com"): "shop",
        Rule(BLOCK, "shop.com", "/cart/"): "/cart",
        Rule(BLOCK, "shop.com", "/c"): "shop",
        Rule(BLOCK, "rare*.com"): "com",
        Rule(BLOCK, "*^rare^*.com"): "rare",
        Rule(BLOCK, "*", "/cart"): "",
    }
    index_df = build_rule_index(rule_table(spark, expected), tokens_df).select(
        "precedence.rule", "token"
    )
    assert dict(index_df.collect()) == {
        rule.host + rule.path: token for rule, token in expected.items()
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_wildcards_precedence_and_large_blocklist(
    spark, session_settings, broadcast_limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rules = [
        Rule(BLOCK, "*", "*.exe"),
        Rule(ALLOW, "Tie.example"),
        Rule(BLOCK, "tie.example"),
        Rule(ALLOW, "example", "/a+b(c)/", priority=5),
        Rule("unknown", "example"),
        Rule(BLOCK, None),
    ]
    blocklist_df = spark.range(20_000).select(
        lit(BLOCK), format_string("h%d.example", "id"), lit(None), lit(None)
    )
    expected = [
        (1, "http://x.example/files/setup.exe?v=1", "**.exe", BLOCK),
        (2, "http://x.example/setupXexe", None, "review"),
        (3, "http://tie.example", "tie.example", BLOCK),
        (4, "http://a.h19999.example/a+b(c)/d", "example/a+b(c)/", ALLOW),
        (None, "http://a.h19999.example/aab(c)/", "h19999.example", BLOCK),
        (None, "http://a.h19999.example/aab(c)/", "h19999.example", BLOCK),
        (None, "http://h20000.example/", None, "review"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [row[:2] for row in expected], PAGES_SCHEMA)
    )
    verdicts_df = filter_urls(
        pages_df, rule_table(spark, rules).union(blocklist_df), "review"
    ).select("page_id", "rule", "verdict")
    assert sorted(map(tuple, verdicts_df.collect()), key=str) == sorted(
        ((row[0], *row[2:]) for row in expected), key=str
    )


def test_empty_pages_or_rules(spark):
    assert (
        filter_urls(
            make_df(spark, [], PAGES_SCHEMA), rule_table(spark, jobs.SITE_RULES)
        ).collect()
        == []
    )
    verdicts_df = filter_urls(
        make_df(spark, [(1, "http://a.example/b")], PAGES_SCHEMA), rule_table(spark, [])
    )
    assert verdicts_df.collect() == [(1, "a.example", "/b", None, None, ALLOW)]
