import re
from datetime import date, datetime
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, rlike

from tests.rows import values
from tillroll.functions.calendar import (
    calendar_columns,
    day_of,
    local_timestamp,
    time_slot,
)
from tillroll.functions.ratios import rounded_percent, rounded_ratio
from tillroll.functions.stock import StockLabels, stock_status
from tillroll.functions.text import literal_grams, tokens, wildcard_regex
from tillroll.operators.reports import abbreviate_number

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def evaluate(spark, column, schema: str, *rows) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return values(df.coalesce(1).select(column.alias("result")), "result")


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [(5, 2), (-5, 2), (5, -2), (-5, -2), (1, 3), (1, 0), (None, 1)]
    assert evaluate(spark, rounded_ratio("n", "d"), "n long, d long", *pairs) == [
        3,
        -3,
        -3,
        3,
        0,
        None,
        None,
    ]
    assert evaluate(
        spark, rounded_ratio("n", "d", 2), "n long, d long", (201, 200)
    ) == [1.01]


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(10**8, 2**63 - 1)),
        min_size=40,
    )
)
def test_rounded_percent_is_exact_for_large_integers(spark, pairs):
    hundredths = [
        int(Fraction(abs(n) * 10_000, d) + Fraction(1, 2)) * (-1 if n < 0 else 1)
        for n, d in pairs
    ]
    assert evaluate(spark, rounded_percent("n", "d", 2), "n long, d long", *pairs) == [
        n / 100 for n in hundredths
    ]


def test_abbreviate_number_formats_thousands_and_millions(spark):
    totals = [-1_234_567, 0, 1000, 1001, 1050, 1_000_000, 1_000_001, 1_234_550_000]
    expected = [
        "-1,234,567",
        "0",
        "1,000",
        "1.0K",
        "1.1K",
        "1000.0K",
        "1.0M",
        "1234.6M",
    ]
    assert (
        evaluate(spark, abbreviate_number(col("total")), "total long", *totals)
        == expected
    )


def test_time_slots_change_on_the_hour(spark):
    slots = evaluate(
        spark,
        time_slot(),
        "transaction_time int",
        0,
        35_999,
        36_000,
        50_400,
        64_800,
        None,
    )
    assert slots == ["Morning", "Morning", "Noon", "Afternoon", "Evening", "Evening"]


def test_sunday_is_day_zero(spark):
    columns = array(*calendar_columns("day").values())
    weekend_and_monday = evaluate(
        spark,
        columns,
        "day date",
        date(2024, 3, 30),
        date(2024, 3, 31),
        date(2024, 4, 1),
    )
    assert weekend_and_monday == [[6, 1, 3, 1], [0, 1, 3, 1], [1, 0, 4, 2]]


def test_local_timestamps_ignore_session_time_zone(spark, session_settings):
    session_settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30)
    df = (
        spark.range(1)
        .select(local_timestamp(dst_gap_timestamp).alias("at"))
        .select("at", day_of("at"))
    )
    assert tuple(df.first()) == (dst_gap_timestamp, date(2026, 3, 8))


def test_stock_status_returns_highest_priority_label(spark):
    labels = StockLabels("out", "urgent", "reorder", "fine", "excess")
    rows = [
        (stock, days, 2, 5)
        for stock, days in [
            (0, 0.0),
            (-1, 0.0),
            (2, 40.0),
            (5, 40.0),
            (6, 30.0),
            (6, 30.1),
        ]
    ]
    schema = "stock_quantity long, days_of_supply double, safety_stock long, reorder_point long"
    statuses = evaluate(
        spark, stock_status(labels), schema, *rows, (None, None, None, None)
    )
    assert statuses == ["out", "urgent", "urgent", "reorder", "fine", "excess", "fine"]


def test_tokens_are_words_and_character_bigrams(spark):
    texts = ["Green茶 100%の緑茶葉", "ＢＢＱ、豆🌱", "\N{KELVIN SIGN}g", "!?", None]
    expected = [["green", "茶", "100", "の緑", "緑茶", "茶葉"], ["豆"], ["g"], [], None]
    assert evaluate(spark, tokens("text"), "text string", *texts) == expected


def test_ngrams_split_at_wildcards_and_preserve_emoji(spark):
    [ngrams] = evaluate(spark, literal_grams("text"), "text string", "a🌱%b_c")
    assert set(ngrams) == {"", "a", "🌱", "b", "c", "a🌱"}


@few_large_examples
@given(
    st.lists(
        st.tuples(
            st.text("ab%_\\.$[🌱\n", max_size=3), st.text("ab%\\.$[🌱\n", max_size=9)
        ),
        min_size=100,
    )
)
def test_only_percent_and_underscore_are_wildcards(spark, cases):
    def is_match(keyword: str, text: str) -> bool:
        pattern = "".join(
            {"%": ".*", "_": "."}.get(character, re.escape(character))
            for character in keyword
        )
        return re.search(pattern, text, re.DOTALL) is not None

    matches = evaluate(
        spark,
        rlike("text", wildcard_regex("keyword")),
        "keyword string, text string",
        *cases,
    )
    assert matches == [is_match(*case) for case in cases]


def test_wildcard_regex_avoids_catastrophic_backtracking(spark):
    case = ("a%" * 40 + "b", "a" * 2000)
    assert evaluate(
        spark,
        rlike("text", wildcard_regex("keyword")),
        "keyword string, text string",
        case,
    ) == [False]
