import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.plans import get_physical_plan
from tillroll.llm import jobs, sql
from tillroll.llm.license_templates import NOTICES, Template
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.suffix_automaton import SuffixAutomaton


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_and_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        common_suffix_lengths = {
            (sequence_index, stop): max(
                size
                for size in range(end + 1)
                if sequence[:stop].endswith(text[end - size : end])
            )
            for sequence_index, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
        }
        assert length == max(common_suffix_lengths.values())
        expected = [
            (*position, size)
            for position, size in common_suffix_lengths.items()
            if size >= 2
        ]
        assert sorted(automaton.places(state, length, 2)) == expected


def test_license_scan_matches_sql_baseline_phrases(spark, corpus_dir):
    scan_df = jobs.license_scan(spark, corpus_dir)
    actual = scan_df.toArrow()
    expected = run_sql(sql.read_sql("base_license_phrases"), corpus_dir)
    assert_same_table(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])
    plan = get_physical_plan(scan_df)
    assert "Exchange" not in plan and plan.count("described(") == 1


def get_notice_matches(row) -> list[tuple]:
    return [
        (span["label"], span["coverage"])
        for span in row["license_spans"]
        if span["phrase"] is None
    ]


def test_notices_match_across_edits_and_are_distinguished_from_similar_licenses(spark):
    mit = NOTICES["mit"]
    reworded = mit.replace(
        "this software", "the Ünïcorn library by its authors"
    ).replace(" merge, publish,", "")
    cases = {
        f"Préface.\n{text}\nThe end": [(label, 1.0)] for label, text in NOTICES.items()
    } | {
        "// " + reworded.upper().replace("\n", "\n// "): [("mit", 83 / 87)],
        f"{mit} {NOTICES['isc']} {mit}": [("mit", 1.0), ("isc", 1.0), ("mit", 1.0)],
        " ".join(mit.split()[:60]): [("mit", 61 / 87)],
        " ".join(mit.split()[:30]): [],
        " ".join([*mit.split()[:44], *["filler"] * 21, *mit.split()[44:]]): [],
        " ".join([*mit.split()[:44], *["filler"] * 20, *mit.split()[44:]]): [
            ("mit", 1.0)
        ],
        " ".join(reversed(mit.split())): [],
    }
    rows = scan_licenses(make_df(spark, enumerate(cases))).collect()
    assert {row["text"]: get_notice_matches(row) for row in rows} == cases
    [span] = rows[0]["license_spans"]
    assert rows[0]["text"][span["first_char"] : span["end_char"]] == mit.rstrip(".")
    assert (span["first_word"], span["template_first_word"], span["end_word"]) == (
        1,
        0,
        span["template_end_word"] + 1,
    )


def test_phrase_matches_can_overlap_but_do_not_span_rows(spark):
    templates = [
        Template("twice", "ha ha", phrase=True),
        Template("word", "Libre", phrase=True),
    ]
    docs_df = make_df(
        spark,
        [(1, "ha ha ha"), (1, "ha ha ha"), (None, "libre ha"), (3, "ha"), (4, None)],
    ).coalesce(1)
    rows = scan_licenses(with_conflicting_columns(docs_df), templates).collect()
    assert [
        (row.n_words, [(span.label, span.first_word) for span in row.license_spans])
        for row in rows
    ] == [
        (3, [("twice", 0), ("twice", 1)]),
        (3, [("twice", 0), ("twice", 1)]),
        (2, [("word", 0)]),
        (1, []),
        (0, []),
    ]
    assert scan_licenses(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(docs_df, [Template("none", "...")])
