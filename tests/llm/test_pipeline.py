import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    generate_text,
    table,
    with_conflicting_columns,
    write,
)
from tillroll.llm.storage import store

SYLLABLES = {"aa": "ta ri mo ne lu sa ki do", "cy": "да не по ро ми ст ка ло"}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (n, generate_text(rng, 120, SYLLABLES[lang]), lang, f"s{n % 3}")
        for n, lang in enumerate([*SYLLABLES] * 90)
    ]
    clean.append((180, generate_text(rng, 3000, SYLLABLES["aa"]), None, None))
    # The toxic text is synthetic test data.
    toxic = [
        (doc_id, f"{generate_text(rng, 100, SYLLABLES['aa'])} stupid idiot", "aa", "s0")
        for doc_id in range(200, 220)
    ]
    non_alphabetic = [
        (300, None, "aa", "s0"),
        (301, "", None, "s1"),
        (302, "404 ...", "cy", "s2"),
    ]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, apply_random_edits(rng, clean[2][1], 1), "aa", "s1"),
    ]
    labels = [(row[0], int(row in toxic)) for row in (clean + toxic)[::2]]
    data_dir = write(tmp_path, labels=table(labels, LABELS_SCHEMA))

    docs_df = raw_df = with_conflicting_columns(
        make_df(spark, clean + toxic + non_alphabetic + duplicates)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == raw_df.dtypes
        stage_outputs.append(Counter(row[:4] for row in docs_df.collect()))
    assert stage_outputs[:3] == [
        Counter(clean + non_alphabetic + duplicates),
        Counter(clean + duplicates),
        Counter(clean),
    ]
    mixed_counts = stage_outputs[3]
    assert set(mixed_counts) < set(clean) and set(mixed_counts.values()) == {1, 2}
    source_counts = Counter(row[3] for row in mixed_counts.elements())
    assert (
        source_counts[None] == 2
        and source_counts["s0"] == 120
        and abs(source_counts["s2"] - 2 * source_counts["s1"]) <= 3
    )

    first_chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert Counter(chunk["doc_id"] for chunk in first_chunks) == {
        row[0]: count for row, count in mixed_counts.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write(tmp_path, documents=table([]), labels=table([], LABELS_SCHEMA))
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
