import pytest

from tests.compare import run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, table, write


@pytest.fixture(autouse=True)
def few_partitions(session_settings):
    session_settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Write the smallest sample corpus, adding the edge-case texts and one very long text with negative ids."""
    sample = run_sql(
        "SELECT doc_id, text, lang, source FROM documents ORDER BY doc_id",
        data_root / "sf0.001",
    )
    rows = [tuple(row.values()) for row in sample.to_pylist()]
    long_text = (
        "\n".join(reversed([text for _, text, _, _ in rows])) + " All rights reserved"
    )
    rows += [(-i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, long_text], 1)]
    labels = run_sql("FROM labels", data_root / "sf0.001")
    return write(
        tmp_path_factory.mktemp("corpus"), documents=table(rows), labels=labels
    )
