"""Helpers for building small test corpora. All texts, including the abusive ones, are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.llm.batches import arrow_schema

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "One two three",
    "one  two\nthree",
    "É İ ß K ǅ",
    "é i̇ ss k ǆ",
    "no\u00a0break\u2003wide\u3000space\x85next\x1cfield",
    "nul\x00inside nul",
    "12345 !!! ...",
    "日本語の文章です。 😀 emoji",
    "<|endoftext|> isn't it's we'll,  x.<|endoftext|>.",
    "w" * 5000,
    "w" * 5001,
    "CC-BY cc by, all rights\nRESERVED; general public license general public",
]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """n_words license_spans fingerprint piece length ids offset sequence_id rank draw row size start party block
    name document digest key keys head kin weight root node training deleted score language share lang_pred ambiguous
    toxic toxicity host path rule token verdict vector space item count repeat kept a.b""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ri mo ne lu sa ki do ve pa"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def table(rows: Iterable[tuple], ddl: str = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = arrow_schema(ddl)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, ddl), ddl).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write(output_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
