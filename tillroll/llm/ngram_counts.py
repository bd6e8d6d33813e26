"""Compute corpus-wide n-gram counts and join them back to documents.

The full n-gram table is as large as the corpus, so broadcasting it or joining per token is too expensive. Instead, the
corpus is stored in blocks. Each block sends `count_exchange` one request per distinct n-gram, along with its local
count, and receives the global totals. This limits skew: even the most frequent word has only one entry per block.
N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from tillroll.llm.arrays import lengths_to_offsets, mix64
from tillroll.llm.batches import Columns, arrow_schema, map_batches, runs
from tillroll.llm.count_exchange import (
    FAN_OUT,
    REQUESTS_SCHEMA,
    TOTALS_SENDER,
    ShardRouter,
    exchange_counts,
    unpack_responses,
    get_num_partitions,
)
from tillroll.llm.storage import ScratchDirectory
from tillroll.llm.words import Words, extend_hashes

BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 1 << 19

_START, _END = 1, 2  # sentinel hashes for the document start and end markers
_ROW_BITS = 33  # monotonically_increasing_id stores the row number in these low bits and the partition id above them


@dataclass(frozen=True)
class VocabularyStats:
    """Total and distinct token counts."""

    tokens: int
    distinct: int


class TokenBlock:
    """A block of complete documents tokenized into words, with an end marker after each document."""

    def __init__(self, serialized: pa.Scalar):
        self.docs = pa.ipc.open_stream(
            serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        words = [Words.of(texts) for texts in self.docs["text"].chunks]
        self.tokens = np.concatenate(
            [np.insert(chunk.hashes(), chunk.offsets[1:], _END) for chunk in words]
        )
        self.offsets = lengths_to_offsets(
            np.concatenate([chunk.counts() + 1 for chunk in words])
        )

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the one ending at each token, padding with start markers."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = extend_hashes(self.previous(keys, _START), self.tokens)
        return np.unique(mix64(keys), return_inverse=True)


def _serialize_block(docs: list[pa.RecordBatch], deleted: bool) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, docs[0].schema, options=options) as writer:
        writer.write_table(pa.Table.from_batches(docs))
    n_tokens = sum(len(Words.of(batch["text"]).starts) + len(batch) for batch in docs)
    return {
        "deleted": [deleted],
        "tokens": [n_tokens],
        "docs": [sink.getvalue().to_pybytes()],
    }


def _blocks(block_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffers = {False: [], True: []}
    for docs in (
        batch[run] for batch in batches for run in runs(batch["text"], block_bytes // 4)
    ):
        for deleted, chunks in buffers.items():
            if len(chunk := docs.filter(pc.equal(docs["deleted"], deleted))):
                chunks.append(chunk)
            if sum(chunk.nbytes for chunk in chunks) >= block_bytes:
                yield _serialize_block(chunks, deleted)
                chunks.clear()
    yield from (
        _serialize_block(chunks, deleted)
        for deleted, chunks in buffers.items()
        if chunks
    )


def _build_count_requests(
    order: int, route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for block_id, deleted, serialized in zip(
            batch["block"].to_pylist(), batch["deleted"].to_pylist(), batch["docs"]
        ):
            block = TokenBlock(serialized)
            keys, key_indices = block.ngrams(order)
            is_training = np.repeat(
                block.docs["training"].to_numpy(), np.diff(block.offsets)
            )
            yield route.questions(
                block_id,
                deleted,
                keys,
                np.bincount(key_indices[is_training], minlength=len(keys)),
            )


class CountedCorpus:
    """Document blocks with the training counts of all their n-grams of up to ``order`` tokens.

    ``docs`` needs ``text`` and two flags: ``training`` documents are counted, and those also marked ``deleted`` get a
    second set of counts that excludes all deleted documents. Other columns are passed through.
    """

    def __init__(
        self,
        docs: DataFrame,
        order: int,
        scratch: ScratchDirectory,
        block_bytes: int = BLOCK_BYTES,
        shard_tokens: int = SHARD_TOKENS,
        fan_out: int = FAN_OUT,
    ):
        blocks = map_batches(
            docs,
            partial(_blocks, block_bytes),
            "deleted boolean, tokens bigint, docs binary",
        )
        blocks = scratch.store(blocks.withColumn("id", monotonically_increasing_id()))
        partition_id = shiftright("id", _ROW_BITS)
        row_index = col("id") % (1 << _ROW_BITS)
        aggregates = count("*"), F.sum("tokens"), F.max(partition_id) + 1
        n_blocks, n_tokens, n_partitions = blocks.agg(
            *map(zeroifnull, aggregates)
        ).first()
        # Near-consecutive ids distribute blocks to tasks round-robin; hash partitioning would load tasks unevenly.
        self._blocks = blocks.select(
            (row_index * n_partitions + partition_id).cast("int").alias("block"),
            "deleted",
            "docs",
        )
        self._tasks = get_num_partitions(docs, n_blocks)

        route = ShardRouter.to(n_tokens // shard_tokens + 1, fan_out)
        responses = []
        for n in range(
            1, order + 1
        ):  # run sequentially so only one order's shuffle is on disk at a time
            requests = map_batches(
                self._blocks, partial(_build_count_requests, n, route), REQUESTS_SCHEMA
            )
            responses.append(
                exchange_counts(requests, route, scratch).withColumn("order", lit(n))
            )
        self._answers = reduce(DataFrame.union, responses).filter(
            col("sender") != TOTALS_SENDER
        )
        sums = (
            responses[0]
            .agg(*(zeroifnull(F.sum(col("sums")[i])) for i in range(4)))
            .first()
        )
        self.order = order
        self.training = VocabularyStats(*sums[:2])
        self.retained = VocabularyStats(*sums[2:])

    def map_blocks(
        self, work: Callable[[TokenBlock, list[np.ndarray]], Columns], ddl: str
    ) -> DataFrame:
        """Apply ``work`` to each block, passing the counts of the n-grams ending at its tokens, one array per order."""
        return self._joined(self._blocks, self._answers, "counts", work, ddl)

    def map_deleted_blocks(
        self, work: Callable[[TokenBlock, list[np.ndarray]], Columns], ddl: str
    ) -> DataFrame:
        """Like `map_blocks`, but only for deleted documents, using counts from the retained documents."""
        return self._joined(
            self._blocks.filter("deleted"),
            self._answers.filter("deleted"),
            "retained",
            work,
            ddl,
        )

    def _joined(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        count_col: str,
        work: Callable,
        ddl: str,
    ) -> DataFrame:
        schema = arrow_schema(ddl)
        orders = range(1, self.order + 1)

        def process_block(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
            block = TokenBlock(block_table["docs"][0])
            totals = (
                unpack_responses(
                    response_table.filter(pc.equal(response_table["order"], n)),
                    count_col,
                )
                for n in orders
            )
            return pa.Table.from_pydict(
                work(
                    block,
                    [counts[block.ngrams(n)[1]] for n, counts in zip(orders, totals)],
                ),
                schema,
            )

        inputs = blocks, responses.select(
            col("sender").cast("int").alias("block"), "order", "shard", count_col
        )
        grouped_blocks, grouped_responses = (
            df.repartitionById(self._tasks, "block").groupBy("block") for df in inputs
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, ddl
        )
