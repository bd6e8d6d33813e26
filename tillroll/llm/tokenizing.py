"""Token ids for a corpus, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from tillroll.llm.batches import Columns, map_batches, runs, text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
CACHED_WORDS = 500_000

_BATCH_BYTES = 2 << 20
_WORDS_PER_CALL = 500
_SPACES, _STOPS = b" \n", b",."
_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in _BYTES])
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_TWO_BYTE_LETTER_START = (_BYTES >= 0xC3) & (
    _BYTES < 0xE0
)  # no white space lies between U+00C0 and U+07FF
_IS_SPACE = np.isin(_BYTES, list(_SPACES))
_IS_SEAM = np.isin(_BYTES, list(_SPACES + _STOPS))


def splits_at_words(definition: str) -> bool:
    """Whether this is plain byte-level BPE, whose tokens never reach from a word into a following space or stop."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    return (
        [splitter.get(option) for option in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and parts["normalizer"] is None
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            added["content"].isascii()
            and not (added["lstrip"] or added["rstrip"] or added["single_word"])
            and set(added["content"].encode()).isdisjoint(_SPACES + _STOPS)
            for added in parts["added_tokens"]
        )
    )


class Encoder:
    """Gives exactly the ids of a `tokenizers` definition, without special tokens added."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that are not null, and the offsets of each text's ids."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])


class WordEncoder(Encoder):
    """The same ids several times faster, for a definition that `splits_at_words`.

    Most of a corpus is words that were seen a moment ago. Texts are therefore cut at places that no token spans, and
    only the words that are not in a bounded cache go to the tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._cache: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = from_binary(texts)
        cuts = _find_word_boundaries(data, bounds)
        words = to_binary(data, cuts).view(pa.string()).dictionary_encode()
        ids, offsets = from_binary(
            self._looked_up(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, offsets[np.searchsorted(cuts, bounds)]

    def _looked_up(self, words: pa.Array) -> pa.Array:
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        texts = words.to_numpy(zero_copy_only=False)
        sizes = np.diff(from_binary(words)[1])
        known = np.fromiter(map(self._cache.get, texts), object, len(texts))
        missing = np.flatnonzero(~known.astype(bool))
        for start in range(0, len(missing), _WORDS_PER_CALL):
            chosen = missing[start : start + _WORDS_PER_CALL]
            new = texts[chosen].tolist()
            [encoding] = self._tokenizer.encode_batch_fast(
                [new], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID)
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(sizes[chosen]),
            )
            known[chosen] = to_binary(ids, offsets).to_numpy(zero_copy_only=False)
            self._cache.update(zip(new, known[chosen]))
        return pa.array(known, pa.binary())


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts' bounds, each space after a visible character, and each comma or full stop after an ASCII letter."""
    seams = np.flatnonzero(_IS_SEAM[data[2:]]) + 2
    before = data[seams - 1]
    after_visible = _IS_VISIBLE[before] | _IS_TWO_BYTE_LETTER_START[data[seams - 2]]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[
        seams[np.where(_IS_SPACE[data[seams]], after_visible, _IS_LETTER[before])]
    ] = True
    is_cut[bounds] = True
    return np.flatnonzero(is_cut)


def _chunk_batch(
    docs: pa.RecordBatch, encoder: Encoder, piece_length: int, end_id: int
) -> Columns:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    pieces = -(-sizes // piece_length)
    doc = np.repeat(np.arange(len(docs)), pieces)
    piece = concat_ranges(0, pieces)
    end = sizes[doc] - (pieces[doc] - 1 - piece) * piece_length
    start = np.maximum(end - piece_length, 0)
    return {
        "doc_id": docs["doc_id"].take(doc),
        "piece": piece,
        "start": start,
        "length": end - start,
        "ids": to_binary(ids, lengths_to_offsets(end - start)),
    }


def tokenize_and_chunk(
    docs: DataFrame,
    piece_length: int,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Each document's token ids, followed by ``end_id``, in pieces of at most ``piece_length``.

    Only a longer document is cut: into full pieces, after a first one that takes the remainder. A row has ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). A null or empty text is the end id alone, a repeated row gives its pieces again, and other columns are
    ignored. ``tokenizer_file`` is read where the job is submitted; by default it lies in ``$TOKENIZER_DIR``.
    """
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder_type = WordEncoder if splits_at_words(definition) else Encoder

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_type(definition)
            yield from (
                _chunk_batch(batch[run], encoder, piece_length, end_id)
                for run in runs(batch["text"], _BATCH_BYTES)
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(
        texts, cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
