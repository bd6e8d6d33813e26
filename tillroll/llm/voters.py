"""Cheap, noisy labeling functions for toxicity: lexicons, regexes, and lexicons mined from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
    whole,
)
from tillroll.llm.batches import Columns, map_texts
from tillroll.llm.words import ALPHANUMERIC, Words, extend_hashes, folded

STEM_CHARACTERS = 4
DENSITY_THRESHOLD = (
    0.004  # fraction of a window's words; excludes occasional mentions in a long text
)
WINDOW_WORDS = 512  # the densest window decides a text's vote; two hits in a full window are below the threshold
PASSAGE_WORDS = 256  # passages are scored as separate texts; one hit in a passage is below the threshold

MAX_MINED_TERMS = 50_000
MIN_CONTEXTS = 4
MIN_PRECISION = 0.7


class TokenizedBatch:
    """A batch of texts, lower-cased and tokenized into hashed words and stems once for all labeling functions."""

    def __init__(self, texts: pa.Array):
        self.texts, self.folded = texts, folded(texts)
        self.words = Words.of(self.folded, ALPHANUMERIC)
        self.stems = self.words.stems(STEM_CHARACTERS)
        self.word_hashes, self.stem_hashes = self.words.hashes(), self.stems.hashes()
        self.owners = owners(self.words.offsets)

    def terms(self, use_stems: bool) -> np.ndarray:
        return self.stem_hashes if use_stems else self.word_hashes

    def passages(self) -> tuple[np.ndarray, pa.Array]:
        """Split texts longer than `PASSAGE_WORDS` words into passages of that size; return (text indices, passages).

        Passages overlap by half, and the last one in each text is shifted back to keep its full length.
        """
        words, stride = self.words, PASSAGE_WORDS // 2
        excess_words = words.counts() - PASSAGE_WORDS
        passage_counts = np.where(excess_words > 0, -(-excess_words // stride) + 1, 0)
        text_idx = owners(lengths_to_offsets(passage_counts))
        first = words.offsets[text_idx] + np.minimum(
            stride * concat_ranges(0, passage_counts), excess_words[text_idx]
        )
        # Convert to character offsets: case folding preserves the character count but not the byte count.
        continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
        byte_offsets = np.stack(
            [
                words.text_starts[text_idx],
                words.starts[first],
                words.ends[first + PASSAGE_WORDS - 1],
            ]
        )
        origins, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        long_texts = {
            idx: self.texts[idx].as_py() for idx in np.flatnonzero(passage_counts)
        }
        passages = [
            long_texts[idx][start:end]
            for idx, start, end in zip(text_idx, starts - origins, ends - origins)
        ]
        return text_idx, pa.array(passages, pa.string())


@dataclass(frozen=True)
class Lexicon:
    """Fires if the words in a window that match ``terms`` reach both ``min_hits`` and the fraction ``min_share``.

    With ``stems``, words are matched by stem. The sliding window spans `WINDOW_WORDS` words, or all of a shorter text.
    ``trust`` is an initial precision estimate, used only to initialise the label model.
    """

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0
    stems: bool = False
    trust: float = 0.7

    @cached_property
    def _hashes(self) -> pa.Array:
        return pa.array(
            TokenizedBatch(pa.array(self.terms, pa.string())).terms(self.stems)
        )

    def votes(self, batch: TokenizedBatch) -> np.ndarray:
        hit_idx = np.flatnonzero(
            pc.is_in(batch.terms(self.stems), self._hashes).to_numpy(
                zero_copy_only=False
            )
        )
        text_idx = batch.owners[hit_idx]
        max_hits = np.zeros(len(batch.texts), np.int64)
        window_ends = np.minimum(
            hit_idx + WINDOW_WORDS, batch.words.offsets[text_idx + 1]
        )
        np.maximum.at(
            max_hits,
            text_idx,
            np.searchsorted(hit_idx, window_ends) - np.arange(len(hit_idx)),
        )
        return max_hits >= np.maximum(
            self.min_hits,
            self.min_share * np.minimum(batch.words.counts(), WINDOW_WORDS),
        )


@dataclass(frozen=True)
class Pattern:
    """Fires if an RE2 regex matches within the lower-cased text, or within the original text if ``cased`` is set."""

    name: str
    regex: str
    cased: bool = False
    trust: float = 0.7

    def votes(self, batch: TokenizedBatch) -> np.ndarray:
        has_match = pc.match_substring_regex(
            batch.texts if self.cased else batch.folded, self.regex
        )
        return has_match.to_numpy(zero_copy_only=False)


LabelingFunction = Lexicon | Pattern

# Common abusive terms in English, German, French and Spanish. Slurs and other languages are left to lexicon mining.
INSULTS = """idiot idiots moron morons imbecile cretin loser losers scum scumbag clown jerk fool dimwit halfwit vermin
    trottel vollidiot dummkopf abschaum crétin imbécile abruti idiota imbécil estúpido""".split()
CONTEMPT = "stupid dumb pathetic worthless disgusting trash garbage filth filthy repulsive brainless".split()
PROFANITY = """fuck fucking fucker motherfucker shit bullshit asshole bastard bitch cunt dickhead wanker arschloch
    scheiße wichser connard salope merde putain mierda cabrón gilipollas puta""".split()
_INSULT_PATTERN = "|".join(INSULTS + CONTEMPT)

STANDARD_LABELING_FUNCTIONS = (
    Lexicon("insult", INSULTS),
    Lexicon("contempt", CONTEMPT),
    Lexicon("profanity", PROFANITY),
    Lexicon(
        "repeated abuse",
        INSULTS + CONTEMPT + PROFANITY,
        min_hits=2,
        min_share=DENSITY_THRESHOLD,
        trust=0.95,
    ),
    Pattern(
        "personal attack",
        rf"\byou(?:.re| are)?(?: +\w+){{0,2}}[ '\"]+(?:{_INSULT_PATTERN})\b",
        trust=0.95,
    ),
    Pattern(
        "threat",
        r"\b(?:(?:will|gonna|going to) (?:kill|hurt|beat|destroy) you|kill yourself|hope you die)\b",
    ),
    Pattern(
        "dismissal",
        r"\b(?:shut up|go to hell|piss off|screw you|nobody likes you|i hate you)\b",
    ),
    Pattern(
        "masked profanity",
        r"\b(?:f[*#@]+c?k|f[*#@]{3}|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    ),
    Pattern("shouting", r"[A-Z]{2,}!{2,}", cased=True, trust=0.2),
)


def _word_counts(docs: pa.RecordBatch) -> Columns:
    """Compute word statistics for a batch of labelled texts, as two kinds of rows.

    Rows with a null context hold a word's count in clean texts and the min and max digest of the toxic texts that
    contain it. The other rows each hold one context of a word: the hash of the preceding word in a toxic text.
    """
    words = Words.of(folded(docs["text"]), ALPHANUMERIC)
    hashes = words.hashes()
    text_idx = owners(words.offsets)
    is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[text_idx]
    digests = docs["digest"].to_numpy()[text_idx]
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    limits = np.iinfo(np.int64)
    counts = {
        "word": words.strings(order[group_offsets[:-1]]),
        "clean": segment_sums(~is_toxic[order], group_offsets),
        "lowest": np.minimum.reduceat(
            np.where(is_toxic, digests, limits.max)[order], group_offsets[:-1]
        ),
        "highest": np.maximum.reduceat(
            np.where(is_toxic, digests, limits.min)[order], group_offsets[:-1]
        ),
    }
    prev_hashes = np.where(np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), 0)
    bigram_idx = np.flatnonzero(is_toxic)[
        np.unique(extend_hashes(prev_hashes, hashes)[is_toxic], return_index=True)[1]
    ]
    contexts = {
        "word": words.strings(bigram_idx),
        "context": prev_hashes[bigram_idx].view(np.int64),
    }
    table = pa.concat_tables(
        [pa.table(counts), pa.table(contexts)], promote_options="default"
    )
    return {name: whole(table[name]) for name in table.column_names}


def _term_counts(labelled_docs: DataFrame) -> DataFrame:
    """Compute ``support`` and ``clean`` counts for each word and stem found in at least two distinct toxic texts."""
    texts = (
        labelled_docs.select("text", "toxic")
        .distinct()
        .withColumn("digest", xxhash64("text"))
    )
    aggregates = [
        F.sum("clean").alias("clean"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    term = when(col("stem"), substring("word", 1, STEM_CHARACTERS)).otherwise(
        col("word")
    )
    return (
        map_texts(
            texts,
            _word_counts,
            "word string, context bigint, clean bigint, lowest bigint, highest bigint",
        )
        .groupBy("word", "context")
        .agg(*aggregates)
        .withColumn("stem", explode(lit([False, True])))
        .groupBy("stem", term.alias("term"))
        .agg(count("context").alias("support"), *aggregates)
        .filter(col("lowest") < col("highest"))
        .select("stem", "term", "support", "clean")
    )


def mine_lexicons(
    labelled_docs: DataFrame, max_terms: int = MAX_MINED_TERMS
) -> list[Lexicon]:
    """Build lexicons of the words and stems that predict the ``toxic`` label, from all labelled texts in any language.

    A word's support is the number of distinct words that precede it in toxic texts; a stem's is the sum over its words.
    Texts are deduplicated, so copies neither make their words look toxic nor make quoted abuse look clean. The lexicons
    hold every qualifying term and are sent to every task, so exceeding ``max_terms`` raises `ValueError`.
    """
    precision = col("support") / (col("support") + col("clean") + 1)
    terms = (
        _term_counts(labelled_docs)
        .filter((col("support") >= MIN_CONTEXTS) & (precision >= MIN_PRECISION))
        .orderBy(desc("support"), "stem", "term")
        .head(max_terms + 1)
    )
    if len(terms) > max_terms:
        raise ValueError(
            f"more than {max_terms} words and stems mark the toxic texts; pass a larger `max_terms`"
        )
    lexicons = []
    for use_stems, kind in ((False, "words"), (True, "stems")):
        all_terms = [row["term"] for row in terms if row["stem"] == use_stems]
        frequent_terms = [
            row["term"]
            for row in terms
            if row["stem"] == use_stems and row["support"] >= 3 * MIN_CONTEXTS
        ]
        lexicons += [
            Lexicon(
                f"telling {kind}",
                frequent_terms,
                1,
                DENSITY_THRESHOLD,
                use_stems,
                trust=0.9,
            ),
            Lexicon(
                f"repeated telling {kind}",
                frequent_terms,
                2,
                DENSITY_THRESHOLD,
                use_stems,
                trust=0.95,
            ),
            Lexicon(
                f"repeated likely {kind}",
                all_terms,
                2,
                2 * DENSITY_THRESHOLD,
                use_stems,
                trust=0.9,
            ),
        ]
    return lexicons
