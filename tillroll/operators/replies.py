"""Batch text generation with a persistent response cache, to avoid paying for the same response twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, pmod, trim, when, xxhash64
from pyspark.sql.types import StructType

from tillroll.operators.joins import spread
from tillroll.sources.workspace import Workspace, checkpoint

TextGenerator = Callable[[pd.Series], pd.Series]

MAX_CHARACTERS = 2000
PROMPTS_PER_CALL = 32
PROMPTS_PER_WAVE = 2000

_RESPONSE_SCHEMA = (
    "writer string, prompt string, reply string, failure string, asked_by string"
)


class GenerationError(RuntimeError):
    """The generator raised or returned an invalid response. Valid responses are cached; a rerun retries the rest."""


def _make_batch_generator(
    writer: TextGenerator, batch_size: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that calls ``writer`` with up to ``batch_size`` prompts at a time.

    A task stops at the first error and emits it as a row, so that earlier responses are still written.
    """

    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prompt_batches = (
            batch["prompt"][i : i + batch_size]
            for batch in batches
            for i in range(0, len(batch), batch_size)
        )
        for prompts in prompt_batches:
            try:
                responses = pd.array(
                    list(writer(prompts.reset_index(drop=True))), "string"
                )
                yield pd.DataFrame(
                    {"prompt": prompts.to_numpy(), "reply": responses, "failure": None}
                )
            except Exception as error:
                yield pd.DataFrame(
                    {"prompt": prompts[:1], "reply": None, "failure": repr(error)}
                )
                for _ in batches:
                    pass
                return

    return generate


class ResponseCache:
    """Workspace-backed cache of one text generator's responses, keyed by prompt.

    ``writer`` runs on the executors and returns one response per prompt in a batch. ``name``, such as a model and
    version, is the cache namespace. It defaults to a hash of the pickled generator (its code and settings).
    """

    def __init__(
        self, workspace: Workspace, writer: TextGenerator, name: str | None = None
    ):
        self.writer = writer
        self.name = name or sha256(cloudpickle.dumps(writer)).hexdigest()[:16]
        self._table = workspace.table("writer_replies")
        if not self._table.exists():
            self._table.start_from(None, StructType.fromDDL(_RESPONSE_SCHEMA))

    def stored(self) -> DataFrame:
        """Return cached ``(prompt, reply, asked_by)`` rows: each trimmed response and the run that requested it."""
        return (
            self._table.read()
            .where(col("writer") == self.name)
            .dropna(subset="reply")
            .drop("writer", "failure")
        )

    def to(self, prompts: DataFrame, asked_by: str = "") -> DataFrame:
        """Generate a response for each distinct uncached ``prompt``, then return `stored`.

        Responses are committed in batches, so a killed run loses at most one batch and a generator error loses
        none. Responses that are null, blank or longer than `MAX_CHARACTERS` are rejected.
        """
        uncached_prompts = (
            prompts.select("prompt")
            .dropna()
            .distinct()
            .join(self.stored(), "prompt", "left_anti")
        )
        uncached_prompts = checkpoint(uncached_prompts)
        num_batches = -(-uncached_prompts.count() // PROMPTS_PER_WAVE)
        for batch_id in range(num_batches):
            self._ask(
                uncached_prompts.where(
                    pmod(xxhash64("prompt"), lit(num_batches)) == batch_id
                ),
                asked_by,
            )
        return self.stored()

    def _ask(self, prompts: DataFrame, asked_by: str) -> None:
        schema = "prompt string, reply string, failure string"
        responses = spread(prompts, "prompt").mapInPandas(
            _make_batch_generator(self.writer, PROMPTS_PER_CALL), schema
        )
        is_valid = length(trim("reply")).between(1, MAX_CHARACTERS)
        validation_error = when(is_valid, None).otherwise(
            f"a reply must have 1 to {MAX_CHARACTERS} characters"
        )
        validated_cols = {
            "reply": when(is_valid, trim("reply")),
            "failure": coalesce("failure", validation_error),
        }
        previous_revision = self._table.revision()
        self._table.append(
            responses.withColumns(
                {**validated_cols, "writer": lit(self.name), "asked_by": lit(asked_by)}
            )
        )
        if (
            failed_row := self._table.read(since=previous_revision)
            .dropna(subset="failure")
            .head()
        ):
            raise GenerationError(
                f"{failed_row.failure}; the prompt was: {failed_row.prompt}"
            )
