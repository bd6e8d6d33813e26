"""Feature tables stored under a name and version, keyed by category and date."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators.features import feature_profile
from tillroll.sources.table import Table
from tillroll.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def feature_table(
    workspace: Workspace, name: str, version: str, partition_by: str | None = None
) -> Table:
    return workspace.table(f"features/{name}/{version}", partition_by)


def publish_features(
    table: Table,
    features: DataFrame,
    refresh: bool = False,
    descriptions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``features`` if the table does not exist or ``refresh`` is set, and return the stored rows.

    The new data is read back and profiled before it replaces the existing data, and is rejected if it contains
    duplicate (category, date) keys. ``descriptions`` are stored as column comments.
    """

    def validate_unique_keys(staged: DataFrame) -> None:
        profile = feature_profile(staged).first()
        if profile.key_count != profile.row_count:
            raise ValueError(
                f"{profile.row_count - profile.key_count} rows for {table.path} repeat a key"
            )
        logger.info(
            "%s: %s",
            table.path,
            ", ".join(f"{name} {value}" for name, value in profile.asDict().items()),
        )

    if refresh or not table.exists():
        if descriptions:
            comments = {name: {"comment": text} for name, text in descriptions.items()}
            features = features.select(
                [col(c).alias(c, metadata=comments.get(c)) for c in features.columns]
            )
        table.replace(features, validate_unique_keys)
    return table.read()
