"""Callbacks that refresh session objects, such as views, when their underlying tables change."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from tillroll.sources.files import Folder

logger = logging.getLogger(__name__)

_watchers: WeakKeyDictionary[SparkSession, dict[str, tuple[set[str], Callable]]] = (
    WeakKeyDictionary()
)


def register_watcher(
    spark: SparkSession,
    name: str,
    paths: Iterable[str],
    callback: Callable[[SparkSession], object],
) -> None:
    """Run ``callback`` whenever this process changes a table at one of ``paths``. A session has one watcher per name."""
    _watchers.setdefault(spark, {})[name] = (
        {Folder(spark, path).absolute() for path in paths},
        callback,
    )


def notify_watchers(table_folder: Folder) -> None:
    """Notify a table's watchers of a change. It is already committed, so callback errors are logged, not raised."""
    for spark, watchers in list(_watchers.items()):
        for name, (paths, callback) in list(watchers.items()):
            if table_folder.absolute() in paths:
                try:
                    callback(spark)
                except Exception:
                    logger.exception(
                        "%s could not follow the change to %s", name, table_folder.path
                    )
