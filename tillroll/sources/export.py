"""CSV export of reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.sources.files import Folder, generate_temp_name


def export_csv(
    df: DataFrame, path: str, display_names: Mapping[str, str] | None = None
) -> str:
    """Write ``df`` as UTF-8 CSV with a header to the next numbered directory under ``path``, and return its path.

    Sort order is preserved: a report with a limit is one file, and a larger one spans several in filename order.
    Nulls are written as empty fields and empty strings as ``""``.
    """
    export_dir = Folder(df.sparkSession, path)
    temp_name = generate_temp_name()
    df.withColumnsRenamed(dict(display_names or {})).write.csv(
        f"{export_dir.path}/{temp_name}",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    name = f"{max((int(name) for name in export_dir.names() if name.isdigit()), default=0) + 1:06d}"
    export_dir.publish(temp_name, name)
    return f"{export_dir.path}/{name}"
