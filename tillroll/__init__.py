"""Point-of-sale analytics for grocery chains on Apache Spark."""

from tillroll.operators.scope import Scope
from tillroll.sources.mart import Mart
from tillroll.sources.table import Table
from tillroll.sources.workspace import Workspace

__all__ = ["Mart", "Scope", "Table", "Workspace"]
