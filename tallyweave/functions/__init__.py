"""Column expressions. All of them run inside the JVM; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """A column name made safe for expressions, even if it holds dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
