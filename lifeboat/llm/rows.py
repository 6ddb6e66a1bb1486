"""Documents as a text and a row of everything else, so that no text is carried twice and no column names clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``text`` and ``row``, a struct of the other columns."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of the documents from which ``found`` was packed."""
    return found.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns])
