"""Tables with columns of any name: operators set aside those that they don't use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, used: list[str], added: list[str] = []) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but ``used`` under names that nothing else has, and the way back.

    The function returned gives a result its own names and order of columns again, followed by
    ``added``. Columns of ``df`` that are called like an added one are dropped.
    """
    new = {c.lower() for c in added}
    names = {c: c if c in used else f"column {i}" for i, c in enumerate(df.columns) if c in used or c.lower() not in new}

    def back(result: DataFrame) -> DataFrame:
        kept = [F.col(f"`{name}`").alias(c) for c, name in names.items() if c.lower() not in new]
        return result.select(*kept, *added)

    return df.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]), back
