"""Keep-first, latest-per-key and top-n operators.

All of them use ``row_number`` with an explicit, total order, so the chosen
row never depends on input order. A ``row_number() <= k`` filter over a
partitioned window is planned with a partial group limit before the shuffle:
every map task forwards at most ``k`` rows per key, so a key holding a large
share of the input does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
               k: int = 1, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of every ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_n(df: DataFrame, n: int, order: Sequence[ColumnOrName],
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based rank column.

    ``orderBy(...).limit(n)`` is planned as a take-ordered: each task keeps
    its own best ``n`` and only those are merged, so the input is never
    fully sorted. The rank is numbered on the at most ``n`` remaining rows.
    """
    ordered = _cols(order)
    best = df.orderBy(*ordered).limit(n)
    w = Window.orderBy(*ordered)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], n: int,
                    order: Sequence[ColumnOrName], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group with a 1-based rank column."""
    out = keep_first(df, keys, order, k=n, rank_col=rank_col)
    return out.withColumn(rank_col, F.col(rank_col).cast("int"))
