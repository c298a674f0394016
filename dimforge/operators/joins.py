"""Join strategies that stay safe at scale.

* A side is broadcast only after its row count has been checked against a limit.
* Above the limit, a left join on a key where one value may hold a large share of
  the left rows is salted: the hot values (found with a pre-aggregated count) are
  spread over several tasks on the left and replicated on the right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinLimits:
    """Size limits for join planning.

    ``broadcast_rows``: most rows a side may have to be broadcast (keys or a few
    narrow columns, so a few hundred MB at most); ``broadcast_wide_rows`` the same for
    whole dimension-shaped rows. ``one_task_rows``: most rows that one task handles by itself,
    since dealing so few out takes longer than the work. ``hot_rows``: rows per key above
    which a left key is salted. ``salts``: tasks a hot key is spread over.
    """

    broadcast_rows: int = 2_000_000
    broadcast_wide_rows: int = 200_000
    one_task_rows: int = 50_000
    hot_rows: int = 1_000_000
    salts: int = 64


DEFAULT_LIMITS = JoinLimits()


def hot_keys(df: DataFrame, key: str, limits: JoinLimits) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows; map-side combined, so cheap even when
    one key is a large share of the table. At most ``rows / hot_rows`` keys."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > limits.hot_rows)
        .select(key)
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, limits: JoinLimits = DEFAULT_LIMITS, how: str = "left",
    right_rows: int | None = None,
) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in left/inner, robust to a hot key.

    The right side is broadcast when its checked size (``right_rows`` if already
    known) allows; otherwise hot left keys get a deterministic salt and their right
    rows are replicated once per salt. Null keys match nothing and are salted, too.
    """
    order = list(left.columns) + [c for c in right.columns if c not in set(left.columns)]
    n_right = right.count() if right_rows is None else right_rows
    if n_right <= limits.broadcast_rows:
        return left.join(F.broadcast(right), key, how).select(*order)
    hot = hot_keys(left, key, limits).withColumn("_hot", F.lit(True)).cache()
    n_hot = hot.count()
    if n_hot == 0 and (how == "inner" or left.where(F.col(key).isNull()).count() <= limits.hot_rows):
        hot.unpersist()
        return left.join(right, key, how).select(*order)
    # At most rows / hot_rows keys qualify; broadcast the list only within the limit.
    hot_b = F.broadcast(hot) if n_hot <= limits.broadcast_rows else hot
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(limits.salts))
    left_s = left.join(hot_b, key, "left").withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), salt).otherwise(F.lit(0)))
    salts = F.sequence(F.lit(0), F.lit(limits.salts - 1))
    right_s = right.join(hot_b, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), salts).otherwise(F.array(F.lit(0))))
    )
    return left_s.drop("_hot").join(right_s.drop("_hot"), [key, "_salt"], how).select(*order)


def member_flag(
    left: DataFrame, key: str, keys: DataFrame, out_col: str, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``out_col`` = ``key`` when the key occurs in ``keys`` (a one-column frame of
    the same name), else NULL. Never multiplies left rows: ``keys`` is reduced to the
    distinct keys the left side asks for before the join."""
    wanted = left.select(key).where(F.col(key).isNotNull()).distinct()
    found = keys.select(key).where(F.col(key).isNotNull()).distinct().join(wanted, key, "left_semi")
    found = found.withColumn(out_col, F.col(key))
    return skew_safe_left_join(left, found, key, limits)
