"""Version histories with true validity periods, rebuilt from every landed record.

A load sees a key once a run and merges by fingerprint, so states between two runs and states that
return are lost. The landing table still has them. Here consecutive records in the same state form
one version, which holds from its first record until the next version begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits, skew_safe_left_join
from dimforge.operators.sequences import HAS_PREV, PREV, in_ranges, previous_in_ranges, running_in_ranges
from dimforge.specs import EMITTED_AT, RECORD_ID, VISIBLE_AT


def version_history(records: DataFrame, key: str) -> DataFrame:
    """All versions of each key.

    ``records`` has ``key``, ``hash_column``, the landing bookkeeping columns and any attributes.
    Records without a key or an emission time are left out; of those a key emitted at one instant
    the last to become visible counts. Returns ``key``, ``version_no`` from 1, ``valid_from``,
    ``valid_to`` (NULL on the last version), ``currentflag``, ``records`` and, from the last record
    of the version, ``hash_column`` and the attributes. A key may hold any share of the records.
    """
    rest = [c for c in records.columns if c not in (key, EMITTED_AT, VISIBLE_AT, RECORD_ID)]
    usable = records.where(F.col(key).isNotNull() & F.col(EMITTED_AT).isNotNull())
    states = usable.groupBy(key, EMITTED_AT).agg(
        F.max_by(F.struct(*rest), F.struct(VISIBLE_AT, RECORD_ID)).alias("_state")
    ).select(key, EMITTED_AT, "_state.*")

    order = [EMITTED_AT]
    rows = previous_in_ranges(in_ranges(states, key, order), key, order, ["hash_column"])
    begins = ~F.col(HAS_PREV) | (F.col(PREV + "hash_column") != F.col("hash_column"))
    rows = rows.withColumn("version_no", begins.cast("long")).drop(HAS_PREV, PREV + "hash_column")
    rows = running_in_ranges(rows, key, order, version_no="sum")
    versions = rows.groupBy(key, "version_no").agg(
        F.min(EMITTED_AT).alias("valid_from"),
        F.count("*").alias("records"),
        F.max_by(F.struct(*rest), EMITTED_AT).alias("_state"),
    )
    following = versions.select(key, (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [key, "version_no"], "left").select(
        key, "version_no", "valid_from", "valid_to", F.col("valid_to").isNull().alias("currentflag"), "records", "_state.*"
    )


def cut_by_parent(
    children: DataFrame, parents: DataFrame, child_key: str, parent_key: str, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Cut each child version wherever its parent begins a new version.

    Both are version histories; ``children`` name their parent in ``parent_key``. Returns a row for
    each piece: the columns of ``children`` with the piece's own ``valid_from`` and ``valid_to``,
    and ``parent``, a struct of the parent version in effect (NULL before the parent's first
    version, and without a parent).

    The events of a parent's children and its own are merged in time order, which gives the first
    and the last parent version of each child version. Those between follow by number, so each
    piece finds its parent version by an equality join, however many children a parent has.
    """
    # At equal times a child version ends before the parent's version begins, and starts after it.
    end = F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp"))
    child = children.where(F.col(parent_key).isNotNull())
    ids = [F.col(child_key), F.col("version_no").alias("_child_version")]
    nobody = [F.lit(None).cast(children.schema[child_key].dataType).alias(child_key), F.lit(None).cast("long").alias("_child_version")]
    none = F.lit(None).cast("long").alias("_number")
    events = (
        child.select(parent_key, end.alias("_at"), F.lit(0).alias("_kind"), *ids, none)
        .unionByName(parents.select(parent_key, F.col("valid_from").alias("_at"), F.lit(1).alias("_kind"), *nobody, F.col("version_no").alias("_number")))
        .unionByName(child.select(parent_key, F.col("valid_from").alias("_at"), F.lit(2).alias("_kind"), *ids, none))
    )
    order = ["_at", "_kind", child_key, "_child_version"]
    seen = running_in_ranges(in_ranges(events, parent_key, order), parent_key, order, _number="max")
    spans = seen.where("_kind != 1").groupBy(child_key, F.col("_child_version").alias("version_no")).agg(
        F.max(F.when(F.col("_kind") == 2, F.col("_number"))).alias("_first"),
        F.max(F.when(F.col("_kind") == 0, F.col("_number"))).alias("_final"),
    )
    # Number 0 stands for the time before the parent's first version.
    zero = F.lit(0).cast("long")
    pieces = children.join(spans, [child_key, "version_no"], "left").withColumn(
        "_number", F.explode(F.sequence(F.coalesce("_first", zero), F.coalesce("_final", zero)))
    )
    place = F.struct(F.col(parent_key).alias("key"), F.col("_number").alias("number")).alias("_place")
    versions = parents.withColumn("_number", F.col("version_no")).select(place, F.struct(*parents.columns).alias("parent"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    before = parents.where("version_no = 1").withColumn("_number", zero).select(place, F.lit(None).alias("parent"),
        F.lit(None).alias("_from"), F.col("valid_from").alias("_to"))
    found = skew_safe_left_join(pieces.withColumn("_place", place), versions.unionByName(before), "_place", limits)
    return found.withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to"),
    }).select(*children.columns, "parent")
