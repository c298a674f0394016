"""Employee identity components: employee ids that belong to one person.

Two employee ids are linked when any of their records share a national id (spaces
removed) or a mobile number (digits only, country prefix dropped). Most identifiers belong to
one employee id and link nothing; only shared ones make links, each from an id to the least id
with that identifier rather than between all pairs, so one identifier shared by many ids costs
one link per id. The components of that graph hold the ids of one person each, and are named by
their least employee id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import digits_only_mobile
from dimforge.operators.graph import connected_components
from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits, skew_safe_left_join
from dimforge.sources.tables import new_work_dir, read_landing, write_and_reload
from dimforge.specs import EMPLOYEES


def identifiers(employees: DataFrame) -> DataFrame:
    """Each employee ``id`` of a record with its national id and its mobile number as ``token``, tagged by kind."""
    recs = employees.where(F.col("clientemployeeid").isNotNull())
    nat = F.concat(F.lit("n:"), F.regexp_replace("nationalid", " ", ""))
    mob = F.concat(F.lit("m:"), digits_only_mobile(F.col("mobilenumber")))
    return recs.select(F.col("clientemployeeid").alias("id"), F.explode(F.array(nat, mob)).alias("token")).where("token IS NOT NULL")


def identity_links(spark: SparkSession, employees: DataFrame, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Links (``id``, ``least``) from employee ids to the least id that has one of their identifiers."""
    found = identifiers(employees)
    shared = found.groupBy("token").agg(F.min("id").alias("least"), F.max("id").alias("_most")).where("least != _most").drop("_most")
    shared = write_and_reload(spark, shared, new_work_dir(spark, "shared_identifiers"))
    return skew_safe_left_join(found, shared, "token", limits, how="inner").where("id != least").select("id", "least")


def employee_identity_components(spark: SparkSession, data_dir: str, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Every employee id with the least id of its component and the component's size."""
    emp = read_landing(spark, data_dir, EMPLOYEES).select("clientemployeeid", "nationalid", "mobilenumber")
    linked = connected_components(spark, identity_links(spark, emp, limits), "id", "least")
    people = linked.groupBy("component").agg(F.count("*").alias("size"))
    linked = linked.join(people, "component").select(F.col("node").alias("clientemployeeid"), "component", "size")
    ids = emp.select("clientemployeeid").where(F.col("clientemployeeid").isNotNull()).distinct()
    return skew_safe_left_join(ids, linked, "clientemployeeid", limits).select(
        "clientemployeeid", F.coalesce("component", "clientemployeeid").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
    )
