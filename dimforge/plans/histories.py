"""Full histories of clients and employees, rebuilt from the landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import fingerprint
from dimforge.functions.runtime import RunTime
from dimforge.operators.history import cut_by_parent, version_history
from dimforge.operators.joins import skew_safe_left_join
from dimforge.operators.sequences import in_ranges, previous_in_ranges, running_in_ranges
from dimforge.plans.stage import stage_columns
from dimforge.sources.tables import ensure_utc, new_work_dir, read_dimension, read_landing, write_and_reload
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, LOCAL_OFFSET_HOURS, RECORD_ID, VISIBLE_AT

FAR = "9999-12-31"
BOOKKEEPING = (RECORD_ID, EMITTED_AT, VISIBLE_AT)
CLIENT_ATTRIBUTES = (
    "clientname_en", "clienttype", "client_status", "industrytype", "address_governorate", "address_city", "numofemployees",
    "salaryadvanceaccesslevel", "client_createdat_local", "client_modifiedat_local",
)


def clients_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each client ever had, with the period it held.

    Unlike the dimension it has the states between two runs, late records in their place, and a
    state that returned as a version of its own."""
    ensure_utc(spark)
    # The run time only reaches stamps that are not selected.
    shaped = read_landing(spark, data_dir, CLIENTS).select(*stage_columns(CLIENTS, RunTime.of("1970-01-01")), *BOOKKEEPING)
    records = shaped.select("clientid", "hash_column", *CLIENT_ATTRIBUTES, *BOOKKEEPING)
    return version_history(records, "clientid").select(
        "clientid", "version_no", "valid_from", "valid_to", "currentflag", "hash_column", "records", *CLIENT_ATTRIBUTES
    )


def employee_employer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timeline for each employee: own state and the employer's state at the time.

    A row ends when the employee or the employer changes. Employer columns are NULL while the
    employee has none or it had not been sent yet."""
    ensure_utc(spark)
    base = new_work_dir(spark, "employer_history")
    records = read_landing(spark, data_dir, EMPLOYEES).select(
        "clientemployeeid", fingerprint(EMPLOYEES.tracked).alias("hash_column"), "clientid", "status", "salarytype", *BOOKKEEPING
    )
    employees = write_and_reload(spark, version_history(records, "clientemployeeid"), f"{base}/employees")
    employers = write_and_reload(spark, clients_history_rebuild(spark, data_dir).select(
        "clientid", "version_no", "valid_from", "valid_to", "client_status", "clienttype", "salaryadvanceaccesslevel"
    ), f"{base}/employers")
    return cut_by_parent(employees, employers, "clientemployeeid", "clientid").select(
        F.col("clientemployeeid").alias("employeeid"), "valid_from", "valid_to", "clientid",
        F.col("status").alias("employee_status"), F.col("salarytype").alias("employee_salarytype"),
        F.col("parent.version_no").alias("client_version_no"), "parent.client_status", "parent.clienttype",
        "parent.salaryadvanceaccesslevel",
    )


def clients_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored client version with the runs that opened and closed it, and its place in the chain.

    The dimension stores no opening time. It is the load stamp of a version never touched again, else
    the closing before it, else the first nightly run that could see a record in that state;
    ``opened_from`` says which. Versions closed together share a number, as do open ones."""
    ensure_utc(spark)
    offset = F.make_dt_interval(hours=F.lit(LOCAL_OFFSET_HOURS))
    key, closed = F.col("clientid"), F.col("closed_run")
    versions = read_dimension(spark, data_dir, CLIENTS).select(
        "id", "clientid", (F.col("expdate") - offset).alias("closed_run"), "operation", "hash_column", "loaddate"
    )

    # Closings of a client in order: how many versions ended before each, and when the last of them did.
    closings = versions.where(key.isNotNull() & closed.isNotNull()).groupBy(key, closed).agg(F.count("*").alias("_ended"))
    rows = in_ranges(closings.withColumn("_own", F.col("_ended")), "clientid", ["closed_run"])
    rows = previous_in_ranges(rows, "clientid", ["closed_run"], ["closed_run"])
    rows = running_in_ranges(rows, "clientid", ["closed_run"], _ended="sum")
    earlier = rows.select(key, closed, (F.col("_ended") - F.col("_own")).alias("_before"), F.col("prev_closed_run").alias("_last"))
    chains = versions.where(key.isNotNull()).groupBy(key).agg(
        F.count("*").alias("_versions"), F.count("closed_run").alias("_before"), F.max("closed_run").alias("_last")
    )
    # An open version follows all closings; the far end of time stands for its own.
    places = earlier.unionByName(chains.select(key, F.lit(FAR).cast("timestamp").alias("closed_run"), "_before", "_last"))
    places = places.join(chains.select(key, "_versions"), "clientid")

    sent = read_landing(spark, data_dir, CLIENTS).where(key.isNotNull()).select(
        key, fingerprint(CLIENTS.tracked, CLIENTS.json_tracked).alias("hash_column"), VISIBLE_AT)
    seen = sent.groupBy("clientid", "hash_column").agg(F.min(VISIBLE_AT).alias("_seen"))
    midnight = F.date_trunc("day", F.col("_seen") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))

    def named(df: DataFrame, *parts: Column) -> DataFrame:
        """``df`` with its join key in one column, NULL without a client."""
        return df.withColumn("_key", F.when(key.isNotNull(), F.struct("clientid", *parts)))

    end = F.coalesce(closed, F.lit(FAR).cast("timestamp")).alias("end")
    placed = skew_safe_left_join(named(versions, end), named(places, end).drop("clientid", "closed_run"), "_key").drop("_key")
    state = F.col("hash_column").alias("state")
    found = skew_safe_left_join(named(placed, state), named(seen, state).select("_key", midnight.alias("_landing")), "_key")

    def in_time(opened: Column) -> Column:
        return F.when(closed.isNull() | (opened < closed), opened)

    inserted = in_time(F.when(F.col("operation") == "insert", F.col("loaddate").cast("timestamp") - offset))
    previous, landing = in_time(F.col("_last")), in_time(F.col("_landing"))
    return found.select(
        "id", "clientid",
        (1 + F.coalesce("_before", F.lit(0))).cast("long").alias("version_no"),
        F.coalesce("_versions", F.lit(1)).cast("long").alias("versions"),
        F.coalesce(inserted, previous, landing).alias("opened_run"),
        F.when(inserted.isNotNull(), "insert").when(previous.isNotNull(), "previous").when(landing.isNotNull(), "landing").alias("opened_from"),
        "closed_run", "operation", "hash_column",
    )
