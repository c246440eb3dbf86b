"""The daily run: newly landed records change Gold, and each day's changes go on to downstream systems.

Records come in batches, one per UTC date of landing. A run takes in all batches later than the last one it knows. It finds the
versions that became current or were replaced, scores only those, and keeps for each batch which Gold rows came and went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaclock.operators import sla
from slaclock.operators.calendar import BusinessClock
from slaclock.operators.versions import VERSION_KEY
from slaclock.plans import sinks, snapshots
from slaclock.plans.batch import write_reports
from slaclock.schemas import SILVER_COLUMNS

VERSION_COLUMNS = ["id", "issue_type", "status", "priority", "assignee", "timestamps", *VERSION_KEY]


def current_periods(rows: DataFrame) -> DataFrame:
    """The versions in ``rows`` that were ever current, each with the batch that brought it and the one that replaced it.

    ``batch_date`` is null for versions that were current before. Records without an id are issues of their own.
    """
    unnamed = F.col("id").isNull()
    keyed = rows.withColumns({"file_key": F.when(unnamed, F.col("source_file")), "number_key": F.when(unnamed, F.col("record_no"))})
    key = ["id", "file_key", "number_key"]
    newest = keyed.groupBy(*key, "batch_date").agg(
        F.max_by(F.struct(*(c for c in VERSION_COLUMNS if c != "id")), F.struct(*VERSION_KEY)).alias("v")).select(*key, "batch_date", "v.*")
    by_issue = Window.partitionBy(*key).orderBy("batch_date")
    best = F.max(F.struct(*VERSION_KEY)).over(by_issue.rowsBetween(Window.unboundedPreceding, -1))
    return (newest.withColumn("best", best).where(F.col("best").isNull() | (F.struct(*VERSION_KEY) > F.col("best")))
            .withColumn("replaced_on", F.lead("batch_date").over(by_issue))
            .select(*VERSION_COLUMNS, "batch_date", "replaced_on"))


def gold_changes(periods: DataFrame, clock: BusinessClock) -> DataFrame:
    """Per batch and distinct Gold row: copies after the batch minus copies before it, where that is not 0."""
    rows = sla.build_gold(sla.build_silver(periods, clock, carry=("batch_date", "replaced_on")))
    move = lambda date, copies: F.struct(F.col(date).alias("batch_date"), F.lit(copies).cast("long").alias("copies"))
    moves = rows.select(*SILVER_COLUMNS, F.explode(F.array(move("batch_date", 1), move("replaced_on", -1))).alias("m"))
    return moves.where("m.batch_date is not null").groupBy(F.col("m.batch_date").alias("batch_date"), *SILVER_COLUMNS).agg(
        F.sum("m.copies").alias("copies_change")).where("copies_change <> 0")


def run_sla_daily(spark: SparkSession, records: DataFrame, clock: BusinessClock, out: str) -> DataFrame:
    """Take in the batches of ``records`` that ``out`` does not hold yet; return the changes of all batches so far.

    A state below ``out`` holds the current issues, Gold and the changes of its run, and counts only once it is complete: a run that was
    stopped is done again without loss or doubling. Both CSV reports are written last, also by a run without new batches. A date must
    have landed in full before a run takes it in.
    """
    states = snapshots.states(spark, out)
    batches = records.select(*VERSION_COLUMNS, F.to_date("ingested_at").alias("batch_date"))
    if states:
        before = spark.read.parquet(f"{states[-1]}/periods").where("replaced_on is null")
        batches = batches.where(F.col("batch_date") > before.agg(F.max("taken_until")).first()[0])
    last = batches.agg(F.max("batch_date")).first()[0]
    if last is not None:
        if states:
            batches = batches.unionByName(before.select(*VERSION_COLUMNS, F.lit(None).cast("date").alias("batch_date")))
        state = snapshots.new_state(out)
        periods = sinks.write_parquet(current_periods(batches).withColumn("taken_until", F.lit(last)), f"{state}/periods")
        sinks.write_parquet(gold_changes(periods, clock), f"{state}/changes")
        sinks.write_parquet(sla.build_gold(sla.build_silver(periods.where("replaced_on is null"), clock)), f"{state}/gold")
        snapshots.commit_state(spark, out, state)
        states.append(state)
    if not states:
        return gold_changes(current_periods(batches), clock)
    write_reports(spark.read.parquet(f"{states[-1]}/gold"), f"{out}/avg_sla_by_analyst", f"{out}/avg_sla_by_issue_type")
    return spark.read.parquet(*(f"{state}/changes" for state in states))
