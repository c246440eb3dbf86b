"""People behind analyst ids: ids linked by shared emails, their directory, and the erasure of one person's data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaclock.operators.components import connected_components
from slaclock.operators.versions import dedupe_issue_records

#: More accounts than one person can have: beyond it, a shared mailbox has linked different people.
MOST_ACCOUNTS = 10_000
#: Landed records that one task compares to find repeated ones, so that its memory does not grow with the table.
RECORDS_PER_TASK = 250_000


def analyst_identity_groups(records: DataFrame) -> DataFrame:
    """(assignee_id, group_id, group_size) for every analyst id; the group is named by its least id.

    Every id of an email is linked with the email's least id, which joins the same ids as all pairs would.
    """
    analysts = records.select(F.explode("assignee").alias("a")).select(
        F.col("a.id").alias("aid"), F.lower(F.trim(F.col("a.email"))).alias("email")).where("aid is not null").distinct()
    mailed = analysts.where("email is not null")
    first = mailed.groupBy("email").agg(F.min("aid").alias("b"))
    groups = connected_components(mailed.join(first, "email").select(F.col("aid").alias("a"), "b"))
    ids = analysts.select("aid").distinct()
    labels = ids.join(groups.withColumnRenamed("node", "aid"), "aid", "left").select(
        "aid", F.coalesce("component", "aid").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("aid").alias("assignee_id"), F.col("label").alias("group_id"), "group_size")


def _plain(email: Column) -> Column:
    return F.lower(F.trim(email))


def analyst_directory(records: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per person: most frequent name and email, all ids, and when records first and last named them.

    ``groups`` are the ``analyst_identity_groups`` of ``records``. Elements without an id belong to the person who has their email.
    Of equally frequent texts the smallest counts.
    """
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, records.count() // RECORDS_PER_TASK + 1)
    landed = records.select("source_file", "record_no", "exported_at", "assignee").repartition(tasks, "source_file", "record_no")
    elements = dedupe_issue_records(landed).select("exported_at", F.explode("assignee").alias("a"))
    kinds = elements.groupBy(F.col("a.id").alias("assignee_id"), _plain(F.col("a.email")).alias("email"), F.col("a.name").alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.min("exported_at").alias("first"), F.max("exported_at").alias("last")).persist()
    named = kinds.where("assignee_id is not null").join(groups.select("assignee_id", F.col("group_id").alias("person_id")), "assignee_id")
    owners = named.where("email is not null").select("email", "person_id").distinct()
    rows = named.unionByName(kinds.where("assignee_id is null").join(owners, "email"))
    usual = lambda column: rows.where(F.col(column).isNotNull()).groupBy("person_id", column).agg(F.sum("n").alias("n")).groupBy("person_id").agg(
        F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias(column))
    people = rows.groupBy("person_id").agg(
        F.array_sort(F.collect_set("assignee_id")).alias("ids"), F.min("first").alias("first_seen_at"), F.max("last").alias("last_seen_at"))
    return people.join(usual("name"), "person_id", "left").join(usual("email"), "person_id", "left").select(
        "person_id", "name", "email", "ids", "first_seen_at", "last_seen_at")


def accounts_of(records: DataFrame, groups: DataFrame, ids: list[str]) -> tuple[list[str], list[str]]:
    """(ids, emails) of the people who own ``ids``, found through the ``analyst_identity_groups`` of ``records``.

    Raises ValueError if they are more than ``MOST_ACCOUNTS``.
    """
    people = groups.where(F.col("assignee_id").isin(ids)).select("group_id").distinct()
    linked = groups.join(people, "group_id", "left_semi").select("assignee_id")
    elements = records.select(F.explode("assignee").alias("a")).select(F.col("a.id").alias("assignee_id"), _plain(F.col("a.email")).alias("email"))
    found = elements.join(linked, "assignee_id", "left_semi").distinct().limit(MOST_ACCOUNTS + 1).collect()
    if len(found) > MOST_ACCOUNTS:
        raise ValueError(f"over {MOST_ACCOUNTS} accounts are linked with {ids}: check which shared email links them")
    return sorted({*ids, *(r.assignee_id for r in found)}), sorted({r.email for r in found if r.email is not None})


def erase_person(records: DataFrame, ids: list[str], emails: list[str]) -> DataFrame:
    """``records`` where assignees and reporters with one of these accounts keep their place, but no id, name or email."""
    nothing = lambda *names: F.struct(*(F.lit(None).cast("string").alias(n) for n in names))
    erased = lambda a: F.when(a["id"].isin(ids) | _plain(a["email"]).isin(emails), nothing("id", "name", "email")).otherwise(a)
    reporter = F.col("fields.reporter")
    kept = F.when(reporter["id"].isin(ids), nothing("id", "name")).otherwise(reporter)
    return records.withColumns({"assignee": F.transform("assignee", erased), "fields": F.col("fields").withField("reporter", kept)})
