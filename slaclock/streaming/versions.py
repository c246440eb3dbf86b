"""Streaming version resolution: which arriving record becomes an issue's current version.

Records are keyed by issue id; a record with a null id is its own key
(source_file, record_no).  A record becomes current only when its version
(exported_at, source_file, record_no) is greater than the current one, so late
files are applied whenever they land, older versions arriving later change
nothing, and repeats change nothing.  All state lives in Spark's state store.
No watermark is used: the state is the
current-issue table itself and must not forget issues (use the RocksDB state
store provider at scale).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEY_COLUMNS = ["id", "_nk_file", "_nk_no"]
VERSION_COLUMNS = ["exported_at", "source_file", "record_no"]


def with_issue_key(df: DataFrame) -> DataFrame:
    """Add the grouping key: the id, or (source_file, record_no) when the id is null."""
    return (df.withColumn("_nk_file", F.when(F.col("id").isNull(), F.col("source_file")))
              .withColumn("_nk_no", F.when(F.col("id").isNull(), F.col("record_no"))))


# -- version changes: native streaming aggregation ------------------------------------

def version_changes(records: DataFrame) -> DataFrame:
    """Stream of current versions of the keys touched by each micro-batch.

    A streaming ``max_by`` aggregation keyed by issue: its state (in the state
    store, checkpointed) is the current version of every key, and in update
    mode each batch emits the current record of every key it touched.  A key
    touched only by an older or repeated record re-emits its unchanged current
    version, which readers treat as a no-op.
    """
    keyed = with_issue_key(records)
    packed = F.struct(*[F.col(c) for c in records.columns])
    return (keyed.groupBy(*KEY_COLUMNS)
            .agg(F.max_by(packed, F.struct(*VERSION_COLUMNS)).alias("_r"))
            .select("_r.*"))


# -- Gold contributions with retraction -----------------------------------------------------

VERSION = ["exported", "file", "number"]
DELTA_COLUMNS = ["rows", "ids", "met", "failed", "sum_h"]


def replaced_contributions(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Signed changes to the group totals (grp and ``DELTA_COLUMNS``) that newer issue versions bring about.

    Both tables hold key, ``VERSION``, grp and ``DELTA_COLUMNS``; ``arrived`` has one row per issue. An issue whose arrived version is not newer
    than the newest one in ``stored`` changes nothing.
    """
    version = lambda: F.struct(*VERSION)
    part = lambda sign: F.struct("grp", *[(F.col(c) * sign).alias(c) for c in DELTA_COLUMNS])
    known = (stored.join(arrived.select("key"), "key", "left_semi").groupBy("key")
             .agg(F.max(version()).alias("known"), F.max_by(part(-1), version()).alias("taken")))
    newer = arrived.select("key", version().alias("version"), part(1).alias("added")).join(known, "key", "left").where("known is null or version > known")
    return newer.select(F.explode(F.array("added", "taken")).alias("change")).where("change is not null").select("change.*")


# -- the same for one issue at a time, with its contribution in keyed state -----------------

CONTRIBUTION = "grp string, " + ", ".join(f"{c} long" for c in DELTA_COLUMNS)
KNOWN = f"exported long, file string, number long, {CONTRIBUTION}"


def _replaced(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What an issue's newest version adds to its group and what the one before takes away; nothing if no newer one came."""
    # Plain lists: an issue has few rows, for which pandas operations take far longer.
    rows = [row for frame in frames for row in zip(*(frame[c].tolist() for c in ["exported", "file", "number", "pos", "grp", *DELTA_COLUMNS]))]
    version = max(row[:3] for row in rows)
    known = state.get if state.exists else None
    if known and version <= tuple(known[:3]):
        return
    # A record that landed twice counts once; all periods of a version lie in one group.
    current = {row[3]: row[4:] for row in rows if row[:3] == version}.values()
    added = (next(iter(current))[0], *(sum(column) for column in list(zip(*current))[1:]))
    state.update((*version, *added))
    changes = [added] if known is None else [added, (known[3], *(-x for x in known[4:]))]
    yield pd.DataFrame(changes, columns=["grp", *DELTA_COLUMNS])


def contribution_changes(entries: DataFrame) -> DataFrame:
    """Stream of signed changes to the group totals (grp and ``DELTA_COLUMNS``), in update mode.

    ``entries`` holds one row per work period of every arriving record (a record without periods gives one of zeros): key, exported,
    file and number (its version), pos, grp and ``DELTA_COLUMNS``. The state of an issue is its current version's contribution,
    however many versions there were.
    """
    return entries.groupBy("key").applyInPandasWithState(_replaced, CONTRIBUTION, KNOWN, "update", GroupStateTimeout.NoTimeout)
