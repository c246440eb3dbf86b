"""The directory of people, erasure, the forecast and the daily run; rows and persons are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slaclock import jobs
from slaclock.operators import forecast, identity
from slaclock.plans import snapshots
from slaclock.schemas import ISSUE_RECORD, SILVER_COLUMNS


def record(number, **values):
    when = dt.datetime(2025, 2, 1) + dt.timedelta(days=number)
    return dict.fromkeys(ISSUE_RECORD.fieldNames()) | {
        "id": f"A-{number}", "source_file": "f", "record_no": number, "exported_at": when, "ingested_at": when} | values


@pytest.fixture(scope="module")
def people(spark):
    reporter = lambda i: (None, "text by u1", None, (i, "Ann"), None, None)
    rows = [record(0, assignee=[("u1", "Ann", "ann@x"), ("u3", "Cy", None), None], fields=reporter("old1")),
            record(1, assignee=[("old1", "ANN", " Ann@X "), (None, "Ann", "ANN@x")], fields=reporter("u3")),
            record(2, assignee=[("u1", None, "a2@x"), (None, "stray", "no@x"), (None, None, None)]), record(3, assignee=[])]
    return spark.createDataFrame([rows[0], *rows], ISSUE_RECORD)


def test_directory(people):
    got = {r.person_id: r[1:4] for r in identity.analyst_directory(people, identity.analyst_identity_groups(people)).collect()}
    assert got == {"old1": ("Ann", "ann@x", ["old1", "u1"]), "u3": ("Cy", None, ["u3"])}


def test_erasure(people):
    groups = identity.analyst_identity_groups(people)
    accounts = identity.accounts_of(people, groups, ["u1"])
    assert accounts == (["old1", "u1"], ["a2@x", "ann@x"])
    erased = identity.erase_person(people, *accounts)
    assert erased.schema.simpleString() == people.schema.simpleString()
    rows = sorted(erased.collect(), key=lambda r: r.record_no)
    gone = (None, None, None)
    assert len(rows) == 5 and rows[0] == rows[1]
    assert [r.assignee for r in rows[1:]] == [[gone, ("u3", "Cy", None), None], [gone, gone], [gone, (None, "stray", "no@x"), gone], []]
    assert rows[1].fields.reporter == (None, None) and rows[2].fields.reporter == ("u3", "Ann")
    assert rows[1].fields.summary == "text by u1" and rows[3].fields is None
    nobody = identity.accounts_of(people, groups, ["nobody"])
    assert Counter(map(repr, identity.erase_person(people, *nobody).collect())) == Counter(map(repr, people.collect()))


def test_forecast_beats_last_year_and_ignores_the_future(spark, data_root):
    first = dt.date(2026, 9, 7)
    records = spark.read.parquet(f"{data_root}/sf0.01/issue_records.parquet")
    opened = forecast.opened_issues(records).persist()
    week = F.date_trunc("week", "opened_at").cast("date")
    counts = {(r.project, r.w): r["count"] for r in opened.groupBy("project", week.alias("w")).count().collect()}
    got = forecast.weekly_issue_forecast(opened, first, 12).collect()
    real = [counts.get((r.project, r.week_start), 0) for r in got]
    year_ago = [counts.get((r.project, r.week_start - dt.timedelta(weeks=52)), 0) for r in got]
    error = lambda guess: sum((a - b) ** 2 for a, b in zip(guess, real, strict=True))
    assert error([r.expected_issues for r in got]) < error(year_ago)
    assert sorted(got) == sorted(forecast.weekly_issue_forecast(opened.where(F.col("opened_at") < F.lit(first)), first, 12).collect())
    assert len(got) == 12 * len({p for p, w in counts if w < first})


def test_daily_run_in_parts_and_after_a_stop(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/odd"
    records = spark.read.parquet(f"{folder}/issue_records.parquet")
    middle = records.selectExpr("percentile_approx(ingested_at, 0.6)").first()[0].date()
    clock = jobs._clock(spark, folder)
    early = records.where(F.to_date("ingested_at") <= F.lit(middle))
    from slaclock.operators import sla
    from slaclock.plans.daily import run_sla_daily
    whole = Counter(map(tuple, jobs.run_sla_daily(spark, folder, f"{scratch}/whole").collect()))

    def total(changes, until=None):
        out = Counter()
        for row in changes:
            if until is None or row[0] <= until:
                out[row[1:-1]] += row[-1]
        return +out if min(out.values()) >= 0 else None

    gold = lambda rows: Counter(map(tuple, sla.build_gold(sla.build_silver(jobs.current_for_silver(rows), clock)).select(*SILVER_COLUMNS).collect()))
    assert total(whole) == gold(records)
    assert total(whole, middle) == gold(early)

    run_sla_daily(spark, early, clock, f"{scratch}/parts")
    with monkeypatch.context() as stopped:
        stopped.setattr(snapshots, "commit_state", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run_sla_daily(spark, records, clock, f"{scratch}/parts")
    for _ in range(2):
        assert Counter(map(tuple, run_sla_daily(spark, records, clock, f"{scratch}/parts").collect())) == whole
    stored = spark.read.parquet(f"{snapshots.states(spark, f'{scratch}/parts')[-1]}/gold")
    assert Counter(map(tuple, stored.collect())) == gold(records)


def test_directory_spreads_records_over_tasks_by_their_number(people, monkeypatch):
    """Made-up limit of one record a task: repeated rows still count once."""
    groups = identity.analyst_identity_groups(people)
    want = sorted(map(str, identity.analyst_directory(people, groups).collect()))
    monkeypatch.setattr(identity, "RECORDS_PER_TASK", 1)
    assert sorted(map(str, identity.analyst_directory(people, groups).collect())) == want
