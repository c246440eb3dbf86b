"""Spark jobs against independent DuckDB SQL over the same Parquet tables."""

import os

import pytest

from slaclock import jobs
from slaclock.operators.reference_sql import SQL_BY_QUERY
from tests.helpers import duck_rows, norm

NESTED_KEYS = {"dedupe_issue_records": ["source_file", "record_no"],
               "merge_issue_versions": ["source_file", "record_no"]}


def _tables(folder):
    return {t: os.path.join(folder, f"{t}.parquet") for t in ("issue_records", "holiday_feed", "export_docs")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_job_matches_sql(spark, folder, name):
    sf01 = folder
    df = getattr(jobs, name)(spark, sf01)
    keys = NESTED_KEYS.get(name)
    if keys:
        got = norm(df.select(*keys).collect())
        want = norm(duck_rows(f"SELECT {', '.join(keys)} FROM ({SQL_BY_QUERY[name]})", _tables(sf01)))
    else:
        got = norm(df.collect())
        want = norm(duck_rows(SQL_BY_QUERY[name], _tables(sf01)))
    assert len(got) == len(want)
    assert got == want
