"""Connected components of long paths, hubs and loose ends."""

from slaclock.operators.components import connected_components
from slaclock.operators.identity import analyst_identity_groups


def test_long_path_hub_and_self_links(spark):
    path = [(i, i + 1) for i in range(3_000)]
    hub = [(10_000, i) for i in range(5_000, 5_400)]
    links = spark.createDataFrame(path[::-1] + hub + [(7, 7), (20_000, 20_000), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(3_001)} | {i: 5_000 for i in [*range(5_000, 5_400), 10_000]}
    assert connected_components(links.limit(0)).collect() == []


def test_a_chain_of_shared_emails_is_one_person(spark):
    rows = [([(f"u{i:05}", "x", f"m{i}@x"), (f"u{i:05}", "x", f" M{i + 1}@x")],) for i in range(1_500)] + [([("alone", None, None)],)]
    records = spark.createDataFrame(rows, "assignee array<struct<id:string,name:string,email:string>>")
    got = {r.assignee_id: (r.group_id, r.group_size) for r in analyst_identity_groups(records).collect()}
    assert got.pop("alone") == ("alone", 1)
    assert len(got) == 1_500 and set(got.values()) == {("u00000", 1_500)}
