"""Connected components on made-up graphs, long chains included."""

from dimforge.operators.graph import connected_components
from dimforge.plans.load import with_separate_ids


def test_a_chain_of_500_links_is_one_component(spark):
    edges = [(i, i + 1) for i in range(500)] + [(1000, 1001), (1001, 1000), (7, 7), (None, 3)]
    found = dict(connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(501)} | {1000: 1000, 1001: 1000}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).collect() == []


def test_copies_of_a_new_version_get_ids_of_their_own(spark):
    new = spark.createDataFrame([("x", "K"), ("x", "K"), ("y", "L")], "id string, clientid string")
    ids = sorted(r["id"] for r in with_separate_ids(new).collect())
    assert len(set(ids)) == 3 and {"x", "y"} < set(ids)
    assert ids == sorted(r["id"] for r in with_separate_ids(new.coalesce(1)).collect())
