from lakeforge.operators.components import connected_components


def test_components_match_a_search(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 9), (5, 5), (None, 2), (9, 7), (7, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    want = {i: 100 for i in range(100, 161)} | {3: 3, 7: 3, 9: 3}
    assert {r.id: r.component for r in found.collect()} == want
