"""Connected components on shapes that spread labels slowly."""

from ledgerwatch.operators.components import connected_components


def test_a_long_chain_and_a_star_of_small_ids(spark):
    chain = [(i, i + 1) for i in range(100, 280)]
    star = [(i, 99) for i in range(1, 40)]
    edges = spark.createDataFrame(chain + star + [(500, 500), (None, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 281)} | {i: 1 for i in [*range(1, 40), 99]} | {500: 500}
    assert found == want
