"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; a component is named by its smallest id.

    Two steps alternate until nothing changes: every id's larger neighbours are
    linked to its smallest neighbour, then every id and its smaller neighbours are.
    Each shortens all paths at once, so the number of rounds grows with the
    logarithm of the longest path. Minima are pre-aggregated and joined back, so
    that an id with very many links is spread over tasks. Every round is written
    to the shared folder, which cuts the lineage. Links of an id to itself, NULL
    ends and repeated links make no difference.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    )
    state = None
    while True:
        edges = materialize(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        was, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if state == was:
            break
    roots = edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each id's larger (or smaller) neighbours to the smallest of it and its neighbours.

    ``edges`` holds ``(v, u)`` with u < v, and so does the result.
    """
    down = edges.select(F.col("v").alias("id"), F.col("u").alias("other"))
    if larger:
        around = down.unionByName(edges.select(F.col("u").alias("id"), F.col("v").alias("other")))
        moved = around.filter("other > id")
    else:
        around = moved = down
    smallest = around.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("u"))
    found = moved.join(smallest, "id").select(F.col("other").alias("v"), "u")
    if not larger:
        found = found.unionByName(smallest.select(F.col("id").alias("v"), "u"))
    return found.filter("u < v").distinct()
