"""Trading network: which sites are reachable from the collected ones.

Two sites are adjacent when they appear together on one manifest line.
Reachability is a breadth-first search in rounds: each round joins the
frontier to the edge table and removes sites already reached.  The edge
table is distinct pairs, so a hot site contributes one edge per partner,
not one per line; it is stored once, dealt out and sorted by source site, so
a round moves its frontier and not the edges.  As edges lead both ways, a
site next to the frontier was reached in the last two rounds or not at all.
Each round's new sites are stored by a reliable checkpoint (the session's
checkpoint folder), so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import clean_text

PARTY_SITES = ("gen_site", "car_site", "rec_site")


def site_edges(lines: DataFrame) -> DataFrame:
    """Distinct (src, dst) site pairs of every manifest line, both directions."""
    sites = F.filter(
        F.array_distinct(F.array(*[clean_text(c) for c in PARTY_SITES])), lambda s: s != ""
    )
    per_line = lines.select(sites.alias("s")).filter(F.size("s") > 1)
    # At most three sites per line, so at most six directed pairs.
    pairs = per_line.select(F.explode("s").alias("src"), "s").select(
        "src", F.explode(F.filter("s", lambda d: d != F.col("src"))).alias("dst")
    )
    return pairs.distinct()


def stored_by(rows: DataFrame, column: str) -> DataFrame:
    """The rows checkpointed in order of a column, so that joins on it neither shuffle nor sort them.

    Spark forgets how rows were dealt out when it plans a query adaptively,
    so this is switched off while they are stored."""
    conf, name = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive, parts = conf.get(name), int(conf.get("spark.sql.shuffle.partitions"))
    conf.set(name, "false")
    try:
        return rows.repartition(parts, column).sortWithinPartitions(column).checkpoint()
    finally:
        conf.set(name, adaptive)


def reach(edges: DataFrame, seeds: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(site, round) for every site reachable from the seeds (round 0).

    `edges` (src, dst) must lead both ways, as `site_edges` gives them.  Each
    loop step is one round of the search; the loop ends when a round adds no
    site or after `max_rounds` rounds."""
    edges = stored_by(edges, "src")
    rounds = [seeds.select("site").distinct().withColumn("round", F.lit(0)).checkpoint()]
    while max_rounds is None or len(rounds) <= max_rounds:
        near = rounds[-1].select(F.col("site").alias("src")).join(edges, "src").select(F.col("dst").alias("site")).distinct()
        for reached in rounds[-2:]:
            near = near.join(reached.select("site"), "site", "left_anti")
        new = near.withColumn("round", F.lit(len(rounds))).checkpoint()
        if new.isEmpty():
            break
        rounds.append(new)
    return reduce(DataFrame.unionByName, rounds)
