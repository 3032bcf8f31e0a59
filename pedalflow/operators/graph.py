"""Graph algorithms over the station-to-station trip graph, as DataFrame iterations.

Each iteration is a join of the edge table with the current node values and
a grouped aggregate; the node table is cut from its lineage with
``checkpoint()`` (written to the shared checkpoint folder) so plans stay
short and a lost executor recomputes one iteration, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.config import ensure_rdd_checkpoint_dir, sized_broadcast


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             per_job: int = 10) -> DataFrame:
    """PageRank with dangling mass spread evenly over all nodes.

    ``edges`` holds (src, dst, weight). The ranks solve
    rank(v) = (1-d)/N + d * (sum over u of rank(u) w(u,v)/W(u) + dangling/N),
    where dangling is the rank held by nodes without outgoing weight.

    Both the teleport and the dangling terms add the same amount to every
    node, so the ranks are proportional to the solution y of the linear
    system y = d * P^T y + 1/N, which needs no global sum per iteration. y is
    found by fixed-point iteration, ``per_job`` iterations to a job, then
    normalised to sum 1 once. Iteration stops when one step changes no value
    by more than ``tol`` relative (the remaining error is about d/(1-d)
    times that). Each step shrinks the error by the damping factor, so the
    loop always ends. Without any edge there are no ranks.
    """
    spark = edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    nodes = _cut(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
                 .distinct())
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    # A zero-weight link from every node to itself makes the aggregate emit
    # every node, so one join and one aggregate make an iteration.
    links = _cut(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
                 .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                           F.lit(0.0).alias("p"))))
    y = nodes.withColumn("y", F.lit(1.0 / n))

    def step(cur: DataFrame) -> DataFrame:
        side = sized_broadcast(cur.select(F.col("node").alias("src"), "y"), nodes)
        return (links.join(side, "src").groupBy(F.col("dst").alias("node"))
                .agg((F.lit(1.0 / n) + F.lit(damping) * F.sum(F.col("y") * F.col("p"))).alias("y")))

    y = _cut(y)
    while True:
        for _ in range(per_job - 1):
            y = step(y)
        before = _cut(y)
        after = _cut(step(before))
        change = (after.join(before.withColumnRenamed("y", "_prev"), "node")
                  .agg(F.max(F.abs(F.col("y") - F.col("_prev")) / F.col("y"))).first()[0])
        y = after
        if change is None or change < tol:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id in its connected component.

    ``edges`` (a, b) are undirected; rows with a null end are ignored. The
    links are contracted by alternating star steps: each node first hands its
    larger neighbours to the smallest node it sees, then its smaller ones. A
    long chain shrinks geometrically, so the number of steps follows the
    logarithm of the component size, not its diameter. The loop ends when a
    step changes no link; there is no limit on the steps.
    """
    ensure_rdd_checkpoint_dir(nodes.sparkSession)

    def tidy(links: DataFrame) -> tuple[DataFrame, tuple]:
        """Distinct links from a larger to a smaller node, and what identifies the set."""
        links = _cut(links.where(F.col("node") != F.col("label")).distinct())
        return links, tuple(links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first())

    links, state = tidy(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
                        .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    while state[0]:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.first("node")).alias("_least"))
        large = (both.where(F.col("label") > F.col("node")).join(least, "node")
                 .select(F.col("label").alias("node"), F.col("_least").alias("label"))
                 .where(F.col("node") != F.col("label")).distinct())
        least = large.groupBy("node").agg(F.min("label").alias("_least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct(F.col("label").alias("node"), F.col("_least").alias("label")),
                              F.struct(F.col("node"), F.col("_least").alias("label")))).alias("_link")).select("_link.*")
        links, new = tidy(small)
        if new == state:
            break
        state = new
    return (nodes.join(links, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
