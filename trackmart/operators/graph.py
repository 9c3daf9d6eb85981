"""Graph algorithms built on iterative joins. Neighbours are only ever aggregated, so node degree is unbounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from trackmart.operators.joins import lookup_join, shuffled_join
from trackmart.storage import materialize, materialize_measured

_HUB_NODE_ID = -1
_ITERATIONS_PER_CHECKPOINT = 7


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node reachable via `edges`) and the component's `size`.

    `edges` has columns `a` and `b`. Uses randomised contraction: each iteration merges every node into the neighbour
    with the lowest hash, reseeding the hash each time. The graph shrinks by a constant factor on average, so even a
    chain takes a logarithmic number of iterations.
    """
    label_mappings = []
    while True:
        normalized_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(normalized_edges.distinct())
        if edges.isEmpty():
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        label_sql = f"min(struct(xxhash64({len(label_mappings)}, neighbour), neighbour)).neighbour AS label"
        label_mappings.append(
            materialize(neighbours.groupBy("node").agg(expr(label_sql)))
        )
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, label_mappings[-1])

    labels = nodes.selectExpr("node", "node AS label")
    if label_mappings:
        # Compose the mappings in reverse order so that most joins are between small tables.
        final_mapping = label_mappings.pop()
        for mapping in reversed(label_mappings):
            final_mapping = _relabel(mapping, "label", final_mapping)
        labels = materialize(_relabel(labels, "label", final_mapping))
    components = labels.groupBy("label").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return shuffled_join(labels, components, ["label"], "inner").drop("label")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "label AS _new")
    return (
        shuffled_join(df, mapping, [column])
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def detect_communities(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each `node` a community `label` using label propagation, so that densely connected nodes share a label.

    `edges` has columns `node`, `neighbour` and `weight`, and must contain each edge in both directions.
    """
    edges = materialize(edges)
    labels = select_label_by_modularity(edges.withColumnRenamed("neighbour", "label"))
    for _ in range(iterations - 1):
        labels = select_label_by_modularity(
            lookup_join(
                edges, labels.toDF("neighbour", "label"), ["neighbour"], "inner"
            )
        )
    return labels


def select_label_by_modularity(votes: DataFrame) -> DataFrame:
    """Select the `label` with the highest modularity gain for each `node`.

    The gain is the summed `weight` minus the weight expected by chance. A simple majority vote would let the most
    common label absorb all others.
    """
    weights = votes.groupBy("node", "label").agg(F.sum("weight").alias("weight"))
    weights, metrics = materialize_measured(weights, total=F.sum("weight"))
    with_totals = weights
    for key in ("node", "label"):
        totals = weights.groupBy(key).agg(F.sum("weight").alias(f"{key}_weight"))
        with_totals = lookup_join(with_totals, totals, [key], "inner")
    gain_sql = f"weight - node_weight * (label_weight / {metrics['total'] or 1})"
    return with_totals.groupBy("node").agg(
        expr(f"max(struct({gain_sql}, label)).label AS label")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` (a non-negative bigint), starting from a uniform distribution.

    `edges` has columns `node`, `target` and `weight`. Every node needs a row. A dangling node (one with no outgoing
    edges) has a null target and distributes its score across all nodes.

    Summing the score that all nodes receive equally would take a separate action per iteration. Instead, a virtual hub
    node holds that amount and is updated through the edges into dangling nodes. Each iteration is then one join and
    one aggregation, and several iterations run as a single plan that shuffles the edges once.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("node").agg(
        expr("sum(weight) FILTER (WHERE target IS NOT NULL) AS leaving")
    )
    nodes, metrics = materialize_measured(out_weights, count=count("*"))
    num_nodes = max(metrics["count"], 1)

    out_edges = lookup_join(
        edges.filter("target IS NOT NULL"), nodes, ["node"], "inner"
    )
    transitions = out_edges.selectExpr(
        "node", "target", f"{damping}D * weight / leaving AS share"
    )
    transitions = transitions.union(nodes.selectExpr(f"{_HUB_NODE_ID}L", "node", "1D"))
    dangling_nodes = nodes.filter("leaving IS NULL").selectExpr("node AS target")
    hub_in_edges = lookup_join(
        transitions, dangling_nodes, ["target"], "left_semi"
    ).groupBy("node")
    hub_in_edges = hub_in_edges.agg(
        expr(f"{_HUB_NODE_ID}L"), expr(f"sum(share) * {damping}D / {num_nodes}")
    )
    hub = edges.sparkSession.range(_HUB_NODE_ID, _HUB_NODE_ID + 1, numPartitions=1)
    transitions = materialize(
        transitions.union(hub_in_edges).union(hub.selectExpr("id", "id", "0D"))
    )

    # Seed only the hub; one extra step then gives every node its uniform initial score.
    scores = hub.selectExpr("id AS node", f"1D / {num_nodes} AS score")
    new_score = expr(
        f"sum(score * share) + if(target = {_HUB_NODE_ID}, (1 - {damping}D) / {num_nodes}, 0)"
    )
    for step in range(1, iterations + 2):
        contributions = lookup_join(
            transitions, scores.hint("shuffle_hash"), ["node"], "inner"
        )
        scores = contributions.groupBy("target").agg(new_score).toDF("node", "score")
        if step % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.filter(f"node != {_HUB_NODE_ID}")
