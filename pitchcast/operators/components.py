"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.selection import explode_match_sides
from pitchcast.operators.skew import lookup_join, salted_join
from pitchcast.runtime import Snapshot, materialize, scratch_scope, snapshot


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its component `label`, given undirected edges between nodes `a` and `b`.

    Each iteration merges every node into the node with the smallest hash among itself and its neighbours, then drops
    self-loops. Reseeding the hash shrinks any graph by a constant fraction, so even a long chain needs only a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    with scratch_scope() as retain:
        merges, _ = contract_graph(_deduplicate_edges(edges).rows)
        *earlier_merges, last_merge = map(retain, merges)
    return propagate_labels(
        earlier_merges, last_merge.rows, last_merge.metrics["nodes"]
    )


def contract_graph(edges: DataFrame, until: int = 0) -> tuple[list[Snapshot], Snapshot]:
    """Contract the graph as in `find_connected_components`, at least once, until at most `until` edges remain.

    Returns each iteration's `node` to `label` mapping and the remaining edges. `edges` is scanned several times.
    """
    merges, remaining = [], None
    while remaining is None or remaining.metrics["links"] > until:
        merges.append(
            snapshot(_merge_neighbours(edges, seed=len(merges)), nodes=F.count("*"))
        )
        previous = remaining
        remaining = _contract_edges(edges, merges[-1].rows, merges[-1].metrics["nodes"])
        edges = remaining.rows
        if previous is not None:
            previous.folder.discard()
    return merges, remaining


def propagate_labels(
    merges: list[Snapshot], labels: DataFrame, max_nodes: int
) -> DataFrame:
    """Propagate the `labels` of the nodes left after `merges` (at most `max_nodes`) back to the original nodes."""
    for merge in reversed(merges):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        joined = lookup_join(
            merge.rows, final_labels, max_nodes, ["label"], ["node"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
        max_nodes = merge.metrics["nodes"]
    return labels


def find_bounded_clusters(
    edges: DataFrame, nodes: DataFrame, max_size: int
) -> DataFrame:
    """Group connected nodes into clusters of total size at most `max_size`, returning `node` and a `cluster` hash.

    `nodes` has the columns `node` and `size`; edges to other nodes are ignored. The graph is contracted as in
    `find_connected_components`, but merges that would exceed `max_size` are rejected. A component within the limit
    becomes one cluster, and a larger one is split into neighbourhoods. Nodes that are never merged may be omitted.
    """
    eligible_nodes = snapshot(nodes.filter(f"size <= {max_size}"), nodes=F.count("*"))
    merges, nodes = [], eligible_nodes.rows
    remaining = _contract_edges(
        edges,
        nodes.selectExpr("node", "node AS label"),
        eligible_nodes.metrics["nodes"],
    )
    while remaining.metrics["links"] or not merges:
        candidates = snapshot(
            _merge_neighbours(remaining.rows, seed=len(merges)).join(nodes, "node"),
            nodes=F.count("*"),
        )
        num_nodes = candidates.metrics["nodes"]
        accepted = (
            candidates.rows.groupBy("label")
            .agg(F.expr("sum(size) AS total"))
            .filter(f"total <= {max_size}")
        )
        merge = lookup_join(
            candidates.rows, accepted, num_nodes, ["label"], ["node"], "left"
        )
        merges.append((merge, num_nodes))
        remaining = _contract_edges(
            remaining.rows,
            merge.filter("total IS NOT NULL").select("node", "label"),
            num_nodes,
        )
        nodes = accepted.toDF("node", "size")

    clusters = nodes.selectExpr("node", "0L AS cluster").limit(0)
    for level, (merge, num_nodes) in reversed(list(enumerate(merges))):
        merged_cluster_sql = f"coalesce(cluster, xxhash64(label, {level + 1}))"
        merge = lookup_join(
            merge,
            clusters.withColumnRenamed("node", "label"),
            num_nodes,
            ["label"],
            ["node"],
            "left",
        )
        clusters = merge.selectExpr(
            "node",
            f"if(total IS NULL, xxhash64(node, {level}), {merged_cluster_sql}) AS cluster",
        )
    return clusters


def find_schedule_components(matches: DataFrame) -> DataFrame:
    """Return each team's component in the match graph, as its smallest team ID, with its team and league counts."""
    labels = find_connected_components(
        matches.selectExpr("home_team_id AS a", "away_team_id AS b")
    )
    team_leagues = (
        explode_match_sides(matches).select("team_id", "league_id").distinct()
    )
    team_leagues = materialize(
        team_leagues.join(
            labels.withColumnRenamed("node", "team_id"), "team_id", "left"
        ).selectExpr("team_id", "league_id", "coalesce(label, team_id) AS label")
    )
    components = team_leagues.groupBy("label").agg(
        F.expr("min(team_id) AS component"),
        F.expr("count(DISTINCT team_id) AS teams"),
        F.expr("count(DISTINCT league_id) AS leagues"),
    )
    teams = team_leagues.select("team_id", "label").distinct()
    return salted_join(teams, components, ["label"], ["team_id"]).drop("label")


def find_league_groups(fixtures: DataFrame) -> DataFrame:
    """Map each `league_id` to a `group_id`: the smallest league ID reachable through shared teams."""
    team_leagues = materialize(
        explode_match_sides(fixtures).select("team_id", "league_id").distinct()
    )
    min_leagues = team_leagues.groupBy("team_id").agg(F.expr("min(league_id) AS a"))
    labels = find_connected_components(
        team_leagues.join(min_leagues, "team_id").selectExpr("a", "league_id AS b")
    )
    leagues = (
        team_leagues.select("league_id")
        .distinct()
        .join(labels.toDF("league_id", "label"), "league_id", "left")
    )
    leagues = materialize(
        leagues.selectExpr("league_id", "coalesce(label, league_id) AS label")
    )
    groups = leagues.groupBy("label").agg(F.expr("min(league_id) AS group_id"))
    return salted_join(leagues, groups, ["label"], ["league_id"]).select(
        "group_id", "league_id"
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS best")
    )
    return min_neighbours.selectExpr(
        "node",
        f"if(xxhash64(best, {seed}) < xxhash64(node, {seed}), best, node) AS label",
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, max_nodes: int) -> Snapshot:
    """Relabel edges with `labels` (at most `max_nodes` rows). A high-degree node's edges are split across tasks."""
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        degrees = edges.groupBy(endpoint).count()
        relabelled = lookup_join(
            relabelled,
            labels.toDF(endpoint, f"new_{endpoint}"),
            max_nodes,
            [endpoint],
            [other_endpoint],
            sizes=degrees,
        )
    return _deduplicate_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))


def _deduplicate_edges(edges: DataFrame) -> Snapshot:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return snapshot(canonical_edges.distinct(), links=F.count("*"))
