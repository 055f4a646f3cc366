"""Connected components and shortest distances, computed by iterative joins with path compression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from quayside.operators.lookup import FEW_ENTRIES, join_lookup_table
from quayside.operators.skew import estimate_salt_factor, salted_join
from quayside.plans.combine import union_all
from quayside.plans.scratch import MaterializedResult, ScratchStore

PASSES_PER_HASH = 4
# Compact this many distance tables of the same level into one table of the next level, to keep query plans small.
PASSES_PER_CLEARING = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)``. Returns one row per ``node``; two nodes share
    a ``component`` if and only if they are connected. A self-loop adds its node to the graph.

    Each iteration merges every node into its lowest-hash neighbour and continues on the contracted graph. With a
    new hash function, this removes a constant fraction of any graph's nodes on average, so the number of
    iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each hash function is reused for a few iterations, which lets a star graph collapse in two.
    """
    scratch = ScratchStore(edges.sparkSession, "components")
    remaining = scratch.save(_normalise_edges(edges))
    merges: list[MaterializedResult] = []
    while remaining.size or not merges:
        merges.append(
            scratch.save(
                _find_merge_targets(remaining.rows, seed=len(merges) // PASSES_PER_HASH)
            )
        )
        relabelled = remaining.rows
        for endpoint in ("a", "b"):
            targets = merges[-1].rows.withColumnRenamed("node", endpoint)
            joined = salted_join(
                relabelled,
                targets,
                [endpoint],
                estimate_salt_factor(remaining.rows, [endpoint], remaining.size),
            )
            relabelled = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        contracted = scratch.save(_normalise_edges(relabelled.filter("a != b")))
        scratch.discard(remaining)
        remaining = contracted
    return _resolve_merges(merges)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS choice"
    )
    return candidates.groupBy("node").agg(F.min("choice")["node"].alias("component"))


def _resolve_merges(merges: list[MaterializedResult]) -> DataFrame:
    """Compose the merge mappings into final labels, from the last (smallest) iteration back to the first.

    A merged node takes the ID of one of its component's own nodes, so the label of a component that converges
    early cannot collide with any other.
    """
    labels = merges[-1].rows
    for merge in reversed(merges[:-1]):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        salt_factor = estimate_salt_factor(merge.rows, ["component"], merge.size)
        joined = salted_join(
            merge.rows, final_labels, ["component"], salt_factor, "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def distances_to_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum hop count along ``links`` ``(node, parent)`` from each ``node`` to any of ``roots`` ``(node)``.

    Nodes that cannot reach a root are omitted. Chains of single-parent nodes are compressed first, in O(log n)
    iterations. The edges between the remaining junction nodes are materialized once, sorted by parent. Starting from
    the roots, each iteration then joins only the current frontier and appends only new or shorter distances.
    """
    scratch = ScratchStore(links.sparkSession, "distances")
    edges = scratch.save(
        links.select("node", "parent").filter("node != parent").distinct()
    )
    frontier = scratch.save(
        roots.selectExpr("node", "0L AS distance").dropna().distinct()
    )
    parents = edges.rows.groupBy("node").agg(
        F.min("parent").alias("top"), count("*").alias("steps")
    )
    chains = _compress_chains(
        scratch, parents.filter("steps = 1").join(frontier.rows, "node", "left_anti")
    )

    junction_edges = join_lookup_table(
        edges.rows, chains.rows.select("node"), "node", chains.size, "left_anti"
    )
    with_chains = join_lookup_table(
        junction_edges,
        chains.rows.withColumnRenamed("node", "parent"),
        "parent",
        chains.size,
    )
    weighted_edges = with_chains.selectExpr(
        "node", "coalesce(top, parent) AS parent", "1 + coalesce(steps, 0) AS steps"
    )
    sorted_edges = scratch.save(
        weighted_edges.repartitionByRange("parent", "node").sortWithinPartitions(
            "parent"
        )
    )
    scratch.discard(edges)

    distances = _find_shortest_paths(scratch, sorted_edges.rows, frontier)
    ancestors = distances.withColumnRenamed("node", "top")
    chain_nodes = salted_join(
        chains.rows,
        ancestors,
        ["top"],
        estimate_salt_factor(chains.rows, ["top"], chains.size),
    )
    return distances.union(chain_nodes.selectExpr("node", "distance + steps"))


def _compress_chains(
    scratch: ScratchStore, single_parent_nodes: DataFrame
) -> MaterializedResult:
    """Map each single-parent ``node`` to its nearest ancestor outside the chain (``top``) and the ``steps`` to it.
    Pointer jumping doubles the steps each iteration. Nodes stuck in a cycle are dropped once steps exceed the row count.
    """
    chains = scratch.save(single_parent_nodes, moved=count("*"))
    while chains.measures["moved"]:
        next_hops = chains.rows.selectExpr(
            "node AS top", "top AS next", "steps AS more"
        )
        extended = join_lookup_table(
            chains.rows, next_hops, "top", chains.size
        ).selectExpr(
            "node",
            "coalesce(next, top) AS top",
            "steps + coalesce(more, 0) AS steps",
            "more IS NOT NULL AS moved",
        )
        previous = chains
        chains = scratch.save(
            extended.filter(col("steps") <= chains.size), moved=count_if("moved")
        )
        scratch.discard(previous)
    return chains


def _find_shortest_paths(
    scratch: ScratchStore, edges: DataFrame, frontier: MaterializedResult
) -> DataFrame:
    """Return the shortest ``distance`` to every ``node`` reachable from the initial frontier over weighted edges."""
    distance_tables = [(0, frontier)]
    while frontier.size:
        parents = frontier.rows.withColumnRenamed("node", "parent")
        bounds = frontier.measures
        pruned_edges = (
            edges.filter(col("parent").between(bounds["lowest"], bounds["highest"]))
            if bounds
            else edges
        )
        children = join_lookup_table(
            pruned_edges, parents, "parent", frontier.size, "inner"
        )
        candidates = children.groupBy("node").agg(
            expr("min(distance + steps) AS distance")
        )
        frontier = _filter_improved_distances(
            scratch, candidates, [table for _, table in distance_tables]
        )
        if frontier.size:
            distance_tables = _compact_tables(
                scratch, [*distance_tables, (0, frontier)]
            )
    return _min_distance_per_node([table for _, table in distance_tables])


def _filter_improved_distances(
    scratch: ScratchStore, candidates: DataFrame, tables: list[MaterializedResult]
) -> MaterializedResult:
    """Keep new or shorter distances. A large history is first filtered to the candidate nodes, without a shuffle."""
    known = union_all(table.rows for table in tables)
    if sum(table.size for table in tables) > FEW_ENTRIES:
        candidates, num_candidates, *_ = scratch.save(candidates)
        known = join_lookup_table(
            known, candidates.select("node"), "node", num_candidates, "left_semi"
        )
    not_improved = expr("node = known_node AND known_distance <= distance")
    improved = candidates.join(
        known.toDF("known_node", "known_distance"), not_improved, "left_anti"
    )
    return scratch.save(improved, lowest=F.min("node"), highest=F.max("node"))


def _compact_tables(
    scratch: ScratchStore, tables: list[tuple[int, MaterializedResult]]
) -> list[tuple[int, MaterializedResult]]:
    """Merge the most recent tables while enough of them share the same compaction level."""
    merge_factor = max(2, PASSES_PER_CLEARING)
    while len(tables) >= merge_factor and tables[-merge_factor][0] == tables[-1][0]:
        merged = scratch.save(
            _min_distance_per_node([table for _, table in tables[-merge_factor:]])
        )
        tables = [*tables[:-merge_factor], (tables[-1][0] + 1, merged)]
    return tables


def _min_distance_per_node(tables: list[MaterializedResult]) -> DataFrame:
    return (
        union_all(table.rows for table in tables)
        .groupBy("node")
        .agg(F.min("distance").alias("distance"))
    )
