"""Connected components of subjects linked by shared cases.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). In each pass every node merges into a nearby node with a smaller hash. The
graph shrinks by a constant factor per pass, so a chain of any length takes logarithmically many
passes, each cheaper than the one before.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whatif.operators.partitioning import lookup_join
from whatif.sources.scratch import materialize


def _compose_merges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Map each node in ``first`` to its target after applying ``first`` and then ``second``."""
    joined_df = lookup_join(first, second.toDF("target", "final"), ["target"], "left")
    return joined_df.select("node", F.coalesce("final", "target").alias("target"))


def _merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    """Find each node's merge ``target`` by taking up to two hops to the lowest-hash neighbour.

    Each hash seed is used for two passes. In the first, a high-degree node takes the lowest hash in
    its neighbourhood, so that in the second all its neighbours merge into it at once.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(pass_no // 2), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    one_hop = materialize(
        candidates.groupBy("node").agg(
            F.min_by("target", hash_node("target")).alias("target")
        )
    )
    return _compose_merges(one_hop, one_hop)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = lookup_join(
            remapped, targets.toDF(endpoint, "target"), [endpoint], keys_as_in=edges
        )
        remapped = remapped.drop(endpoint).withColumnRenamed("target", endpoint)
    return _distinct_edges(remapped)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``a, b`` with a ``component``: the id of one member node.

    Nodes that have only a self-loop are omitted.
    """
    edges = materialize(_distinct_edges(edges))
    targets_by_pass = []
    while not edges.isEmpty():
        targets_by_pass.append(
            materialize(_merge_targets(edges, pass_no=len(targets_by_pass)))
        )
        edges = materialize(_contract_edges(edges, targets_by_pass[-1]))

    # Compose from the last and smallest pass, so each pass is joined once at its own size.
    components = targets_by_pass.pop() if targets_by_pass else edges
    for targets in reversed(targets_by_pass):
        components = _compose_merges(targets, components)
    return components.toDF("node", "component")


def linked_groups(
    subjects: DataFrame, reports: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return each subject's group id (its smallest subject id) and group size, which is 1 if unlinked.

    Each subject in a case is linked only to the case's smallest subject id. This gives the same
    components as linking all pairs, with one edge per subject and case.
    """
    subject_ids = subjects.select("subject_id")
    links = reports.select("subject_id", "case_id").distinct()
    for valid_ids in (subject_ids, cases.select("case_id")):
        links = lookup_join(
            links, valid_ids, valid_ids.columns, "left_semi", keys_as_in=reports
        )
    links = materialize(links)
    min_subject_ids = links.groupBy("case_id").agg(F.min("subject_id").alias("a"))
    edges = lookup_join(links, min_subject_ids, ["case_id"]).select(
        "a", F.col("subject_id").alias("b")
    )

    members = materialize(connected_components(edges).toDF("subject_id", "component"))
    groups = members.groupBy("component").agg(
        F.min("subject_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return subject_ids.join(
        lookup_join(members, groups, ["component"]), "subject_id", "left"
    ).select(
        "subject_id",
        F.coalesce("group_id", "subject_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
