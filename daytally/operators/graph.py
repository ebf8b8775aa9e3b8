"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

They use pointer doubling: each node replaces its k-th ancestor with that ancestor's k-th ancestor.
Each iteration holds one row per node, never one per ancestor-descendant pair, and is checkpointed
to the shared scratch directory, so losing an executor only recomputes part of one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from daytally.operators.skew import salted_join
from daytally.scratch import saved


def roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to ``(node, parent)`` rows, which must be unique by node.

    Both are null for nodes that are in a cycle or lead into one.
    """
    is_resolved = col("done")
    start = parents.withColumns(
        {"ancestor": col("parent"), "depth": lit(1).cast("bigint"), "done": lit(False)}
    )
    active, counts = _checkpoint_iteration(start, "roots", climbing=~is_resolved)
    resolved: list[DataFrame] = []
    while counts["climbing"]:
        ancestors = _union_by_name([active, *resolved]).select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "done").alias("above"),
        )
        advanced = salted_join(active, ancestors, "ancestor", "left").select(
            "node",
            "parent",
            coalesce("above.ancestor", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
            coalesce("above.done", lit(True)).alias("done"),
        )
        state, counts = _checkpoint_iteration(
            advanced, "roots", climbing=~is_resolved, arrived=is_resolved
        )
        active = state.filter(~is_resolved)
        resolved.append(state.filter(is_resolved))
        # A tree has nodes at every depth, so if an iteration resolves none, only cycles remain.
        if not counts["arrived"]:
            break
    return _union_by_name([active, *resolved]).select(
        "node",
        "parent",
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def aggregate_descendants(nodes: DataFrame) -> DataFrame:
    """Compute each node's subtree ``size`` and total ``amount`` from ``(node, parent, amount)``.

    Both include the node and all its descendants exactly once, even in cycles. Every parent must
    have its own row; a root's ``parent`` is null.

    In iteration k, each node sends its totals, covering 2^k levels, to its 2^k-th ancestor, whose
    totals then cover twice as many. A node with no such ancestor becomes inactive; any totals it
    receives later are added in the final aggregation.
    """
    is_active = col("ancestor").isNotNull()
    is_receiver = col("handed_to")
    start = nodes.select(
        "node",
        col("parent").alias("ancestor"),
        col("parent").alias("least"),
        # Totals propagated around a cycle are discarded, but must not overflow before then.
        lit(1).cast("decimal(38,0)").alias("size"),
        col("amount").cast("decimal(38,0)"),
    )
    start, counts = _checkpoint_iteration(start, "totals", climbing=is_active)
    state, checkpoints = start, [start]
    while counts["climbing"]:
        prev_receiver_count = counts.get("receivers")
        state, counts = _checkpoint_iteration(
            _propagate_to_ancestors(state.filter(is_active)),
            "totals",
            climbing=is_active,
            receivers=is_receiver,
            relabelled=is_receiver & col("relabelled"),
        )
        checkpoints.append(state)
        # Once the receiver count converges, the receivers are exactly the cycle members. Once
        # their minimum ancestor also converges, it identifies their cycle.
        if counts["receivers"] == prev_receiver_count and not counts["relabelled"]:
            break

    columns = ["node", "size", "amount"]
    partial_totals = [checkpoint.filter(~is_active) for checkpoint in checkpoints]
    if counts["climbing"]:
        partial_totals += [
            state.filter(is_active & ~is_receiver),
            _aggregate_cycles(start, state.filter(is_active)),
        ]
    sum_exprs = (F.sum(name).cast("bigint").alias(name) for name in ("size", "amount"))
    return (
        _union_by_name([df.select(*columns) for df in partial_totals])
        .groupBy("node")
        .agg(*sum_exprs)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``(a, b)`` with the minimum node of their ``component``.

    The minimum node itself is omitted. Each phase attaches every node to its smallest neighbour
    with a lower id and contracts the resulting trees to their roots. The next phase repeats this
    on the remaining edges between roots. Every two phases at least halve the node count.
    """
    phases = []
    remaining_edges, counts = _deduplicate_edges(edges)
    while counts["edges"]:
        parents = remaining_edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        phase_labels = roots(parents).select("node", col("root").alias("component"))
        phases.append(phase_labels)
        for endpoint in ("a", "b"):
            remaining_edges = _relabel(remaining_edges, endpoint, phase_labels)
        remaining_edges, counts = _deduplicate_edges(remaining_edges)

    if not phases:
        return remaining_edges.toDF("node", "component")
    labels = phases.pop()
    for phase_labels in reversed(phases):
        labels = saved(
            _relabel(phase_labels, "component", labels).unionByName(labels), "labels"
        )
    return labels.select("node", "component")


def _propagate_to_ancestors(climbing: DataFrame) -> DataFrame:
    """Run one iteration of :func:`aggregate_descendants` on the active nodes in ``climbing``.

    ``least`` tracks the minimum ancestor seen so far.
    """
    ancestors = climbing.select(
        col("node").alias("ancestor"), struct("ancestor", "least").alias("above")
    )
    advanced = salted_join(climbing, ancestors, "ancestor", "left").select(
        "node",
        "size",
        "amount",
        "above.ancestor",
        least("least", "above.least").alias("least"),
        (col("above.least") < col("least")).alias("relabelled"),
        lit(False).alias("handed_to"),
    )
    contributions = climbing.select(
        col("ancestor").alias("node"), "size", "amount", lit(True).alias("handed_to")
    )
    return (
        advanced.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.sum(name).alias(name) for name in ("size", "amount")),
            *(
                F.max(name).alias(name)
                for name in ("ancestor", "least", "relabelled", "handed_to")
            ),
        )
    )


def _aggregate_cycles(start: DataFrame, active: DataFrame) -> DataFrame:
    """Assign each cycle member the totals of all nodes in that cycle or leading into it."""
    sum_exprs = [F.sum(name).alias(name) for name in ("size", "amount")]
    members = active.filter("handed_to").select("node", col("least").alias("ring"))
    ancestor_totals = (
        active.select("node", "ancestor")
        .join(start.select("node", "size", "amount"), "node")
        .groupBy(col("ancestor").alias("node"))
        .agg(*sum_exprs)
    )
    return salted_join(
        members,
        ancestor_totals.join(members, "node").groupBy("ring").agg(*sum_exprs),
        "ring",
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    normalised = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    not_self_loop = col("a") < col("b")
    return _checkpoint_iteration(
        normalised.filter(not_self_loop).distinct(), "edges", edges=not_self_loop
    )


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its component from ``labels``, if it has one."""
    lookup = labels.select(col("node").alias(col_name), col("component").alias("label"))
    labelled = salted_join(df, lookup, col_name, "left")
    return labelled.withColumn(col_name, coalesce("label", col_name)).drop("label")


def _checkpoint_iteration(
    df: DataFrame, label: str, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``df`` and count the rows matching each named condition."""
    checkpoint = saved(df, label)
    counts = checkpoint.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return checkpoint, counts.first().asDict()


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
