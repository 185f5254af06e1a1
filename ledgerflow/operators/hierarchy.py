"""Ancestor paths in child-to-superior trees, one tree per snapshot.

Paths are built by doubling: after round r every node carries the first 2**r links of
its path, so a bound of 13 levels takes four self-joins instead of thirteen. Each
element of a path is a struct of the ancestor's code and any attributes carried along
(such as its grade), which lets later steps read nearest-of-grade managers straight off
the array with no further join. A path stops before it reaches a node it has already
visited, or the node itself, so cycles end; it is cut at ``max_depth`` levels.

Each round reads the previous round twice (as the prober and as the lookup), so rounds
are checkpointed to the shared checkpoint folder; otherwise the plan would recompute
earlier rounds exponentially often. Paths whose last element is a hot node (a top
leader) are a skewed join key on the lookup side only; adaptive skew-join splitting
handles that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir


def _cut(path_col: str, node_col: str, max_depth: int):
    """Expressions for the path cut at its first repeat (or the node itself) and at
    ``max_depth``, and whether it was cut."""
    codes = f"transform({path_col}, x -> x.code)"
    bad = (f"array_position(transform({codes}, (x, i) -> x = {node_col} "
           f"OR array_position(slice({codes}, 1, i), x) > 0), true)")
    cut_path = F.expr(f"IF({bad} > 0, slice({path_col}, 1, {bad} - 1), {path_col})")
    was_cut = F.expr(f"{bad} > 0")
    capped = F.when(F.size(cut_path) >= max_depth, F.slice(cut_path, 1, max_depth)) \
        .otherwise(cut_path)
    return capped, was_cut | (F.size(cut_path) >= max_depth)


def ancestor_paths(edges: DataFrame, attrs: DataFrame, keys: Sequence[str],
                   node: str = "agent", parent: str = "superior",
                   carry: Sequence[str] = (), max_depth: int = 13,
                   checkpoint: bool = True) -> DataFrame:
    """Path of ancestors for every node with a parent.

    ``edges``: ``keys + [node, parent]``, unique on ``keys + [node]``, parent not NULL.
    ``attrs``: ``keys + [node] + carry``: attributes of nodes present in the snapshot;
    an ancestor absent from it carries NULL attributes.
    Returns ``keys + [node, path]`` where ``path`` is an array of
    ``struct(code, *carry)`` from depth 1 upwards.
    """
    keys = list(keys)
    a = attrs.select(*keys, F.col(node).alias("__p"), *carry)
    first = edges.select(*keys, node, F.col(parent).alias("__p")).join(a, keys + ["__p"], "left")
    state = first.select(
        *keys, node,
        F.array(F.struct(F.col("__p").alias("code"), *[F.col(c) for c in carry])).alias("path"))
    cut_path, was_cut = _cut("path", node, max_depth)
    state = state.select(*keys, node, cut_path.alias("path"), was_cut.alias("done"))
    if checkpoint:
        checkpoint_dir(edges.sparkSession)
    rounds = 0
    while (1 << rounds) < max_depth:
        rounds += 1
        look = state.select(*[F.col(k).alias(f"__l_{k}") for k in keys],
                            F.col(node).alias("__l_node"),
                            F.col("path").alias("__l_path"), F.col("done").alias("__l_done"))
        cond = [F.col(k) == F.col(f"__l_{k}") for k in keys]
        cond.append(F.try_element_at(F.col("path"), F.lit(-1)).getField("code")
                    == F.col("__l_node"))
        open_rows = state.where(~F.col("done"))
        grown = open_rows.join(look, cond, "left").select(
            *keys, node,
            F.when(F.col("__l_node").isNull(), F.col("path"))
            .otherwise(F.concat(F.col("path"), F.col("__l_path"))).alias("path"),
            F.when(F.col("__l_node").isNull(), F.lit(True))
            .otherwise(F.col("__l_done")).alias("done"))
        cut_path, was_cut = _cut("path", node, max_depth)
        grown = grown.select(*keys, node, cut_path.alias("path"),
                             (F.col("done") | was_cut).alias("done"))
        state = state.where(F.col("done")).unionByName(grown)
        if checkpoint:
            state = state.checkpoint(eager=True)
    return state.select(*keys, node, "path")


def explode_ancestors(paths: DataFrame, keys: Sequence[str], node: str = "agent",
                      carry: Sequence[str] = ()) -> DataFrame:
    """(keys, node, ancestor, depth, carry...) from ancestor paths."""
    p = paths.select(*keys, node, F.posexplode("path").alias("pos", "a"))
    return p.select(*keys, node, F.col("a.code").alias("ancestor"),
                    (F.col("pos") + 1).cast("int").alias("depth"),
                    *[F.col(f"a.{c}").alias(c) for c in carry])
