"""Iterative graph algorithms over edge tables holding many small graphs.

Every graph is identified by a key column (a job unit) and the graphs advance
together: each round is one set of joins and group-bys over all units, so
the number of Spark jobs is the depth of the deepest graph, not the number
of graphs. Round results are checkpointed to the session's checkpoint folder,
which cuts the lineage (no plan grows with the round count) and lets a
round's input survive the loss of an executor.

The joins of the rounds shuffle both sides (``shuffled``): broadcasting a round's nodes would send
them through the driver, in every round anew and more of them in larger tables.

All algorithms stop on cyclic input: ``peel`` never resolves a node on or
behind a cycle, ``cycle_nodes`` takes found cycles away, and
``shortest_reach`` only expands pairs it has not found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.session import checkpointed

GRAPH = "unit_nbr"


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never broadcast."""
    return df.hint("merge")


def peel(nodes: DataFrame, edges: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Topological levels: a node whose prerequisites all resolved gets 1 + their highest level.

    ``nodes``: ``unit_nbr, node``. ``edges``: ``unit_nbr, node, prereq``
    (node waits for prereq); a prerequisite that is not a node never
    resolves, so neither does anything waiting for it. With ``weights``
    (``unit_nbr, node, weight``) each resolved node also gets ``finish``:
    its weight plus the highest ``finish`` of its prerequisites (the longest
    weighted chain ending at it).

    Returns ``unit_nbr, node, level`` (and ``finish``) for resolved nodes.
    Each round only touches the edges leaving the nodes resolved in the
    previous round.
    """
    keys = [GRAPH, "node"]
    deps = checkpointed(edges.select(GRAPH, "node", "prereq").distinct())
    indegree = deps.groupBy(*keys).agg(F.count(F.lit(1)).alias("_missing"))
    state = (nodes.select(*keys).distinct()
             .join(shuffled(indegree), keys, "left")
             .select(*keys, F.coalesce("_missing", F.lit(0)).alias("_missing"),
                     F.lit(0).alias("_best_level"), F.lit(0.0).alias("_best_finish")))
    if weights is not None:
        state = state.join(shuffled(weights.select(*keys, "weight")), keys, "left")
    else:
        state = state.withColumn("weight", F.lit(0.0))
    state = checkpointed(state.withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
                         .withColumn("_pending", F.lit(True)))

    def resolved(s: DataFrame) -> DataFrame:
        return s.where(F.col("_missing") == 0).select(
            *keys, (F.col("_best_level") + 1).alias("level"),
            (F.col("_best_finish") + F.col("weight")).alias("finish"))

    frontier = resolved(state)
    pending = state.where(F.col("_missing") > 0)
    done = [frontier]
    while not frontier.isEmpty():
        # Each edge leaving a newly resolved node lowers its waiting node's count by one.
        # Stacking these decrements under the pending rows and grouping once gives the
        # new state with a single shuffle per round.
        reached = deps.join(shuffled(frontier.select(GRAPH, F.col("node").alias("prereq"), "level", "finish")),
                            [GRAPH, "prereq"]).select(
            *keys, F.lit(-1).alias("_missing"), F.col("level").alias("_best_level"),
            F.col("finish").alias("_best_finish"), F.lit(0.0).alias("weight"), F.lit(False).alias("_pending"))
        pending = checkpointed(
            pending.unionByName(reached).groupBy(*keys)
            .agg(F.sum("_missing").cast("int").alias("_missing"), F.max("_best_level").alias("_best_level"),
                 F.max("_best_finish").alias("_best_finish"), F.max("weight").alias("weight"),
                 F.max("_pending").alias("_pending"))
            .where(F.col("_pending")))
        frontier = resolved(pending)
        pending = pending.where(F.col("_missing") > 0)
        done.append(frontier)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    cols = [*keys, "level"] + (["finish"] if weights is not None else [])
    return out.select(*cols)


def _largest_before(edges: DataFrame, values: DataFrame) -> DataFrame:
    """``unit_nbr, node, value``: the largest value among a node and all nodes with a path to it.

    Only nodes whose value has just grown send it on, one edge further a round.
    """
    state = checkpointed(values.select(GRAPH, "node", "value", F.lit(True).alias("grown")))
    while not state.where("grown").isEmpty():
        sent = (state.where("grown").withColumnRenamed("node", "src").join(shuffled(edges), [GRAPH, "src"])
                .select(GRAPH, F.col("dst").alias("node"), "value", F.lit(None).alias("old")))
        state = checkpointed(
            state.select(GRAPH, "node", "value", F.col("value").alias("old")).unionByName(sent)
            .groupBy(GRAPH, "node").agg(F.max("value").alias("value"), F.max("old").alias("old"))
            .select(GRAPH, "node", "value", (F.col("value") > F.col("old")).alias("grown")))
    return state.select(GRAPH, "node", "value")


def _without_dead_ends(edges: DataFrame) -> DataFrame:
    """The edges left after nodes without a way in or without a way out are taken away until none remains."""
    edges = checkpointed(edges)
    left = edges.count()
    while left:
        entered = edges.select(GRAPH, F.col("dst").alias("src")).distinct()
        departed = edges.select(GRAPH, F.col("src").alias("dst")).distinct()
        edges = checkpointed(edges.join(shuffled(entered), [GRAPH, "src"], "left_semi")
                             .join(shuffled(departed), [GRAPH, "dst"], "left_semi"))
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def cycle_nodes(edges: DataFrame) -> DataFrame:
    """``unit_nbr, node`` of all nodes that reach themselves over ``edges`` (``unit_nbr, src, dst``).

    Strongly connected components by colouring: every node takes the largest
    node that reaches it as its colour. The nodes of a colour that lead back to
    the node it is named after are that node's component. Components are taken
    away and the rest is coloured again. State is one row a node; pairs of
    nodes are never listed.
    """
    edges = edges.select(GRAPH, "src", "dst").distinct()
    found = edges.where("src = dst").select(GRAPH, F.col("src").alias("node"))
    rest = _without_dead_ends(edges.where("src <> dst"))
    while not rest.isEmpty():
        nodes = rest.select(GRAPH, F.col("src").alias("node")).distinct()
        colours = _largest_before(rest, nodes.withColumn("value", F.col("node")))
        colours = shuffled(colours)
        same_colour = (rest.join(colours.select(GRAPH, F.col("node").alias("src"), F.col("value").alias("colour")),
                                 [GRAPH, "src"])
                       .join(colours.select(GRAPH, F.col("node").alias("dst"), F.col("value").alias("colour")),
                             [GRAPH, "dst", "colour"]))
        back = checkpointed(same_colour.select(GRAPH, F.col("dst").alias("src"), F.col("src").alias("dst")))
        leads_back = _largest_before(back, colours.select(
            GRAPH, "node", (F.col("value") == F.col("node")).cast("int").alias("value"))).where("value = 1")
        members = checkpointed(leads_back.select(GRAPH, "node").join(colours, [GRAPH, "node"]))
        several = members.groupBy(GRAPH, "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found = found.unionByName(members.join(shuffled(several), [GRAPH, "value"], "left_semi").select(GRAPH, "node"))
        rest = _without_dead_ends(
            rest.join(shuffled(members.select(GRAPH, F.col("node").alias("src"))), [GRAPH, "src"], "left_anti")
            .join(shuffled(members.select(GRAPH, F.col("node").alias("dst"))), [GRAPH, "dst"], "left_anti"))
    return found.distinct()


def shortest_reach(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Breadth-first search from many origins at once.

    ``edges``: ``unit_nbr, src, dst``. ``starts``: ``unit_nbr, origin``.
    Returns ``unit_nbr, origin, node, distance`` for every node reachable
    from an origin in one or more steps, with the fewest steps. An origin is
    listed as its own node only when it lies on a cycle.
    """
    steps = checkpointed(edges.select(GRAPH, "src", "dst").distinct())
    frontier = checkpointed(starts.select(GRAPH, "origin", F.col("origin").alias("node")).distinct())
    parts: list[DataFrame] = []
    distance = 0
    while not frontier.isEmpty():
        distance += 1
        nxt = (frontier.join(shuffled(steps.withColumnRenamed("src", "node")), [GRAPH, "node"])
               .select(GRAPH, "origin", F.col("dst").alias("node")).distinct())
        if parts:
            seen = parts[0].select(GRAPH, "origin", "node")
            for part in parts[1:]:
                seen = seen.unionByName(part.select(GRAPH, "origin", "node"))
            nxt = nxt.join(shuffled(seen), [GRAPH, "origin", "node"], "left_anti")
        nxt = checkpointed(nxt.withColumn("distance", F.lit(distance)))
        parts.append(nxt)
        frontier = nxt.select(GRAPH, "origin", "node")
    if not parts:
        return edges.sparkSession.createDataFrame([], f"{GRAPH} int, origin int, node int, distance int")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
