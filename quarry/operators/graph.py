"""Graph jobs: degrees, greedy bipartite matching, lock conflicts, cycles and deadlock victims.

Iterative jobs keep only loop counters and small counts on the driver. Each
round's state is checkpointed to the session's checkpoint folder (computed
once, cached while it is written), which cuts its lineage, so a long loop
neither grows its plan nor recomputes earlier rounds after a lost executor.

Cycle detection does not build the waits-for graph itself. A waiting lock
request points at its object and the object points at every holder, so the
bipartite graph has one edge per lock row, while the waits-for graph can
have (waiters x holders) edges on a hot object. Reachability between two
different transactions is the same in both graphs, so their strongly
connected components agree once objects are dropped; a component only counts
as a cycle when it holds at least two transactions (a transaction waiting on
an object it holds itself is not a deadlock).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_once

# Lock modes that can be held together; every other pair conflicts.
COMPATIBLE_MODES = [("IS", "IS"), ("IS", "S"), ("IS", "IX"), ("S", "S"), ("IX", "IX")]


def _cut(df: DataFrame) -> DataFrame:
    return checkpoint_once(df)


def _cut_counting(df: DataFrame, flag: str) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows where ``flag`` holds (read from the checkpoint)."""
    out = checkpoint_once(df)
    return out, int(out.where(F.col(flag)).count())


# ---------------------------------------------------------------- bipartite rating graph


def degree_distribution(edges: DataFrame, node: str = "user_id") -> DataFrame:
    """``(degree, n_users)``: how many nodes have each number of distinct neighbours."""
    deg = edges.groupBy(node).agg(F.count(F.lit(1)).alias("degree"))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_users"))


def top_by_degree(edges: DataFrame, node: str, other: str, k: int) -> DataFrame:
    """The ``k`` nodes with most distinct neighbours, ties by node id, with positions 1..k."""
    from quarry.operators.relational import top_k

    counts = edges.groupBy(node).agg(F.count_distinct(other).alias("n_users"))
    return top_k(counts, [F.desc("n_users"), F.asc(node)], k, "position").select(node, "n_users", "position")


def matching_round(edges: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """Each user picks its smallest product; each picked product accepts its smallest user."""
    picks = edges.groupBy(user).agg(F.min(product).alias(product))
    return picks.groupBy(product).agg(F.min(user).alias(user)).select(user, product)


def greedy_matching(
    edges: DataFrame,
    user: str = "user_id",
    product: str = "product_id",
    state_path: str | None = None,
    max_rounds: int | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Repeat matching rounds over the still-free users and products until a round adds nothing.

    ``start`` holds pairs matched earlier; all are kept, as round 0.

    Returns ``(user, product, round)``. With ``state_path`` each round's new
    pairs are written there before the next round starts; a run stopped part way
    (or limited by ``max_rounds``) resumes after the last round written in full.
    Without it, rounds are checkpointed only.
    """
    from quarry.sources.store import TableStore

    spark = edges.sparkSession
    edges = edges.select(user, product).distinct()
    store = TableStore(spark, state_path) if state_path else None
    done = store.paths_before("rounds", 1 << 62) if store else []
    # The last round of a finished run is the one that added nothing.
    finished = bool(done) and spark.read.parquet(done[-1]).isEmpty()

    acc = edges.limit(0).select(user, product, F.lit(0).alias("round"))
    if start is not None:
        acc = acc.unionByName(start.select(user, product, F.lit(0).alias("round")))
    if done:
        acc = acc.unionByName(spark.read.parquet(*done))
    remaining = _cut(_free_edges(edges, acc, user, product))
    r = len(done) + 1
    last = r + max_rounds if max_rounds is not None else None
    while not finished and r != last:
        new = matching_round(remaining, user, product).select(user, product, F.lit(r).alias("round"))
        new = store.write_version(new, "rounds", key=r) if store else _cut(new)
        finished = new.isEmpty()
        if not finished:
            acc = acc.unionByName(new)
            remaining = _cut(_free_edges(remaining, new, user, product))
        r += 1
    return acc


def _free_edges(edges: DataFrame, matched: DataFrame, user: str, product: str) -> DataFrame:
    """Edges between users and products that are both unmatched."""
    return edges.join(matched.select(user), user, "left_anti").join(matched.select(product), product, "left_anti")


def frequent_pairs(edges: DataFrame, user: str = "user_id", product: str = "product_id",
                   min_share: str = "0.01") -> DataFrame:
    """Pairs of products that at least ``min_share`` (a decimal) of all users are linked to.

    Only products that reach the share by themselves can be in such a pair. At
    most (mean products per user / ``min_share``) do, which bounds the list of
    any user, however active, and the pairs counted before the shuffle.
    """
    least = edges.agg((F.count_distinct(user) * F.lit(Decimal(min_share))).alias("least")).scalar()
    total = edges.agg(F.count_distinct(user)).scalar()
    counts = edges.groupBy(product).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    lists = edges.join(counts.select(product), product).groupBy(user).agg(F.array_sort(F.collect_set(product)).alias("all"))
    first = lists.select("all", F.posexplode("all").alias("at", "product_a"))
    later = F.slice("all", F.col("at") + 2, F.size("all"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    found = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") >= least)
    a = counts.select(F.col(product).alias("product_a"), F.col("n").alias("n_a"))
    b = counts.select(F.col(product).alias("product_b"), F.col("n").alias("n_b"))
    return found.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "n_users",
        (F.col("n_users") / F.col("n_a")).alias("a_to_b"),
        (F.col("n_users") / F.col("n_b")).alias("b_to_a"),
        (F.col("n_users").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


# ---------------------------------------------------------------- lock tables


def _compatible(a, b):
    cond = F.lit(False)
    for x, y in COMPATIBLE_MODES:
        cond = cond | ((a == x) & (b == y)) | ((a == y) & (b == x))
    return cond


def lock_conflicts(locks: DataFrame) -> DataFrame:
    """Each waiting request paired with each granted lock of another transaction on its object."""
    rows = locks.distinct()
    waiting = rows.where(~F.col("granted")).select(
        "object_id", F.col("txn_id").alias("waiter_txn"), F.col("mode").alias("waiter_mode")
    )
    granted = rows.where(F.col("granted")).select(
        "object_id", F.col("txn_id").alias("holder_txn"), F.col("mode").alias("holder_mode")
    )
    return (
        waiting.join(granted, "object_id")
        .where(F.col("waiter_txn") != F.col("holder_txn"))
        .select(
            "object_id",
            "waiter_txn",
            "waiter_mode",
            "holder_txn",
            "holder_mode",
            _compatible(F.col("waiter_mode"), F.col("holder_mode")).alias("compatible"),
        )
    )


def waits_for_edges(locks: DataFrame) -> DataFrame:
    """Distinct ``(waiter, holder)`` pairs: a waiting transaction and another holder of the object."""
    rows = locks.select("object_id", "txn_id", "granted").distinct()
    waiting = rows.where(~F.col("granted")).select("object_id", F.col("txn_id").alias("waiter"))
    holding = rows.where(F.col("granted")).select("object_id", F.col("txn_id").alias("holder"))
    return waiting.join(holding, "object_id").where(F.col("waiter") != F.col("holder")).select(
        "waiter", "holder"
    ).distinct()


def lock_graph(locks: DataFrame) -> DataFrame:
    """Bipartite edges ``(src, dst)``: transaction -> object it waits for, object -> holder."""
    rows = locks.select("object_id", "txn_id", "granted").distinct()
    t = F.concat(F.lit("t:"), F.lpad(F.col("txn_id").cast("string"), 20, "0"))
    o = F.concat(F.lit("o:"), F.col("object_id"))
    waits = rows.where(~F.col("granted")).select(t.alias("src"), o.alias("dst"))
    holds = rows.where(F.col("granted")).select(o.alias("src"), t.alias("dst"))
    return waits.unionByName(holds).distinct()


def _trim(edges: DataFrame, passes: int = 2) -> tuple[DataFrame, int]:
    """Drop edges touching a node with no incoming or no outgoing edge; returns ``(edges, count)``.

    Such nodes cannot lie on a cycle. One aggregation finds, per node,
    whether it has both; the colouring below is correct whatever is left,
    so trimming is only a speed-up and its passes are capped.
    """
    n = -1
    for _ in range(passes):
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inc")),
            F.struct(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inc")),
        )).alias("e")).select("e.*")
        both = (
            ends.groupBy("node").agg(F.max("out").alias("o"), F.max("inc").alias("i"))
            .where((F.col("o") == 1) & (F.col("i") == 1)).select("node")
        )
        kept = edges.join(both.withColumnRenamed("node", "src"), "src", "left_semi").join(
            both.withColumnRenamed("node", "dst"), "dst", "left_semi"
        ).select("src", "dst", F.lit(True).alias("__e"))
        kept, n = _cut_counting(kept, "__e")
        edges = kept.select("src", "dst")
        if n == 0:
            break
    return edges, n


def _min_reaching_label(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node with a path to each node (the node itself included).

    Labels flow along edges (one hop per round) and also jump: whatever
    reaches ``label(v)`` reaches ``v`` too, so ``label(v)`` may take
    ``label(label(v))``. Jumping doubles the distance covered per round on
    long chains, so rounds grow with the logarithm of the path length.
    """
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    while True:
        offer = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offer, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("offer", F.col("label"))).alias("step")
        )
        ref = stepped.select(F.col("node").alias("step"), F.col("step").alias("jump"))
        nxt = stepped.join(ref, "step", "left").select(
            "node",
            F.least("step", F.coalesce("jump", F.col("step"))).alias("new"),
            "label",
        )
        nxt, changed = _cut_counting(
            nxt.select("node", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed")),
            "changed",
        )
        labels = nxt.select("node", "label")
        if changed == 0:
            return labels


def _forward_colours(edges: DataFrame) -> DataFrame:
    """``(node, colour)``: the smallest node that reaches each node (itself included)."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    return _min_reaching_label(edges, nodes).withColumnRenamed("label", "colour")


def _backward_within_colour(edges: DataFrame, colour: DataFrame) -> DataFrame:
    """``(node, colour)`` for nodes whose colour's root is reachable from them.

    Inside one colour class every node is reached from the root, which is
    the class's smallest node, so a node belongs to the root's component
    exactly when the smallest node it reaches within the class is the root:
    the same labelling on the reversed in-class edges.
    """
    same = _cut(
        edges.join(colour.withColumnRenamed("node", "src").withColumnRenamed("colour", "cs"), "src")
        .join(colour.withColumnRenamed("node", "dst").withColumnRenamed("colour", "cd"), "dst")
        .where(F.col("cs") == F.col("cd"))
        .select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    back = _min_reaching_label(same, colour.select("node"))
    return back.join(colour, "node").where(F.col("label") == F.col("colour")).select("node", "colour")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on a directed cycle; ``component`` is its SCC's smallest node.

    Forward-backward colouring: after trimming nodes that cannot be on a
    cycle, every node takes the smallest node that reaches it as its colour;
    each colour's root (the node equal to its colour) then collects, by
    backward search inside the colour, exactly its own component. Found
    components are removed and the rest is coloured again. Nodes not on any
    cycle (singletons without a self loop) are not returned. Every round
    removes nodes or edges, so the search ends by itself.
    """
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    edges = _cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    found = None
    while True:
        edges, n = _trim(edges)
        if n == 0 or (n < 0 and edges.limit(1).count() == 0):
            break
        colour = _forward_colours(edges)
        comp = _backward_within_colour(edges, colour).select("node", F.col("colour").alias("component"))
        found = comp if found is None else _cut(found.unionByName(comp))
        # A component never spans two colours: keep only in-colour edges between unassigned nodes.
        left_over = colour.join(comp.select("node"), "node", "left_anti")
        edges = _cut(
            edges.join(left_over.withColumnRenamed("node", "src").withColumnRenamed("colour", "cs"), "src")
            .join(left_over.withColumnRenamed("node", "dst").withColumnRenamed("colour", "cd"), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst")
        )
    alone = loops.select("node", F.col("node").alias("component"))
    if found is None:
        return alone
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("__n"))
    found = found.join(sizes.where(F.col("__n") > 1), "component", "left_semi").select("node", "component")
    return found.unionByName(alone.join(found.select("node"), "node", "left_anti"))


def find_cycles(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle of ``(src, dst)`` edges with their component id."""
    return strongly_connected_components(edges)


def deadlock_cycles(locks: DataFrame) -> DataFrame:
    """``(txn_id, component)`` for transactions on a waits-for cycle; component = smallest txn id."""
    scc = strongly_connected_components(lock_graph(locks))
    txns = scc.where(F.col("node").startswith("t:")).select(
        F.substring("node", 3, 20).cast("long").alias("txn_id"), "component"
    )
    comp = txns.groupBy("component").agg(F.min("txn_id").alias("__c"), F.count(F.lit(1)).alias("__n"))
    return txns.join(comp.where(F.col("__n") >= 2), "component").select(
        "txn_id", F.col("__c").alias("component")
    )


def deadlock_victims(locks: DataFrame) -> DataFrame:
    """``(txn_id, round)``: per round, the highest transaction of each deadlocked component.

    Victims and all their lock rows are removed and the search repeats until
    no cycle is left. Removing transactions never creates a cycle, so each
    round looks only at the transactions that the last one found on a cycle.
    """
    rows = _cut(locks.select("object_id", "txn_id", "mode", "granted").distinct())
    victims, number = None, 0
    while True:
        number += 1
        cyclic = _cut(deadlock_cycles(rows))
        found = cyclic.groupBy("component").agg(F.max("txn_id").alias("txn_id")).select("txn_id", F.lit(number).cast("int").alias("round"))
        if cyclic.isEmpty():
            return found if victims is None else victims
        found = _cut(found)
        victims = found if victims is None else victims.unionByName(found)
        survivors = cyclic.select("txn_id").join(found.select("txn_id"), "txn_id", "left_anti")
        rows = _cut(rows.join(survivors, "txn_id", "left_semi"))
