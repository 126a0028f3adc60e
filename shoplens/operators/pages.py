"""Navigation between pages: moves within sessions, centrality, reach of checkout.

Within a session, events are ordered by ``ts`` then ``event_id``, and each
pair of consecutive events is one move from the first page to the second.
Moves are found with the same bucketed layout the sessions use: inside a
(user, half hour) bucket by neighbouring events, and across buckets by linking the last
page of one bucket to the first page of the next one of the same session. No task ever orders a whole user or a whole session.

``page_rank`` and ``reach_probability`` solve fixed points over the move
graph by distributed iteration: each step is a join of the edge list with
the current scores and an aggregate per page. Several steps run per Spark
job, and each job's result is checkpointed to cut the lineage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sessions import GAP, SessionBuild, time_slot


def _moves(build: SessionBuild) -> DataFrame:
    """(user_id, session_id, from_page, to_page, n) for consecutive events."""
    w = Window.partitionBy("user_id", "bucket").orderBy("ts", "event_id")
    inner = (
        build.tagged.select(
            "user_id",
            "bucket",
            F.row_number().over(w).alias("_place"),
            F.lag("page").over(w).alias("from_page"),
            F.col("page").alias("to_page"),
        )
        .where(F.col("_place") > 1)
        .groupBy("user_id", "bucket", "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    inner = build.with_session_ids(inner).select("user_id", "session_id", "from_page", "to_page", "n")
    cross = build.merged.where(F.col("continues")).select(
        "user_id",
        "session_id",
        F.col("prev_last_page").alias("from_page"),
        F.col("first_page").alias("to_page"),
        F.lit(1).cast("bigint").alias("n"),
    )
    return inner.unionByName(cross)


def page_transitions(events: DataFrame) -> DataFrame:
    """Moves per (from_page, to_page) and the number of sessions holding one."""
    per_session = (
        _moves(SessionBuild(events))
        .groupBy("from_page", "to_page", "user_id", "session_id")
        .agg(F.sum("n").alias("n"))
    )
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("n").cast("bigint").alias("moves"), F.count(F.lit(1)).alias("sessions")
    )


def _move_counts(events: DataFrame) -> DataFrame:
    """(from_page, to_page, visits, moves): events on ``from_page`` and moves from it to ``to_page``.

    The last event of a half hour counts as a visit without a move; a move to the next half
    hour is added from the first and last event of each, which are all that meets per user.
    Only the columns that decide order and page are shuffled.
    """
    once = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", "ts", "event_id", "page")
        .distinct()
        .withColumn("bucket", time_slot(F.col("ts")))
        .repartition("user_id", "bucket")
    )
    w = Window.partitionBy("user_id", "bucket").orderBy("ts", "event_id")
    placed = once.select(
        "*", F.lag("ts").over(w).isNull().alias("first"), F.lead("ts").over(w).isNull().alias("last"), F.lead("page").over(w).alias("to_page")
    )
    inner = placed.select(
        F.col("page").alias("from_page"), "to_page", F.lit(1).alias("visits"), (~F.col("last")).cast("int").alias("moves")
    )
    w = Window.partitionBy("user_id").orderBy("ts", "event_id")
    ends = placed.where("first OR last").select(
        F.col("page").alias("from_page"),
        F.lead("page").over(w).alias("to_page"),
        ((F.lead("ts").over(w) - F.col("ts") <= F.lit(GAP)) & (F.lead("bucket").over(w) != F.col("bucket"))).alias("moves"),
    )
    cross = ends.where("moves").select("from_page", "to_page", F.lit(0).alias("visits"), F.lit(1).alias("moves"))
    parts = [df.groupBy("from_page", "to_page").agg(F.sum("visits").alias("visits"), F.sum("moves").alias("moves")) for df in (inner, cross)]
    total = parts[0].unionByName(parts[1]).groupBy("from_page", "to_page")
    return total.agg(F.sum("visits").cast("double").alias("visits"), F.sum("moves").cast("double").alias("moves"))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialize an iterate reliably; it lands in the session's checkpoint dir."""
    return df.checkpoint(eager=True)


def _least_change(products: np.ndarray) -> list[float]:
    """Weights with sum 1 that make the weighted sum of changes smallest, from the changes' inner products."""
    size = np.sqrt(np.diag(products))
    # The small addition keeps changes that cancel exactly solvable.
    weights = np.linalg.solve(products / np.outer(size, size) + 1e-13 * np.eye(len(size)), 1 / size) / size
    return [float(v) for v in weights / weights.sum()]


def _fixed_point(
    links: DataFrame, constant: DataFrame, rel_tol: float, max_iter: int, steps_per_job: int, remembered: int = 5
) -> DataFrame:
    """Solves x = c + M x for a non-negative sparse M by distributed iteration.

    ``links`` holds (src, dst, m): x(dst) receives m * x(src). ``constant``
    holds (node, c) for every node. Each job takes ``steps_per_job`` steps from x and
    checkpoints where they lead. The next job starts from the mean of the last
    ``remembered`` results, weighted so that their changes cancel best (Anderson
    acceleration); this takes a third of the steps that plain iteration needs.
    Iteration stops when the largest relative change of a job is below a tenth of
    ``rel_tol``. A graph that has not settled after ``max_iter`` steps raises an error.

    Links stay one row each, partitioned by source like the iterate, so a page
    that many others link to is summed before the shuffle of each step. The steps
    know nodes by number, since page names would make up most of what they shuffle.
    """
    named = _checkpointed(constant.withColumn("id", F.monotonically_increasing_id()))
    constant = named.select(F.col("id").alias("node"), "c")
    src, dst = (named.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    outgoing = links.join(src, "src").join(dst, "dst").select(F.col("src_id").alias("node"), F.col("dst_id").alias("dst"), "m")
    outgoing = _checkpointed(outgoing)

    def result(run: DataFrame, x: str) -> DataFrame:
        return named.join(run.select(F.col("node").alias("id"), F.col(x).alias("x")), "id").select("node", "x")

    def step(cur: DataFrame) -> DataFrame:
        flow = (
            outgoing.join(cur.select("node", "x").hint("shuffle_hash"), "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("m") * F.col("x")).alias("flow"))
        )
        return constant.join(flow.hint("shuffle_hash"), "node", "left").select(
            "node", (F.col("c") + F.coalesce("flow", F.lit(0.0))).alias("x")
        )

    start, runs = constant.select("node", F.col("c").alias("x")), []
    for job in range(-(-max_iter // steps_per_job)):
        # Plans are kept a few steps deep: deeper chains cost more to plan than
        # to run. Each checkpoint is reliable, so a lost executor recomputes at
        # most ``steps_per_job`` steps.
        end = start
        for _ in range(steps_per_job):
            end = step(end)
        run = end.join(start.withColumnRenamed("x", "old").hint("shuffle_hash"), "node")
        run = _checkpointed(run.select("node", F.col("x").alias(f"x{job}"), (F.col("x") - F.col("old")).alias(f"d{job}")))
        runs = [*runs, (job, run)][-remembered:]
        joined = run
        for _, earlier in runs[:-1]:
            joined = joined.join(earlier.hint("shuffle_hash"), "node")
        rel = {j: F.col(f"d{j}") / F.col(f"x{job}") for j, _ in runs}
        pairs = [F.sum(rel[i] * rel[j]) for i in rel for j in rel]
        change, *products = joined.where(F.col(f"x{job}") != 0).agg(F.max(F.abs(rel[job])), *pairs).first()
        if not change or change < rel_tol / 10:
            return result(run, f"x{job}")
        if change >= 1:
            # Some page has only now been reached: earlier results say nothing about it.
            runs, start = [], run.select("node", F.col(f"x{job}").alias("x"))
            continue
        weights = _least_change(np.array(products).reshape(len(runs), -1))
        start = joined.select("node", sum(F.lit(v) * F.col(f"x{j}") for v, j in zip(weights, rel)).alias("x"))
    raise RuntimeError(f"the scores did not settle within {max_iter} steps")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-5,
    max_iter: int = 2000,
    steps_per_job: int = 2,
) -> DataFrame:
    """Stationary scores of a random surfer over weighted edges (src, dst, w).

    With uniform teleportation and pages without outgoing edges spreading
    their score evenly, the scores are the normalized solution of
    x = 1 + damping * P^T x (P row-stochastic over out-weights). That form
    needs no per-step global sum, so each step is a single join and aggregate.
    """
    e = _checkpointed(edges.groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = e.join(out_w, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("m")
    )
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    x = _fixed_point(links, nodes.select("node", F.lit(1.0).alias("c")), rel_tol, max_iter, steps_per_job)
    total = x.agg(F.sum("x").alias("total"))
    return (
        x.withColumn("k", F.lit(0))
        .join(F.broadcast(total.withColumn("k", F.lit(0))), "k")
        .select(F.col("node").alias("page"), (F.col("x") / F.col("total")).alias("rank"))
    )


def page_rank_of_pages(events: DataFrame, **kwargs) -> DataFrame:
    """PageRank over page transitions between distinct, non-NULL pages."""
    linked = (F.col("moves") > 0) & F.col("from_page").isNotNull() & (F.col("from_page") != F.col("to_page"))
    edges = _move_counts(events).where(linked).select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("moves").alias("w"))
    return page_rank(edges, **kwargs)


def reach_probability(
    moves: DataFrame,
    visits: DataFrame,
    target: str,
    rel_tol: float = 1e-7,
    max_iter: int = 5000,
    steps_per_job: int = 2,
) -> DataFrame:
    """Least non-negative h with h(target) = 1 and h(a) = sum_b P(a, b) h(b).

    ``moves`` holds (from_page, to_page, moves); ``visits`` holds (page,
    out) with ``out`` the events on the page, so the rest of ``out`` is the
    chance to leave. With r(a) = P(a, target) and Q the moves among the other
    pages, h = r + Q h; iterating from h = r rises to the least solution.
    """
    p = moves.join(visits.withColumnRenamed("page", "from_page"), "from_page").where(
        F.col("from_page") != F.lit(target)
    ).select("from_page", "to_page", (F.col("moves") / F.col("out")).alias("p"))
    to_target = p.where(F.col("to_page") == F.lit(target)).groupBy("from_page").agg(F.sum("p").alias("r"))
    links = p.where(F.col("to_page") != F.lit(target)).select(
        F.col("to_page").alias("src"), F.col("from_page").alias("dst"), F.col("p").alias("m")
    )
    constant = (
        visits.where(F.col("page") != F.lit(target))
        .join(to_target.withColumnRenamed("from_page", "page"), "page", "left")
        .select(F.col("page").alias("node"), F.coalesce("r", F.lit(0.0)).alias("c"))
    )
    h = _fixed_point(links, constant, rel_tol, max_iter, steps_per_job)
    target_row = visits.where(F.col("page") == F.lit(target)).select(F.col("page").alias("node"), F.lit(1.0).alias("x"))
    return h.unionByName(target_row).select(F.col("node").alias("page"), F.col("x").alias("h"))


def checkout_reach_probability(events: DataFrame, target: str = "/checkout", **kwargs) -> DataFrame:
    """Chance that a session standing on a page reaches ``target`` before it ends.

    Events without a page are left out before sessions are built.
    """
    counts = _checkpointed(_move_counts(events.where(F.col("page").isNotNull())))
    moves = counts.where(F.col("moves") > 0).select("from_page", "to_page", "moves")
    visits = _checkpointed(counts.groupBy(F.col("from_page").alias("page")).agg(F.sum("visits").alias("out")))
    h = reach_probability(moves, visits, target, **kwargs)
    return h.select("page", F.col("h").alias("p_reach_checkout"))


PAGE_TRANSITIONS_SQL = """
WITH z AS (SELECT DISTINCT * FROM app_events WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM z WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
m AS (SELECT user_id, sid, lag(page) OVER v AS from_page, page AS to_page, row_number() OVER v AS rn
      FROM g WINDOW v AS (PARTITION BY user_id, sid ORDER BY ts, event_id))
SELECT from_page, to_page, COUNT(*) AS moves, COUNT(DISTINCT (user_id, sid)) AS sessions
FROM m WHERE rn > 1 GROUP BY 1, 2
"""
