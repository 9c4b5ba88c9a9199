"""Approximate nearest neighbours by inner product: a graph built by NN-descent, searched greedily.

NN-descent rests on one fact: a neighbour of a neighbour is likely a neighbour.  Each round brings the neighbours of
every vector together, compares them with each other and keeps the best for each.  Every step is a Spark join or
grouping; what meets in one place is bounded by the number of neighbours, never by the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.llm.grouping import cut


def _compared(best: int):
    """For (group, members): the ``best`` other members of each member, as (id, near, scores)."""
    def run(batches):
        for batch in batches:
            ids, near, scores = [], [], []
            for members in batch.column(0):
                k = np.array(members.values.field("id"), np.int64)
                v = np.frombuffer(b"".join(members.values.field("v").to_pylist()), np.float16).reshape(len(k), -1).astype(np.float32)
                s = v @ v.T
                s[k[:, None] == k] = -np.inf
                top = np.argpartition(-s, best, axis=1)[:, :best] if len(k) > best else np.argsort(-s, axis=1)
                for row, at in enumerate(top):
                    at = at[s[row, at] > -np.inf]
                    ids.append(k[row])
                    near.append(k[at])
                    scores.append(s[row, at])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float32()))],
                                             names=["id", "near", "scores"])
    return run


def _merged(most: int):
    """For (id, lists of near, lists of scores): the ``most`` best different ones."""
    def run(batches):
        for batch in batches:
            near, scores = [], []
            for lists, values in zip(batch.column(1), batch.column(2)):
                k, at = np.unique(np.array(lists.values.flatten(), np.int64), return_index=True)
                s = np.array(values.values.flatten(), np.float32)[at]
                order = np.argsort(-s, kind="stable")[:most]
                near.append(k[order])
                scores.append(s[order])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float32()))],
                                             names=["id", "near", "scores"])
    return run


def _half(largest: float):
    """Vectors in half precision, all multiplied by one power of two that brings ``largest`` near 1."""
    power = -int(np.frexp(largest)[1])

    def run(batches):
        for batch in batches:
            halves = [np.ldexp(np.array(v.values, np.float64), power).astype(np.float16).tobytes() for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(halves, pa.binary())], names=["id", "v"])
    return run


def _closer(groups: DataFrame, graph: DataFrame | None, neighbours: int) -> DataFrame:
    """The graph after comparing the members of each of ``groups`` (group, id, v)."""
    found = (groups.groupBy("group").agg(F.collect_list(F.struct("id", "v")).alias("members")).where("size(members) > 1")
             .select("members").mapInArrow(_compared(neighbours if graph is None else neighbours // 3), "id long, near array<long>, scores array<float>"))
    found = found if graph is None else found.unionByName(graph)
    return cut(found.groupBy("id").agg(F.collect_list("near").alias("near"), F.collect_list("scores").alias("scores"))
               .mapInArrow(_merged(neighbours), "id long, near array<long>, scores array<float>"))


def _placed(cuts: list[tuple[np.ndarray, np.ndarray]], orders: int):
    """For (id, v): the cell of each vector in every order after ``cuts``, and its place along the next direction.

    A cell that was cut is known by its number times ``orders`` plus the order; cell c is cut into 2 c and 2 c + 1.
    """
    def run(batches):
        for batch in batches:
            v = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float16).reshape(batch.num_rows, -1).astype(np.float64)
            # Vectors that are equal in half precision are told apart by their ids.
            ids = np.array(batch.column(0), np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            shift = (1e-6 * np.linalg.norm(v, axis=1) * (ids >> np.uint64(11)) / 2.0 ** 53)[:, None]
            cells = np.ones((len(v), orders), np.int64)
            for level in range(len(cuts) + 1):
                at = v @ np.random.default_rng([5, level]).standard_normal((v.shape[1], orders)) + shift
                if level < len(cuts):
                    known, middle = cuts[level]
                    names = cells * orders + np.arange(orders)
                    k = np.minimum(np.searchsorted(known, names), len(known) - 1)
                    cells = np.where(known[k] == names, 2 * cells + (at > middle[k]), cells)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64())), pa.array(list(at), pa.list_(pa.float64()))],
                                             names=["id", "v", "cells", "at"])
    return run


def _cells(halves: DataFrame, orders: int, together: int) -> DataFrame:
    """(group, id, v): ``orders`` times all vectors, in cells of at most ``together``.

    Larger cells are cut at their middle along a new random direction until none is left, so a dense cluster is cut by
    nearness too.
    """
    cuts: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        placed = halves.mapInArrow(_placed(cuts, orders), "id long, v binary, cells array<long>, at array<double>")
        large = (placed.select(F.posexplode(F.arrays_zip("cells", "at")).alias("o", "x"))
                 .groupBy((F.col("x.cells") * orders + F.col("o")).alias("name"))
                 .agg(F.count("*").alias("n"), F.percentile_approx("x.at", 0.5).alias("middle")).where(F.col("n") > together)
                 .orderBy("name").collect())
        if not large:
            return placed.select("id", "v", F.posexplode("cells").alias("o", "cell")).select(F.struct("o", "cell").alias("group"), "id", "v")
        cuts.append((np.array([r["name"] for r in large], np.int64), np.array([r["middle"] for r in large])))


def neighbour_graph(vectors: DataFrame, neighbours: int = 30, settled: float = 0.01, orders: int = 20, together: int = 1000) -> DataFrame:
    """(id, near, scores): about the ``neighbours`` nearest of each of ``vectors`` (id, vector), all different.

    The first graph compares the vectors of each cell of ``orders`` random partitions.  Rounds of NN-descent follow
    until one changes no more than a share of ``settled`` of all neighbours.
    """
    largest = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 1.0
    halves = cut(vectors.select("id", "vector").mapInArrow(_half(largest), "id long, v binary"))
    graph = _closer(_cells(halves, orders, together), None, neighbours)
    turn, changed = 0, 1.0
    while changed > settled:
        links = graph.select(F.col("id").alias("group"), F.explode(F.slice("near", 1, neighbours * 2 // 3)).alias("id"))
        # A vector that is near to very many passes on a random few of them each round.
        back = (links.select(F.col("id").alias("group"), F.col("group").alias("id"))
                .withColumn("k", F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("id", F.lit(turn)))))
                .where(F.col("k") <= neighbours // 2).drop("k"))
        own = graph.select(F.col("id").alias("group"), "id")
        before = graph.select("id", F.col("near").alias("before"))
        graph = _closer(links.unionByName(back).unionByName(own).distinct().join(halves, "id"), graph, neighbours)
        changed = graph.join(before, "id").agg(F.try_divide(F.sum(F.size(F.array_except("near", "before"))), F.sum(F.size("near")))).first()[0] or 0.0
        turn += 1
    return graph


def _scored(asked: np.ndarray, keep: int):
    """For (id, vector, queries): the ``keep`` best nodes of each query among a task's rows, as (query, id, score)."""
    def run(batches):
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            queries = [np.array(q.values, np.int64) for q in batch.column(2)]
            scores = [asked[q] @ np.array(v.values, float) for v, q in zip(batch.column(1), queries)]
            ids = np.repeat(np.array(batch.column(0), np.int64), [len(q) for q in queries])
            held = [np.concatenate(x) for x in ((held[0], *queries), (held[1], ids), (held[2], *scores))]
            order = np.lexsort((held[1], -held[2], held[0]))
            held = [x[order] for x in held]
            first = np.searchsorted(held[0], held[0])
            held = [x[np.arange(len(first)) - first < keep] for x in held]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["query", "id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = 60, block: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` found nearest to each of ``queries``.

    ``vectors`` has vec_id and embedding; ``queries`` has the vec_id of rows of it, which are never their own result.
    Nearness is the inner product in double precision, ties to the smaller vec_id.  A search starts at the query's own
    node and goes on to the neighbours of the ``width`` best nodes found until it has visited all of these.  About
    ``block`` queries search at once, their vectors sent to every task.

    Null, empty and zero vectors and those with null or non-finite numbers take no part.  Equal vectors are one node of
    the graph, with as many of its smallest ids as a result can need.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), finite.alias("ok"))
             .where("ok and exists(vector, x -> x != 0)").drop("ok"))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = cut(valid.withColumn("k", first).where(F.col("k") <= k + 1)
                .groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    graph = neighbour_graph(nodes).select("id", "near")
    asked = cut(valid.join(queries.select("vec_id").distinct(), "vec_id").join(nodes.select("vector", "id"), "vector")
                .select(F.col("vec_id").alias("query_id"), "id", "vector").dropDuplicates(["query_id"]))
    blocks = max(1, -(-asked.count() // block))
    found = None
    for b in range(blocks):
        part = _search(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == b), nodes, graph, k, width)
        found = part if found is None else found.unionByName(part)
    return found


def _search(asked: DataFrame, nodes: DataFrame, graph: DataFrame, k: int, width: int) -> DataFrame:
    """``nearest`` for one block of queries (query_id, id, vector), with ``id`` the node of the query."""
    spark, keep = asked.sparkSession, k + 1 + width
    rows = asked.orderBy("query_id").collect()
    names = spark.createDataFrame([(i, r.query_id, r.id) for i, r in enumerate(rows)], "query long, query_id long, id long")
    score = _scored(np.array([r.vector for r in rows], float), keep)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def reached(pairs: DataFrame) -> DataFrame:
        return (nodes.select("id", "vector").join(pairs.groupBy("id").agg(F.collect_set("query").alias("queries")), "id")
                .mapInArrow(score, "query long, id long, score double"))

    pool = cut(reached(names).withColumn("visited", F.lit(False)))
    while True:
        go = pool.withColumn("r", F.row_number().over(best)).where((F.col("r") <= width) & ~F.col("visited"))
        if go.isEmpty():
            break
        new = reached(go.join(graph, "id").select("query", F.explode("near").alias("id")))
        pool = cut(pool.join(go.select("query", "id", F.lit(True).alias("now")), ["query", "id"], "left")
                   .select("query", "id", "score", (F.col("visited") | F.col("now").isNotNull()).alias("visited"))
                   .unionByName(new.withColumn("visited", F.lit(False)))
                   .groupBy("query", "id").agg(F.max("score").alias("score"), F.max("visited").alias("visited"))
                   .withColumn("r", F.row_number().over(best)).where(F.col("r") <= keep * 2).drop("r"))
    top = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pool.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).join(nodes.select("id", "ids"), "id")
            .join(names.select("query", "query_id"), "query")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
