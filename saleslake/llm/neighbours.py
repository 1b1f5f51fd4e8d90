"""Approximate nearest neighbours by largest inner product, on a neighbour graph.

NN-descent builds the graph: neighbours of a neighbour are likely neighbours.  Each round joins
every vector's neighbours, forward and reverse, at that vector, compares them there and keeps
each one's best.  The first graph comes from comparing vectors within small blocks of similar
direction.  A query then walks the graph greedily, from both ends of its links: it opens the
best vectors seen so far, scores their neighbours and stops when all that are in view are open.

Equal vectors are one node, so thousands of copies cannot crowd out everything else.  The graph
orders by distance after one added component gives all vectors the same length; then the
nearest by distance are those with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import read, stored

NEIGHBOURS = 20
# Vectors in a block of the first graph, and how often blocks are drawn.
BLOCK, DRAWS = 4096, 6
# Neighbours a vector brings together in a round, each way, and the most that each takes along.
JOINED, TAKEN = 16, 8
# Rounds end when fewer than this share of all neighbours is new.
SETTLED, MOST_ROUNDS = 0.05, 8
# Vectors a query keeps in view, how many of them it opens at a time, and how many it scores exactly.
VIEW, OPENED, EXACT = 160, 80, 60
# Links of each vector to random others, so that no cluster is cut off, and vectors they are drawn among.
FAR, AMONG = 3, 256
# Queries and vectors compared at once where the graph leaves a query short of neighbours.
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 256, 32768

LINKS = "a long, b long, near float"


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | pa.Table]:
    """All rows with the same value in the first column together; rows come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            if held and held[0].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def matrix(column, kind: str) -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids, vectors as bytes and lengths of all rows that can be compared."""
    for batch in batches:
        rows = []
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key is not None and vector.is_valid:
                v = vector.values.to_numpy(zero_copy_only=False).astype("<f8")
                if len(v) and np.isfinite(v).all() and v.any():
                    rows.append((key, (v + 0.0).tobytes(), float(np.sqrt(v @ v))))
        key, vector, length = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(vector, pa.binary()),
                                          pa.array(length, pa.float64())], ["id", "vector", "length"])


def unpacked(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions, and lengths as shares of the longest, from rows of code bytes."""
    v = codes[:, :-8].astype(np.float32)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return v, np.ascontiguousarray(codes[:, -8:]).view("<f8")[:, 0]


def _codes(longest: float, seed: int) -> Callable:
    """Short forms of the vectors, with the block and place they sort to.

    Components are rounded on each vector's own scale and its length follows as a float, so
    one long vector takes no precision from the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = matrix(batch.column(1), "<f8")
                length = np.sqrt((v * v).sum(1)) / longest
                v = v / np.abs(v).max(1, keepdims=True)
                small = np.column_stack([np.rint(v * 127).astype(np.int8), length[:, None].view(np.int8)])
                sides = v @ np.random.default_rng(seed).standard_normal((v.shape[1], 16 * DRAWS))
                bits = (sides > 0).reshape(len(v), DRAWS, 16) @ (1 << np.arange(15, -1, -1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x.tobytes() for x in small], pa.binary()),
                     pa.array(list(bits), pa.list_(pa.int64()))], ["id", "code", "sides"])
    return run


def _best(ids: np.ndarray, codes: np.ndarray, count: int, fresh: np.ndarray | None = None,
          worst: np.ndarray | None = None) -> pa.RecordBatch:
    """The nearest others of each member of a group, by half the squared distance below zero.

    With ``fresh``, two members that are both old have met here before and are left out; with
    ``worst``, so is whatever is no nearer than that to a member.
    """
    v, length = unpacked(codes)
    added = np.sqrt(np.maximum(0, 1 - length * length))
    count = min(count, len(ids) - 1)
    parts = []
    for at in range(0, len(ids), 512):
        rows = slice(at, at + 512)
        like = v[rows] @ v.T * np.outer(length[rows], length) - (1 - np.outer(added[rows], added))
        like = like.astype(np.float32)
        like[np.arange(len(like)), np.arange(at, at + len(like))] = -np.inf
        if fresh is not None:
            like[~(fresh[rows, None] | fresh)] = -np.inf
            like[like <= worst[rows, None]] = -np.inf
        top = np.argpartition(like, -count, 1)[:, -count:] if count else np.zeros((len(like), 0), int)
        near = np.take_along_axis(like, top, 1).ravel()
        real = near > -np.inf
        parts.append((np.repeat(ids[rows], count)[real], ids[top.ravel()][real], near[real]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["a", "b", "near"])


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours within runs of rows that one draw sorted by direction."""
    def links(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, held)) > 1:
            table = pa.Table.from_batches(held)
            yield _best(table["id"].to_numpy(), matrix(table["code"], np.int8), NEIGHBOURS // 2)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        draws = batch.column(0).to_numpy()
        turns = (np.flatnonzero(np.diff(draws)) + 1).tolist()
        for a, b in zip([0, *turns], [*turns, len(draws)]):
            for at in range(a, b, BLOCK):
                part = batch.slice(at, min(BLOCK, b - at))
                if held and (held[0].column(0)[0] != part.column(0)[0] or sum(map(len, held)) >= BLOCK):
                    yield from links(held)
                    held = []
                held.append(part)
    yield from links(held)


def _meeting_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the neighbours of each vector learn of each other."""
    made, rows = [], 0
    for group in in_groups(batches):
        if len(group) > 1:
            made.append(_best(group["id"].to_numpy(), matrix(group["code"], np.int8), TAKEN,
                              group["fresh"].to_numpy() > 0, group["worst"].to_numpy()))
            rows += len(made[-1])
            if rows > 50_000:
                yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                made, rows = [], 0
    yield from pa.Table.from_batches(made).combine_chunks().to_batches() if made else ()


def nearest_first(by: str, order: str = "near", then: str = "b"):
    return F.row_number().over(Window.partitionBy(by).orderBy(F.col(order).desc(), then))


def neighbour_graph(codes: DataFrame) -> DataFrame:
    """The nearest neighbours ``b`` of every node ``a``, from ``id``, ``code`` and ``sides``."""
    def kept(links: DataFrame) -> DataFrame:
        one = links.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
        return stored(one.withColumn("place", nearest_first("a")).where(F.col("place") <= NEIGHBOURS), "graph")

    places = codes.select("id", "code", F.posexplode("sides").alias("draw", "side"))
    blocks = places.repartitionByRange("draw", "side", "id").sortWithinPartitions("draw", "side", "id")
    graph = kept(blocks.select("draw", "id", "code").mapInArrow(_block_links, LINKS).withColumn("fresh", F.lit(1)))
    for _ in range(MOST_ROUNDS):
        forward = graph.where(F.col("place") <= JOINED).select(F.col("a").alias("at"), F.col("b").alias("id"), "fresh")
        reverse = (graph.withColumn("back", nearest_first("b", then="a")).where(F.col("back") <= JOINED)
                   .select(F.col("b").alias("at"), F.col("a").alias("id"), "fresh"))
        worst = graph.where(F.col("place") == NEIGHBOURS).select(F.col("a").alias("id"), F.col("near").alias("worst"))
        meeting = (forward.union(reverse).groupBy("at", "id").agg(F.max("fresh").alias("fresh"))
                   .join(codes.join(worst, "id", "left"), "id")
                   .select("at", "id", "code", "fresh", F.coalesce("worst", F.lit(-3.0)).cast("float").alias("worst"))
                   .repartition("at").sortWithinPartitions("at"))
        met = meeting.mapInArrow(_meeting_links, LINKS).withColumn("fresh", F.lit(1))
        graph = kept(graph.select("a", "b", "near", F.lit(0).alias("fresh")).union(met))
        if (graph.agg(F.avg("fresh")).first()[0] or 0) < SETTLED:
            break
    return graph.select("a", "b", "near")


def _adjacency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All neighbours of a node and their codes in one row."""
    for group in in_groups(batches):
        yield pa.RecordBatch.from_arrays(
            [group["a"][:1].combine_chunks(), pa.array([group["b"].to_numpy().tobytes()]),
             pa.array([b"".join(group["code"].to_pylist())])], ["a", "others", "codes"])


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the neighbours of opened nodes; those below the query's view are dropped."""
    for batch in batches:
        query, floor, own, others, codes = (batch.column(k).to_pylist() for k in range(5))
        rows = []
        for q, low, code, ids, near in zip(query, floor, own, others, codes):
            v, length = unpacked(np.frombuffer(near, np.int8).reshape(-1, len(code)))
            like = v @ unpacked(np.frombuffer(code, np.int8)[None])[0][0] * length
            keep = like > low
            rows.append((np.full(keep.sum(), q), np.frombuffer(ids, np.int64)[keep], like[keep].astype(np.float32)))
        parts = [np.concatenate(x) for x in zip(*rows)] if rows else [np.zeros(0, k) for k in ("i8", "i8", "f4")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts], ["query", "node", "near"])


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's best nodes so far; ``state`` is 0 for new, 1 for opened next, 2 for open."""
    for group in in_groups(batches):
        query, node, near, state = (group[c].to_numpy() for c in ("query", "node", "near", "state"))
        order = np.lexsort((-state, node))  # a node met again keeps its state
        order = order[np.concatenate([[True], np.diff(node[order]) != 0])]
        order = order[np.lexsort((node[order], -near[order]))][:VIEW]
        state = state[order].copy()
        state[state == 1] = 2
        state[np.flatnonzero(state == 0)[:OPENED]] = 1
        floor = np.full(len(order), near[order][-1] if len(order) == VIEW else -2, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query[order], node[order], near[order], state, floor)],
                                         ["query", "node", "near", "state", "floor"])


def far_links(codes: DataFrame) -> DataFrame:
    """Links between vectors that a random order puts next to each other."""
    groups = codes.count() // AMONG + 1
    place = F.xxhash64("id", "draw")
    order = Window.partitionBy("draw", F.pmod(place, F.lit(groups))).orderBy(place, "id")
    return (codes.select("id", F.explode(F.sequence(F.lit(1), F.lit(FAR))).alias("draw"))
            .select(F.col("id").alias("a"), F.lead("id").over(order).alias("b")).where("b is not null"))


def graph_search(graph: DataFrame, codes: DataFrame, starts: DataFrame) -> DataFrame:
    """Greedy search from the nodes in ``starts`` (column ``query``) for the nodes nearest to them.

    Returns up to ``VIEW`` rows ``query``, ``node``, ``near`` for each.
    """
    spark = graph.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reverse = (graph.withColumn("back", nearest_first("b", then="a")).where(F.col("back") <= NEIGHBOURS)
               .select(F.col("b").alias("a"), F.col("a").alias("b")))
    far = far_links(codes)
    links = graph.select("a", "b").union(reverse).union(far).union(far.select("b", "a")).distinct()
    packed = (links.join(codes.select(F.col("id").alias("b"), "code"), "b").select("a", "b", "code")
              .repartition("a").sortWithinPartitions("a").mapInArrow(_adjacency, "a long, others binary, codes binary"))
    # Kept by node across the steps, so that only the small set of opened nodes moves.
    index = stored(packed, "index").repartition(parts, "a").persist()
    # A query has nothing in the added component, so nearness to it orders by inner product.
    own = codes.select(F.col("id").alias("query"), F.col("code").alias("own")).join(starts, "query", "left_semi")
    own = stored(own, "walks")
    step = lambda rows: stored(rows.repartition("query").sortWithinPartitions("query").mapInArrow(
        _views, "query long, node long, near float, state int, floor float"), "view")
    view = step(own.select("query", F.col("query").alias("node"), F.lit(1.0).cast("float").alias("near"),
                           F.lit(0).alias("state")))
    while not view.where("state = 1").isEmpty():
        front = view.where("state = 1").join(own, "query").select("query", "floor", "own", "node")
        met = (front.repartition(parts, "node").join(index, F.col("node") == F.col("a"))
               .select("query", "floor", "own", "others", "codes")
               .mapInArrow(_opened, "query long, node long, near float").withColumn("state", F.lit(0)))
        view = step(view.drop("floor").union(met))
    index.unpersist()
    return view.select("query", "node", "near")


def inner_product(a: pa.Array, b: pa.Array) -> pa.Array:
    """Inner products of two columns of vectors given as bytes."""
    return pa.array((matrix(a, "<f8") * matrix(b, "<f8")).sum(1) if len(a) else np.zeros(0))


def _compared(k: int) -> Callable:
    """The ``k`` best rows of one part of the table for each query of a block."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(rows):
            q, v = matrix(queries["vector"], "<f8"), matrix(rows["vector"], "<f8")
            query, ids = queries["query"].to_numpy(), rows["id"].to_numpy()
            score = np.stack([(v * own).sum(1) for own in q])
            score[query[:, None] == ids] = -np.inf
            best = np.lexsort((np.broadcast_to(ids, score.shape), -score))[:, :k]
            found = [np.repeat(query, best.shape[1]), ids[best].ravel(), np.take_along_axis(score, best, 1).ravel()]
            found = [x[found[2] > -np.inf] for x in found]
        return pa.table(dict(zip(("query_id", "id", "score"), found)))
    return run


def all_compared(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The exact ``k`` nearest ``rows`` of each query, every block of queries against every part of the rows."""
    blocks, parts = queries.count() // QUERIES_AT_ONCE + 1, rows.count() // VECTORS_AT_ONCE + 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = (queries.select("query", "vector", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
             .withColumn("part", every(parts)))
    given = (rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
             .withColumn("block", every(blocks)))
    best = (asked.groupBy("block", "part").cogroup(given.groupBy("block", "part"))
            .applyInArrow(_compared(k), "query_id long, id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding", seed: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` (a condition on ``id``) picks.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score`` in double precision; ties go to
    the smaller id, and a row is not its own neighbour.  All vectors are of one length.  Rows
    whose id or vector is null, or whose vector is empty, zero or has a null or non-finite
    component, take no part.  Every other row is indexed.  Repeated ids are rows of their own, but
    none is a neighbour of its own id.  Empty input gives no row.  Other columns are not read.

    A query for which the graph search finds fewer than ``k`` is compared with all rows instead.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                  .mapInArrow(_usable, "id long, vector binary, length double"), "vectors")
    longest = rows.agg(F.max("length")).first()[0] or 1.0
    nodes = stored(rows.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), "nodes")
    codes = stored(nodes.select("id", "vector").mapInArrow(_codes(longest, seed), "id long, code binary, sides array<long>"),
                   "codes")
    owner = rows.join(nodes.withColumnRenamed("id", "node"), "vector")
    # Ties go to the smaller id, so of equal vectors only the first k and one more can be a result.
    members = owner.select("node", "id").withColumn(
        "place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("place") <= k + 1)
    queries = stored(owner.where(is_query).select(F.col("id").alias("query"), F.col("node").alias("start"), "vector"), "queries")
    walks = queries.select(F.col("start").alias("query"), "vector").distinct()  # equal queries walk once
    found = graph_search(neighbour_graph(codes), codes, walks)
    best = found.withColumn("place", nearest_first("query", then="node")).where(F.col("place") <= max(EXACT, 2 * k))
    vectors = nodes.select(F.col("id").alias("node"), F.col("vector").alias("other"))
    score = F.arrow_udf(inner_product, "double")("vector", "other")
    scored = (best.select("query", "node").join(vectors, "node").join(walks, "query")
              .select(F.col("query").alias("start"), "node", score.alias("score")))
    ranked = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    result = stored(queries.select("query", "start").join(scored, "start").join(members, "node").where("query != id")
                    .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
                    .select(F.col("query").alias("query_id"), "rank", "id", "score"), "nearest")
    full = result.where(F.col("rank") == min(k, rows.count() - 1)).select(F.col("query_id").alias("query"))
    short = queries.select("query", "vector").join(full, "query", "left_anti")
    if short.isEmpty():
        return result
    exact = all_compared(short, rows, k)
    return result.join(full.withColumnRenamed("query", "query_id"), "query_id", "left_semi").unionByName(exact)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = nearest(read(spark, tables, "embeddings"), F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
