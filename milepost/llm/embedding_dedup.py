"""Find near-duplicate embeddings using candidates from multi-index Hamming tables, reranked by cosine similarity.

Identical vectors are deduplicated first, and only keys are shuffled to find buckets with more than one vector. Buckets
are compared in tiles of bounded size, which spreads a hot bucket over many tasks. Instead of every matching pair, a
tile returns a match count per vector and enough edges to preserve connectivity. Vectors within half the threshold
angle of a pivot form a *ball*. They all match each other, so a dense cluster is counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.binary_codes import MAX_KEY_BITS, HammingTables, normalize_rows
from milepost.llm.frames import TASK_EDGES, digest, stored, working_space
from milepost.llm.workers import to_list_array, prepare_workers
from milepost.operators.components import connected_components
from milepost.sources.workspace import ScratchSpace

# Key bits beyond those needed to index the largest label's vectors, so that most buckets hold a single vector.
_EXTRA_KEY_BITS = 3
_ENCODING_BATCH_SIZE = 1_024
# Only buckets with more vectors than this are searched for balls.
_HOT_BUCKET_SIZE = 32


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the cosine similarity search.

    Vectors match at a similarity of at least ``threshold``; ``recall`` is the target for pairs exactly at that value.
    The codes are trained on a seeded sample of at most ``max_sample`` vectors, but every vector is indexed. A task
    compares two blocks of about ``tile_vectors`` vectors each at a time.
    """

    threshold: float = 0.93
    recall: float = 0.995
    max_sample: int = 4_096
    tile_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall <= 1
            and min(self.max_sample, self.tile_vectors) >= 1
        ):
            raise ValueError(
                "threshold and recall must be between 0 and 1, and the sizes at least 1"
            )


def find_embedding_duplicates(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (its connected component's smallest id) and ``kept`` flag.

    Vectors with the same dimension and label are compared in double precision. Pairs below the threshold never match.
    A row matches nothing if its label is null, or if its vector is null, zero or has a null or non-finite element.
    Each row counts as a separate vector, so duplicate rows match each other, and every row whose id equals its
    component id is kept. A component id is null only if all ids in the component are null. Other columns are dropped.
    """
    label = F.lit(0) if label_column is None else F.col(label_column)
    df = embeddings.select(
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    df = df.withColumn("digest", F.when(F.expr(is_valid), digest("label", "vector")))

    with working_space(embeddings.sparkSession) as scratch:
        nodes = scratch.table(_deduplicate_vectors(df))
        edges = scratch.table(_find_edges(nodes, config, scratch))
        summary = scratch.table(_summarize_nodes(nodes, edges, scratch))
        labelled = df.join(summary, "digest", "left").withColumn(
            "first", F.coalesce("first", "id")
        )
        result = labelled.select(
            F.col("id").alias(id_column),
            F.expr("coalesce(n_links, 0) AS n_links"),
            F.expr("first AS component_id"),
            F.expr("id <=> first AS kept"),
        )
        return stored(result, "embedding-duplicates")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct label and vector. Nodes are only compared within their ``family``."""
    family = F.struct("label", F.size("vector").alias("length"))
    first_values = F.first(family).alias("family"), F.first("vector").alias("vector")
    grouped = df.filter("digest IS NOT NULL").groupBy("digest")
    deduplicated = grouped.agg(
        *first_values, F.count("*").alias("copies"), F.min("id").alias("id")
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_edges(
    nodes: DataFrame, config: SearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its component, with the node's partial match count in ``links``."""
    spark = nodes.sparkSession
    schema = "node bigint, root bigint, links bigint"
    largest_family = (
        nodes.groupBy("family").count().orderBy(F.desc("count"), "family").first()
    )
    if largest_family is None:
        return spark.range(0).selectExpr("id AS node", "id AS root", "id AS links")
    eligible_nodes = nodes.filter(
        F.col("family.length") == largest_family.family.length
    )
    sampled_nodes = eligible_nodes.orderBy(
        F.xxhash64(F.lit(config.seed), "digest")
    ).limit(config.max_sample)
    sample = _to_matrix(
        sampled_nodes.select("vector").toArrow()["vector"].combine_chunks()
    )
    key_bits = min(largest_family["count"].bit_length() + _EXTRA_KEY_BITS, MAX_KEY_BITS)
    tables = HammingTables.learn(
        normalize_rows(sample), key_bits, config.threshold, config.recall, config.seed
    )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_compare_tiles(batch, config.threshold)), ["node", "root", "links"]
            )

    prepare_workers(spark)
    encoded = scratch.table(
        _with_bucket_keys(nodes.select("node", "family", "copies", "vector"), tables)
    )
    entries = encoded.select(
        "node", "family", F.posexplode("keys").alias("table", "key")
    )
    entries = entries.select(
        "node", "table", F.xxhash64("family", "table", "key").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    collisions = scratch.table(
        entries.join(scratch.table(buckets.filter("size > 1")), "bucket")
    )

    balls = scratch.table(_assign_pivots(collisions, nodes, config.threshold))
    ball_totals = scratch.table(
        balls.groupBy("ball").agg(F.sum("copies").alias("total"))
    )
    ball_edges = balls.join(ball_totals, "ball").selectExpr(
        "node", "ball AS root", "total - copies AS links"
    )
    candidates = scratch.table(
        collisions.join(balls, "node", "left").select(*entries.columns, "ball")
    )
    return ball_edges.union(
        _build_tiles(candidates, encoded, config.tile_vectors, scratch).mapInArrow(
            rerank, schema
        )
    )


def _with_bucket_keys(nodes: DataFrame, tables: HammingTables) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for same_dim_batch in (
                batch.filter(pc.equal(dims, dim)) for dim in dims.unique()
            ):
                for start in range(0, len(same_dim_batch), _ENCODING_BATCH_SIZE):
                    chunk = same_dim_batch.slice(start, _ENCODING_BATCH_SIZE)
                    keys = tables.keys(normalize_rows(_to_matrix(chunk["vector"])))
                    yield chunk.append_column(
                        "keys",
                        to_list_array(keys.ravel(), [keys.shape[1]] * len(chunk)),
                    )

    return nodes.mapInArrow(
        encode, nodes.withColumn("keys", F.lit(None).cast("array<int>")).schema
    )


def _assign_pivots(
    collisions: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``node`` within half the threshold angle of its pivot, with the pivot's id as its ``ball``.

    A node's pivot is the smallest node across its hot buckets. Nearly all members of a dense cluster collide with the
    cluster's smallest node in some table, so they choose the same pivot.
    """

    def dot(left: str, right: str) -> Column:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (sum, term) -> sum + term)"
        )

    assigned = (
        collisions.filter(F.col("size") > _HOT_BUCKET_SIZE)
        .groupBy("node")
        .agg(F.min("pivot").alias("ball"))
    )
    # Vectors whose squares would overflow or lose precision fall back to tile comparison, which rescales them first.
    with_norm = nodes.withColumn("norm", F.sqrt(dot("vector", "vector"))).filter(
        F.col("norm").between(1e-100, 1e100)
    )
    pivots = with_norm.selectExpr(
        "node AS ball", "family", "vector AS pivot", "norm AS pivot_norm"
    )
    min_dot = (
        (math.cos(math.acos(threshold) / 2) + 1e-9)
        * F.col("norm")
        * F.col("pivot_norm")
    )
    members = (
        assigned.join(with_norm, "node")
        .join(pivots, ["ball", "family"])
        .filter(dot("vector", "pivot") >= min_dot)
    )
    return members.select("node", "ball", "copies")


def _build_tiles(
    candidates: DataFrame, encoded: DataFrame, tile_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    """Split buckets into blocks and collect the ``members`` of each block pair, flagging those in the ``upper`` block.

    A bucket's largest ball gets its own blocks, which are numbered after the others and never paired with each other.
    """
    block_counts = (
        candidates.groupBy("bucket", "ball")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(if(ball IS NULL, 0, count) AS size, ball)) AS largest"),
            F.sum("count").alias("size"),
        )
        .selectExpr(
            "bucket",
            "largest.ball AS largest_ball",
            f"ceil((size - largest.size) / {tile_vectors}) AS outer_lots",
            f"ceil(largest.size / {tile_vectors}) AS inner_lots",
        )
    )
    salted = (
        candidates.join(scratch.table(block_counts.filter("outer_lots > 0")), "bucket")
        .join(encoded, "node")
        .selectExpr(
            "*", "(ball = largest_ball) IS TRUE AS inside", "xxhash64(node) AS draw"
        )
        .selectExpr(
            "*",
            "if(inside, outer_lots + pmod(draw, inner_lots), pmod(draw, outer_lots)) AS lot",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, outer_lots + if(inside, 0, inner_lots) - 1)) AS partner",
        )
    )
    # A vector outside any ball gets a unique negative ball id.
    member = "node, copies, vector, coalesce(ball, ~node) ball, slice(keys, 1, table) keys, lot > partner upper"
    pair = F.least("lot", "partner").alias("low"), F.greatest("lot", "partner").alias(
        "high"
    )
    tiles = salted.groupBy("bucket", "family", "table", *pair).agg(
        F.expr(f"collect_list(struct({member})) AS members")
    )
    return tiles.selectExpr("low = high AS one_lot", "members")


def _compare_tiles(tiles: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return a three-row array of matched nodes, their roots and their match counts, including exact duplicates.

    Pairs that share a ball or a key in an earlier table are counted there and skipped here, so the counts are additive.
    """
    members = tiles["members"].flatten()
    nodes, copies, balls, upper = (
        members.field(name).to_numpy(False)
        for name in ("node", "copies", "ball", "upper")
    )
    vectors = members.field("vector")
    keys = members.field("keys")
    end_offsets = np.cumsum(pc.list_value_length(tiles["members"]).to_numpy()).tolist()

    edges = [np.zeros((3, 0), np.int64)]
    for is_single_block, start, end in zip(
        tiles["one_lot"].to_pylist(), [0, *end_offsets], end_offsets
    ):
        unit_vectors = normalize_rows(_to_matrix(vectors[start:end]))
        is_upper = upper[start:end]
        adj = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if not adj.any():
            continue
        adj &= is_single_block | (is_upper[:, None] != is_upper)
        for dedup_keys in [balls[start:end], *_to_matrix(keys[start:end]).T.copy()]:
            adj &= dedup_keys[:, None] != dedup_keys
        adj |= adj.T
        tile_edges = np.stack(
            [
                nodes[start:end],
                nodes[start:end][_find_component_roots(adj)],
                adj @ copies[start:end],
            ]
        )
        edges.append(tile_edges[:, tile_edges[2] > 0])
    return np.hstack(edges)


def _find_component_roots(adj: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adj))
    unvisited = adj.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = adj[root]
        while frontier.any():
            roots[frontier], unvisited[frontier] = root, False
            frontier = adj[frontier].any(axis=0) & unvisited
    return roots


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _summarize_nodes(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``digest`` with its per-row match count (``n_links``) and its component's smallest id (``first``)."""
    labels = connected_components(
        edges.selectExpr("node AS a", "root AS b"), TASK_EDGES
    )
    with_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    labelled = scratch.table(
        with_counts.join(labels, "node", "left").selectExpr(
            "digest",
            "id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    representatives = scratch.table(
        labelled.groupBy("component").agg(F.min("id").alias("first"))
    )
    return labelled.join(representatives, "component").select(
        "digest", "n_links", "first"
    )
