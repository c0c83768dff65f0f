"""Find near-duplicate document pairs or clusters with an exact Jaccard join on word shingles, using grouped prefixes.

When each set's shingles are sorted by ascending frequency, two similar sets must share a shingle in a short prefix.
Sets with the same size and prefix pass or fail every filter together, so they are filtered as one group and only then
expanded and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Clustering only needs enough edges to connect each component. Groups are therefore first compared with one hub per
prefix shingle, which connects a large cluster of near-duplicates in linear time. The exhaustive join then considers
only sets that are still in different components. Nothing is capped or sampled: the clusters are exact, barring
collisions of the 64-bit shingle hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from milepost.llm.frames import (
    TASK_EDGES,
    wrap_row,
    document_key,
    unwrap_row,
    stored,
    working_space,
)
from milepost.llm.words import SHINGLE_WORDS, sample_lowest_hashes, build_shingle_sets
from milepost.llm.workers import to_list_array, map_texts
from milepost.operators.components import connected_components
from milepost.sources.workspace import ScratchSpace

# Groups that probe the same prefix shingle are salted across tasks in chunks of about this size.
_PROBES_PER_LOT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )

    def least_overlap(self, union_size: str) -> Column:
        """Return the minimum overlap that meets the threshold, given the union size as a SQL expression.

        Uses integer arithmetic so that a ratio exactly at the threshold counts as a match.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        return F.expr(
            f"({numerator}L * ({union_size}) + {denominator - 1}) div {denominator}"
        )

    def is_reached(self, overlap: str, union_size: str) -> Column:
        """Check whether ``overlap / union_size`` meets the threshold. Both arguments are SQL expressions."""
        return F.expr(overlap) >= self.least_overlap(union_size)


class JaccardMatches(NamedTuple):
    """Matching ``pairs`` of distinct shingle sets, and the documents (``members``) that have each set."""

    pairs: DataFrame
    members: DataFrame


def find_jaccard_matches(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JaccardMatches:
    """Return all matching pairs with their Jaccard index, representing identical shingle sets by their smallest id.

    ``members`` holds each row's id, ``n_shingles`` and representative ``set_id``; rows that share a set match with
    index 1. ``pairs`` holds ``left_id`` (the smaller id), ``right_id`` and ``jaccard``. Distinct near-duplicates
    produce quadratically many pairs, so prefer ``find_jaccard_components`` when clusters are enough. Edge cases are
    handled as in that function. If different texts share an id, null included, that id refers to each of their sets.
    """
    with working_space(docs.sparkSession) as scratch:
        summaries, sets = _materialize_shingle_sets(
            docs, config, id_column, text_column, scratch
        )
        doc_keys = sets.select("node", "document")
        edges = scratch.table(_GroupedPrefixJoin(sets, config, scratch).links())
        joined = edges.join(doc_keys.toDF("a", "one"), "a").join(
            doc_keys.toDF("b", "other"), "b"
        )
        pairs = joined.selectExpr(
            "least(one, other).id AS left_id",
            "greatest(one, other).id AS right_id",
            "jaccard",
        )
        members = _with_representatives(
            summaries, summaries.filter("size > 0"), scratch
        )
        return JaccardMatches(
            stored(pairs, "links"), _select_output_columns(members, id_column, "set_id")
        )


def find_jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Shingles are built from the full text with A to Z lowercased; a text shorter than the shingle length becomes a
    single shingle. Null or blank text has no shingles and matches nothing. Rows that share an id are separate
    documents, and duplicate rows match like any identical texts. Null ids sort last, so a component id is null only if
    all ids in the component are null.
    """
    return _select_output_columns(
        _cluster_documents(docs, config, id_column, text_column),
        id_column,
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each cluster from ``find_jaccard_components``."""
    canonical = _cluster_documents(docs, config, id_column, text_column).filter(
        "document = first"
    )
    df = wrap_row(docs, document=document_key(id_column, text_column))
    # Deduplicate before the join, so each task drops its own duplicates ahead of the shuffle that both steps share.
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return unwrap_row(
        df.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical, "document", "semi"),
        {},
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``document`` key, its shingle set ``size`` and the smallest key in its cluster (``first``)."""
    with working_space(docs.sparkSession) as scratch:
        summaries, sets = _materialize_shingle_sets(
            docs, config, id_column, text_column, scratch
        )
        labelled = sets.join(
            _GroupedPrefixJoin(sets, config, scratch).components(), "node"
        )
        labelled = scratch.table(labelled.select("digest", "document", "component"))
        representatives = scratch.table(
            labelled.groupBy("component").agg(F.min("document").alias("first"))
        )
        matched = labelled.join(representatives, "component").select("digest", "first")
        return _with_representatives(
            summaries,
            summaries.filter("size > 0").select("digest", "document").union(matched),
            scratch,
        )


def _with_representatives(
    summaries: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``document``, ``size`` and ``first``: the digest's smallest candidate key, or the document's own key."""
    representatives = scratch.table(
        candidates.groupBy("digest").agg(F.min("document").alias("first"))
    )
    clusters = summaries.join(representatives, "digest", "left")
    return stored(
        clusters.selectExpr("document", "size", "coalesce(first, document) AS first"),
        "classes",
    )


def _select_output_columns(
    clusters: DataFrame, id_column: str, representative_column: str
) -> DataFrame:
    return clusters.select(
        F.col("document.id").alias(id_column),
        F.col("size").cast("bigint").alias("n_shingles"),
        F.col("first.id").alias(representative_column),
    )


def _materialize_shingle_sets(
    docs: DataFrame,
    config: SimilarityConfig,
    id_column: str,
    text_column: str,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Materialise a shingle set summary for every row, and the full shingles of each distinct set that may match."""
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    summaries = scratch.table(_summarize_shingle_sets(texts, config))
    non_empty = summaries.filter("size > 0")
    distinct_sets = non_empty.groupBy("digest", "size").agg(
        F.min("document").alias("document")
    )
    candidates = scratch.table(_filter_candidate_sets(distinct_sets, non_empty, config))
    return summaries, scratch.table(_build_full_sets(candidates, texts, config))


def _summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's set ``digest`` and ``size``, plus the ``probes`` used by ``_filter_candidate_sets``."""
    sample_fraction = 1.5 * (1 - config.threshold)

    def summarize(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, config.shingle_words)
        probes = [sample_lowest_hashes(shingles, sample_fraction) for shingles in sets]
        columns = {
            "digest": pa.array([xxh3_128_digest(shingles) for shingles in sets]),
            "size": pa.array(map(len, sets), pa.int32()),
            "probes": to_list_array(
                np.concatenate(probes), [len(hashes) for hashes in probes]
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    result_type = "struct<digest binary, size int, probes array<bigint>>"
    summaries = texts.withColumn(
        "outline", map_texts(texts.sparkSession, summarize, result_type, F.col("text"))
    )
    return summaries.select("document", "outline.*")


def _filter_candidate_sets(
    distinct_sets: DataFrame, summaries: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop the distinct sets whose prefix is guaranteed to contain only shingles that appear in no other set.

    This applies to most sets in a corpus, and counting the shingles in one part of the hash range finds enough unique
    ones to prove it. The remaining shingles of those sets are therefore never shuffled.
    """
    probes = summaries.select(
        F.xxhash64("digest").alias("owner"),
        "size",
        F.explode("probes").alias("shingle"),
    )
    aggregates = (
        F.min("owner").alias("owner"),
        F.max("owner").alias("last_owner"),
        F.min("size").alias("size"),
    )
    unique_shingles = (
        probes.groupBy("shingle").agg(*aggregates).filter("owner = last_owner")
    )
    unmatchable = (
        unique_shingles.groupBy("owner", "size")
        .count()
        .filter(~config.is_reached("size - count", "size"))
    )
    return distinct_sets.withColumn("owner", F.xxhash64("digest")).join(
        unmatchable, ["owner", "size"], "anti"
    )


def _build_full_sets(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each candidate set with all its ``shingles`` and a ``node`` id. Ids are only stable once materialised."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, config.shingle_words)
        return to_list_array(np.concatenate(sets), [len(hashes) for hashes in sets])

    docs = texts.join(candidates.hint("shuffle_hash"), "document").dropDuplicates(
        ["digest"]
    )
    hashed = docs.withColumn(
        "shingles",
        map_texts(texts.sparkSession, hash_shingles, "array<bigint>", F.col("text")),
    )
    return hashed.select(
        F.monotonically_increasing_id().alias("node"),
        "digest",
        "document",
        "size",
        "shingles",
    )


class _GroupedPrefixJoin:
    """Similarity self-join with grouped prefix filtering. The input sets must already be materialised."""

    def __init__(
        self, sets: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
    ) -> None:
        self._sets = sets
        self._similarity = config
        self._scratch = scratch
        self._members = scratch.table(self._prefixes())
        # If two prefixes hash to the same group, both are indexed, so the collision only adds candidates.
        groups = self._members.groupBy("group", "size", "shared", "prefix")
        self._groups = scratch.table(
            groups.agg(F.max(F.struct("centrality", "node")).alias("delegate"))
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one match."""
        hub_components = connected_components(
            self._verified(self._pairs_with_hubs()), TASK_EDGES
        )
        cross_edges = self._verified(self._pairs_across(hub_components))
        return connected_components(
            cross_edges.select("a", "b").union(hub_components), TASK_EDGES
        )

    def links(self) -> DataFrame:
        """Return every matching pair of nodes ``a`` and ``b`` exactly once."""
        return self._verified(
            self._pairs_across(
                self._members.selectExpr("node", "node AS component").limit(0)
            )
        )

    def _prefixes(self) -> DataFrame:
        """Return each node's ``group`` and ``prefix``, excluding unique shingles, which sort first but cannot match.

        ``shared`` counts its non-unique shingles. ``centrality`` is highest for the set its near-duplicates stem from.
        """
        shingles = self._sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = self._scratch.table(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        sorted_sets = (
            shingles.join(frequencies.hint("shuffle_hash"), "shingle")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle")))[
                    "shingle"
                ].alias("ordered"),
                F.count("*").alias("shared"),
                (F.sum(F.log("count")) / F.col("size")).alias("centrality"),
            )
            .filter(self._similarity.is_reached("shared", "size"))
        )
        prefix_length = F.col("shared") - self._similarity.least_overlap("size") + 1
        with_prefix = sorted_sets.withColumn(
            "prefix", F.slice("ordered", 1, prefix_length)
        )
        return with_prefix.withColumn("group", F.xxhash64("size", "prefix")).drop(
            "ordered"
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Return one posting per group and prefix ``shingle``; ``rest`` is the suffix length from that shingle on."""
        postings = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        return postings.withColumn("rest", F.expr("shared - place")).drop(
            "prefix", "shared", "place"
        )

    def _may_link(self, left: str, right: str) -> Column:
        """Build the length and position filters: the shorter suffix from the first common shingle bounds overlap."""
        max_overlap = f"least({left}.rest, {right}.rest)"
        return self._similarity.is_reached(
            max_overlap, f"{left}.size + {right}.size - {max_overlap}"
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each member with the hub (most central node) of its group and of each of the group's prefix shingles."""
        postings = self._postings(self._groups).selectExpr(
            "shingle", "group", "struct(delegate, size, rest) AS own"
        )
        hubs = self._scratch.table(
            postings.groupBy("shingle").agg(F.max("own").alias("hub"))
        )
        joined = (
            postings.join(hubs, "shingle")
            .filter(self._may_link("own", "hub"))
            .select("group", "hub.delegate.node")
        )
        group_hubs = (
            joined.union(self._groups.select("group", "delegate.node"))
            .distinct()
            .toDF("group", "b")
        )
        return (
            self._members.selectExpr("group", "node AS a")
            .join(group_hubs, "group")
            .filter("a != b")
            .select("a", "b")
        )

    def _pairs_across(self, labels: DataFrame) -> DataFrame:
        """Expand the group pairs that pass the filters into node pairs, skipping pairs already in one component."""
        labelled = self._members.join(labels, "node", "left")
        members = self._scratch.table(
            labelled.selectExpr(
                "group", "coalesce(component, node) AS component", "node"
            )
        )
        subgroups = self._scratch.table(members.select("group", "component").distinct())
        # A group that spans several components gets a null component, so it is also paired with itself.
        group_labels = subgroups.groupBy("group").agg(
            F.expr("if(count(*) = 1, min(component), NULL) AS component")
        )
        group_pairs = self._group_pairs(
            self._scratch.table(
                self._groups.drop("delegate").join(group_labels, "group")
            )
        )
        return (
            group_pairs.join(subgroups.toDF("one", "one_component"), "one")
            .join(subgroups.toDF("other", "other_component"), "other")
            .filter(
                "if(one = other, one_component < other_component, one_component != other_component)"
            )
            .join(members.toDF("one", "one_component", "a"), ["one", "one_component"])
            .join(
                members.toDF("other", "other_component", "b"),
                ["other", "other_component"],
            )
            .select("a", "b")
        )

    def _group_pairs(self, groups: DataFrame) -> DataFrame:
        """Return cross-component group pairs (``one``, ``other``) that share a prefix shingle and pass the filters.

        Groups in a shingle's largest component are flagged ``inside``, and pairs among them are never even generated.
        The smaller set of a pair must have the shingle in a shorter prefix, so only those postings are indexed.
        """
        postings = self._postings(groups)
        component_counts = postings.groupBy("shingle", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        num_salts = F.ceil(F.sum("count") / _PROBES_PER_LOT).alias("lots")
        spans_components = F.expr(
            "count(*) > 1 OR count(component) = 0 AS is_contested"
        )
        shingles = (
            component_counts.groupBy("shingle")
            .agg(largest, num_salts, spans_components)
            .filter("is_contested")
        )
        candidate_postings = self._scratch.table(
            postings.join(self._scratch.table(shingles), "shingle").selectExpr(
                "shingle",
                "lots",
                "(component = largest) IS TRUE AS inside",
                "struct(size, group, rest, component) AS own",
            )
        )

        index_side = candidate_postings.filter(self._may_link("own", "own")).selectExpr(
            "shingle", "inside", "explode(sequence(0, lots - 1)) AS lot", "own AS one"
        )
        probe_side = candidate_postings.selectExpr(
            "shingle",
            "explode(if(inside, array(false), array(false, true))) AS inside",
            "pmod(own.group, lots) AS lot",
            "own AS other",
        )
        joined = index_side.join(probe_side, ["shingle", "inside", "lot"]).filter(
            self._may_link("one", "other")
        )
        pairs = joined.filter("(one.size, one.group) <= (other.size, other.group)")
        pairs = pairs.filter("(one.component = other.component) IS NOT TRUE")
        return pairs.selectExpr("one.group AS one", "other.group AS other").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) whose full sets meet the threshold, with their ``jaccard`` index."""
        sets = self._sets.select("node", "shingles")
        joined = (
            self._scratch.table(pairs)
            .join(sets.toDF("a", "one"), "a")
            .join(sets.toDF("b", "other"), "b")
        )
        with_overlap = joined.withColumn(
            "overlap", F.size(F.array_intersect("one", "other"))
        )
        union_size = "size(one) + size(other) - overlap"
        matches = with_overlap.filter(
            self._similarity.is_reached("overlap", union_size)
        )
        return matches.selectExpr("a", "b", f"overlap / ({union_size}) AS jaccard")
