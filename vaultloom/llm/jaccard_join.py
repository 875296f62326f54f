"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

Identical sets are first deduplicated to one representative. Similar sets must share a prefix token
(prefix filtering; Bayardo, Ma and Srikant, 2007), so sets are assigned to candidate *groups*, each keyed
by its ``leader``: the smallest document id that has a given prefix token. Only sets with enough shared
prefix tokens are shuffled (Wang, Li and Feng, 2012), and near-duplicates mostly end up in a single
group. Groups are partitioned into *tiles* of bounded size, and a task indexes one tile in a
``PrefixTree`` and probes it with the sets of another.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.arrays import lengths_to_offsets
from vaultloom.llm.frames import (
    Batches,
    attach_sparse,
    map_batches,
    split_batches,
    temp_column_name,
    split_by_fact_ids,
    materialize,
)
from vaultloom.llm.prefix_tree import DisjointSets, PrefixTree, TokenSet
from vaultloom.llm.shingles import ShingleOrder, fit_shingle_order
from vaultloom.operators.graph import connected_components
from vaultloom.operators.relational import lookup_join, union_by_name

# A set uses one tile slot, plus one more for each full block of this many tokens.
TOKENS_PER_PLACE = 1024


class JaccardLinks(NamedTuple):
    """``members`` has ``doc_id, n_shingles, representative``; ``pairs`` has ``left_id < right_id``."""

    members: DataFrame
    pairs: DataFrame


class JaccardJoin:
    """Self-join that matches ``docs`` whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace, with ASCII letters lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Rows with no words, a null text or a null id never match. Rows that
    share an id are treated as one document with the union of their matches. Shingles are compared by
    56-bit hashes. ``cell_bits`` sizes the frequency estimation tables and ``tile_places`` controls the
    work per task; neither affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        cell_bits: int = 21,
        tile_places: int = 256,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word."
            )
        self._docs = docs
        self._threshold = Fraction(str(threshold))
        self._tile_places = tile_places
        texts_df = docs.select(F.col("doc_id").cast("long"), "text")
        shingle_order = docs.sparkSession.sparkContext.broadcast(
            tuple(fit_shingle_order(texts_df, shingle_words, cell_bits))
        )
        summaries_df = materialize(
            _build_set_summaries(texts_df, shingle_order, self._threshold), "outlines"
        )
        members_df = _with_representatives(summaries_df)
        self._members = members_df.select("doc_id", "n_shingles", "representative")
        routes_df = materialize(
            _route_to_groups(members_df.filter("doc_id = representative")), "routes"
        )
        candidates_df, _ = split_by_fact_ids(texts_df, routes_df, F.col("doc_id"))
        self._sets = materialize(
            _grouped_sets(candidates_df.join(routes_df, "doc_id"), shingle_order),
            "sets",
        )
        shingle_order.destroy()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Matching pairs are never fully enumerated. Each tile is first probed with its own sets and those of
        an adjacent tile, which connects a large cluster of near-duplicates in linear time. Only the sets
        still outside their group's largest component are then probed against every tile.
        """
        sets_df = self._tiled(
            self._sets.withColumn("label", F.col("doc_id")), "tile", "tiles"
        )
        shifted_df = sets_df.filter("tiles > 1").withColumn(
            "tile", (F.col("tile") + 1) % F.col("tiles")
        )
        local_edges_df = self._links(
            _assign_join_roles(sets_df, stored=True, probing=True),
            _assign_join_roles(shifted_df, stored=False, probing=True),
        )
        components_df = connected_components(
            local_edges_df.union(_links_through_shared_ids(self._members))
        )

        # The first pass already covers every pair of sets in groups with up to three tiles.
        large_groups_df = lookup_join(
            sets_df.filter("tiles > 3").withColumn("node", F.col("doc_id")),
            components_df,
            ["node"],
        )
        large_groups_df = large_groups_df.withColumn(
            "label", F.coalesce("component", "doc_id")
        )
        component_sizes_df = large_groups_df.groupBy("leader", "label").count()
        largest_component = F.max(F.struct("count", "label"))["label"].alias("main")
        group_stats_df = component_sizes_df.groupBy("leader").agg(
            largest_component, F.count("*").alias("labels")
        )
        unresolved_df = materialize(group_stats_df.filter("labels > 1"), "undecided")
        if not unresolved_df.isEmpty():
            large_groups_df = materialize(
                lookup_join(large_groups_df, unresolved_df, ["leader"], "inner"), "sets"
            )
            extra_edges_df = self._links(
                *self._against_all_tiles(
                    large_groups_df, large_groups_df.filter("label != main")
                )
            )
            if not extra_edges_df.isEmpty():
                components_df = connected_components(
                    components_df.union(extra_edges_df)
                )
        labelled_df = lookup_join(
            self._members.withColumnRenamed("representative", "node"),
            components_df,
            ["node"],
        )
        return labelled_df.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )

    def links(self) -> JaccardLinks:
        """Return each row's representative (the smallest id with the same set) and all matching representative pairs."""
        sets_df = self._tiled(
            self._sets.withColumn("label", F.col("doc_id")), "tile", "tiles"
        )
        return JaccardLinks(
            self._members,
            self._links(
                *self._against_all_tiles(sets_df, sets_df), spanning=False
            ).distinct(),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate ``docs``, returning the original rows whose id is null or the smallest in its component.

        Rows with the same id and text are reduced to one.
        """
        by_id = self.components().groupBy("doc_id")
        decisions_df = by_id.agg(
            F.min("component_id").alias("least"), F.count("*").alias("rows")
        )
        decisions_df = decisions_df.selectExpr(
            "doc_id", "least <=> doc_id AS stays", "rows"
        ).filter("NOT stays OR rows > 1")
        decisions_df = materialize(decisions_df, "fates")
        joined_df, decision_col = attach_sparse(
            self._docs, decisions_df, {"doc_id": F.col("doc_id")}
        )
        unique_df = joined_df.filter(F.col(decision_col).isNull()).drop(decision_col)
        if decisions_df.filter("stays").isEmpty():
            return unique_df
        digest_col = temp_column_name()
        deduplicated_df = (
            joined_df.filter(F.col(decision_col)["stays"])
            .withColumn(digest_col, F.md5("text"))
            .dropDuplicates(["doc_id", digest_col])
        )
        return unique_df.union(deduplicated_df.drop(decision_col, digest_col))

    def _tile_counts(self, sets_df: DataFrame, count_col: str) -> DataFrame:
        return sets_df.groupBy("leader").agg(
            F.ceil(F.sum("places") / self._tile_places).alias(count_col)
        )

    def _tiled(self, sets_df: DataFrame, index_col: str, count_col: str) -> DataFrame:
        """Hash-partition each group into tiles according to its size, adding the tile index and tile count."""
        tile_counts_df = materialize(
            self._tile_counts(sets_df, count_col).filter(F.col(count_col) > 1), "tiles"
        )
        joined_df = lookup_join(sets_df, tile_counts_df, ["leader"]).fillna(
            {count_col: 1}
        )
        return joined_df.withColumn(
            index_col, F.pmod(F.xxhash64("digest", F.lit(index_col)), F.col(count_col))
        )

    def _against_all_tiles(
        self, sets_df: DataFrame, probe_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate the build and probe sides so that each probe batch is paired with every tile in its group."""
        build_df = lookup_join(
            sets_df, self._tile_counts(probe_df, "batches"), ["leader"], "inner"
        )
        build_df = build_df.withColumn(
            "batch", F.expr("explode(sequence(0, batches - 1))")
        )
        probe_df = self._tiled(probe_df, "batch", "batches").withColumn(
            "tile", F.expr("explode(sequence(0, tiles - 1))")
        )
        return _assign_join_roles(
            build_df, stored=True, probing=False
        ), _assign_join_roles(probe_df, stored=False, probing=True)

    def _links(self, *input_dfs: DataFrame, spanning: bool = True) -> DataFrame:
        """Find edges between labels per tile and batch. With ``spanning``, return only enough to connect them."""
        partition_keys = ("leader", "tile", "batch")
        threshold = self._threshold

        def find_edges(batches: Batches) -> Iterator[Sequence]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            edges = []
            for _, tile_rows in groupby(
                rows, key=lambda row: row[: len(partition_keys)]
            ):
                edges += _search_tile(
                    dict.fromkeys(row[len(partition_keys) :] for row in tile_rows),
                    threshold,
                    spanning,
                )
                if len(edges) > 10_000:
                    yield np.array(edges).T
                    edges = []
            yield np.array(edges, np.int64).reshape(-1, 2).T

        partitioned_df = (
            union_by_name(*input_dfs)
            .repartition(*partition_keys)
            .sortWithinPartitions(*partition_keys, "label")
        )
        return materialize(
            map_batches(partitioned_df, find_edges, "left_id long, right_id long"),
            "links",
        )


def _assign_join_roles(sets_df: DataFrame, *, stored: bool, probing: bool) -> DataFrame:
    """Select the input columns for ``JaccardJoin._links``, flagging the sets as build side, probe side or both."""
    batch_expr = "batch" if "batch" in sets_df.columns else "0L AS batch"
    return sets_df.selectExpr(
        "leader",
        "tile",
        batch_expr,
        "label",
        f"{stored} AS stored",
        f"{probing} AS probing",
        "tokens",
    )


def _build_set_summaries(
    texts_df: DataFrame, shingle_order: Broadcast, threshold: Fraction
) -> DataFrame:
    """Compute each text's shingle set size, digest and prefix, and the prefix overlap required for a match."""

    def min_overlap(size: int) -> int:
        return math.ceil(threshold * size)

    def prefix_extension(size: int) -> int:
        return (size - min_overlap(size)) // 4

    def summarize(batches: Batches) -> Iterator[Sequence]:
        for chunk in split_batches(batches):
            token_sets = list(ShingleOrder(*shingle_order.value).sets(chunk["text"]))
            sizes = [len(tokens) for tokens in token_sets]
            overlaps = [min_overlap(size) for size in sizes]
            prefixes = [
                tokens[: size - overlap + 1 + prefix_extension(size)]
                for tokens, size, overlap in zip(token_sets, sizes, overlaps)
            ]
            yield (
                chunk["doc_id"],
                sizes,
                [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in token_sets],
                pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, prefixes))),
                    np.concatenate(prefixes).view(np.int64),
                ),
                [min(prefix_extension(overlap) + 1, overlap) for overlap in overlaps],
            )

    return map_batches(
        texts_df,
        summarize,
        "doc_id long, n_shingles long, digest binary, prefix array<long>, needed int",
    )


def _with_representatives(summaries_df: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest id with an identical set. Rows that cannot match keep their own id."""
    matchable_df = summaries_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_stats_df = matchable_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    members_df = lookup_join(
        summaries_df,
        materialize(digest_stats_df.filter("copies > 1"), "copies"),
        ["digest"],
    )
    return members_df.withColumn(
        "representative",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")),
    )


def _links_through_shared_ids(members_df: DataFrame) -> DataFrame:
    """Return edges from each id that has multiple sets to the representatives of those sets."""
    ids_df = members_df.groupBy("doc_id").agg(
        (F.min("representative") < F.max("representative")).alias("several")
    )
    return lookup_join(
        members_df, ids_df.filter("several"), ["doc_id"], "left_semi"
    ).select("doc_id", "representative")


def _route_to_groups(summaries_df: DataFrame) -> DataFrame:
    """Return the group keys (``leaders``) of each document that may have a match.

    Similar sets share at least ``needed`` prefix tokens, but one common group is enough to compare them.
    Each set therefore skips the groups where it has the fewest tokens, as long as the skipped tokens
    total less than half of ``needed``.
    """
    tokens_df = summaries_df.select("doc_id", F.explode("prefix").alias("token"))
    token_stats_df = tokens_df.groupBy("token").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("holders")
    )
    shared_tokens_df = lookup_join(
        tokens_df,
        token_stats_df.filter("holders > 1").drop("holders"),
        ["token"],
        "inner",
    )
    token_counts_df = shared_tokens_df.groupBy("doc_id", "leader").count()
    min_overlap_df = summaries_df.groupBy("doc_id").agg(F.min("needed").alias("needed"))
    doc_window = Window.partitionBy("doc_id")
    window_sums = {
        "shared": F.sum("count").over(doc_window),
        "so_far": F.sum("count").over(doc_window.orderBy("count", "leader")),
    }
    assignments_df = (
        token_counts_df.join(min_overlap_df, "doc_id")
        .withColumns(window_sums)
        .filter("shared >= needed AND 2 * so_far >= needed")
    )
    assignments_df = materialize(assignments_df.select("doc_id", "leader"), "routes")
    multi_doc_groups_df = assignments_df.groupBy("leader").count().filter("count > 1")
    routes_df = lookup_join(
        assignments_df, multi_doc_groups_df, ["leader"], "left_semi"
    )
    return routes_df.groupBy("doc_id").agg(F.collect_list("leader").alias("leaders"))


def _grouped_sets(routed_df: DataFrame, shingle_order: Broadcast) -> DataFrame:
    def encode_sets(batches: Batches) -> Iterator[Sequence]:
        for chunk in split_batches(batches):
            token_sets = list(ShingleOrder(*shingle_order.value).sets(chunk["text"]))
            slot_counts = [len(tokens) // TOKENS_PER_PLACE + 1 for tokens in token_sets]
            yield chunk["doc_id"], chunk["leaders"], slot_counts, [
                tokens.tobytes() for tokens in token_sets
            ]

    sets_df = map_batches(
        routed_df,
        encode_sets,
        "doc_id long, leaders array<long>, places int, tokens binary",
    )
    sets_df = sets_df.filter("length(tokens) > 0").withColumn(
        "digest", F.xxhash64("tokens")
    )
    return sets_df.withColumn("leader", F.explode("leaders")).drop("leaders")


def _search_tile(
    rows: dict[tuple, None], threshold: Fraction, spanning: bool
) -> Iterator[list[int]]:
    """Yield matching label pairs from ``(label, stored, probing, tokens)`` rows using a prefix tree.

    A set that is both stored and probing is compared with the sets indexed before it.
    """
    if len(rows) < 2:
        return
    labels, stored, probing, token_sets = zip(
        *sorted(rows, key=lambda row: (row[2], not row[1]))
    )
    token_sets = [np.frombuffer(tokens, np.uint64) for tokens in token_sets]
    _, ranks, token_counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(token_counts > 1) - 1
    union_find = DisjointSets()
    tree = PrefixTree(threshold, union_find)
    for label, is_stored, is_probe, set_ranks in zip(
        labels,
        stored,
        probing,
        np.split(ranks, lengths_to_offsets(list(map(len, token_sets)))[1:]),
    ):
        bitmap = np.zeros(bit_positions[-1] + 1, bool)
        bitmap[bit_positions[set_ranks[token_counts[set_ranks] > 1]]] = True
        token_set = TokenSet(
            label,
            int.from_bytes(np.packbits(bitmap, bitorder="little").tobytes(), "little"),
            len(set_ranks),
        )
        for match_label in tree.similar(token_set) if is_probe else ():
            yield sorted((union_find.find(label), union_find.find(match_label)))
            if spanning:
                union_find.join(label, match_label)
        if is_stored:
            tree.add(token_set)
