"""Exact near-duplicate detection by the Jaccard similarity of word shingles.

Candidates are generated by R-trees over count vectors and then verified against their shingles. A
corpus does not fit in one tree, so the sets are first partitioned into cells without separating
any similar pair:

1. Compute each shingle's document frequency and sort each set from rarest to most common. The
   first shingle that two similar sets share is in the prefix of both (prefix filtering).
2. Deduplicate identical sets, using the smallest document id as the representative.
3. Assign all documents with a given prefix shingle to the cell of the most typical one, so a
   near-duplicate cluster lands in a few cells regardless of how many shingles it shares. If this
   combines shingles with very different posting lists, as on templated pages, split the cell again.
4. Split cells into tiles of bounded size, and join each tile using its own tree.
5. Split large cells that remain disconnected by the additional overlap their pairs must have; see
   :mod:`linkloom.llm.crowded_cells`.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, lit, nvl

from linkloom.llm.corpus import (
    estimate_task_count,
    select_texts,
    total_bytes,
    deduplicate_by_doc_id,
    exclude_documents,
)
from linkloom.llm.count_tree import (
    CountTree,
    Points,
    count_vectors,
    meets_jaccard_threshold,
)
from linkloom.llm.crowded_cells import (
    LOW_SLICE_THRESHOLD,
    HIGH_SLICE_THRESHOLD,
    split_skewed_cells,
)
from linkloom.llm.linkage import find_component_roots
from linkloom.llm.pooling import BLOCK_BYTES, PartialAggregate, pool
from linkloom.llm.ragged import RaggedArray
from linkloom.llm.tasks import Columns, map_groups
from linkloom.llm.words import split_words, extend_window_hashes
from linkloom.operators.joins import skew_safe_join, sized
from linkloom.scratch import materialize, measure, release

# Minimum tile capacity a set consumes regardless of its size, which bounds the pairs per tile.
_MIN_WEIGHT = 2048

_PROFILES = """
    doc_id long, n_shingles long, n_shared long, digest binary, shared binary,
    leading array<long>, most_holders long
"""
_LINKS = "src long, dst long, n_common long, n_union long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two documents match if their Jaccard similarity is at least ``percent``.

    Text is split into words on ASCII whitespace, and only A-Z are lowercased. A text with fewer
    than ``shingle_words`` words yields one shingle; one with no words has none and never matches.
    ``block_bytes`` and ``tile_shingles`` limit the work per task and do not affect results.
    """

    percent: int = 75
    shingle_words: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 256 * _MIN_WEIGHT

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    Null and empty texts form singleton groups. Rows with a null id are dropped, and the rest are
    deduplicated by id. Sets already known to be connected are not compared, so the cost of a
    large near-duplicate cluster is linear rather than quadratic in its size.
    """
    return _compute_groups(select_texts(deduplicate_by_doc_id(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest-id row of each group from :func:`find_near_duplicate_groups`, unchanged."""
    df = deduplicate_by_doc_id(docs)
    return exclude_documents(
        df,
        _compute_groups(select_texts(df), similarity).where("doc_id <> component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalence classes of identical shingle sets and all pairs of similar classes.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id in the
    class. The second has class ids ``src < dst`` with ``n_common`` and ``n_union``. Nulls, empty
    texts and duplicate ids are handled as in :func:`find_near_duplicate_groups`, which is cheaper
    if only the groups are needed.
    """
    with _prepare_join(select_texts(deduplicate_by_doc_id(docs)), similarity) as inputs:
        tiles = inputs.grid(inputs.members, needs=["reach >= n_shingles"])
        return inputs.classes, materialize(
            inputs.links(tiles, skip_connected=False).distinct()
        )


class _JoinInputs(NamedTuple):
    """Equivalence classes, plus the cell memberships and shingle sets of their representatives."""

    similarity: SimilarityConfig
    classes: DataFrame
    members: DataFrame
    sets: DataFrame

    def links(self, tiles: DataFrame, skip_connected: bool = True) -> DataFrame:
        """Attach the shingle sets to ``tiles`` and run the similarity join within each tile."""
        join_fn = partial(_join_tile, self.similarity.percent, skip_connected)
        return map_groups(
            skew_safe_join(tiles, self.sets, "doc_id"), "tile", join_fn, _LINKS
        )

    def first_tiles(self) -> DataFrame:
        """Build first-pass tiles, which cover small cells exhaustively and large cells partially.

        In a large cell, the typical member is replicated to every slice and each other member is
        hashed to two, which is almost always enough to connect a cluster across slices.
        """
        slice_ids = "array(pmod(xxhash64(doc_id, 1), slices), pmod(xxhash64(doc_id, 2), slices))"
        slice_expr = f"explode(if(is_typical, sequence(0L, slices - 1), array_distinct({slice_ids}))) slice"
        sliced = self.members.where(f"slices > {LOW_SLICE_THRESHOLD}").selectExpr(
            "*", slice_expr
        )
        small_cells = self.members.where(f"slices <= {LOW_SLICE_THRESHOLD}")
        pair_tiles = _build_slice_pair_tiles(
            small_cells.selectExpr("*", "0 AS kind", "array(slices) AS shape")
        )
        return pair_tiles.union(
            _assign_tiles(sliced, "cell, slice", is_probe="true", is_indexed="true")
        )

    def grid(self, members: DataFrame, needs: Sequence[str]) -> DataFrame:
        """Build tiles that pair two cell members once if each of ``needs`` holds for at least one.

        Members are sliced by ``kind``, a bitmask of the predicates they fail.
        """
        bitmask = " + ".join(
            f"if({predicate}, 0, {1 << bit})" for bit, predicate in enumerate(needs)
        )
        tagged = members.selectExpr("*", f"{bitmask} AS kind")
        slice_counts = (
            _slice_count(self.similarity, f"kind = {n}") for n in range(2 ** len(needs))
        )
        shapes = tagged.groupBy("cell").agg(array(*slice_counts).alias("shape"))
        return _build_slice_pair_tiles(skew_safe_join(tagged, shapes, "cell"))


@contextmanager
def _prepare_join(
    texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[_JoinInputs]:
    """Count shingles and partition the sets into cells. Only ``classes`` stays valid after exit."""
    n_blocks = estimate_task_count(texts, total_bytes(texts), similarity.block_bytes)
    count_fn = partial(_count_shingles, similarity)
    profiles = materialize(pool(texts, n_blocks, count_fn, _PROFILES, short_keys=True))
    eligible = profiles.where("digest IS NOT NULL")
    class_stats = eligible.groupBy("digest").agg(
        expr("min(doc_id) AS class_id"),
        expr("max(most_holders) > count(*) AS has_rivals"),
    )
    singletons = profiles.where("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS class_id", "false AS has_rivals"
    )
    classes = materialize(
        singletons.union(
            skew_safe_join(eligible, class_stats, "digest").select(singletons.columns)
        )
    )
    # A class whose prefix shingles appear in no other class cannot match anything outside it.
    representatives = sized(
        classes.where("has_rivals AND doc_id = class_id").select("doc_id")
    )
    representative_profiles = eligible.join(representatives, "doc_id", "left_semi")
    parts = materialize(_assign_cell_parts(representative_profiles, similarity.percent))
    unsliced = materialize(_assign_cells(parts, similarity))
    slice_counts = unsliced.groupBy("cell").agg(
        _slice_count(similarity).alias("slices")
    )
    members = materialize(
        skew_safe_join(unsliced, slice_counts, "cell").withColumn(
            "label", col("doc_id")
        )
    )
    is_sliced = expr(f"max(slices) > {LOW_SLICE_THRESHOLD} AS is_sliced")
    member_docs = sized(members.groupBy("doc_id").agg(is_sliced))
    sets = materialize(
        eligible.join(member_docs, "doc_id").select("doc_id", "is_sliced", "shared")
    )
    release(profiles, parts, unsliced)
    try:
        yield _JoinInputs(similarity, classes.drop("has_rivals"), members, sets)
    finally:
        release(members, sets)


def _compute_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with _prepare_join(texts, similarity) as inputs:
        root_mappings = [_find_roots(inputs.links(inputs.first_tiles()))]
        sliced_members = inputs.members.where(f"slices > {LOW_SLICE_THRESHOLD}")
        if not sliced_members.isEmpty():
            sliced_inputs = inputs._replace(sets=inputs.sets.where("is_sliced"))
            root_mappings += _merge_groups_across_slices(
                sliced_inputs, _relabel(sliced_members, root_mappings[0])
            )
    labelled = inputs.classes.withColumnRenamed("class_id", "label")
    for roots in root_mappings:
        labelled = _relabel(labelled, roots)
    return labelled.selectExpr("doc_id", "n_shingles", "label AS component_id")


def _merge_groups_across_slices(
    inputs: _JoinInputs, members: DataFrame
) -> list[DataFrame]:
    """Merge any groups that slicing left disconnected.

    In each cell, members outside the largest group are compared with all others. The smaller set
    of a similar pair has ``reach >= n_shingles``, so pairs in which neither does are skipped.
    """
    annotated, metrics = measure(
        _with_largest_group(members), strays="sum(if(label <> largest, weight, 0))"
    )
    if not metrics["strays"]:
        return []
    percent = inputs.similarity.percent
    tile_shingles = inputs.similarity.tile_shingles
    if metrics["strays"] > HIGH_SLICE_THRESHOLD * tile_shingles:
        annotated = materialize(
            _with_largest_group(
                split_skewed_cells(annotated, inputs.sets, percent, tile_shingles)
            )
        )
    tiles = inputs.grid(annotated, needs=["label <> largest", "reach >= n_shingles"])
    links, metrics = measure(inputs.links(tiles), size="count(*)")
    return [_find_roots(links)] if metrics["size"] else []


def _with_largest_group(members: DataFrame) -> DataFrame:
    group_sizes = members.groupBy("cell", "label").count()
    largest = group_sizes.groupBy("cell").agg(
        expr("max(struct(count, label)).label AS largest")
    )
    return skew_safe_join(members, largest, "cell")


def _find_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``label`` to its ``root``, the smallest label in its connected component."""
    edges = materialize(links.select("src", "dst"))
    roots = find_component_roots(edges).toDF("root", "label")
    release(edges)
    return roots


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_safe_join(df, roots, "label", "left")
    return joined.withColumn("label", nvl("root", "label")).drop("root")


def _assign_cell_parts(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's ``cell`` and ``part`` assignments, with its ``reach`` and ``weight``.

    Two sets can only overlap from their first shared shingle onward. This gives an upper bound on
    the size of a matching set, which is the set's ``reach`` for that shingle. The set with the
    fewest unshared shingles has the lowest ``priority``, which becomes the cell key. Two more
    MinHash values of the shingle's posting list form the part key, so shingles share a part only
    if they occur in largely the same documents.
    """
    n_unshared = f"least(n_shingles - n_shared, {2**23 - 1})"
    priority = f"shiftleft({n_unshared}, 40) + shiftrightunsigned(xxhash64(doc_id), 24) AS priority"
    postings = sets.selectExpr(
        "*", priority, "posexplode(leading) AS (place, shingle)"
    ).selectExpr(
        "shingle",
        "doc_id",
        "n_shingles",
        "priority",
        f"(n_shared - place) * {100 + percent} div {percent} - n_shingles AS reach",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("priority").alias("cell"),
        expr(
            "xxhash64(min(priority), min(xxhash64(doc_id, 3)), min(xxhash64(doc_id, 4))) part"
        ),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("furthest"),
        count("*").alias("n_holders"),
    )
    candidate_shingles = shingle_stats.where(
        "n_holders > 1 AND furthest >= smallest"
    ).drop("n_holders")
    matched = skew_safe_join(postings, candidate_shingles, "shingle")
    candidates = matched.where("reach >= smallest AND n_shingles <= furthest")
    is_typical = expr("priority = cell AS is_typical")
    members = candidates.groupBy("cell", "part", "doc_id", "n_shingles", is_typical)
    weight = greatest("n_shingles", lit(_MIN_WEIGHT))
    return members.agg(F.max("reach").alias("reach")).withColumn("weight", weight)


def _assign_cells(parts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return cell memberships, splitting a large cell into its parts if that yields fewer pairs."""
    members = parts.select("cell", "doc_id", "weight").distinct().groupBy("cell")
    cell_sizes = members.agg(
        count("*").alias("size"), _slice_count(similarity).alias("slices")
    )
    part_sizes = parts.groupBy("cell", "part").count().groupBy("cell")
    cell_stats = cell_sizes.where("slices > 2").join(
        part_sizes.agg(expr("sum(pow(count, 2)) AS pairs")), "cell"
    )
    split_cells = cell_stats.where("pairs < pow(size, 2)").selectExpr(
        "cell", "true AS is_parted"
    )
    grouped = skew_safe_join(parts, split_cells, "cell", "left").groupBy(
        expr("if(is_parted, part, cell) AS cell"),
        "doc_id",
        "n_shingles",
        "is_typical",
        "weight",
    )
    return grouped.agg(F.max("reach").alias("reach"))


def _slice_count(similarity: SimilarityConfig, predicate: str = "true") -> Column:
    by_weight = (
        f"bigint(ceil(sum(if({predicate}, weight, 0)) / {similarity.tile_shingles}))"
    )
    return expr(f"least(count_if({predicate}), {by_weight})")


def _build_slice_pair_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of slices in a cell whose ``kind`` bitmasks are disjoint.

    ``shape`` holds the slice count per kind. The lower-numbered slice probes the higher one. A
    slice that needs a self-join runs it in its first tile.
    """
    slice_expr = "kind + size(shape) * pmod(xxhash64(doc_id), shape[kind]) AS own"
    partners_expr = """flatten(transform(shape, (slices, other) -> if(
        slices > 0 AND other & kind = 0,
        sequence(bigint(other), slices * size(shape) - 1, size(shape)), array()))) AS partners"""
    other_slices = "if(partners = array(own), partners, array_remove(partners, own))"
    sliced = members.selectExpr("*", slice_expr, partners_expr)
    slice_pairs = sliced.selectExpr(
        "*", f"posexplode({other_slices}) AS (turn, partner)"
    )
    is_self_join = "(kind = 0 AND turn = 0)"
    return _assign_tiles(
        slice_pairs,
        "cell, least(own, partner), greatest(own, partner)",
        is_probe=f"own < partner OR {is_self_join}",
        is_indexed=f"own > partner OR {is_self_join}",
    )


def _assign_tiles(
    members: DataFrame, tile_key: str, is_probe: str, is_indexed: str
) -> DataFrame:
    return members.selectExpr(
        f"xxhash64({tile_key}) AS tile",
        "doc_id",
        "label",
        "n_shingles",
        "reach",
        f"{is_probe} AS is_probe",
        f"{is_indexed} AS is_indexed",
    )


def _count_shingles(similarity: SimilarityConfig, block: pa.Table) -> PartialAggregate:
    """Count each shingle's document frequency and use the counts to profile each set.

    Only shingles that occur in multiple documents can be in an intersection. A set with too few
    of them cannot match, so its shingles are discarded and only its size is kept.
    """
    words = split_words(pc.ascii_lower(block["text"].combine_chunks())).hashes()
    padding = np.maximum(similarity.shingle_words - words.lengths, 0) * (
        words.lengths > 0
    )
    sets = extend_window_hashes(
        words.padded(padding, 0), 1, similarity.shingle_words
    ).distinct()

    def build_profiles(doc_freqs: np.ndarray) -> Columns:
        n_shared = sets.with_values(doc_freqs > 1).sums()
        min_overlap = np.maximum(-(-similarity.percent * sets.lengths // 100), 1)
        prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
        keep_mask = (doc_freqs > 1) & sets.each(prefix_lengths > 0)
        shared = sets.where(keep_mask)
        counts = sets.with_values(doc_freqs).where(keep_mask)
        prefixes = RaggedArray.of_lengths(
            np.empty(prefix_lengths.sum(), np.int64), prefix_lengths
        )
        digests = [None] * len(sets)
        max_prefix_freqs = np.zeros(len(sets), np.int64)
        for row in np.flatnonzero(prefix_lengths):
            prefix_indices = np.argsort(counts[row], kind="stable")[
                : prefix_lengths[row]
            ]
            prefixes[row][:] = shared[row][prefix_indices].view(np.int64)
            digests[row] = xxhash.xxh3_128_digest(sets[row])
            max_prefix_freqs[row] = counts[row][prefix_indices[-1]]
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sets.lengths,
            "n_shared": n_shared,
            "digest": digests,
            "shared": shared.to_binary(),
            "leading": prefixes.to_list(),
            "most_holders": max_prefix_freqs,
        }

    return PartialAggregate(
        sets.values, np.broadcast_to(np.int64(1), len(sets.values)), build_profiles
    )


def _join_tile(percent: int, skip_connected: bool, tile: pa.Table) -> Columns:
    """Index a tile's sets, query the tree with each probe, and verify the candidates.

    Output edges connect labels. Sets with the same label are not compared.
    """
    tile = tile.sort_by("doc_id")
    sets = RaggedArray.from_binary(tile["shared"], np.uint64)
    labels, sizes, max_match_sizes, is_probe, is_indexed = (
        tile[name].to_numpy()
        for name in ("label", "n_shingles", "reach", "is_probe", "is_indexed")
    )
    points = Points(count_vectors(sets), sizes, max_match_sizes)
    indexed = np.flatnonzero(is_indexed)
    tree = CountTree(points.take(indexed))
    components, links = labels.copy(), []
    for probe in np.flatnonzero(is_probe):
        candidates = indexed[tree.search(points.take(probe), percent)]
        candidates = candidates[
            (candidates < probe) | ~(is_probe[candidates] & is_indexed[probe])
        ]
        while len(
            candidates := candidates[components[candidates] != components[probe]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            n_common = len(
                np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
            )
            if meets_jaccard_threshold(
                n_common, sizes[probe], sizes[candidate], percent
            ):
                endpoints = sorted((labels[probe], labels[candidate]))
                links.append(
                    (*endpoints, n_common, sizes[probe] + sizes[candidate] - n_common)
                )
                if skip_connected:
                    components[components == components[probe]] = components[candidate]
    columns = np.array(links, np.int64).reshape(-1, 4).T
    return dict(zip(("src", "dst", "n_common", "n_union"), columns))
