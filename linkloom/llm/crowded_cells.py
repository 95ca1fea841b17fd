"""Split skewed similarity-join cells that have many candidate pairs but few matches.

Pages generated from one template share each of their rarest shingles with a fixed fraction of all
other pages, so the pairs per cell grow quadratically with corpus size. A similar pair shares far
more than its first shingle, however, so a skewed cell is split recursively on the next shingles
its pairs share, for as long as that reduces row replication. Each split shrinks cells by a factor,
and only ids and counts are replicated in the process.

Shingles that occur in nearly the same documents, such as the five containing one variable word,
are redundant and are grouped into a *bundle*. All sets order their bundles the same way, from rare
to common. A similar pair is assigned to the cell keyed by the first few bundles it shares.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, xxhash64

from linkloom.functions.arrays import let_sql
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize, measure, release

# Up to this many slices, an all-pairs join replicates no more rows than any alternative.
LOW_SLICE_THRESHOLD = 3

# Building bundles shuffles every shingle, so it only pays off if a cell exceeds this many slices.
HIGH_SLICE_THRESHOLD = 8

_SET_COLUMNS = ("doc_id", "label", "n_shingles", "weight")
_MEMBER_COLUMNS = ("cell", "reach", *_SET_COLUMNS)


def split_skewed_cells(
    members: DataFrame, sets: DataFrame, threshold_pct: int, tile_shingles: int
) -> DataFrame:
    """Split skewed cells where it reduces replication, keeping similar ``members`` together.

    Pairs with the same ``label`` are already connected and may be separated. ``sets`` holds the
    ``shared`` shingles of each ``doc_id``.
    """
    metric_exprs = {"copies": "sum(copies)", "slices": "nvl(max(slices), 0)"}
    skewed_cells, stats_before = measure(
        _find_skewed_cells(members, tile_shingles), **metric_exprs
    )
    if stats_before["slices"] <= HIGH_SLICE_THRESHOLD:
        return members.select(*_MEMBER_COLUMNS)
    skewed_docs = (
        skew_safe_join(members, skewed_cells, "cell")
        .groupBy(*_SET_COLUMNS)
        .agg(F.min("smallest").alias("smallest"))
    )
    bundles = materialize(_build_bundles(sets.join(skewed_docs, "doc_id", "left_semi")))
    root_members = skewed_docs.selectExpr(
        "*", "0L AS cell", "0L AS n_matched", "n_shingles AS n_later"
    )
    first_level = materialize(
        _split_into_subcells(
            _add_candidate_bundles(root_members, bundles, threshold_pct), threshold_pct
        )
    )
    refined_members = _refine_cells(first_level, bundles, threshold_pct, tile_shingles)
    release(first_level, bundles)
    stats_after = (
        _estimate_join_costs(refined_members, tile_shingles)
        .selectExpr("nvl(sum(copies), 0) AS copies")
        .first()
    )
    if stats_after["copies"] >= stats_before["copies"]:
        return members.select(*_MEMBER_COLUMNS)
    return (
        skew_safe_join(members, skewed_cells, "cell", "left_anti")
        .select(*_MEMBER_COLUMNS)
        .union(refined_members)
    )


def _refine_cells(
    members: DataFrame, bundles: DataFrame, threshold_pct: int, tile_shingles: int
) -> DataFrame:
    """Replace skewed cells with their subcells until no further split reduces the join cost."""
    finalized_dfs, intermediate_dfs = [], []
    while True:
        skewed_cells, stats = measure(
            _find_skewed_cells(members, tile_shingles), size="count(*)"
        )
        intermediate_dfs.append(skewed_cells)
        if not stats["size"]:
            break
        with_candidates = _add_candidate_bundles(
            skew_safe_join(members, skewed_cells, "cell"), bundles, threshold_pct
        )
        split_sizes = with_candidates.groupBy("cell", "copies").agg(
            expr("sum(size(choices)) AS n_members")
        )
        eligible_members = skew_safe_join(
            with_candidates,
            split_sizes.where("n_members < copies"),
            "cell",
            "left_semi",
        )
        subcell_members = materialize(
            _split_into_subcells(eligible_members, threshold_pct)
        )
        costs_by_parent = _estimate_join_costs(
            subcell_members, tile_shingles, "parent"
        ).groupBy(expr("parent AS cell"))
        cost_comparison = skewed_cells.join(
            costs_by_parent.agg(F.sum("copies").alias("if_parted")), "cell"
        )
        cells_to_split = materialize(
            cost_comparison.where("if_parted < copies").select("cell")
        )
        intermediate_dfs += [subcell_members, cells_to_split]
        finalized_dfs.append(
            skew_safe_join(members, cells_to_split, "cell", "left_anti").select(
                *_MEMBER_COLUMNS
            )
        )
        members = skew_safe_join(
            subcell_members, cells_to_split.toDF("parent"), "parent", "left_semi"
        )
    result = materialize(
        reduce(DataFrame.union, finalized_dfs, members.select(*_MEMBER_COLUMNS))
    )
    release(*intermediate_dfs)
    return result


def _estimate_join_costs(
    members: DataFrame, tile_shingles: int, *extra_keys: str
) -> DataFrame:
    """Estimate each cell's join cost.

    ``slices`` counts the slices outside the cell's largest label group, and ``copies`` is the
    number of replicated rows needed to join against them.
    """
    label_stats = members.groupBy("cell", *extra_keys, "label").agg(
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("n_shingles").alias("smallest"),
    )
    cell_stats = label_stats.groupBy("cell", *extra_keys).agg(
        F.sum("size").alias("size"),
        expr(f"ceil((sum(weight) - max(weight)) / {tile_shingles}) AS slices"),
        F.min("smallest").alias("smallest"),
    )
    return cell_stats.selectExpr(
        "cell", *extra_keys, "slices", "smallest", "double(size) * slices AS copies"
    )


def _find_skewed_cells(members: DataFrame, tile_shingles: int) -> DataFrame:
    return _estimate_join_costs(members, tile_shingles).where(
        f"slices > {LOW_SLICE_THRESHOLD}"
    )


def _build_bundles(sets: DataFrame) -> DataFrame:
    """Build each set's ``bundles``, with shingle counts (``size``) and suffix sums (``rest``).

    Every list ends with an empty sentinel bundle, which matches pairs that share nothing further.
    """
    shingle_hashes_sql = "transform(sequence(1, length(bytes), 8), at -> xxhash64(substring(bytes, at, 8)))"
    doc_shingles = sets.selectExpr(
        "doc_id", f"explode({let_sql(shingle_hashes_sql, bytes='shared')}) AS shingle"
    )
    minhashes = (F.min(xxhash64("doc_id", lit(seed))) for seed in range(3))
    shingle_bundles = doc_shingles.groupBy("shingle").agg(
        xxhash64(*minhashes).alias("bundle"), count("*").alias("n_holders")
    )
    doc_frequencies = shingle_bundles.groupBy("bundle").agg(
        F.max("n_holders").alias("n_holders")
    )
    bundle_sizes = (
        skew_safe_join(doc_shingles, shingle_bundles, "shingle")
        .groupBy("doc_id", "bundle")
        .count()
    )
    suffix_sum_sql = (
        "sum(count) OVER (PARTITION BY doc_id ORDER BY n_holders DESC, bundle) AS rest"
    )
    bundles_sql = """array_append(collect_list(struct(bundle, count AS size, rest)),
                             struct(0L AS bundle, 0L AS size, 0L AS rest)) AS bundles"""
    with_suffix_sums = skew_safe_join(
        bundle_sizes, doc_frequencies, "bundle"
    ).selectExpr("*", suffix_sum_sql)
    return with_suffix_sums.groupBy("doc_id").agg(expr(bundles_sql))


def _add_candidate_bundles(
    members: DataFrame, bundles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Add the candidates (``choices``) for the next bundle a member shares with a similar set."""
    min_partner_size_sql = f"greatest(smallest, n_shingles * {threshold_pct} div 100)"
    is_candidate_sql = f"next.rest <= n_later AND {_max_partner_size_sql(threshold_pct)} >= {min_partner_size_sql}"
    candidates_sql = f"filter(bundles, next -> {is_candidate_sql}) AS choices"
    return members.join(bundles, "doc_id").selectExpr(
        "* EXCEPT (bundles)", candidates_sql
    )


def _split_into_subcells(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Explode members into one subcell of their ``parent`` cell per candidate bundle."""
    return members.withColumn("next", explode("choices")).selectExpr(
        *_SET_COLUMNS,
        "cell AS parent",
        "xxhash64(cell, next.bundle) AS cell",
        f"{_max_partner_size_sql(threshold_pct)} AS reach",
        "n_matched + next.size AS n_matched",
        "next.rest - next.size AS n_later",
    )


def _max_partner_size_sql(threshold_pct: int) -> str:
    """Return SQL for the largest partner size that can still meet the similarity threshold.

    The overlap is bounded by the bundles matched so far plus those from ``next`` onward.
    """
    return f"(n_matched + next.rest) * {100 + threshold_pct} div {threshold_pct} - n_shingles"
