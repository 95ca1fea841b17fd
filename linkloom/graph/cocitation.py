"""Related articles: exact nearest neighbours by the Jaccard similarity of their in-link sets.

Counting shared in-links by pairing each source's targets is quadratic in its out-degree, so pairs
are generated only within short adjacency lists and small blocks of the long ones. This gives each
article a threshold (``bar``), a lower bound on the similarity of its k-th best partner. The
remaining candidates are generated without missing any that could reach the threshold:

* Long lists use prefix filtering, and upper bounds from sizes and signatures prune pairs before
  they are shuffled. Overlaps of the remaining candidates are counted exactly.
* The largest sources, the hubs, are encoded as a bitmask on each article. Partners that share only
  hubs differ only in mask and in-degree. For a given mask, those with the lowest in-degree always
  rank highest, so only those few are compared.

Short lists produce far more pairs than links, so these pairs are not shuffled either. Each list is
replicated to the few home partitions of its targets, which count and select the top partners.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from linkloom.graph import partner_counts
from linkloom.graph.messaging import Graph, simplify_edges
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.ordering import top_per_group, top_rows
from linkloom.scratch import materialize, measure, release
from linkloom.workers import ship_package

MAX_HUBS = 62
# Articles above this in-degree get no home partition, since one task would receive all their lists.
MAX_LINKERS_AT_HOME = 5_000

_SIMILARITY = "shared / (both_linkers - shared)"
_PARTNER = ["page_id", "related_id", "both_linkers"]
# Hashed bit signature of an article's long lists. Each differing bit implies a differing list.
_SIGNATURE = [f"signature_{word}" for word in range(4)]
# Blocks of a long list only set thresholds, so they are smaller than a short list by this factor.
_BLOCK_DIVISOR = 4
# Estimated number of pairs per link, used to size tasks.
_PAIRS_PER_LINK = 64


def find_related_articles(edges: DataFrame, k: int = 5, block: int = 256) -> DataFrame:
    """Return the top ``k`` related articles for each article.

    The output columns are ``page_id``, ``place``, ``related_id``, ``shared`` and ``similarity``.
    Edges are deduplicated and self-loops ignored. Sources with more than ``block`` targets are
    long lists, and the ``MAX_HUBS`` longest are hubs. Neither setting changes the result.
    """
    links, stats = _enrich_links(edges, block)
    non_hub_links = links.where("hub IS NULL")
    partners = _find_home_partition_pairs(non_hub_links, k, block, stats["tasks"])
    if stats["homeless"]:
        partners = partners.union(
            _find_block_pairs(non_hub_links.where("home IS NULL"), k, block)
        )
    if stats["long"]:
        partners = _count_long_list_overlaps(
            links.where("size IS NOT NULL"), partners, k, block
        )
    if stats["hubs"]:
        top_partners = materialize(
            _select_top_partners(partners, k).select(*_PARTNER, "shared")
        )
        hub_candidates = _find_hub_candidates(
            links.where("hub IS NOT NULL"),
            _compute_thresholds(top_partners, k),
            k,
            block,
        )
        partners = (
            top_partners.union(hub_candidates)
            .groupBy(_PARTNER)
            .agg(expr("max(shared) AS shared"))
        )
    similarity = expr(_SIMILARITY).alias("similarity")
    return _select_top_partners(partners, k).select(
        "page_id", "place", "related_id", "shared", similarity
    )


def _enrich_links(edges: DataFrame, block: int) -> tuple[DataFrame, dict]:
    """Add target attributes and the source's ``hub`` bit or ``size`` to each link.

    ``size`` is set only for long lists that are not hubs. Also returns link statistics, including
    the number of ``tasks`` that the home partitions were computed for.
    """
    links = materialize(simplify_edges(edges))
    with Graph(links, message_cost=8, is_stored=True) as graph:
        tasks = graph.tasks_for(_PAIRS_PER_LINK)
        home_partitions = materialize(
            graph.homes(tasks).selectExpr("page_id AS dst", "home")
        )
    long_lists = materialize(links.groupBy("src").count().where(f"count > {block}"))
    hubs = top_rows(long_lists, MAX_HUBS, "count", "src").drop("count")
    sources = long_lists.join(broadcast(hubs), "src", "left").selectExpr(
        "src",
        "shiftleft(1L, place - 1) AS hub",
        "if(place IS NULL, count, NULL) AS size",
    )
    tagged_links = skew_safe_join(links, sources, "src", "left")
    word_index = f"pmod(shiftright(hash(src), 6), {len(_SIGNATURE)})"
    targets = tagged_links.groupBy("dst").agg(
        expr("count(*) AS linkers"),
        expr("count(size) AS n_long"),
        expr("nvl(bit_or(hub), 0) AS mask"),
        *(
            expr(
                f"bit_or(if(size > 0 AND {word_index} = {i}, shiftleft(1L, hash(src)), 0)) AS {name}"
            )
            for i, name in enumerate(_SIGNATURE)
        ),
    )
    home_partition = expr(f"if(linkers <= {MAX_LINKERS_AT_HOME}, home, NULL)")
    assigned_targets = targets.join(graph.hand_back(home_partitions), "dst").withColumn(
        "home", home_partition
    )
    enriched_links, stats = measure(
        skew_safe_join(tagged_links, assigned_targets, "dst"),
        hubs="count(hub)",
        long="count(size)",
        homeless="count_if(home IS NULL)",
    )
    release(links, long_lists, home_partitions)
    return enriched_links, stats | {"tasks": tasks}


def _select_top_partners(partners: DataFrame, k: int) -> DataFrame:
    return top_per_group(partners, "page_id", k, _SIMILARITY, "related_id")


def _compute_thresholds(partners: DataFrame, k: int) -> DataFrame:
    """Return the threshold (``bar``) of articles with ``k`` partners; ``shared`` may undercount."""
    return (
        _select_top_partners(partners, k)
        .where(f"place = {k}")
        .selectExpr("page_id", f"{_SIMILARITY} AS bar")
    )


def _part(block: int) -> Column:
    """Return a link's block index (``part``) within its list. A short list is a single block."""
    n_blocks = f"shiftleft(1L, int(ceil(log2(size * {_BLOCK_DIVISOR} / {block}))))"
    return expr(f"pmod(xxhash64(dst), nvl({n_blocks}, 1)) AS part")


def _find_home_partition_pairs(
    links: DataFrame, k: int, block: int, tasks: int
) -> DataFrame:
    """Find top-k candidates among the pairs of :func:`_find_block_pairs` with a home partition.

    An article without a home partition gets its best candidates from each partition.
    """
    ship_package(links.sparkSession)
    metadata_cols = ["mask", "n_long", *_SIGNATURE]
    metadata_sql = f"if(mask <> 0 OR n_long > 0, array(dst, {', '.join(metadata_cols)}), array()) AS marks"
    targets = expr(
        f"collect_list(struct(bigint(dst) AS dst, linkers, home, {metadata_sql})) targets"
    )
    partitioned = links.select("*", _part(block)).repartition(tasks, "src", "part")
    lists = (
        partitioned.groupBy("src", "size", "part")
        .agg(targets)
        .where("size(targets) > 1")
    )
    packed = lists.selectExpr(
        "targets.home AS homes",
        "size IS NULL AS is_short",
        "targets.dst AS ids",
        "targets.linkers AS linkers",
        "flatten(targets.marks) AS marks",
        "filter(targets, target -> target.home IS NULL).dst AS homeless",
    )
    replicated = packed.selectExpr(
        "*", "explode(array_distinct(array_compact(homes))) AS home"
    )
    with_probes = replicated.selectExpr(
        "*", "filter(ids, (id, at) -> homes[at] = home) AS askers"
    )
    schema = ", ".join(f"{name} bigint" for name in partner_counts.OUTPUT_COLUMNS)
    groups = with_probes.drop("homes").repartition(tasks, "home").groupBy("home")
    candidates = groups.applyInArrow(
        lambda table: partner_counts.find_top_partner_candidates(
            table, k, len(metadata_cols)
        ),
        schema,
    )
    id_type = links.schema["dst"].dataType
    return candidates.withColumns(
        {name: col(name).cast(id_type) for name in ("page_id", "related_id")}
    )


def _find_block_pairs(links: DataFrame, k: int, block: int) -> DataFrame:
    """Find pairs that co-occur in a short list or a block of a long one, in both directions.

    ``known`` counts their shared short lists and hubs, and ``shared`` adds the long lists where
    they share a block. ``in_long`` is an upper bound on their shared long lists. Blocks are nested,
    so a pair that shares a block in one long list also does in all shorter common lists. Among
    partners that share only one source, only those with the lowest in-degree can reach the top
    ``k``, so the others are pruned early.
    """
    target = f"struct(linkers, dst, mask, n_long, {', '.join(_SIGNATURE)})"
    targets = expr(f"sort_array(collect_list({target})) AS targets")
    pairs = (
        _repartition_for_fan_out(
            links.groupBy("src", "size", _part(block)).agg(targets), "src", "part"
        )
        .selectExpr("size", "targets", "posexplode(targets) AS (position, a)")
        .selectExpr(
            "size", "a", "posexplode(slice(targets, 1, position)) AS (ahead, b)"
        )
    )
    shared_hubs = "max(bit_count(a.mask & b.mask))"
    pair_counts = pairs.groupBy(expr("a.dst AS one"), expr("b.dst AS other")).agg(
        expr("max(a.linkers + b.linkers) AS both_linkers"),
        expr(f"count_if(size IS NULL) + {shared_hubs} AS known"),
        expr(f"count(*) + {shared_hubs} AS shared"),
        expr(f"max({_max_shared_long_lists_sql('n_long')}) AS in_long"),
        expr("min(ahead) AS ahead"),
    )
    return pair_counts.where(f"known + in_long > 1 OR ahead <= {k}").selectExpr(
        "stack(2, one, other, other, one) AS (page_id, related_id)",
        *("both_linkers", "known", "shared", "in_long"),
    )


def _max_shared_long_lists_sql(count_col: str) -> str:
    """Build SQL for an upper bound on the long lists shared by targets ``a`` and ``b``."""
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _SIGNATURE
    )
    return f"least(a.{count_col}, b.{count_col}, (a.n_long + b.n_long - ({hamming_distance})) div 2)"


def _count_long_list_overlaps(
    links: DataFrame, block_pairs: DataFrame, k: int, block: int
) -> DataFrame:
    """Compute the exact ``shared`` count of pairs that share a list and may reach the threshold."""
    block_pairs = materialize(block_pairs)
    thresholds = materialize(_compute_thresholds(block_pairs, k))
    block_candidates = skew_safe_join(block_pairs, thresholds, "page_id", "left").where(
        "(known + in_long) / (both_linkers - known - in_long) >= nvl(bar, 0)"
    )
    long_list_candidates = _find_long_list_candidates(links, thresholds, k, block)
    candidates = materialize(
        block_candidates.select(*_PARTNER, "known", "in_long")
        .union(long_list_candidates)
        .groupBy(_PARTNER)
        .agg(expr("max(known) AS known"), expr("max(in_long) AS in_long"))
    )
    release(block_pairs, thresholds)
    # Scan the lists of the article with the lower in-degree to keep high-degree partners cheap.
    in_degrees = links.selectExpr("dst AS page_id", "linkers").distinct()
    oriented_pairs = skew_safe_join(
        candidates.where("in_long > 0"), in_degrees, "page_id"
    ).selectExpr(
        *_PARTNER,
        "if(2 * linkers <= both_linkers, page_id, related_id) AS rarer",
        "if(2 * linkers <= both_linkers, related_id, page_id) AS dst",
    )
    probes = skew_safe_join(
        oriented_pairs, links.selectExpr("dst AS rarer", "src"), "rarer"
    )
    matches = skew_safe_join(
        probes, links.select("src", "dst"), ["src", "dst"], "left_semi"
    )
    partial_counts = candidates.select(*_PARTNER, "known").union(
        matches.selectExpr(*_PARTNER, "1")
    )
    return partial_counts.groupBy(_PARTNER).agg(expr("sum(known) AS shared"))


def _find_long_list_candidates(
    links: DataFrame, thresholds: DataFrame, k: int, block: int
) -> DataFrame:
    """Find candidates covering every top-k partner that shares a long list but no short list.

    Lists are ordered in tiers from short to long, and ``rest`` counts an article's lists from the
    current tier onwards. At the first list two articles share, it bounds their overlap. If that is
    their only shared list, the partner is among its targets with the lowest in-degree.
    """
    tiered = links.selectExpr(
        "*", "16 * int(log2(size)) + pmod(xxhash64(src), 16) AS tier"
    )
    suffix_count = expr(
        "sum(count(*)) OVER (PARTITION BY dst ORDER BY tier DESC) AS rest"
    )
    with_suffix_counts = skew_safe_join(
        tiered, tiered.groupBy("dst", "tier").agg(suffix_count), ["dst", "tier"]
    )
    members = skew_safe_join(
        with_suffix_counts, thresholds.toDF("dst", "bar"), "dst", "left"
    ).fillna(0.0, "bar")
    target = f"struct(dst, linkers, mask, n_long, rest, {', '.join(_SIGNATURE)})"
    probes = members.where("(rest + bit_count(mask)) / linkers >= bar")
    probes = probes.selectExpr("src", "bar", f"{target} AS a")
    lowest_degree_targets = top_per_group(
        with_suffix_counts, "src", k + 1, "-linkers", "dst"
    ).drop("place")
    partners = with_suffix_counts.where("rest + bit_count(mask) > 1").union(
        lowest_degree_targets
    )
    pairs = _block_join_on_source(
        probes, partners.selectExpr("src", f"{target} AS b"), "src", block
    ).selectExpr(
        "a.dst AS page_id",
        "b.dst AS related_id",
        "a.linkers + b.linkers AS both_linkers",
        "bit_count(a.mask & b.mask) AS known",
        f"{_max_shared_long_lists_sql('rest')} AS in_long",
        "bar",
    )
    may_reach_threshold = "(known + in_long) / (both_linkers - known - in_long) >= bar"
    return pairs.where(f"page_id <> related_id AND {may_reach_threshold}").drop("bar")


def _find_hub_candidates(
    links: DataFrame, thresholds: DataFrame, k: int, block: int
) -> DataFrame:
    """Find candidates covering every top-k partner that shares only hubs.

    A pair is scored at its smallest shared hub, where only that hub and larger ones matter. All
    targets of the largest hub therefore have the same mask, however many there are. ``shared`` is
    exact at the smallest shared hub and undercounted at the others, which can only exclude false
    candidates. ``k + 1`` rows are kept throughout because an article may be paired with itself.
    """
    truncated_mask = "mask & (hub | (hub - 1)) AS kind"
    members = links.selectExpr("hub", "dst AS page_id", "linkers", truncated_mask)
    lowest_degree_targets = top_per_group(
        members, "hub, kind", k + 1, "-linkers", "page_id"
    ).selectExpr(
        "hub", "page_id AS related_id", "linkers AS their_linkers", "kind AS their_kind"
    )
    with_thresholds = skew_safe_join(members, thresholds, "page_id", "left").fillna(
        0.0, "bar"
    )
    probes = with_thresholds.where("bit_count(kind) / linkers >= bar")
    profiles = probes.groupBy("hub", "kind", "linkers").agg(
        expr("min(bar) AS lowest_bar")
    )
    pairs = _block_join_on_source(
        profiles, lowest_degree_targets, "hub", block
    ).selectExpr(
        *profiles.columns,
        "related_id",
        "linkers + their_linkers AS both_linkers",
        "bigint(bit_count(kind & their_kind)) AS shared",
    )
    qualifying_pairs = pairs.where(f"{_SIMILARITY} >= lowest_bar")
    top_pairs = top_per_group(
        qualifying_pairs, "hub, kind, linkers", k + 1, _SIMILARITY, "related_id"
    )
    candidates = skew_safe_join(probes, top_pairs, ["hub", "kind", "linkers"])
    return candidates.where("page_id <> related_id").select(*_PARTNER, "shared")


def _block_join_on_source(
    probes: DataFrame, candidates: DataFrame, source_col: str, block: int
) -> DataFrame:
    """Run a salted join on ``source_col``, with about ``block`` rows of ``probes`` per salt."""
    salt_counts = probes.groupBy(source_col).agg(
        expr(f"1 + count(*) div {block} AS salts")
    )
    salt = f"pmod(xxhash64({', '.join(probes.columns)}), salts) AS salt"
    salted = skew_safe_join(probes, salt_counts, source_col).selectExpr(
        *probes.columns, salt
    )
    replicated = skew_safe_join(candidates, salt_counts, source_col).selectExpr(
        *candidates.columns, "explode(sequence(0, salts - 1)) AS salt"
    )
    return _repartition_for_fan_out(salted, source_col, "salt").join(
        replicated.hint("merge"), [source_col, "salt"]
    )


def _repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition explicitly before a fan-out so that Spark does not coalesce the small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
