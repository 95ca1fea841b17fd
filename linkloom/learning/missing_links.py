"""Link prediction for suggesting missing links between articles.

A pair of articles is a candidate if there is evidence for a link: the source mentions the target's
title, the target links back, or a peer (an article in the same category) links to the target. A
logistic regression learns a weight for each kind of evidence, with link existence as the label.

Peer evidence applies to the cross product of a category's members and targets, so those pairs are
never enumerated. Their score does not depend on the member. Each category's targets are therefore
sorted once, and each member scans only as much of that list as it needs to find its top k.

Articles with the same categories form a peer group (the ``circle`` column), and target features
are computed once per group. Within a group, examples with only peer evidence differ only in the
source's out-degree, so they are counted from an out-degree histogram. Identical examples are
aggregated into one weighted row.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from linkloom.functions.parsing import evaluate_once
from linkloom.functions.text import terms
from linkloom.graph.messaging import simplify_edges, filter_edges_by_source
from linkloom.learning.ridge import LinearModel
from linkloom.operators.joins import skew_safe_join, sized
from linkloom.operators.markup import extract_article_texts, extract_category_members
from linkloom.operators.ordering import add_running_total, top_per_group
from linkloom.scratch import materialize, measure, release

_REASONS = ("is_mentioned", "links_back", "peer_share")
_FEATURES = (*_REASONS, "source_links", "target_linkers")
_SOURCE_LINKS = "ln(1 + n_links) AS source_links"
_TARGET_LINKERS = "ln(1 + linkers) AS target_linkers"
_MAX_ITERATIONS = 1000
_PENALTY = 1e-4
# Sample weights affect MLlib's feature scaling and hence where it converges. The effect is only
# noticeable on small training sets.
_MIN_EXAMPLES_TO_WEIGH = 2_000_000
_NO_CIRCLE = -1
# A category's target list is scanned in segments that start at this length and double in size.
_FIRST_STRETCH = 64
# Maximum number of 64-bit words in the title Bloom filter, which bounds its broadcast size.
_MAX_FILTER_WORDS = 2**20


def suggest_links(
    articles: DataFrame, edges: DataFrame, k: int = 5, training_targets: int = 100
) -> DataFrame:
    """Return the ``k`` most likely missing link targets (``target_id``) for each ``page_id``.

    Each row has ``place``, ``probability`` and the evidence: ``is_mentioned``, ``links_back`` and
    ``peer_share``, the highest fraction of peers linking to the target in any of the page's
    categories. The result is the model's exact top k over all candidates; ties go to the lower id.

    The model is fitted on all pairs with a mention or a backlink, plus a sample of the rest: the
    ``training_targets`` most linked targets of each category. If all examples have the same label,
    no model can be fitted: the probability is null and candidates are ranked by summed evidence.
    """
    links = materialize(simplify_edges(filter_edges_by_source(edges, articles)))
    members = materialize(
        extract_category_members(articles).withColumnRenamed("page_id", "src")
    )
    sources, peer_groups = _build_peer_groups(members, links)
    evidence = skew_safe_join(
        _collect_direct_evidence(articles, links), sources, "src", "left"
    )
    pairs = materialize(evidence.fillna({"circle": _NO_CIRCLE, "n_links": 0}))
    group_targets = materialize(
        pairs.groupBy("circle", "dst").agg(expr("sum(label) AS links"))
    )
    in_degrees = sized(
        group_targets.where("links > 0")
        .groupBy("dst")
        .agg(expr("sum(links) AS linkers"))
    )
    votes = _count_peer_votes(members, peer_groups, group_targets, training_targets)
    target_features = materialize(
        _build_target_features(group_targets, peer_groups, votes, in_degrees)
    )
    direct_pairs = materialize(
        skew_safe_join(pairs, target_features, ["dst", "circle"])
    )
    examples, label_counts = measure(
        _build_weighted_examples(direct_pairs, sources, target_features),
        linked="sum(copies * label)",
        unlinked="sum(copies * (1 - label))",
    )
    release(links, pairs, group_targets, target_features)
    model, probability = LinearModel(dict.fromkeys(_REASONS, 1.0)), lit(None).cast(
        "double"
    )
    if label_counts["linked"] and label_counts["unlinked"]:
        model = _train(examples, _FEATURES)
        probability = F.round(1 / (1 + exp(-model.prediction)), 6)
    release(examples)
    target_weights = {
        name: weight for name, weight in model.weights.items() if name != "source_links"
    }
    score = F.round(LinearModel(target_weights).prediction, 9)
    negative_features = [
        name
        for name in ("is_mentioned", "links_back")
        if target_weights.get(name, 0) < 0
    ]
    excluded_pairs = direct_pairs.where(
        f"{' + '.join(['label', *negative_features])} > 0"
    )
    unlinked_pairs = direct_pairs.where("label = 0").select(
        "src", "dst", *_REASONS, "linkers"
    )
    candidates = _merged(
        _select_top_targets(unlinked_pairs, score, k).select(unlinked_pairs.columns),
        _find_peer_candidates(
            excluded_pairs, members, skew_safe_join(votes, in_degrees, "dst"), score, k
        ),
    )
    top_targets = skew_safe_join(
        _select_top_targets(candidates, score, k), sources, "src", "left"
    ).fillna(0, "n_links")
    scored = top_targets.selectExpr("*", _SOURCE_LINKS).withColumn(
        "probability", probability
    )
    return scored.selectExpr(
        "src AS page_id",
        "place",
        "dst AS target_id",
        "probability",
        "is_mentioned > 0 AS is_mentioned",
        "links_back > 0 AS links_back",
        "peer_share",
    )


def find_title_mentions(articles: DataFrame) -> DataFrame:
    """Return ``src`` and ``dst`` wherever an article's text contains a title's terms consecutively.

    N-grams are generated for each distinct title length and compared by hash, so each matches at
    most one title, however many titles share a word. Nearly all n-grams match no title and are
    filtered out before the shuffle.
    """
    tokenized_titles = articles.select("page_id", terms("title").alias("terms")).where(
        "size(terms) > 0"
    )
    titles, metrics = measure(
        tokenized_titles.groupBy("terms")
        .agg(expr("max(page_id) AS dst"))
        .selectExpr("xxhash64(terms) AS run", "size(terms) AS length", "dst"),
        lengths="array_join(collect_set(string(length)), ', ')",
        n_titles="count(*)",
    )
    text_terms = evaluate_once(terms("description")).alias("terms")
    hashes_expr = "transform(sequence(1, size(terms) - n + 1), start -> xxhash64(slice(terms, start, n)))"
    ngrams = (
        extract_article_texts(articles)
        .select(expr("page_id AS src"), text_terms)
        .selectExpr("*", f"explode(array({metrics['lengths'] or 1})) AS n")
        .where("n <= size(terms)")
        .selectExpr("src", f"explode({hashes_expr}) AS run")
    )
    candidates = _apply_title_bloom_filter(ngrams, titles, metrics["n_titles"])
    return skew_safe_join(candidates, titles, "run").select("src", "dst")


def _apply_title_bloom_filter(
    runs: DataFrame, titles: DataFrame, n_titles: int
) -> DataFrame:
    """Bloom-filter the n-grams in ``runs``, keeping all title matches and a few false positives."""
    word_index = expr(
        f"pmod(shiftright(run, 18), {min(1 + n_titles, _MAX_FILTER_WORDS)}) AS word"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(run, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = titles.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS bits"))
    probed = runs.select("*", word_index).join(broadcast(bloom_filter), "word")
    return probed.where(f"(({bitmask}) & ~bits) = 0").select(runs.columns)


def _build_peer_groups(
    members: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each source's peer group (``circle``) and ``n_links``, and each group's categories."""
    source_categories = members.groupBy("src").agg(
        expr("sort_array(collect_list(category)) AS categories")
    )
    category_sets = source_categories.select("categories").distinct()
    groups = materialize(
        category_sets.withColumn("circle", monotonically_increasing_id())
    )
    out_degrees = links.groupBy("src").agg(expr("count(*) AS n_links"))
    sources = (
        skew_safe_join(source_categories, groups, "categories")
        .drop("categories")
        .join(out_degrees, "src", "full")
    )
    return (
        sized(
            sources.where("src IS NOT NULL").fillna(
                {"circle": _NO_CIRCLE, "n_links": 0}
            )
        ),
        groups.selectExpr("circle", "explode(categories) AS category"),
    )


def _count_peer_votes(
    members: DataFrame, peer_groups: DataFrame, group_targets: DataFrame, top_n: int
) -> DataFrame:
    """Count each category's links to a target (``votes``) and its ``peers`` per member.

    ``place`` is set only for the category's ``top_n`` targets, which are sampled for training.
    ``needed`` is the vote threshold for that sample.
    """
    grouped = skew_safe_join(
        group_targets.where("links > 0"), peer_groups, "circle"
    ).groupBy("category", "dst")
    votes = materialize(grouped.agg(expr("sum(links) AS votes")))
    top_targets = top_per_group(
        votes.where("votes > 1"), "category", top_n, "votes", "dst"
    )
    thresholds = top_targets.where(col("place") == top_n).selectExpr(
        "category", "votes AS needed"
    )
    peer_counts = members.groupBy("category").agg(expr("count(*) - 1 AS peers"))
    category_stats = peer_counts.join(thresholds, "category", "left").fillna(
        2, "needed"
    )
    ranked_votes = votes.join(top_targets.drop("votes"), ["dst", "category"], "left")
    return materialize(skew_safe_join(ranked_votes, category_stats, "category"))


def _collect_direct_evidence(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pairs that have a link, a backlink or a title mention, with a flag for each."""
    return _merged(
        links.selectExpr("*", "1 AS label"),
        links.selectExpr("dst AS src", "src AS dst", "1 AS links_back"),
        find_title_mentions(articles).selectExpr("*", "1 AS is_mentioned"),
    )


def _merged(*evidence_dfs: DataFrame) -> DataFrame:
    """Merge into one row per pair, dropping self-loops and taking each column's max (0 if null)."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), evidence_dfs
    )
    agg_exprs = [
        expr(f"nvl(max({name}), 0) AS {name}") for name in combined.columns[2:]
    ]
    return combined.where("src <> dst").groupBy("src", "dst").agg(*agg_exprs)


def _build_target_features(
    group_targets: DataFrame,
    peer_groups: DataFrame,
    votes: DataFrame,
    in_degrees: DataFrame,
) -> DataFrame:
    """Compute features for each peer group's direct-evidence targets and sampled targets.

    ``peer_share`` applies to members without the link, and ``share_if_linked`` to those with it.
    ``lead`` is how many votes a target must lose to drop out of the sample, or 0 if not sampled.
    """
    sampled_targets = skew_safe_join(
        peer_groups, votes.where("place IS NOT NULL"), "category"
    )
    target_keys = group_targets.select("circle", "dst").union(
        sampled_targets.select("circle", "dst")
    )
    target_votes = skew_safe_join(
        skew_safe_join(target_keys, peer_groups, "circle", "left"),
        votes,
        ["dst", "category"],
        "left",
    )
    features = target_votes.groupBy("circle", "dst").agg(
        expr("nvl(max(try_divide(votes, peers)), 0) AS peer_share"),
        expr("nvl(max(try_divide(votes - 1, peers)), 0) AS share_if_linked"),
        expr("max(if(place IS NULL, 0, 1 + votes - needed)) AS lead"),
    )
    return skew_safe_join(features, in_degrees, "dst", "left").fillna(0, "linkers")


def _build_weighted_examples(
    direct_pairs: DataFrame, sources: DataFrame, target_features: DataFrame
) -> DataFrame:
    """Return the distinct training examples with their counts in ``copies``.

    Features exclude the link being predicted to avoid label leakage. Every pair of a group member
    and one of the group's sampled targets is first counted as having only peer evidence. Self-loops
    and pairs with direct evidence are then subtracted.
    """
    flag_cols = ["label", "is_mentioned", "links_back"]
    numeric_cols = ["peer_share", "n_links", "linkers"]
    sampled_targets = target_features.where("lead > 0")
    degree_counts = sources.groupBy("circle", "n_links").agg(expr("count(*) AS copies"))
    histograms = degree_counts.groupBy("circle").agg(
        expr("collect_list(struct(n_links, copies)) bins")
    )
    # Co-locate targets with equal features before exploding, so their examples aggregate in one task.
    num_partitions = int(
        direct_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    joined = skew_safe_join(sampled_targets, histograms, "circle").repartition(
        num_partitions, "peer_share", "linkers"
    )
    sum_copies = expr("sum(copies) AS copies")
    initial_counts = (
        joined.selectExpr("peer_share", "linkers", "inline(bins)")
        .groupBy(numeric_cols)
        .agg(sum_copies)
    )
    self_loops = skew_safe_join(
        sampled_targets, sources.withColumnRenamed("src", "dst"), ["dst", "circle"]
    )
    overcounted = (
        direct_pairs.where("lead > 0")
        .select(numeric_cols)
        .union(self_loops.select(numeric_cols))
    )
    peer_examples = initial_counts.union(overcounted.selectExpr("*", "-1L"))
    # A target sampled only because of the article's own link is not evidence for that link.
    direct_examples = direct_pairs.where(
        "is_mentioned + links_back > 0 OR lead > label"
    ).selectExpr(
        *flag_cols,
        "if(label = 1, share_if_linked, peer_share) AS peer_share",
        "n_links - label AS n_links",
        "linkers - label AS linkers",
        "1L AS copies",
    )
    examples = direct_examples.union(
        peer_examples.selectExpr(*(f"0 AS {name}" for name in flag_cols), "*")
    )
    weighted_examples = (
        examples.groupBy(*flag_cols, *numeric_cols).agg(sum_copies).where("copies > 0")
    )
    return weighted_examples.selectExpr(
        "label", *_REASONS, _SOURCE_LINKS, _TARGET_LINKERS, "copies"
    )


def _select_top_targets(pairs: DataFrame, score: Column, k: int) -> DataFrame:
    scored = pairs.selectExpr("*", _TARGET_LINKERS).withColumn("merit", score)
    return top_per_group(scored, "src", k, "merit", "dst")


def _find_peer_candidates(
    excluded_pairs: DataFrame,
    members: DataFrame,
    votes: DataFrame,
    score: Column,
    k: int,
) -> DataFrame:
    """Return a superset of the pairs in each article's top ``k`` that have only peer evidence.

    Each article skips itself and its ``excluded_pairs``, which are already linked or score lower
    than the category list suggests. Anything after the first ``k`` remaining targets ranks lower,
    so a top-k target is always found in the list of the category with its highest ``peer_share``.
    """
    zero_flags = [f"0 AS {name}" for name in ("is_mentioned", "links_back")]
    peer_votes = votes.where("peers > 0")
    features = peer_votes.selectExpr(
        "*", "votes / peers AS peer_share", _TARGET_LINKERS, *zero_flags
    )
    sort_cols = ["category", "demerit", "dst"]
    targets = features.withColumn("demerit", -score).select(
        *sort_cols, "peer_share", "linkers"
    )
    # Number rows globally across all lists, so that no task has to sort a whole category.
    partitioned = targets.repartitionByRange(*sort_cols).withColumn(
        "part", spark_partition_id()
    )
    ranked_targets = materialize(
        add_running_total(materialize(partitioned), "part", ", ".join(sort_cols), "1")
    )
    exclusions = excluded_pairs.groupBy("src").agg(expr("collect_list(dst) AS passed"))
    member_exclusions, metrics = measure(
        skew_safe_join(members, exclusions, "src", "left").selectExpr(
            "src", "category", "concat(array(src), nvl(passed, array())) AS passed"
        ),
        farthest=f"nvl(max(size(passed)), 0) + {int(k)}",
    )
    category_offsets = ranked_targets.groupBy("category").agg(
        expr("min(running_total) AS first")
    )
    segments = (
        skew_safe_join(ranked_targets, category_offsets, "category")
        .where(f"running_total - first < {metrics['farthest']}")
        .groupBy(
            "category",
            expr(f"{_segment_index_sql('running_total - first')} AS stretch"),
        )
        .agg(
            expr("sort_array(collect_list(struct(running_total, dst))).dst AS targets")
        )
    )
    segments_expr = f"explode(sequence(0, {_segment_index_sql(f'size(passed) + {int(k)}')})) AS stretch"
    member_segments = skew_safe_join(
        member_exclusions.selectExpr("*", segments_expr),
        segments,
        ["category", "stretch"],
    )
    top_k_expr = f"explode(slice(array_except(targets, passed), 1, {int(k)})) AS dst"
    candidates = skew_safe_join(
        member_segments.selectExpr("src", "category", top_k_expr),
        ranked_targets,
        ["dst", "category"],
    )
    return candidates.select("src", "dst", "peer_share", "linkers")


def _segment_index_sql(position: str) -> str:
    """Return SQL for the index of the segment containing a list position. Both are zero-based."""
    return f"int(log2(1 + ({position}) div {_FIRST_STRETCH}))"


def _train(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    n_examples, sum_squares = examples.selectExpr(
        "sum(copies)", "sum(double(copies) * copies)"
    ).first()
    if n_examples < _MIN_EXAMPLES_TO_WEIGH:
        train_df = examples.withColumn(
            "copies", expr("explode(array_repeat(1, int(copies)))")
        )
        reg_param = _PENALTY
    else:
        # Regularization scales with feature variance, which MLlib overestimates for weighted rows.
        train_df = examples
        reg_param = (
            _PENALTY * (n_examples - sum_squares / n_examples) / (n_examples - 1)
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        regParam=reg_param, maxIter=_MAX_ITERATIONS, weightCol="copies"
    )
    model = regression.fit(assembler.transform(train_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the link model did not converge in {_MAX_ITERATIONS} iterations"
        )
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    # The scan of the category lists requires a non-negative peer_share weight, so refit without it.
    if weights.get("peer_share", 0) < 0:
        return _train(examples, [name for name in features if name != "peer_share"])
    return LinearModel({"intercept": model.intercept, **weights})
