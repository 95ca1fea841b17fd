"""Resolve redirect chains to their final target articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.joins import skew_safe_join
from linkloom.operators.links import (
    normalize_titles,
    get_title_owners,
    filter_titled_pages,
)
from linkloom.scratch import measure, release


def resolve_chains(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``from_id``, ``status``, ``target_id`` and ``hops`` for each redirect.

    The status is ``resolved``, ``broken`` (a title in the chain matches no page) or ``loop``; target
    and hops are null unless resolved. A redirect with multiple target titles uses the smallest.

    Uses pointer jumping: each iteration advances an open chain to its target's current target, so
    the number of iterations is logarithmic in the chain length. If an iteration terminates no
    chain, all remaining open chains lead into cycles.
    """
    owners = get_title_owners(filter_titled_pages(pages))
    main_redirects = normalize_titles(redirects.where("ns = 0 AND from_id IS NOT NULL"))
    targets = main_redirects.groupBy("from_id").agg(
        expr("min(nullif(title, '')) AS title")
    )
    first_hops = skew_safe_join(targets, owners, "title", "left").selectExpr(
        "from_id",
        "if(page_id IS NULL, 'broken', 'open') AS status",
        "page_id",
        "1L AS hops",
    )
    chains, metrics = measure(first_hops, open="count_if(status = 'open')")
    previous_open_count = None
    while metrics["open"] not in (0, previous_open_count):
        previous_chains = chains
        previous_open_count = metrics["open"]
        chains, metrics = measure(
            _advance_chains(previous_chains), open="count_if(status = 'open')"
        )
        release(previous_chains)
    return chains.selectExpr(
        "from_id",
        "if(status = 'open', 'loop', status) AS status",
        "if(status = 'resolved', page_id, NULL) AS target_id",
        "int(if(status = 'resolved', hops, NULL)) AS hops",
    )


def resolve_final_owners(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return each ``title`` that resolves to an article, with ``page_id`` and ``is_redirected``."""
    chains = resolve_chains(pages, redirects).withColumnRenamed("from_id", "page_id")
    owners_with_chains = get_title_owners(filter_titled_pages(pages)).join(
        chains, "page_id", "left"
    )
    return owners_with_chains.where("status IS NULL OR status = 'resolved'").selectExpr(
        "title",
        "nvl(target_id, page_id) AS page_id",
        "status IS NOT NULL AS is_redirected",
    )


def _advance_chains(chains: DataFrame) -> DataFrame:
    successors = chains.toDF("page_id", "next_status", "next_page", "next_hops")
    advanced = skew_safe_join(
        chains.where("status = 'open'"), successors, "page_id", "left"
    ).selectExpr(
        "from_id",
        "nvl(next_status, 'resolved') AS status",
        "nvl(next_page, page_id) AS page_id",
        "hops + nvl(next_hops, 0) AS hops",
    )
    return chains.where("status <> 'open'").union(advanced)
