"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

import linkloom
from linkloom import scratch
from linkloom.jobs import (
    cleaning,
    loading,
    merging,
    publishing,
    ranking,
    searching,
    training,
)
from linkloom.plans import from_dumps, from_tables
from linkloom.queries.catalog import QUERIES
from linkloom.session import build_session
from linkloom.sinks.outputs import write_table
from linkloom.streaming import edits, pages, views

_log = logging.getLogger("linkloom")


def query(
    spark: SparkSession, name: str, folder: str, output: str = "", rows: int = 20
) -> None:
    """Run a predefined query on a directory of tables, and preview or write the result."""
    result = QUERIES[name](spark, folder)
    if output:
        write_table(result, output)
    else:
        result.show(rows, truncate=60)


COMMANDS: tuple[Callable, ...] = (
    query,
    from_dumps.index_dumps,
    from_dumps.refresh_ranks,
    from_tables.build_link_graph,
    from_tables.rank_articles,
    from_tables.build_search_corpus,
    loading.load_page_dump,
    loading.extract_titles,
    loading.extract_texts,
    loading.extract_revisions,
    loading.export_sql_dump,
    loading.load_link_export,
    loading.load_namespaces,
    loading.collect_namespaces,
    loading.load_ranks,
    loading.load_features,
    loading.sum_page_views,
    loading.count_edits,
    cleaning.keep_main_namespace,
    cleaning.tag_namespaces,
    cleaning.separate_malformed,
    cleaning.remove_redirect_pages,
    cleaning.remove_redirect_sources,
    cleaning.remove_redirect_own_links,
    cleaning.resolve_links,
    cleaning.recover_titles,
    ranking.seed_ranks,
    ranking.restore_snapshot,
    ranking.run_ranking,
    ranking.rank_from_scores,
    ranking.sort_ranks,
    ranking.name_ranks,
    publishing.join_features,
    publishing.publish_documents,
    publishing.list_rejects,
    publishing.sync_index,
    searching.build_term_index,
    searching.build_suggestions,
    searching.split_compounds,
    searching.extract_template_fields,
    searching.answer_queries,
    merging.store_pages,
    merging.store_links,
    merging.store_redirects,
    merging.store_views,
    merging.merge_pages,
    merging.merge_links,
    merging.merge_redirects,
    merging.add_views,
    views.stream_view_totals,
    views.stream_daily_views,
    edits.stream_edit_counts,
    edits.stream_edit_bursts,
    edits.stream_views_after_edits,
    pages.stream_page_index,
    training.learn_weights,
    training.train_reranker,
    training.assign_categories,
)


def build_arg_parser(jobs: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="linkloom", description=linkloom.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code."""
    kwargs = dict(vars(args))
    try:
        kwargs.pop("function")(spark, **kwargs)
    except (OSError, ValueError, PySparkException) as error:
        _log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = COMMANDS) -> int:
    """Run one of ``jobs`` in a dedicated Spark session."""
    args = build_arg_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    with build_session(f"linkloom {args.function.__name__}") as spark:
        try:
            return run_command(spark, args)
        finally:
            scratch.clear(spark)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if name == "name":
        parser.add_argument(
            name, choices=sorted(QUERIES), metavar=name, help="%(choices)s"
        )
    elif default is parameter.empty:
        parser.add_argument(name, type=int if parameter.annotation is int else str)
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        optional_type = {int | None: int, float | None: float}.get(
            parameter.annotation, str
        )
        arg_type = optional_type if default is None else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)r"
        )
