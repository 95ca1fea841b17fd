"""Deduplicate logged conversations and render them as training texts.

A service that logs the full history with every request stores one conversation as a series of
growing snapshots. Training on all of them would overrepresent the early turns. To avoid this, every
conversation prefix gets a rolling hash, and an anti-join drops conversations that are a prefix of
a longer one. Deduplication runs on digests; the texts are joined back only for rendering.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are
ignored, and rows with a null conversation id are dropped. A null role becomes "unknown", null text
becomes empty, and null turn numbers sort last. Duplicate rows count once, while distinct rows with
the same turn number are all kept, ordered by role and the SHA-256 of their text. Only the relative
order of turn numbers matters, so logs that number their turns differently still match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    concat,
    count,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize, release

_TURN_COLUMNS = ["conv_id", "turn", "role", "digest"]
# Use two independent 64-bit hashes to avoid collisions even among trillions of prefixes.
_HASH_COLUMNS = ["high", "low"]
_OPERATORS = {"sum": "+", "bit_xor": "^"}


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters written around each turn. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    reply_role: str = "assistant"


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    The output columns are ``conv_id``, ``n_turns`` and ``n_copies``. Among identical conversations
    the smallest id is kept, and ``n_copies`` counts all of them.
    """
    return _select_maximal_conversations(_add_prefix_hashes(_clean_turns(turns)))


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Render the chats kept by :func:`deduplicate_conversations`, with reply spans to train on.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``reply_spans``. Each
    conversation is one row with part 0, unless it exceeds ``turns_per_row`` turns and is split
    into multiple parts. A span covers a reply and its closing delimiter, as zero-based code point
    offsets with an exclusive ``end``. Texts are never modified and may themselves contain
    delimiters, so rely on the spans instead. Empty input produces no rows.
    """
    cleaned_turns = _clean_turns(turns)
    prefixes = _add_prefix_hashes(cleaned_turns)
    deduplicated_turns = skew_safe_join(
        prefixes,
        _select_maximal_conversations(prefixes).select("conv_id", "n_copies"),
        "conv_id",
    )
    texts = cleaned_turns.groupBy(_TURN_COLUMNS).agg(any_value("text").alias("text"))
    rendered_turns = deduplicated_turns.join(texts, _TURN_COLUMNS).select(
        "conv_id",
        F.expr(f"int((position - 1) div {int(turns_per_row)}) AS part"),
        "position",
        "n_copies",
        (col("role") == template.reply_role).alias("is_reply"),
        concat(lit(template.before_role), "role", lit(template.after_role)).alias(
            "head"
        ),
        concat("text", lit(template.after_text)).alias("body"),
    )
    end_offset_sql = "sum(length(head) + length(body)) OVER (PARTITION BY conv_id, part ORDER BY position)"
    sorted_turns_sql = (
        "sort_array(collect_list(struct(position, concat(head, body) AS whole)))"
    )
    spans_sql = (
        "collect_list(if(is_reply, struct(end - length(body) AS start, end), NULL))"
    )
    return (
        rendered_turns.withColumn("end", F.expr(end_offset_sql))
        .groupBy("conv_id", "part")
        .agg(
            F.expr("count(*) AS n_turns"),
            F.expr("max(n_copies) AS n_copies"),
            F.expr(f"array_join({sorted_turns_sql}.whole, '') AS text"),
            F.expr(f"sort_array({spans_sql}) AS reply_spans"),
        )
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    filled_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"nvl(bigint(turn), {2**63 - 1}) AS turn",
        "nvl(string(role), 'unknown') AS role",
        "nvl(string(text), '') AS text",
    )
    return filled_turns.withColumn("digest", unhex(sha2("text", 256)))


def _add_prefix_hashes(cleaned_turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based ``position``, its hashes and the hashes of the prefix ending at it.

    A turn's hash includes its position, so the cumulative XOR is order-sensitive.
    """
    range_partitioned = (
        cleaned_turns.select(_TURN_COLUMNS)
        .distinct()
        .repartitionByRange(*_TURN_COLUMNS)
    )
    with_partition_id = materialize(
        range_partitioned.withColumn("stretch", spark_partition_id())
    )
    numbered_turns = _add_running_aggregates(with_partition_id, "sum", position="1")
    turn_hashes = {
        name: xxhash64(lit(name), "position", "role", "digest")
        for name in _HASH_COLUMNS
    }
    prefix_columns = {f"prefix_{name}": name for name in _HASH_COLUMNS}
    prefixes = materialize(
        _add_running_aggregates(
            numbered_turns.withColumns(turn_hashes), "bit_xor", **prefix_columns
        )
    )
    release(with_partition_id)
    return prefixes


def _add_running_aggregates(
    turns: DataFrame, aggregate: str, **amounts: str
) -> DataFrame:
    """Add a running ``aggregate`` of each expression in ``amounts`` within each conversation.

    A very long conversation spans several range partitions (``stretch``). These are scanned in
    parallel, and only their totals are combined.
    """
    partition_totals = turns.groupBy("conv_id", "stretch").agg(
        *(F.expr(f"{aggregate}({expr}) AS {name}") for name, expr in amounts.items())
    )
    preceding_window = """
        PARTITION BY conv_id ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    """
    offset_exprs = [
        f"nvl({aggregate}({name}) OVER ({preceding_window}), 0) AS before_{name}"
        for name in amounts
    ]
    local_window = "PARTITION BY conv_id, stretch ORDER BY turn, role, digest ROWS UNBOUNDED PRECEDING"
    running_exprs = [
        f"before_{name} {_OPERATORS[aggregate]} {aggregate}({expr}) OVER ({local_window}) AS {name}"
        for name, expr in amounts.items()
    ]
    joined = turns.join(
        partition_totals.selectExpr("conv_id", "stretch", *offset_exprs),
        ["conv_id", "stretch"],
    )
    return joined.selectExpr(*turns.columns, *running_exprs)


def _select_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        *(max_by(f"prefix_{name}", "position").alias(name) for name in _HASH_COLUMNS),
    )
    distinct_conversations = conversation_hashes.groupBy(_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("n_turns").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    prev_prefix_exprs = (f"prefix_{name} ^ {name} AS {name}" for name in _HASH_COLUMNS)
    proper_prefixes = (
        prefixes.where("position > 1").selectExpr(*prev_prefix_exprs).distinct()
    )
    return distinct_conversations.join(
        proper_prefixes, _HASH_COLUMNS, "left_anti"
    ).drop(*_HASH_COLUMNS)
