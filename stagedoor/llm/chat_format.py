"""Conversion of logged conversations into training text.

Chat services often log the full history with every request, so most logged conversations are just a
prefix of a longer one. Each turn extends a rolling hash of the preceding turns. A conversation whose
final hash matches a proper prefix of another conversation is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from stagedoor.operators.ordering import ascending, with_exclusive_cumsum
from stagedoor.operators.sizing import apply_by_group_size
from stagedoor.storage.scratch import materialize

# Per-turn term of the rolling hash. It uses 94 bits, so billions can be summed without overflow.
_TURN_HASH_SQL = """cast(
    cast(xxhash64(position, role, text) AS decimal(19)) * 1073741824
    + shiftrightunsigned(xxhash64(text, role, position), 34) AS decimal(28))"""


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between the role and text, and after the text. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1000
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the smallest id among duplicates.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the half-open
    character ranges that a model should learn to generate. Conversations are split into parts of at
    most ``turns_per_row`` turns, so each fits in a task without truncation.

    Only the relative order of turn numbers matters. Ties are broken by role and text, null turn
    numbers sort last, and duplicate rows count once. Null text is treated as empty and a null role
    as ``unknown``. Turns with a null id form one conversation that sorts after all others. Empty
    input returns no rows.
    """
    hashed = materialize(_with_prefix_hashes(turns))
    deduplicated = hashed.join(_drop_prefix_conversations(hashed), "conversation")
    return _render(
        deduplicated.withColumn("part", expr(f"position DIV {turns_per_row}")), template
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add a zero-based ``position``, a turn ``hash`` and the ``prefix`` hash of earlier turns."""
    distinct_turns = turns.selectExpr(
        "struct(conv_id IS NULL AS missing, conv_id) AS conversation",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    ).distinct()

    def add_rolling_hash(df: DataFrame, is_large: bool) -> DataFrame:
        order = ascending("turn", "role", "text")
        indexed = with_exclusive_cumsum(
            df, "position", lit(1), ["conversation"], order, is_large
        )
        hashed = indexed.withColumn("hash", expr(_TURN_HASH_SQL))
        return with_exclusive_cumsum(
            hashed, "prefix", "hash", ["conversation"], ["position"], is_large
        )

    return apply_by_group_size(
        materialize(distinct_turns), ["conversation"], add_rolling_hash
    )


def _drop_prefix_conversations(hashed: DataFrame) -> DataFrame:
    final_hashes = hashed.groupBy("conversation").agg(
        count("*").alias("position"), F.sum("hash").alias("prefix")
    )
    join_keys = ["position", "prefix"]
    deduplicated = final_hashes.groupBy(*join_keys).agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    # Deduplicate to avoid join skew: a greeting that opens a third of all conversations becomes one row.
    prefixes = hashed.filter("position > 0").select(*join_keys).distinct()
    return deduplicated.join(prefixes, join_keys, "left_anti").drop(*join_keys)


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    body = concat("text", lit(template.closing))
    rendered = concat(lit(template.opening), "role", lit(template.after_role), body)
    end = F.sum(length(rendered)).over(
        Window.partitionBy("conversation", "part").orderBy("position")
    )
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    trained_span = when(col("role").isin(list(template.trained_roles)), span)
    pieces = turns.withColumn(
        "piece", struct("position", rendered.alias("text"), trained_span.alias("span"))
    )
    parts = pieces.groupBy("conversation", "part", "n_copies").agg(
        sort_array(collect_list("piece")).alias("turns")
    )
    return parts.selectExpr(
        "conversation.conv_id",
        "part",
        "bigint(size(turns)) AS n_turns",
        "n_copies",
        "array_join(turns.text, '') AS text",
        "array_compact(turns.span) AS trained_spans",
    )
