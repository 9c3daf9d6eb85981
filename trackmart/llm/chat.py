"""Convert chat logs to training text using only built-in Spark functions.

A service that logs the full history with every request produces a snapshot of the conversation after each turn. Rolling
hashes over the turns identify conversations that are a prefix of a longer one, and an anti-join drops them before
rendering. Prefix detection shuffles only hashes; the texts are shuffled once, into parts with a bounded number of
turns. No step holds more than one part of a conversation, so conversations can be arbitrarily long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import number_rows, with_running_totals
from trackmart.storage import materialize

# Prefix hash: two independent running sums of a 64-bit hash of each turn and its position.
_PREFIX = ("position", "prefix_0", "prefix_1")
# Unique key of a turn. These columns are never null, so they are safe to use as join keys.
_TURN = ("conv_id", "unnumbered", "turn", "content")
_PART = ("conv_id", "part")
_SLICE_TURNS = 1 << 14


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, the role, `after_role`, the text, then `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def collapse_snapshots(turns: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Drop conversations that are a prefix of a longer one and return the remaining turns.

    The output has `conv_id`, `part`, `position`, `role` and `text`. Positions are 0-based, and each part holds up to
    `part_turns` turns.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Conversations are compared by
    role and text in `turn` order, ignoring gaps in the numbering. Among identical conversations, the smallest id is kept.

    Rows with a null `conv_id` are dropped. A null text is treated as empty, and a null role matches only another null.
    Duplicate rows are removed. Rows with a null `turn` sort last, and ties on `turn` are broken by content hash. Empty
    input produces empty output.
    """
    normalized = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "coalesce(turn, 0) AS turn",
        "role",
        "coalesce(text, '') AS text",
        "unhex(md5(concat(coalesce(length(role) || ':' || role, '-'), coalesce(text, '')))) AS content",
    )
    hashed = _with_prefix_hashes(normalized.select(*_TURN).distinct())
    full_hashes = (
        hashed.filter("is_last")
        .groupBy(*_PREFIX)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    prefix_hashes = hashed.filter("NOT is_last").select(*_PREFIX).distinct()
    maximal_ids = full_hashes.join(prefix_hashes, list(_PREFIX), "left_anti").select(
        "conv_id"
    )
    part_lookup = lookup_join(hashed, maximal_ids, ["conv_id"], "left_semi")
    part_lookup = materialize(
        part_lookup.selectExpr(*_TURN, f"position DIV {part_turns} AS part")
    )

    # Only conversations that may span multiple parts need the per-turn part lookup.
    long_ids = materialize(
        normalized.groupBy("conv_id").count().filter(f"count > {part_turns}")
    )
    long_df, short_df = (
        normalized.join(long_ids, "conv_id", how) for how in ("left_semi", "left_anti")
    )
    with_parts = (
        long_df.dropDuplicates(list(_TURN))
        .join(part_lookup, list(_TURN))
        .unionByName(short_df.selectExpr("*", "0L AS part"))
    )
    # Use an inner join: Spark would push a semi join below the repartition and shuffle the texts twice.
    retained = with_parts.repartition(*_PART).join(
        part_lookup.select(*_PART).distinct(), list(_PART)
    )
    position = (
        col("part") * part_turns
        + row_number().over(Window.partitionBy(*_PART).orderBy(*_TURN))
        - 1
    )
    return retained.dropDuplicates([*_TURN, "part"]).select(
        *_PART, position.alias("position"), "role", "text"
    )


def render_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the output of `collapse_snapshots` as `conv_id`, `part`, `n_turns`, `text` and `trained_spans`.

    Returns one row per part; concatenating the texts in part order gives the full conversation.
    The spans mark the training targets: each text of the trained role plus its closing marker, as character offsets in
    the part (`start` is 0-based, `end` is exclusive). Texts are never modified, even if they contain template markers.
    """
    role = coalesce("role", lit(template.missing_role))
    header = concat(lit(template.opening), role, lit(template.after_role))
    body = concat("text", lit(template.closing))
    end = F.sum(length(header) + length(body)).over(
        Window.partitionBy(*_PART).orderBy("position")
    )
    span = when(
        role == template.trained_role,
        struct((end - length(body)).alias("start"), end.alias("end")),
    )
    turn = struct(
        "position", concat(header, body).alias("text"), span.alias("span")
    ).alias("turn")
    parts = turns.select(*_PART, turn).groupBy(*_PART)
    return parts.agg(sort_array(collect_list("turn")).alias("turns")).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "array_join(turns.text, '') AS text",
        "array_compact(turns.span) AS trained_spans",
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add `position`, `is_last` and the hash of the conversation prefix up to and including each turn."""
    numbered = number_rows(turns, _TURN, "serial")
    bounds = numbered.groupBy("conv_id").agg(
        F.min("serial").alias("first"), F.max("serial").alias("last")
    )
    positioned = lookup_join(numbered, bounds, ["conv_id"], "inner").selectExpr(
        *_TURN,
        "serial - first AS position",
        "serial = last AS is_last",
        *(
            f"CAST(xxhash64({seed}, serial - first, content) AS decimal(28)) AS term_{seed}"
            for seed in range(2)
        ),
    )
    totals = {f"prefix_{seed}": f"term_{seed}" for seed in range(2)}
    return materialize(
        with_running_totals(
            positioned, ["conv_id"], "position", totals, _SLICE_TURNS
        ).drop(*totals.values())
    )
