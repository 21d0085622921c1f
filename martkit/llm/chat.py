"""Deduplicate logged conversation snapshots and render them with a chat template.

A service that logs the full history with every request produces one snapshot per turn. Training on
all of these snapshots would repeat the early turns many times. Only DataFrame functions are used,
and the text is shuffled only for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.staging import store
from martkit.operators.ordered import with_preceding_aggregates

UNKNOWN_ROLE = "unknown"

# The rolling hash consists of two independent sums of 64-bit hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role that the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer conversation.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their
    ordered roles and texts, ignoring turn numbers. Among duplicates, the lowest ``conv_id`` is
    kept. The output has ``conv_id``, ``part``, ``n_turns``, ``copies`` (the number of identical
    conversations, including this one), ``text`` and ``trained_spans`` (the half-open character
    ranges of the trained role's texts). Each conversation is one row unless it exceeds
    ``turns_per_part`` turns, in which case it is split into consecutive parts numbered from 0.

    Duplicate rows count once. Null text is treated as empty and a null role as ``unknown``. Null
    turn numbers sort last, and distinct rows with the same turn number are all kept, ordered by
    digest. Rows with a null ``conv_id`` are dropped. Empty input returns no rows.
    """
    turns_df = _prepare_turns(log_df)
    prefixes_df = store(_compute_prefix_hashes(turns_df.select("conv_id", "place")))
    deduped_df = prefixes_df.drop(*_HASH_COLUMNS).join(
        store(_drop_prefix_conversations(prefixes_df)), "conv_id"
    )
    deduped_df = deduped_df.join(turns_df.distinct(), ["conv_id", "place"])
    return _render_conversations(deduped_df, template, turns_per_part)


def _prepare_turns(log_df: DataFrame) -> DataFrame:
    """Normalize the turns and add ``place``, a sort key that breaks ties by content digest."""
    turns_df = log_df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        f"coalesce(role, '{UNKNOWN_ROLE}') AS role",
        "coalesce(text, '') AS text",
    )
    digest_expr = "unhex(md5(concat(length(role), ':', role, text)))"
    return turns_df.selectExpr(
        "*", f"struct(turn IS NULL AS late, turn, {digest_expr} AS digest) AS place"
    )


def _compute_prefix_hashes(turn_keys_df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and the rolling hash of its conversation through that turn.

    The rolling hash is a running sum of hashes of each turn's content and position. Sums carry over
    between slices of a very long conversation, so it does not have to be sorted in a single task.
    """
    numbered_df = with_preceding_aggregates(
        store(turn_keys_df.distinct()),
        ["conv_id"],
        ["place"],
        sums={"position": F.lit(1)},
    )
    hash_terms = {
        hash_col: F.xxhash64(F.lit(hash_col), "position", "place.digest").cast(
            "decimal(28)"
        )
        for hash_col in _HASH_COLUMNS
    }
    preceding_df = with_preceding_aggregates(
        numbered_df, ["conv_id"], ["place"], sums=hash_terms
    )
    return preceding_df.withColumns(
        {hash_col: F.col(hash_col) + term for hash_col, term in hash_terms.items()}
    )


def _drop_prefix_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Deduplicate identical conversations and drop those that are a proper prefix of another."""
    last_turn_df = prefixes_df.groupBy("conv_id").agg(
        F.max(F.struct("position", *_HASH_COLUMNS)).alias("last")
    )
    full_hashes_df = store(last_turn_df.select("conv_id", "last.*"))
    key_cols = ["position", *_HASH_COLUMNS]
    proper_prefixes_df = (
        prefixes_df.join(full_hashes_df, ["conv_id", "position"], "left_anti")
        .select(key_cols)
        .distinct()
    )
    distinct_df = full_hashes_df.groupBy(key_cols).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    maximal_df = distinct_df.join(proper_prefixes_df, key_cols, "left_anti")
    return maximal_df.selectExpr("conv_id", "position + 1 AS n_turns", "copies")


def _render_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    turn = F.struct(
        "position",
        F.concat(header, "text", F.lit(template.after_text)).alias("rendered"),
        F.length(header).alias("start"),
        (F.length(header) + F.length("text")).alias("end"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    part = F.expr(f"position DIV {turns_per_part} AS part")
    parts = turns_df.groupBy("conv_id", part, "n_turns", "copies")
    parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    output_cols = {
        "text": F.array_join("turns.rendered", ""),
        "trained_spans": _loss_mask_spans(),
    }
    return parts.withColumns(output_cols).drop("turns")


def _loss_mask_spans() -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        span = F.struct(
            *((acc["size"] + turn[bound]).alias(bound) for bound in ("start", "end"))
        )
        spans = F.when(turn["is_trained"], F.array_append(acc["spans"], span))
        size = acc["size"] + F.length(turn["rendered"])
        return F.struct(
            size.alias("size"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_expr = "struct(0 AS size, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    return F.aggregate("turns", F.expr(initial_expr), add_turn)["spans"]
