"""Chat transcripts from event logs, rendered as training text with a loss mask.

A chat service logs events, not messages: a message arrives in streamed
deltas, may be edited, and an answer may be generated again. ``fold_messages``
replays each message's log to its final text; ``render`` writes a conversation
as one string. All of it are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is START role BREAK text END.
START, BREAK, END = "<s>", "[INST]", "</s>"
# Control strings of this and of related templates, with any number of backslashes after the first character.
_CONTROL = r"([<\[])(\\*+)(/?(?:s>|INST\]|<SYS>>)|\|[A-Za-z_]++\|>)"
_ESCAPED = r"([<\[])\\(\\*+)(/?(?:s>|INST\]|<SYS>>)|\|[A-Za-z_]++\|>)"
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """``text`` without any control string: each gets one backslash more after its first character."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def transcript_events(turns: DataFrame) -> DataFrame:
    """The event log of finished transcripts (conv_id, turn, role, text): each row is a message in one delta.

    Rows with the same turn are messages of their own, in the order of role and text.
    """
    nth = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return turns.select("conv_id", F.struct("turn", nth.alias("nth")).alias("message"), F.lit(0).alias("seq"),
                        F.lit(DELTA).alias("kind"), "role", "text")


def fold_messages(events: DataFrame) -> DataFrame:
    """One row per message of ``events``: conv_id, message, role and text.

    ``events`` has conv_id, message (orders a conversation's messages), seq
    (orders a message's events), kind, role and text. A delta adds its text, an
    edit replaces all text so far, regenerate discards it and starts again with
    its own text, if any. Events before the last edit or regeneration are not
    gathered. The role is that of the last event that has one. Null texts count
    as empty, an event that was logged twice counts once, and different events
    with equal seq are taken in the order of their texts.
    """
    keys = ["conv_id", "message"]
    resets = events.groupBy(*keys).agg(
        F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), F.struct("seq", "text"))).alias("_reset"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("_role"))
    e, r = events.alias("e"), resets.alias("r")
    same = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & F.col("e.message").eqNullSafe(F.col("r.message"))
    is_delta = F.col("e.kind").eqNullSafe(F.lit(DELTA))
    live = e.join(r, same).where(
        F.col("_reset").isNull() | (is_delta & (F.col("e.seq") > F.col("_reset.seq")))
        | (~is_delta & F.struct("e.seq", "e.text").eqNullSafe(F.col("_reset"))))
    part = F.struct(is_delta.alias("later"), F.col("e.seq").alias("seq"), F.coalesce("e.text", F.lit("")).alias("text"))
    return live.groupBy("e.conv_id", "e.message").agg(
        F.first("_role").alias("role"), F.sort_array(F.collect_set(part)).alias("_parts")).select(
        "conv_id", "message", "role", F.array_join("_parts.text", "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``segments``, an array of (text, loss).

    The texts in a row are the formatted conversation. ``loss`` marks those
    that an assistant wrote, for a training loss on these alone. A null role
    counts as empty.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.array(
        F.struct(F.concat(F.lit(START), escape(role), F.lit(BREAK)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.coalesce("text", F.lit(""))).alias("text"), (role == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", turn.alias("turn")))).alias("_turns")).select(
        "conv_id", F.flatten("_turns.turn").alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def parse(text: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) as they were before."""
    turns = F.array_remove(F.split(text, r"\Q" + END + r"\E"), "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(START) + 1, 2147483647), BREAK, 1)).alias("role"),
        unescape(F.substring_index(t, BREAK, -1)).alias("text")))


def loss_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))
