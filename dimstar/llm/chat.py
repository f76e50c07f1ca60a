"""Chat formatting: one training example for every assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|/|>\n"
"""Ends each turn. Roles are percent-encoded, so no turn can start like this."""


def _escape(text: Column) -> Column:
    """Text in which no control string can occur: each of them starts with ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one example per assistant turn.

    An example holds all turns up to its target; only the target's text is trained on: ``loss_length``
    characters from ``loss_start`` (from 0) of ``text``. A conversation whose last turn is not the
    assistant's gets one more example without a target (``loss_length`` null), so that its examples
    always hold every turn. ``upto`` counts the turns of an example, ``n_turns`` those of its conversation.

    Turns are ordered by turn, then role and text, so repeated turn numbers have a defined order and
    repeated rows stay. Null roles and texts count as empty; a null conv_id is a conversation of its own.
    Other columns are left out.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.sequence(F.lit(1), F.size("turns"))
    shown = F.filter(numbers, lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    formatted = F.transform("turns", lambda t: F.concat(_header(t["role"]), _escape(t["text"]), F.lit(END)))
    examples = conversations.select("conv_id", "turns", formatted.alias("formatted"), F.explode(shown).alias("upto"))
    target = F.element_at("turns", F.col("upto"))
    context = F.array_join(F.slice("formatted", 1, F.col("upto") - 1), "")
    trained = target["role"] == "assistant"
    return examples.select(
        "conv_id", "upto", F.size("turns").alias("n_turns"),
        F.concat(context, F.element_at("formatted", F.col("upto"))).alias("text"),
        F.when(trained, F.length(context) + F.length(_header(target["role"]))).alias("loss_start"),
        F.when(trained, F.length(_escape(target["text"]))).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.split(text, r"<\|/\|>\n")
    role = lambda piece: F.substring_index(F.substr(piece, F.lit(3)), "|>", 1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            F.url_decode(role(piece)).alias("role"), _unescape(F.substr(piece, F.length(role(piece)) + 5)).alias("text")
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from their texts and loss masks."""
    examples = format_conversations(turns)
    loss = _unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id", F.length("text").alias("chars"),
        F.when(F.col("upto") == F.col("n_turns"), F.col("text")).alias("whole"),
        F.when(F.col("loss_length").isNotNull(), F.struct("upto", loss.alias("text"))).alias("loss"),
    )
    whole = read.groupBy("conv_id").agg(
        read_turns(F.max("whole")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
