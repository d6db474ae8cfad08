"""Write conversations in a chat template, and read them back.

A formatted conversation is a run of messages,

    <|start|>role<|text|>first turn<|next|>second turn<|end|>

where successive turns of one role share a message.  A control string inside a
role or text gets a backslash after its first character, one more if it has
some already, so texts can hold any string and still be read back exactly.
Everything is built from Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.llm.tables import pick

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: Strings that must not appear in texts as they are: the template's own, and those of common tokenizers.
CONTROLS = (START, TEXT, NEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_RESTS = "|".join(re.escape(control[1:]) for control in CONTROLS)
_FIRSTS = "[" + re.escape("".join(sorted({control[0] for control in CONTROLS}))) + "]"


def escape(text: Column) -> Column:
    """The text with one more backslash in each control string."""
    return F.regexp_replace(text, rf"({_FIRSTS}\\*)(?={_RESTS})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, rf"({_FIRSTS}\\*)\\(?={_RESTS})", "$1")


def _pieces(turns: Column) -> Column:
    """Per turn: what stands before its text, and the escaped text."""

    def piece(turn: Column, i: Column) -> Column:
        same = (i > 0) & (turn["role"] == F.try_element_at(turns, i)["role"])
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), escape(turn["role"]), F.lit(TEXT))
        return F.struct(F.when(same, NEXT).otherwise(opening).alias("before"), escape(turn["text"]).alias("text"), turn["role"].alias("role"))

    return F.transform(turns, piece)


def _loss_spans(pieces: Column, role: str) -> Column:
    """Start and length, in characters of the formatted text, of each text of the given role."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        at = state["at"] + F.length(piece["before"])
        span = F.struct(at.alias("start"), F.length(piece["text"]).alias("length"))
        spans = F.when(piece["role"] == role, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((at + F.length(piece["text"])).alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans that training should learn to write.

    ``turns`` has conv_id, turn, role and text; a null role or text is an empty
    one.  Turns follow their number, null first; turns of one number follow role
    and text, and repeated rows all stay.  An empty table gives no conversation.

    Returns conv_id, formatted, loss_spans (start and length in characters).
    """
    rows = pick(turns, "conv_id", "turn", "role", "text").na.fill("", ["role", "text"])
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    pieces = ordered.select("conv_id", _pieces(F.col("turns")).alias("pieces"))
    written = F.transform("pieces", lambda piece: F.concat(piece["before"], piece["text"]))
    return pieces.select(
        "conv_id", F.concat(F.array_join(written, ""), F.lit(END)).alias("formatted"), _loss_spans(F.col("pieces"), loss_role).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def message(body: Column) -> Column:
        head = F.split(F.substring(body, F.lit(1), F.length(body) - len(END)), re.escape(TEXT))
        texts = F.split(head[1], re.escape(NEXT))
        return F.transform(texts, lambda text: F.struct(unescape(head[0]).alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, re.escape(START))
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), message))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss spans, in order and with nothing between them."""
    texts = F.transform(loss_spans, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["length"])))
    return F.array_join(texts, "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted texts.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a new line
    after each), loss_chars, loss_sha256 and formatted_chars.
    """
    formatted = format_conversations(turns)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
