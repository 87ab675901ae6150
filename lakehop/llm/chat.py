"""Chat formatting: conversations stored as one row per turn become one training text each.

The text has the shape <|im_start|>role<|im_sep|>text<|im_end|>. Adjacent turns of one role
share a block, their texts apart by <|im_sep|>. Control strings inside roles and texts get a
backslash after their first character, so no text can forge a turn, and unescape() takes it
away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Control strings of this template and of other common ones, by what follows their first character.
CONTROLS = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"


def escape(text: Column) -> Column:
    """The text with one more backslash inside each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROLS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What escape() was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROLS, "$1$2$3")


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans.

    loss_spans lists the start and length, in characters of formatted, of each text to learn,
    those of the role given as learn. Turns are ordered by turn, ties by role and text;
    repeated rows stay repeated turns. A null turn comes first; null roles and texts are
    empty. A null conv_id is a conversation of its own. Other columns are ignored.
    """
    rows = turns.select(turns[conv_id].alias("conv_id"), F.struct(
        turns[turn].alias("turn"),
        F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns[text].cast("string"), F.lit("")).alias("text")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        return F.struct(
            F.concat(F.when(opens, F.concat(F.lit(START), escape(t["role"]))).otherwise(""), F.lit(SEP)).alias("head"),
            escape(t["text"]).alias("body"),
            F.when(closes, END).otherwise("").alias("tail"),
            (t["role"] == learn).alias("learned"))

    def add_span(seen: Column, p: Column) -> Column:
        start = seen["end"] + F.length(p["head"])
        length = F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + F.length(p["tail"])).alias("end"),
                        F.when(p["learned"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))
    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
        F.aggregate("pieces", nothing, add_span, lambda seen: seen["spans"]).alias("loss_spans"))


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1),
                           lambda t: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss spans, unescaped, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their texts and spans."""
    said = chats.select("conv_id", "formatted", read_chats(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
