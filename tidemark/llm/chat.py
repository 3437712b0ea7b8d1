r"""Chat transcripts as training text, proved by reading them back.

The grammar has two kinds of turns:

    <s>answer</s>                   an assistant's turn; the answer is trained on
    [INST]role:text[/INST]          anybody else's turn; the role is URL-encoded

Each conversation is rendered, parsed again and compared with its turns.  Where they differ, because
a text holds a control string, the control strings in its texts get a backslash after their first
character (one more, if they have some), which the parser takes away.  All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"/?(?:INST\]|s>)"
TURN = r"(?s)<s>.*?</s>|\[INST\].*?\[/INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{CONTROL})", "$1$2")


def render(turns: Column, text=lambda t: t) -> Column:
    """Write an array of (role, text) as one string; ``text`` changes each text first."""

    def one(turn: Column) -> Column:
        answer = F.concat(F.lit("<s>"), text(turn["text"]), F.lit("</s>"))
        other = F.concat(F.lit("[INST]"), F.url_encode(turn["role"]), F.lit(":"), text(turn["text"]), F.lit("[/INST]"))
        return F.when(turn["role"] == "assistant", answer).otherwise(other)

    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """Read the array of (role, text) back from a rendered string."""

    def one(turn: Column) -> Column:
        answer = F.struct(F.lit("assistant").alias("role"), unescape(turn.substr(F.lit(4), F.length(turn) - 7)).alias("text"))
        colon = F.instr(turn, ":")
        role = F.try_url_decode(turn.substr(F.lit(7), colon - 7))
        other = F.struct(role.alias("role"), unescape(turn.substr(colon + 1, F.length(turn) - colon - 7)).alias("text"))
        return F.when(turn.startswith("<s>"), answer).otherwise(other)

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), one)


def segments(formatted: Column) -> Column:
    """Cut a rendered string into (text, trained) pieces: the loss mask.  The pieces' texts, joined,
    are the string; the trained ones are the answers as rendered."""

    def piece(text: Column, trained: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def one(turn: Column) -> Column:
        body = turn.substr(F.lit(4), F.length(turn) - 7)
        answer = F.array(piece(F.lit("<s>"), False), piece(body, True), piece(F.lit("</s>"), False))
        return F.when(turn.startswith("<s>"), answer).otherwise(F.array(piece(turn, False)))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), one))


def format_chats(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Render each conversation: ``conv_id``, ``formatted`` and ``escaped``, whether texts had to be
    escaped.

    Turns are in order of ``turn``, then role and text; null roles and texts are empty ones.  Repeated
    rows are repeated turns, and rows with a null conversation id are one conversation.  A rendering
    that could not be read back would end the job with an error.
    """
    fields = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = df.groupBy(F.col(key).alias("conv_id")).agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    turns = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    plain = turns.withColumn("formatted", render(F.col("turns")))
    tried = plain.withColumn("escaped", parse(F.col("formatted")) != F.col("turns"))
    final = tried.withColumn("formatted", F.when(F.col("escaped"), render(F.col("turns"), escape)).otherwise(F.col("formatted")))
    lost = F.col("escaped") & (parse(F.col("formatted")) != F.col("turns"))
    return final.select("conv_id", F.when(lost, F.raise_error("a conversation can't be read back")).otherwise(F.col("formatted")).alias("formatted"), "escaped")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the rendered conversations say when they are read back, by which a change of
    template can be checked: all turns, and the text under the loss mask."""
    read = format_chats(conversations).select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), segments(F.col("formatted")).alias("pieces"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: unescape(p["text"])), "")
    texts = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return texts.select(
        "conv_id",
        "n_turns",
        F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
