"""Chat training examples: one per assistant reply, with everything before it as context.

A turn is written as ``<turn>role<text>text</turn>`` and a line end. Inside roles and texts ``&``
and ``<`` are written as ``&amp;`` and ``&lt;``, so no text can imitate a mark and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, TEXT, CLOSE = "<turn>", "<text>", "</turn>\n"


def escape(text: Column) -> Column:
    """Text with the characters that marks are made of written out."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, turns)`` for ``turns (conv_id, turn, role, text)``, one row per conversation.

    Turns are ordered by ``turn`` (missing numbers first), then role and text. Null texts and roles
    are empty. Repeated rows are repeated turns; a null ``conv_id`` is a conversation of its own.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    piece = F.concat(F.lit(OPEN), role, F.lit(TEXT), text, F.lit(CLOSE))
    own = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), piece.alias("piece"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("turns"))
    return talks.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), "turns")


def training_examples(talks: DataFrame) -> DataFrame:
    """``(conv_id, place, text, loss_start, loss_chars)``: one row per assistant turn of formatted conversations.

    ``text`` is the conversation up to and with that turn. Only its reply is trained on: the
    ``loss_chars`` characters from ``loss_start`` (from 1). A conversation without a reply has no example.
    """
    replies = talks.select("conv_id", "turns", F.posexplode("turns").alias("place", "own")).where("own.role = 'assistant'")
    text = F.array_join(F.slice("turns.piece", F.lit(1), F.col("place") + 1), "")
    head = len(OPEN + "assistant" + TEXT)
    return replies.select(
        "conv_id", "place", text.alias("text"),
        (F.length(text) - F.length("own.piece") + head + 1).alias("loss_start"),
        (F.length("own.piece") - head - len(CLOSE)).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        text = F.substring_index(part, TEXT, -1)
        return F.struct(unescape(F.substring(role, len(OPEN) + 1, 1 << 30)).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text and its training examples.

    Counts and SHA-256 digests of all turns, and of all replies that are trained on, in order.
    """
    talks = format_conversations(turns)
    written = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = talks.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    reply = unescape(F.substring(F.col("text"), F.col("loss_start"), F.col("loss_chars")))
    replies = training_examples(talks).select("conv_id", F.struct("place", reply.alias("reply")).alias("own"))
    trained = replies.groupBy(F.col("conv_id").alias("of")).agg(F.sort_array(F.collect_list("own")).alias("own"))
    loss = F.coalesce(F.array_join("own.reply", ""), F.lit(""))
    return whole.join(trained, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
