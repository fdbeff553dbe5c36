r"""Chat transcripts with typed content parts, as one training text each.

A turn is written as

    <turn>ROLE
    CONTENT</turn>

Content parts are visited in order.  Text is kept; an image, audio or document part
becomes a placeholder such as `<image 2>`, and its reference and the number of model
tokens it will expand to are recorded.  Text that looks like one of the template's own
marks gets a backslash after its `<`, one more than it had, so reading it back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# Model tokens: one per 28 x 28 pixels, 25 per second of sound, 1,000 per page.
PATCH_PIXELS, SOUND_TOKENS, PAGE_TOKENS = 28, 25, 1000

_MARK = "(/?(?:turn|image|audio|document))"
_END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*){_MARK}", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*){_MARK}", r"<$1$2")


def _role(role: Column) -> Column:
    """Roles are one line: a backslash and a line break have names of their own."""
    return F.replace(F.replace(escaped(F.coalesce(role, F.lit(""))), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _read_role(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def expanded_tokens(part: Column) -> Column:
    """Tokens that a placeholder stands for; unknown sizes count as 0."""

    def patches(side: str) -> Column:
        return F.ceil(part[side] / PATCH_PIXELS)

    count = (
        F.when(part["type"] == "image", patches("width") * patches("height"))
        .when(part["type"] == "audio", F.ceil(part["seconds"] * SOUND_TOKENS))
        .when(part["type"] == "document", part["pages"].cast("long") * PAGE_TOKENS)
    )
    return F.coalesce(count.cast("long"), F.lit(0).cast("long"))


def flattened(parts: Column) -> Column:
    """Visit typed parts in order: struct(content, attachments).

    Neighbouring texts are escaped as one, so that no mark can form where they meet.
    Parts that are null or of another type count as text."""
    attachment = "array<struct<type:string,uri:string,tokens:long>>"
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"), F.array().cast(attachment).alias("attachments"))

    def visit(seen: Column, part: Column) -> Column:
        number = F.size(seen["attachments"]).cast("string")
        placeholder = F.concat(F.lit("<"), part["type"], F.lit(" "), number, F.lit(">"))
        found = F.struct(part["type"].alias("type"), part["uri"].alias("uri"), expanded_tokens(part).alias("tokens"))
        attached = F.struct(
            F.concat(seen["done"], escaped(seen["open"]), placeholder).alias("done"),
            F.lit("").alias("open"),
            F.concat(seen["attachments"], F.array(found)).cast(attachment).alias("attachments"),
        )
        text = F.struct(
            seen["done"].alias("done"),
            F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"),
            seen["attachments"].alias("attachments"),
        )
        return F.when(part["type"].isin("image", "audio", "document"), attached).otherwise(text)

    return F.aggregate(
        F.coalesce(parts, F.array().cast(f"array<{PART}>")),
        start,
        visit,
        lambda s: F.struct(F.concat(s["done"], escaped(s["open"])).alias("content"), s["attachments"].alias("attachments")),
    )


def text_part(text: Column) -> Column:
    """A turn of plain text as typed parts."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            text.cast("string").alias("text"),
            F.lit(None).cast("string").alias("uri"),
            F.lit(None).cast("int").alias("width"),
            F.lit(None).cast("int").alias("height"),
            F.lit(None).cast("double").alias("seconds"),
            F.lit(None).cast("int").alias("pages"),
        )
    )


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts"
) -> DataFrame:
    """One row per conversation: (conv_col, formatted, loss, attachments, attachment_tokens).

    `loss` lists start (from 0) and length, in characters, of what assistant turns say.
    Rows go by turn number, nulls first, then by role and content; equal rows are all
    kept.  A null role is empty.  A conversation is one row, so its turns must fit in
    a task."""
    seen = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), _role(F.col(role_col)).alias("role"), flattened(F.col(parts_col)).alias("f")
    )
    rows = seen.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "f.content", "f.attachments"))).alias("turns"))
    head = F.length(F.lit("<turn>\n"))

    def place(at: Column, t: Column) -> Column:
        start = at["next"] + head + F.length(t["role"])
        span = F.struct(start.alias("start"), F.length(t["content"]).alias("length"))
        return F.struct(
            (start + F.length(t["content"]) + len(_END)).alias("next"),
            F.when(t["role"] == "assistant", F.concat(at["loss"], F.array(span))).otherwise(at["loss"]).alias("loss"),
        )

    nowhere = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    written = F.transform("turns", lambda t: F.concat(F.lit("<turn>"), t["role"], F.lit("\n"), t["content"], F.lit(_END)))
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return rows.select(
        F.col("conv").alias(conv_col),
        F.array_join(written, "").alias("formatted"),
        F.aggregate("turns", nowhere, place, lambda at: at["loss"]).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    whole = F.filter(F.split(formatted, _END), lambda t: t != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn))
        return F.struct(
            _read_role(F.substring(role, F.lit(len("<turn>") + 1), F.length(role))).alias("role"), unescaped(text).alias("text")
        )

    return F.transform(whole, read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and digest what reads back.

    The turn digest covers every role and text; the loss digest covers exactly what the
    loss mask selects, so both show whether formatting kept the conversation whole."""
    made = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    said = F.transform("loss", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["length"])))
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(said, "").alias("said"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
