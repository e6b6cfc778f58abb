"""Format conversations as training text, and read them back.

A turn's content is an array of typed parts.  Text is written as it is, with
control strings escaped; an image, audio clip or document becomes a placeholder
numbered in order, and its reference and the tokens it expands to are recorded
beside the text.  The loss mask names the span of every turn that is trained on.

Control strings look like ``<|end|>``: ``<``, one bar, a name.  In texts every run
of bars after a ``<`` is one bar longer, so no text can hold a control string and
reading back takes that bar away again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, with_once

TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>"
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,size:bigint>>"

# Units of ``size`` that one token stands for: pixels, milliseconds, characters.
TOKEN_UNITS = {"image": 784, "audio": 40, "document": 4}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def text_part(text: Column) -> Column:
    """Content of a single text part; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("size"))).cast(PARTS_TYPE)


def _flatten(parts: Column) -> Column:
    """The parts in order as one string; a text that follows another part is marked as its own."""
    def visit(part: Column, i: Column) -> Column:
        text = F.concat(F.when(i > 0, F.lit(PART)).otherwise(F.lit("")),
                        escape(F.coalesce(part["text"], F.lit(""))))
        return reduce(lambda rest, kind: F.when(part["kind"] == kind, F.concat(
            F.lit(f"<|{kind}:"), i.cast("string"), F.lit("|>"))).otherwise(rest), TOKEN_UNITS, text)
    return F.array_join(F.transform(parts, visit), "")


def _attachments(parts: Column) -> Column:
    """Place, kind, reference and expanded token count of every part that isn't text."""
    def visit(part: Column, i: Column) -> Column:
        unit = reduce(lambda rest, kind: F.when(part["kind"] == kind, F.lit(TOKEN_UNITS[kind]))
                      .otherwise(rest), TOKEN_UNITS, F.lit(None).cast("int"))
        return F.struct(i.alias("place"), part["kind"].alias("kind"), part["ref"].alias("ref"),
                        F.ceil(F.coalesce(part["size"], F.lit(0)) / unit).cast("long").alias("tokens"))
    return F.filter(F.transform(parts, visit), lambda a: a["kind"].isin(*TOKEN_UNITS))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", parts: str = "parts",
                         train_on: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``(conversation, formatted, loss, attachments)``, one row per conversation.

    ``loss`` has an entry per turn: the start, within the turn, and length in
    characters of what is trained on; the length is 0 for roles outside
    ``train_on``.  ``attachments`` is one array per turn.  Turns are ordered by
    number, then role and text; repeated turns stay.  A null role or text counts
    as empty, a part of unknown kind as text.  Rows with a null conversation form
    one conversation.  An empty table gives an empty result.
    """
    rows = turns.select(column(conversation).alias("c"), column(turn).alias("turn"),
                        F.coalesce(column(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(column(parts), F.array().cast(PARTS_TYPE)).alias("parts"))
    rows = with_once(rows, head=F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)),
                     content=_flatten(F.col("parts")))
    trained = F.when(F.col("role").isin(*train_on), F.length("content")).otherwise(F.lit(0))
    shaped = rows.select("c", F.struct(
        "turn", F.concat("head", "content", F.lit(END)).alias("line"),
        F.struct(F.length("head").alias("start"), trained.alias("chars")).alias("loss"),
        _attachments(F.col("parts")).alias("attachments")).alias("t"))
    joined = shaped.groupBy("c").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return joined.select(F.col("c").alias(conversation), F.array_join("t.line", "").alias("formatted"),
                         F.col("t.loss").alias("loss"), F.col("t.attachments").alias("attachments"))


def _lines(formatted: Column) -> Column:
    """A formatted conversation's turns, each without its end mark."""
    return F.filter(F.split(formatted, r"<\|end\|>"), lambda line: line != "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and flattened ``text``."""
    def turn(line: Column) -> Column:
        halves = F.split(line, r"<\|says\|>", 2)
        return F.struct(unescape(F.substring(halves[0], len(TURN) + 1, 1 << 30)).alias("role"),
                        unescape(halves[1]).alias("text"))
    return F.transform(_lines(formatted), turn)


def trained_text(formatted: Column, loss: Column) -> Column:
    """Everything under the loss mask, unescaped, in order."""
    return F.array_join(F.zip_with(_lines(formatted), loss, lambda line, span: unescape(
        line.substr(span["start"] + 1, span["chars"]))), "")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests that tell whether a formatted conversation reads back as it went in."""
    rows = with_once(formatted, _turns=read_turns(F.col("formatted")),
                     _loss=trained_text(F.col("formatted"), F.col("loss")))
    spoken = F.array_join(F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        column(conversation), F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
