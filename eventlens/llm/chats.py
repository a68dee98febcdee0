"""Chat conversations as training text, with the stretches that count for the loss.

A run of turns with one role reads ``<turn user>first text<turn>second text</turn>`` and a line end.
Where a text itself holds such a control string, a backslash after its ``<`` takes away its meaning;
reading drops one backslash again, so any text comes back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURNS = 256
NEXT = "<turn>"
END = "</turn>\n"
_RUNS = "array<struct<role:string,texts:array<string>>>"
_SPANS = "array<struct<start:int,length:int>>"
_MARK = re.compile(r"(<turn(?: [^>]*)?>|</turn>\n)")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def merged(turns: Column) -> Column:
    """Join neighbouring turns of one role: structs of the role and its texts."""
    def add(runs: Column, turn: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"], F.array_append(F.slice(runs, 1, F.size(runs) - 1), longer)
                      ).otherwise(F.array_append(runs, new))
    return F.aggregate(turns, F.array().cast(_RUNS), add)


def _part(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", loss_roles: tuple[str, ...] = ("assistant",),
                 piece_turns: int = TURNS) -> DataFrame:
    """The formatted text of every conversation, in pieces of up to ``piece_turns`` turn numbers.

    Returns the conversation, ``piece`` (from 0), ``text`` and ``loss``: start and length, in code
    points, of each text by one of ``loss_roles``.  The pieces of a conversation joined in order are
    the same text whatever their size; only conversations with high turn numbers have several.

    Turns go by number; equal numbers go by role, then text, and repeated rows are kept.  Turns
    without a number come first.  A null role or text counts as empty.  Rows without a conversation
    are left out, as they belong to no text.
    """
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), escaped(F.coalesce(text_col, F.lit(""))).alias("text"),
    ).withColumn("block", F.expr(f"turn div {piece_turns}"))

    order = W.partitionBy("conv").orderBy("block")
    ends = (rows.groupBy("conv", "block").agg(F.min(F.struct("turn", "role"))["role"].alias("first"),
                                              F.max(F.struct("turn", "role"))["role"].alias("last"))
            .select("conv", "block", (F.row_number().over(order) - 1).alias("piece"),
                    F.coalesce(F.lag("last").over(order) == F.col("first"), F.lit(False)).alias("resumed"),
                    F.coalesce(F.lead("first").over(order) == F.col("last"), F.lit(False)).alias("continued")))
    runs = (rows.groupBy("conv", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .join(ends, ["conv", "block"]).withColumn("runs", merged(F.col("turns"))))

    def parts(run: Column, i: Column) -> Column:
        start = F.when((i == 0) & F.col("resumed"), NEXT).otherwise(
            F.concat(F.lit("<turn "), F.url_encode(run["role"]), F.lit(">")))
        end = F.when((i == F.size("runs") - 1) & F.col("continued"), "").otherwise(END)
        texts = F.flatten(F.transform(run["texts"], lambda text, j: F.array(
            _part(F.when(j == 0, start).otherwise(NEXT), F.lit(False)), _part(text, run["role"].isin(*loss_roles)))))
        return F.array_append(texts, _part(end, F.lit(False)))

    def span(state: Column, part: Column) -> Column:
        size = F.length(part["text"])
        found = F.struct(state["at"].alias("start"), size.alias("length"))
        return F.struct((state["at"] + size).alias("at"),
                        F.when(part["loss"], F.array_append(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return (runs.withColumn("parts", F.flatten(F.transform("runs", parts)))
            .select(F.col("conv").alias(conv_col), "piece",
                    F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
                    F.aggregate("parts", none, span, lambda state: state["spans"]).alias("loss")))


def read_piece(text: str, role: str = "") -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted piece; ``role`` is the last one of the piece before."""
    marks = _MARK.split(text)
    for mark, content in zip(marks[1::2], marks[2::2]):
        if mark != END:
            role = role if mark == NEXT else unquote_plus(mark[len("<turn "):-1])
            yield role, unescaped(content)


def summarize_chats(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the text and loss spans of :func:`format_chats` hold, read back from them.

    Returns per conversation ``n_turns``; ``turns_sha256`` of role, line end, text and line end of
    every turn; ``loss_chars`` and ``loss_sha256`` of the texts under the loss spans; and
    ``formatted_chars``.  Pieces are streamed in order, so conversations may be of any length.
    """
    kind = formatted.schema[conv_col].dataType.simpleString()

    def read(batches):
        current = None  # id, role, turns, their digest, loss characters, their digest, characters

        def row(state) -> pa.RecordBatch:
            conv, _, n, turns, chars, loss, size = state
            return pa.RecordBatch.from_pylist([{
                conv_col: conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": size}])

        for batch in batches:
            for conv, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if current is None or current[0] != conv:
                    if current:
                        yield row(current)
                    current = [conv, "", 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_piece(text, current[1]):
                    current[1] = role
                    current[2] += 1
                    current[3].update(f"{role}\n{content}\n".encode())
                for span in loss:
                    content = unescaped(text[span["start"]:span["start"] + span["length"]])
                    current[4] += len(content)
                    current[5].update(content.encode())
                current[6] += len(text)
        if current:
            yield row(current)

    return (formatted.repartition(conv_col).sortWithinPartitions(conv_col, "piece").select(conv_col, "text", "loss")
            .mapInArrow(read, f"`{conv_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
