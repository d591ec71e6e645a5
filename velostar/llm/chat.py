"""Chat transcripts for training, rebuilt from event logs.

A conversation's log holds whole messages, streamed pieces, edits and
regenerations. They are folded into final messages and rendered as one text
with marks around each turn and a mask of the characters to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SAYS, END = "<turn>", "<says>", "</turn>\n"


def escape(text: Column) -> Column:
    """The text without any ``<``, so that it can't hold a mark: ``\\`` becomes ``\\b`` and ``<`` becomes ``\\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    ``events`` has ``conv_id``, ``seq`` (order in the log), ``message`` (what
    the event is about), ``kind``, ``role`` and ``text``. ``delta`` adds to its
    message, ``message`` and ``edit`` replace what it said, ``regenerate``
    clears it for the deltas that follow (its own text comes first), and
    ``delete`` removes it until a later event writes it again. Messages stand
    in the order of their first event, and the last role named holds.

    Null texts are empty, and so are roles that no event names. Events with
    equal ``seq`` are ordered by kind, role and text; nulls come first.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] == "delta", F.lit(0)).otherwise(i)))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    live = logs.select(
        "conv_id", "message", F.col("log")[0]["seq"].alias("seq"), F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.slice("log", restart + 1, F.size("log")).alias("live"),
    ).where((F.size("live") > 1) | ~F.col("live")[0]["kind"].eqNullSafe("delete"))
    text = F.array_join(F.transform("live", lambda e: F.when(e["kind"] == "delete", "").otherwise(e["text"])), "")
    in_order = Window.partitionBy("conv_id").orderBy("seq", "role", "text", "message")
    return live.withColumn("text", text).select("conv_id", F.row_number().over(in_order).alias("place"), "role", "text")


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text and ``loss_spans``: start and end of each ``learn`` message in it.

    Positions count code points from 0. A span covers the escaped text of one
    message and none of the marks.
    """
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    pieces = messages.select(
        "conv_id", "place", (F.col("role") == learn).alias("learn"),
        F.concat(F.lit(START), escape(F.col("role")), F.lit(SAYS)).alias("head"), escape(F.col("text")).alias("body"),
    )
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = pieces.select("conv_id", "place", "learn", F.concat("head", "body", F.lit(END)).alias("piece"), start.alias("start"), F.length("body").alias("n"))
    rows = F.sort_array(F.collect_list(F.struct("place", "piece", "learn", "start", "n")))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join(F.transform("rows", lambda r: r["piece"]), "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["learn"]), lambda r: F.struct(r["start"], (r["start"] + r["n"]).alias("end"))).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, the ``messages`` parsed from the marks, and ``learned``: the texts under the loss spans."""
    def message(turn: Column) -> Column:
        parts = F.split(F.substring(turn, len(START) + 1, 2**31 - 1), SAYS)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    turns = F.filter(F.split("formatted", END), lambda t: t != "")
    return formatted.select(
        "*", F.transform(turns, message).alias("messages"),
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))).alias("learned"),
    )
