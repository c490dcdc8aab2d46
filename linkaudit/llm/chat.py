"""Chat logs as training text, rebuilt from their events.

A chat log is a sequence of events: a message is opened, streamed text is
appended to it, it is edited, or an answer is generated anew.  Folding the
events in order gives the final messages, which are then put into a template
together with a loss mask for what the assistant says.

The template is ``<turn>ROLE<text>TEXT</turn>`` and a line break per message.
Inside roles and texts a backslash is doubled, and one is put behind the ``<``
of the template's own marks, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, CLOSE = "<turn>", "<text>", "</turn>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(?=turn>|text>|/turn>)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log (conv_id, seq, kind, turn, role, text).

    Kinds: ``message`` opens a turn, ``delta`` appends to its text, ``edit``
    replaces it, ``regenerate`` empties it for the deltas to come.  An edit or
    regeneration also drops all that was written to later turns until then; such
    a turn is only there again if later events write to it, and holds these
    alone.  Events of one turn and sequence number apply in the order of kind
    (``delta`` last), role and text.  A turn has the last role its events name.
    Null texts are empty, null roles too.  Other columns are left out.
    """
    event = F.struct("seq", F.when(F.col("kind") == "delta", 1).otherwise(0).alias("adds"), "kind", "role", "text")
    turns = events.groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_list(event)).alias("events"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("changed"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    cut = turns.withColumn("cut", F.max("changed").over(earlier))
    alive = cut.withColumn("events", F.filter("events", lambda e: F.col("cut").isNull() | (e["seq"] > F.col("cut")))).where(F.size("events") > 0)
    start = F.array_max(F.transform("events", lambda e, i: F.when(e["adds"] == 0, i)))
    written = F.filter("events", lambda e, i: (i >= F.coalesce("start", F.lit(0))) & (e["kind"] != "regenerate"))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return alive.withColumn("start", start).select(
        "conv_id",
        "turn",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(written, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) from (conv_id, turn, role, text), one row per conversation.

    ``loss`` lists what is learnt, as (turn, start, length): the place of the
    rendered turn in the conversation, from 0, and the code points within it.
    A conversation is one value, so it may hold 2 GB at most.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    start = F.char_length(role) + len(TURN + TEXT)
    learnt = F.when(F.col("role") == LEARNT_ROLE, F.struct(start.alias("start"), F.char_length(text).alias("length")))
    turns = messages.select("conv_id", "turn", F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(CLOSE)).alias("part"), learnt.alias("learnt"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "part", "learnt"))).alias("turns"))
    masks = F.transform("turns", lambda t, i: F.struct(i.alias("turn"), t["learnt"]["start"].alias("start"), t["learnt"]["length"].alias("length")))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["part"]), "").alias("formatted"),
        F.filter(masks, lambda m: m["start"].isNotNull()).alias("loss"),
    )


def parse(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: add ``turns``, an array of (role, text), and ``learnt``, the texts under the mask."""
    parts = F.split("formatted", CLOSE)
    cut = formatted.withColumn("_parts", F.slice(parts, 1, F.size(parts) - 1))

    def read(part: Column) -> Column:
        at = F.instr(part, TEXT)
        role = F.substring(part, F.lit(len(TURN) + 1), at - 1 - len(TURN))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, at + len(TEXT), F.char_length(part))).alias("text"))

    under = F.transform("loss", lambda m: unescape(F.substring(F.get(F.col("_parts"), m["turn"]), m["start"] + 1, m["length"])))
    return cut.withColumns({"turns": F.transform("_parts", read), "learnt": under}).drop("_parts")
