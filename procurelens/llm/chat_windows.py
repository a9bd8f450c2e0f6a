"""Conversations as training windows of limited size.

Running sums of turn sizes cut a conversation into spans of whole turns.  Each
span becomes one window: the system turn, a limited repeat of the turns before
it, then the span itself.  The loss mask covers the assistant texts of the span
only, so repeated ones are not learned twice.

A turn is written ``<turn role>text</turn>``.  ``&``, ``<`` and ``>`` inside
roles and texts are written as ``&amp;``, ``&lt;`` and ``&gt;``, so no text can
close a turn or open one, and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_ROLE = "assistant"
_CONTROL = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]
_TURN = "<turn ([^<>]*)>([^<]*)</turn>"


def escaped(text: Column) -> Column:
    for plain, written in _CONTROL:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(_CONTROL):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<turn "), turn["role"], F.lit(">"))


def _written(turn: Column) -> Column:
    return F.concat(_opening(turn), turn["text"], F.lit("</turn>"))


def format_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conv_id, window, text, loss, n_repeated``: the windows of every conversation.

    Sizes count blank-separated words, plus one per turn.  A window's own turns
    hold at most ``budget`` less ``history`` words, and the turns repeated before
    them at most ``history``; the system turn comes on top.  A single turn that
    is larger gets a window of its own and stays whole.  ``loss`` lists the
    places to learn, as ``start`` (from 0) and ``length`` in characters of
    ``text``; ``n_repeated`` counts the leading turns seen before.

    Turns are ordered by ``turn``, then role and text; rows repeated whole stay.
    Null roles and texts count as empty.  Other columns are not read.
    """
    fresh = budget - history
    turns = conversations.select(
        "conv_id", "turn", escaped(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    size = F.size(F.split("text", r"\s+")) + 1
    placed = (turns.withColumn("size", size.cast("long"))
              .withColumn("end", F.sum("size").over(so_far))
              .withColumn("begin", F.col("end") - F.col("size"))
              .withColumn("place", F.row_number().over(in_order))
              .withColumn("turn", F.struct("place", "role", "text")))
    # Turns between two multiples of ``fresh`` share a window; one across a multiple stands alone.
    bucket = F.floor(F.col("begin") / fresh)
    across = F.floor((F.col("end") - 1) / fresh) > bucket
    before = Window.partitionBy("conv_id").orderBy("begin").rangeBetween(-history, -1)
    windows = (placed.withColumn("window", 2 * bucket + across.cast("int"))
               .withColumn("earlier", F.collect_list("turn").over(before))
               .withColumn("system", F.first(F.when((F.col("place") == 1) & (F.col("role") == "system"),
                                                    F.col("turn"))).over(so_far))
               .groupBy("conv_id", "window")
               .agg(F.array_sort(F.collect_list("turn")).alias("own"),
                    F.min_by("earlier", "place").alias("earlier"), F.min("system").alias("system")))
    first = F.col("own")[0]["place"]
    kept = F.filter("earlier", lambda t: F.col("system").isNull() | (t["place"] > 1))
    lead = F.when(F.col("system").isNotNull() & (first > 1), F.array("system"))
    repeated = F.concat(F.coalesce(lead, F.slice("own", 1, 0)), F.array_sort(kept))
    parts = windows.withColumn("repeated", repeated).select(
        "conv_id", "window", F.concat("repeated", "own").alias("turns"),
        F.size("repeated").alias("n_repeated"))
    sizes = F.transform("turns", lambda t: F.char_length(_written(t)))
    starts = F.transform("turns", lambda t, i: F.struct(
        t["role"].alias("role"), i.alias("number"),
        (F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, b: a + b)
         + F.char_length(_opening(t))).alias("start"), F.char_length(t["text"]).alias("length")))
    targets = F.filter(starts, lambda t: (t["role"] == TARGET_ROLE)
                       & (t["number"] >= F.col("n_repeated")))
    return parts.withColumn("sizes", sizes).select(
        "conv_id", "window", F.array_join(F.transform("turns", _written), "").alias("text"),
        F.transform(targets, lambda t: F.struct(t["start"].alias("start"),
                                                t["length"].alias("length"))).alias("loss"),
        "n_repeated")


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows.

    Per ``conv_id``: ``turns``, an array of role and text without repeats;
    ``learned``, the texts under the loss mask; ``formatted_chars``, the length of
    all windows.
    """
    def group(number: int) -> Column:
        return F.regexp_extract_all("text", F.lit(_TURN), number)

    turns = F.transform(F.arrays_zip(group(1).alias("role"), group(2).alias("text")),
                        lambda t: F.struct(unescaped(t["role"]).alias("role"),
                                           unescaped(t["text"]).alias("text")))
    learned = F.transform("loss", lambda t: unescaped(
        F.substring(F.col("text"), t["start"] + 1, t["length"])))
    read = windows.select(
        "conv_id", F.char_length("text").alias("chars"),
        F.struct("window", F.slice(turns, F.col("n_repeated") + 1, F.size(turns)).alias("turns"),
                 learned.alias("learned")).alias("part"))
    parts = F.array_sort(F.collect_list("part"))
    return read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"),
        F.flatten("parts.learned").alias("learned"), "formatted_chars")


def summarize_formatting(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result.

    Digests are SHA-256 in lower-case hex: ``turns_sha256`` of role and text, a
    line break after each; ``loss_sha256`` of the texts under the loss mask.
    """
    read = read_windows(format_windows(conversations))
    written = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
