r"""Chat formatting: conversations as training windows of whole turns with a loss mask.

Running sums of turn tokens place every turn in one window, its own.  A window
repeats the conversation's system turns and the last turns of the window before
it, up to a budget each.  Only assistant texts that are a window's own are
trained on, so a repeated text is never a target twice.

A turn is written as ``<|role|>text<|end|>``.  A control string inside a text is
broken up by a backslash (``<|`` becomes ``<\|``) and backslashes are doubled,
which ``unescaped`` takes back.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
#: Tokens of a window: its own turns, the repeated turns before them, and the system turns.
OWN_TOKENS, HISTORY_TOKENS, SYSTEM_TOKENS = 1536, 384, 512


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("|>"), F.lit("|\\>"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("|\\>"), F.lit("|>")))


def tokens(text: Column) -> Column:
    """An estimate of a text's tokens: up to eight Latin letters or digits, and every other character that isn't white space."""
    return F.regexp_count(text, F.lit(r"[A-Za-z0-9]{1,8}|[^\sA-Za-z0-9]"))


def chat_windows(turns: DataFrame, own_tokens: int = OWN_TOKENS, history_tokens: int = HISTORY_TOKENS,
                 system_tokens: int = SYSTEM_TOKENS) -> DataFrame:
    """(conv_id, window, formatted, own_from, loss) for rows of (conv_id, turn, role, text).

    ``formatted`` holds repeated turns first; the window's own turns begin at
    character ``own_from``.  ``loss`` lists the (start, length) of texts to train
    on, as characters from 0.  Turns of a conversation are ordered by turn, then
    role and text; null roles and texts are empty.  A turn above half of
    ``own_tokens`` has a window of its own, whatever its length.  Later windows
    repeat a conversation's first system turns, as many as fit into
    ``system_tokens``.  Equal rows are turns each, and rows with a null conv_id
    are one conversation.  No turns give no windows.  Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    half = own_tokens // 2
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = read.select("*", (tokens(F.col("text")) + 3).alias("tokens")).select(
        "*", F.row_number().over(order).alias("number"), (F.col("tokens") > half).alias("long"))
    rows = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Short turns whose running sum ends in the same half budget fit into one window.
    cut = counted.select("*", F.sum(F.when(F.col("long"), 0).otherwise(F.col("tokens"))).over(rows).alias("until"),
                         F.sum(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(rows).alias("system"),
                         F.sum(F.col("long").cast("int")).over(rows).alias("longs")).withColumn(
        "span", F.struct("longs", F.when(F.col("long"), -1).otherwise(F.floor((F.col("until") - 1) / half))))
    placed = cut.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("span")) - 1)
    after = Window.partitionBy("conv_id", "window").orderBy(F.desc("number"))
    placed = placed.select("*", F.sum("tokens").over(after).alias("tail"), F.max("window").over(whole).alias("last"))
    own, again = F.struct("window", F.lit(1).alias("own")), F.struct((F.col("window") + 1).alias("window"), F.lit(0).alias("own"))
    later = F.when((F.col("role") == "system") & (F.col("system") <= system_tokens), F.when(F.col("window") < F.col("last"), F.transform(
        F.sequence(F.col("window") + 1, F.col("last")), lambda w: F.struct(w.alias("window"), F.lit(0).alias("own"))))).when(
        (F.col("tail") <= history_tokens) & (F.col("window") < F.col("last")), F.array(again))
    shown = placed.select("conv_id", "number", "role", "text", F.explode(F.concat(F.array(own), F.coalesce(
        later, F.array().cast("array<struct<window:int,own:int>>")))).alias("at")).select("conv_id", "number", "role", "text", "at.*")

    head, body = F.concat(F.lit("<|"), _escaped_role(F.col("role")), F.lit("|>")), escaped(F.col("text"))
    written = shown.select("conv_id", "window", "number", "own", "role", head.alias("head"), body.alias("body"))
    before = Window.partitionBy("conv_id", "window").orderBy("own", "number").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    written = written.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    target = (F.col("own") == 1) & (F.col("role") == "assistant")
    parts = written.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(END)).alias("text")))).alias("parts"),
        F.min(F.when(F.col("own") == 1, F.col("start"))).alias("own_from"),
        F.array_sort(F.collect_list(F.when(target, F.struct(
            (F.col("start") + F.length("head")).alias("start"), F.length("body").alias("length"))))).alias("loss"))
    return parts.select("conv_id", "window", F.array_join("parts.text", "").alias("formatted"), "own_from", "loss")


def read_turns(windows: DataFrame) -> DataFrame:
    """(conv_id, turns, targets) read back from windows: every turn once, and the texts under the loss mask, in order."""
    def turn(piece):
        head = F.substring_index(piece, "|>", 1)
        return F.struct(_unescaped_role(F.substr(head, F.lit(3))).alias("role"),
                        unescaped(F.substr(piece, F.length(head) + 3)).alias("text"))
    pieces = F.split(F.substr("formatted", F.col("own_from") + 1), r"<\|end\|>")
    read = windows.select(
        "conv_id", "window", F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn).alias("turns"),
        F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"]))).alias("targets"))
    return read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("w")).select(
        "conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"))


def formatting_report(turns: DataFrame) -> DataFrame:
    """Formats all conversations and describes what the windows hold: turns, trained text and size, with SHA-256 digests."""
    windows = chat_windows(turns)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("targets", "")
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("formatted_chars"), F.count("*").alias("n_windows"))
    return read_turns(windows).join(sizes.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"), "n_windows")
