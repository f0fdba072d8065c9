"""Format conversations for training as windows of whole turns within a token budget.

The running sum of a conversation's tokens tells where it is cut: a turn goes
to the window in whose stretch of the sum it begins. A stretch is half the room
that a window has, so a turn that ends beyond its stretch still fits. Each later
window begins with the system turn and the last turns of the window before, and
the loss mask leaves out what is repeated, so every answer is learned once.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``
and a line feed. A text that holds ``<|`` gets a backslash in between, and one
more where backslashes stand there already, so no text can pass for a marker and
every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that a turn's markers and role count for.
MARKERS = 5


def escaped(text: Column) -> Column:
    """The text with one more backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def word_count(text: Column) -> Column:
    """Words and single marks in a text: a measure of its tokens that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """All conversations as windows: conv_id, window, text, repeated, turns and loss.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``tokens`` measures a turn, by default by ``word_count`` of its text. Rows are
    taken by turn, null first; rows with the same turn by role and text. A null
    role or text is empty. Rows with a null conv_id form a conversation.

    ``window`` counts from 0. ``text`` begins with as many turns from earlier
    windows as ``repeated`` says, followed by ``turns`` of its own. ``loss`` holds
    start and length, in characters, of each answer of the window's own. A leading
    system turn is repeated unless it takes over a quarter of the budget. At most
    ``history`` tokens of turns are repeated besides. No window exceeds the budget
    but one whose only turn of its own does not fit. An empty table gives an empty
    result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    cost = (word_count(text) if tokens is None else tokens) + MARKERS
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), cost.cast("long").alias("cost"))

    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    system = (F.row_number().over(order) == 1) & (F.col("role") == "system") & (F.col("cost") <= budget // 4)
    # Markers and backslashes are added after the exchange, which so takes each text once.
    rows = rows.select("*", system.alias("system")).select("*", head.alias("head"), escaped(F.col("text")).alias("body"))
    rows = rows.withColumn("size", (F.length("head") + F.length("body") + len(END)).cast("long"))
    own_cost = F.when(F.col("system"), 0).otherwise(F.col("cost"))
    kept = F.first(F.when(F.col("system"), F.col("cost")).otherwise(0)).over(order)
    rows = rows.select(
        "*",
        F.greatest(F.floor((budget - history - kept) / 2), F.lit(1)).alias("stretch"),
        F.coalesce(F.sum(own_cost).over(before), F.lit(0)).alias("past"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("at"),
    )
    # A turn longer than a stretch is the last that begins in it, and gets a window of its own.
    place = 2 * F.floor(F.col("past") / F.col("stretch")) + (~F.col("system") & (F.col("cost") > F.col("stretch"))).cast("int")
    piece = F.concat("head", "body", F.lit(END))
    turn = F.struct("at", "past", "cost", "system", (F.col("role") == "assistant").alias("answer"), F.length("head").alias("head"), F.length("body").alias("body"), piece.alias("piece"))
    windows = rows.select("conv_id", place.alias("place"), turn.alias("turn")).groupBy("conv_id", "place").agg(F.sort_array(F.collect_list("turn")).alias("own"))

    sequence = Window.partitionBy("conv_id").orderBy("place")
    last = F.element_at("own", -1)
    recent = F.filter("own", lambda t: ~t["system"] & (last["past"] + last["cost"] - t["past"] <= history))
    pieces = lambda turns: F.transform(turns, lambda t: t["piece"])
    windows = windows.select(
        "conv_id",
        (F.row_number().over(sequence) - 1).alias("window"),
        "own",
        F.first(pieces(F.filter("own", lambda t: t["system"]))).over(sequence).alias("system"),
        F.lag(pieces(recent)).over(sequence).alias("recent"),
    )
    lead = F.when(F.col("window") == 0, F.array().cast("array<string>")).otherwise(F.concat("system", "recent"))
    windows = windows.select("conv_id", "window", "own", lead.alias("lead"), F.length(F.array_join(lead, "")).alias("lead_size"))
    start = F.element_at("own", 1)["at"] - F.col("lead_size")
    span = lambda t: F.struct((t["at"] - start + t["head"]).cast("int").alias("start"), t["body"].alias("length"))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.concat("lead", pieces(F.col("own"))), "").alias("text"),
        F.size("lead").alias("repeated"),
        F.size("own").alias("turns"),
        F.transform(F.filter("own", lambda t: t["answer"]), span).alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The windows with ``said``, the role and text of each turn of their own, read back from their text."""
    own = F.slice(F.split("text", r"<\|im_start\|>", -1), F.col("repeated") + 2, F.greatest("turns", F.lit(1)))
    line = lambda turn: F.instr(turn, F.lit("\n"))
    role = lambda turn: F.url_decode(F.substring(turn, F.lit(1), line(turn) - 1))
    text = lambda turn: unescaped(F.substring(turn, line(turn) + 1, F.length(turn) - line(turn) - len(END)))
    return windows.withColumn("said", F.transform(own, lambda turn: F.struct(role(turn).alias("role"), text(turn).alias("text"))))
