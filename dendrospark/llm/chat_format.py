"""Conversations as one training text each, with a mask over what the assistant says.

A turn reads ``[INST]role[/INST]text</s>``. Every turn is first written as it is and read back by
the grammar, in which a mark always ends what stands before it; where that does not give the same turn,
its role and text are escaped. So the finished conversation always parses to its source, and no role or
text holds a mark that a tokenizer could take for the template's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: ``~`` starts an escape. These stand for itself and for the first characters of the marks.
ESCAPES = [("~", "~0"), ("[", "~1"), ("<", "~2")]


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def before_marks(text: Column) -> Column:
    for mark in (OPEN, CLOSE, END):
        text = F.substring_index(text, mark, 1)
    return text


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text): the grammar's only reading."""
    parts = F.split(formatted, END.replace("/", r"\/"))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, CLOSE, 1)
        text = F.substr(part, F.length(role) + len(CLOSE) + 1)
        return F.struct(unescaped(before_marks(F.substr(role, F.lit(len(OPEN) + 1)))).alias("role"), unescaped(before_marks(text)).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans) from rows of (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, then role and text; repeated rows are repeated turns. A null
    role or text counts as empty. ``loss_spans`` holds start (from 0) and length, in characters, of every
    text of the learned role inside ``formatted``, still escaped. A conversation is one row, whatever its length.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    source = F.array(F.struct("role", "text"))
    plain = parsed(rendered(F.col("role"), F.col("text"))) == source
    for column in ("role", "text"):
        rows = rows.withColumn(f"safe_{column}", F.when(plain, F.col(column)).otherwise(escaped(F.col(column))))
    rows = rows.withColumn("written", rendered(F.col("safe_role"), F.col("safe_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select(
        "conv_id", "written", (F.col("role") == learned_role).alias("learned"), F.length("safe_text").alias("length"),
        F.row_number().over(order).alias("place"),
        F.sum(F.length("written").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    )
    gathered = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "written", "after", "length", "learned"))).alias("turns")
    )
    span = lambda t: F.struct((t["after"] - len(END) - t["length"]).alias("start"), t["length"].alias("length"))
    return gathered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.written", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), span).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The formatted conversations with ``turns``, parsed from the text, and ``loss_text``, all text under the mask."""
    under_mask = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    return formatted.withColumns({"turns": parsed(F.col("formatted")), "loss_text": F.array_join(under_mask, "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and masked text, all taken from the formatted text itself."""
    back = read_back(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
