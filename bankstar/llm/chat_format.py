"""Training examples from conversations.

Every assistant turn becomes one example: all turns before it as context, then the
reply, which alone is trained on. Turns stand between control strings; where a text
holds such a string itself, it is written as a code, so that reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat models treat as control tokens; in a text each becomes a code.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "[INST]", "[/INST]", "<s>", "</s>")


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\0"))
    for code, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(control), F.lit(f"\\{code}"))
    return text


def unescape(text: Column) -> Column:
    for code, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(f"\\{code}"), F.lit(control))
    return F.replace(text, F.lit("\\0"), F.lit("\\"))


def expand(conversations: DataFrame) -> DataFrame:
    """Examples (conv_id, example, complete, formatted, loss_start, loss_end) from ``conversations``
    (conv_id, turn, role, text).

    ``example`` is the position of the example's last turn, ``complete`` says whether it
    is the conversation's last one too. The loss span is in code
    points, end exclusive, and holds the escaped reply. Turns after the last reply, or
    of a conversation without one, go into a last example with an empty loss span, so
    that no turn is lost. Turns with equal numbers, repeated rows too, are all kept,
    ordered by role and text. Null roles and texts count as empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    turns = conversations.select("conv_id", F.struct(
        "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = grouped.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit(TURN), t["role"], F.lit("\n"), t["text"], F.lit(END))).alias("written"))
    last = F.filter(F.transform("turns", lambda t, i: F.when(
        (t["role"] == "assistant") | (i == F.size("turns") - 1), i + 1)), lambda i: i.isNotNull())
    at = F.explode(last).alias("example")
    examples = written.select("conv_id", "turns", "written", at).select(
        "conv_id", "example", (F.col("example") == F.size("turns")).alias("complete"),
        F.element_at("turns", F.col("example")).alias("reply"),
        F.array_join(F.slice("written", F.lit(1), F.col("example")), "").alias("formatted"))
    end = F.length("formatted") - len(END)
    size = F.when(F.col("reply.role") == "assistant", F.length("reply.text")).otherwise(0)
    return examples.select("conv_id", "example", "complete", "formatted", (end - size).alias("loss_start"),
                           end.alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of an example."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1),
                       lambda p: turn(F.substring(p, F.lit(len(TURN) + 1), F.length(p))))


def summarise(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts alone."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    rows = examples.select(
        "conv_id", "example", F.length("formatted").cast("long").alias("chars"),
        unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1,
                             F.col("loss_end") - F.col("loss_start"))).alias("reply"),
        F.when(F.col("complete"), F.struct(
            F.size(turns).cast("long").alias("n"), F.sha2(F.array_join(turns, ""), 256).alias("sha"))).alias("all"))
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))),
                                       lambda r: r["reply"]), "")
    return rows.groupBy("conv_id").agg(F.max("all").alias("all"), trained.alias("trained"),
                                       F.sum("chars").alias("formatted_chars"),
                                       F.count("*").alias("n_examples")).select(
        "conv_id", F.col("all.n").alias("n_turns"), F.col("all.sha").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
