"""Conversations rendered with a chat template that can be read back without loss.

Turns are set between control strings.  A control string inside a text could
end its turn early or be taken for one by a tokenizer, so every rendered turn is
parsed again.  Where the parser meets other control strings than the template's
own, or another role or text, the turn is rendered with its control strings broken
up by a backslash behind their first character; one that is already broken up
gets one more.  All of it is DataFrame work without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template; none is part of another, and texts stand behind and before a blank.
CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]")
_ANY = "|".join(c.replace("[", "\\[").replace("]", "\\]") for c in CONTROLS)
#: What follows the first character of a control string.
_REST = "(" + "|".join(c[1:].replace("]", "\\]") for c in CONTROLS) + ")"
#: Users, assistants, and any other role with its name.
_TURN = r"(?s)\[INST\] (.*?) \[/INST\]|<s> (.*?) </s>|\[ROLE\] (.*?) \[/ROLE\] (.*?) \[/ROLE\]"


def escape(text: Column) -> Column:
    """A backslash behind the first character of every control string, also of those that have some already."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _REST, "$1$2$3")


def _pieces(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """What stands before a text, the text, and what stands behind."""
    user, assistant = role == "user", role == "assistant"
    before = F.when(user, "[INST] ").when(assistant, "<s> ").otherwise(F.concat(F.lit("[ROLE] "), role, F.lit(" [/ROLE] ")))
    return before, text, F.when(user, " [/INST]").when(assistant, " </s>").otherwise(" [/ROLE]")


def parse(formatted: Column) -> Column:
    """Array of role and text of every turn of a formatted string."""
    groups = F.arrays_zip(*(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(i)).alias(f"g{i}") for i in range(5)))

    def turn(g: Column) -> Column:
        opening = F.substring(g["g0"], 1, 3)
        role = F.when(opening == "[IN", "user").when(opening == "<s>", "assistant").otherwise(unescape(g["g3"]))
        text = F.when(opening == "[IN", g["g1"]).when(opening == "<s>", g["g2"]).otherwise(g["g4"])
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(groups, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted string for every conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Rows follow each other by turn, equal numbers by role and text; a null role
    or text is empty.  Repeated rows are turns of their own.

    Returns conv_id, formatted, loss (start, counted from 0, and length of every
    assistant text in it, escapes included) and turns, parsed back from it.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(*_pieces(F.col("role"), F.col("text")))
    own = F.when(F.col("role").isin("user", "assistant"), 2).otherwise(3)
    same = (F.col("parsed") == F.array(F.struct("role", "text"))) & (F.regexp_count(plain, F.lit(_ANY)) == own)
    before, text, behind = _pieces(F.col("safe.role"), F.col("safe.text"))
    pieces = (
        rows.withColumn("parsed", parse(plain))
        .withColumn("safe", F.when(same, F.struct("role", "text")).otherwise(F.struct(F.when(F.col("role").isin("user", "assistant"), F.col("role")).otherwise(escape(F.col("role"))).alias("role"), escape(F.col("text")).alias("text"))))
        .select("conv_id", F.struct("turn", "role", F.col("text").alias("source"), before.alias("before"), text.alias("text"), behind.alias("behind")).alias("t"))
    )
    joined = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    formatted = F.array_join(F.expr("transform(t, x -> concat(x.before, x.text, x.behind))"), "\n")
    loss = F.expr(
        """aggregate(t, struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
             (a, x) -> struct(a.at + length(x.before) + length(x.text) + length(x.behind) + 1 as at,
                              if(x.role = 'assistant', array_append(a.spans, struct(a.at + length(x.before) as start, length(x.text) as length)), a.spans) as spans)).spans"""
    )
    return joined.select("conv_id", formatted.alias("formatted"), loss.alias("loss")).withColumn("turns", parse(F.col("formatted")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations summed up by what is read back from them."""
    said = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    masked = F.col("masked")
    return (
        format_conversations(turns)
        .withColumn("masked", F.array_join(F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"]))), ""))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(masked).cast("long").alias("loss_chars"),
            F.sha2(masked, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
