"""Training examples from a dialogue, one from the view of each participant.

Every participant in turn becomes the assistant; the others are users who keep their names.
Only the assistant's words are to be learned, so each example carries their places in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.ordered import BUCKET_COLUMN, range_bucketed, with_global_position
from churnflow.plans.stages import materialize

INSTRUCTIONS = "system"
TURNS_PER_EXAMPLE = 512


def _message(role: Column, name: Column, text: Column) -> tuple[Column, Column, Column]:
    head = F.concat(F.lit("<|im_start|>"), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")),
                    F.lit("\n"))
    return head, text, F.lit("<|im_end|>\n")


def _in_parts(rows: DataFrame, limit: int) -> DataFrame:
    """Number the parts of dialogues with more than ``limit`` turns; all others are one part.

    Parts follow the turns' ranks.  Equal rows are counted and numbered, so even copies of a
    single row spread over parts.  Every turn keeps its place, and every part has the instructions
    of the parts before it at its head, unless these exceed the limit.
    """
    place = ["conv_id", "alone"]
    fixed = F.col("message.name") == INSTRUCTIONS
    long = materialize(rows.groupBy(*place).agg(F.count("*").alias("n"), F.count_if(fixed).alias("fixed"))
                       .where(F.col("n") > limit)
                       .select(*(F.col(c).alias(f"_{c}") for c in place),
                               (F.col("fixed") <= limit).alias("repeats")))
    whole = F.lit(0).cast("bigint").alias("part")
    if long.isEmpty():
        return rows.select("*", whole)
    here = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & F.col("alone").eqNullSafe(F.col("_alone"))
    held = rows.join(long, here).select(*rows.columns, (fixed & F.col("repeats")).alias("head"))
    turns = (held.groupBy(*place, "message", "head").agg(F.count("*").alias("n"))
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))))
    text = F.col("message.text")               # a short key: samples of it reach the driver
    order = [*map(F.col, place), F.col("message.late"), F.col("message.turn"), F.col("message.name"),
             F.substring(text, 1, 32), F.xxhash64(text), F.col("copy")]
    ranked = materialize(with_global_position(range_bucketed(turns, order), F.col(BUCKET_COLUMN), order)
                         .select(*rows.columns, "head", "position"))
    first = ranked.groupBy(*place).agg(F.min("position").alias("first")).select(
        *(F.col(c).alias(f"_{c}") for c in place), "first")
    parts = ranked.join(first, here).select(
        *rows.columns, "head", F.floor((F.col("position") - F.col("first")) / limit).alias("part"))
    numbers = parts.select(*(F.col(c).alias(f"_{c}") for c in place), "part").distinct()
    earlier = parts.where("head").withColumnRenamed("part", "own_part")
    heads = earlier.join(numbers, here & (F.col("own_part") < F.col("part"))).select(
        *place, F.col("message").withField("body", F.lit(False)).alias("message"), "part")
    return (rows.join(long, here, "left_anti").select("*", whole)
            .unionByName(parts.drop("head")).unionByName(heads))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text",
                 turns_per_example: int = TURNS_PER_EXAMPLE) -> DataFrame:
    """``conv_id, part, speaker, n_turns, text, learned`` per participant of each dialogue.

    ``learned`` lists the spans ``start, stop`` (code points, from 0) of the speaker's messages with
    their end marks.  Participants differ if their roles do; in the text, white space and marks in a
    name become ``_``.  ``system`` turns are instructions: they keep their role and have no view of
    their own.  Turns without a role belong to a participant called ``unknown``, null texts are
    empty, and a chat marker inside a text is broken up by a space.  Equal turn numbers are
    ordered by role and text, turns without a number come last.  Rows without a conversation id
    are dialogues of their own.  A dialogue of more than ``turns_per_example`` turns is cut into
    parts of so many, each with the earlier parts' instructions at its head, so no group grows
    without bound.  A part has views of those who speak in it; others would have nothing to learn there.
    """
    name = F.coalesce(F.col(role), F.lit("unknown"))
    clean = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.when(F.col(conversation).isNull(), F.xxhash64(turn, role, text)).alias("alone"),
        F.struct(F.lit(True).alias("body"), F.col(turn).isNull().alias("late"),
                 F.col(turn).alias("turn"), name.alias("name"), clean.alias("text")).alias("message"))
    dialogues = (_in_parts(rows, turns_per_example).groupBy("conv_id", "alone", "part")
                 .agg(F.array_sort(F.collect_list("message")).alias("messages")))
    speakers = F.array_distinct(F.filter(F.transform("messages", lambda m: m["name"]),
                                         lambda n: n != INSTRUCTIONS))
    views = dialogues.select("conv_id", "part", "messages", F.explode(speakers).alias("speaker"))

    def render(m: Column) -> Column:
        own, fixed = m["name"] == F.col("speaker"), m["name"] == INSTRUCTIONS
        head, body, end = _message(
            F.when(own, "assistant").when(fixed, INSTRUCTIONS).otherwise("user"),
            F.when(~own & ~fixed, F.regexp_replace(m["name"], r"[\s<>|=]+", "_")), m["text"])
        return F.struct(own.alias("own"), F.length(head).alias("head"),
                        F.concat(head, body, end).alias("text"))

    def add(state: Column, m: Column) -> Column:
        stop = state["at"] + F.length(m["text"])
        span = F.struct((state["at"] + m["head"]).alias("start"), (stop - 1).alias("stop"))
        return F.struct(stop.alias("at"), F.when(
            m["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>")
                     .alias("spans"))
    return (views.withColumn("shown", F.transform("messages", render))
            .select("conv_id", "part", "speaker", F.size("messages").alias("n_turns"),
                    F.array_join(F.transform("shown", lambda m: m["text"]), "").alias("text"),
                    F.aggregate("shown", start, add)["spans"].alias("learned")))
