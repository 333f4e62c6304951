"""Render dialogues from the view of each participant.

For every speaker, the dialogue becomes a training text with that speaker as the assistant and
all others as named users, together with the spans that the loss counts: the assistant's own
words. A dialogue is rendered in parts of bounded length, so that one conversation with a large
share of all turns is spread over many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.session import table_path

TURNS = 256  # turns in a part


def perspectives(turns: DataFrame, turns_in_part: int | None = TURNS) -> DataFrame:
    """A row for each speaker of each conversation and each ``turns_in_part`` turns of it.

    With None, a row holds the whole conversation, however long it is.

    ``turns`` has ``conv_id, turn, role, text``; a role is a speaker's name, but ``system`` takes
    no part: its turns stand as system messages in every view. Returns ``conv_id, speaker, part,
    turns, text, trained``: ``text`` holds ``<|role name|>``, the turn and ``<|end|>`` for each turn,
    ``trained`` the character spans (start and end) of the speaker's own turns with their end
    marks. Turns are in order of ``turn``, then role and text; those without a number come last. A
    missing role is the speaker ``unknown``, a missing text is empty, repeated rows are turns of
    their own, and rows without ``conv_id`` are left out. Other columns are ignored. Where a
    name or a text holds ``<|``, a blank parts the two, so no text can pass for another's turn.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *[
        F.replace(F.coalesce(name, F.lit(missing)), F.lit("<|"), F.lit("< |")).alias(name) for name, missing in (("role", "unknown"), ("text", ""))])
    placed = with_position(turns, ["turn", "role", "text"], ["conv_id"])
    placed = placed.withColumn("part", F.floor(F.col("position") / turns_in_part) if turns_in_part else F.lit(0))
    speakers = turns.where("role <> 'system'").groupBy("conv_id", F.col("role").alias("speaker")).agg(F.count("*").alias("own_turns"))
    seen = placed.join(speakers.drop("own_turns"), "conv_id").withColumn("own", F.col("role") == F.col("speaker"))
    header = F.when(F.col("own"), F.lit("<|assistant|>")).when(F.col("role") == "system", F.lit("<|system|>")).otherwise(
        F.concat(F.lit("<|user "), "role", F.lit("|>")))
    seen = seen.withColumn("header", header).withColumn("said", F.concat("text", F.lit("<|end|>")))
    key = ["conv_id", "speaker", "part"]
    # A part has at most ``turns_in_part`` rows for a speaker, so the window and the lists are bounded.
    length = F.length("header") + F.length("said")
    end = F.sum(length).over(Window.partitionBy(*key).orderBy("position"))
    span = F.when(F.col("own"), F.struct((F.col("end") - F.length("said")).alias("start"), F.col("end").alias("end")))
    rows = seen.withColumn("end", end).withColumn("span", span)
    message = F.struct("position", F.concat("header", "said").alias("message"))
    return rows.groupBy(*key).agg(
        F.count("*").alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(message)), lambda m: m["message"]), "").alias("text"),
        F.array_sort(F.collect_list("span")).alias("trained"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(spark.read.parquet(table_path(data_dir, "conversations")))
