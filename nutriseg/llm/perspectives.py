"""Chat samples from dialogues, told once from each speaker's side.

In a dialogue of several speakers any of them can be the one to learn from. For
each speaker the dialogue is written as a chat in which that speaker is the
assistant and all others are users called by name. A mask tells the trainer
which characters are the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from nutriseg.sources.tables import read_table

#: Turns that one sample holds, at most; longer dialogues go on in the next sample.
SAMPLE_TURNS = 64


def _whole_dialogues(rows: DataFrame, narrator: str, sample_turns: int) -> DataFrame:
    """All speakers and the opening instructions of dialogues of several samples, for each of their stretches."""
    numbered = F.col("turn") >= 0
    dialogues = (
        rows.groupBy("dialogue")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("role") != narrator, F.col("role")))).alias("speakers"),
            F.min(F.when(numbered & ~F.col("role").eqNullSafe(narrator), F.col("turn"))).alias("spoken"),
            F.min(F.when(numbered, F.col("stretch"))).alias("first"),
            F.min("stretch").alias("low"), F.max("stretch").alias("high"), F.count("*").alias("n"),
        )
        .where((F.col("low") < F.col("high")) | (F.col("n") > sample_turns))
    )
    opening = (
        rows.where(numbered & (F.col("role") == narrator))
        .groupBy("dialogue", "stretch", "turn", "role")
        .agg(F.min("text").alias("text"))
        .join(dialogues.select("dialogue", "spoken", "first"), "dialogue")
        .where((F.col("stretch") == F.col("first")) & (F.col("turn") <= F.coalesce("spoken", "turn")))
        .groupBy("dialogue")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("opening"))
    )
    return (
        rows.select("dialogue", "stretch").distinct()
        .join(dialogues.select("dialogue", "speakers"), "dialogue")
        .join(opening, "dialogue", "left")
    )


def render_perspectives(turns: DataFrame, narrator: str = "system", sample_turns: int = SAMPLE_TURNS) -> DataFrame:
    """Render every dialogue from the side of each of its speakers.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``;
    other columns are not read. Turns of the ``narrator`` are instructions: every
    side has them as such, and the narrator has no side of its own. Turns without
    a speaker are an unnamed user's. Each chat reads

        <|im_start|>user name=ann
        ...<|im_end|>

    with ``assistant`` for the speaker whose side it is. Should a text hold such
    a marker itself, a space is put into it.

    A long dialogue is cut into stretches of turn numbers, 0 to 63, 64 to 127 and
    so on, each a sample of its own. Every speaker of the dialogue has a side in
    each of them, and the narrator's opening instructions, those in the first
    stretch that no one speaks before, come first in each (of several with one
    number, the first by text). Returns one row for each sample and speaker: ``conv_id``, ``stretch``, ``piece`` (above 0 only where turns
    share numbers, so that a stretch has more turns than fit), ``speaker``,
    ``n_turns``, ``text`` and ``trained``, the character spans ``start`` to
    ``stop`` of the assistant's words with their end marker.

    Turns are ordered by number, then speaker and text; turns without a number
    come first. A repeated row counts once and a null text is empty. A sample
    never holds more than ``sample_turns`` turns besides the opening instructions,
    however many rows a dialogue has.
    """
    rows = turns.select(
        "conv_id",
        # Never null, so that rows without an id can be joined, too.
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("dialogue"),
        F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        "role",
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"),
    ).withColumn("stretch", F.floor(F.col("turn") / sample_turns))
    in_order = Window.partitionBy("dialogue", "stretch").orderBy("turn", "role", "text")
    said = F.struct("turn", "role", "text")
    samples = (
        rows.withColumn("again", F.lag(said).over(in_order).eqNullSafe(said))
        .where(~F.col("again"))
        .withColumn("piece", F.floor((F.row_number().over(in_order) - 1) / sample_turns))
        .groupBy("dialogue", "conv_id", "stretch", "piece")
        .agg(F.array_sort(F.collect_list(said)).alias("turns"))
    )
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: r.isNotNull() & (r != narrator)))
    # Joined by dialogue and stretch, as the samples lie, so that no text is moved again.
    sides = (
        samples.join(_whole_dialogues(rows, narrator, sample_turns), ["dialogue", "stretch"], "left")
        .withColumn("speaker", F.explode(F.coalesce("speakers", speakers)))
        .withColumn("turns", F.coalesce(F.concat(F.array_except("opening", "turns"), "turns"), "turns"))
    )

    def head(t):
        return (
            F.when(t["role"] == F.col("speaker"), F.lit("assistant"))
            .when(t["role"] == narrator, F.lit("system"))
            .when(t["role"].isNull(), F.lit("user"))
            .otherwise(F.concat(F.lit("user name="), t["role"]))
        )

    messages = sides.withColumn(
        "messages",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("own"),
                F.concat(F.lit("<|im_start|>"), head(t), F.lit("\n")).alias("head"),
                F.concat(t["text"], F.lit("<|im_end|>\n")).alias("body"),
            ),
        ),
    )
    # Walk through the messages with the position reached and the spans so far.
    spans = F.expr("""
        aggregate(
            messages,
            named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, stop: int>>)),
            (done, m) -> named_struct(
                'at', done.at + length(m.head) + length(m.body),
                'spans', if(m.own,
                    array_append(done.spans, named_struct(
                        'start', done.at + length(m.head), 'stop', done.at + length(m.head) + length(m.body) - 1)),
                    done.spans)),
            done -> done.spans)
    """)
    return messages.select(
        "conv_id", "stretch", F.col("piece").cast("int").alias("piece"), "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        spans.alias("trained"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render all conversations from the side of each of their speakers."""
    return render_perspectives(read_table(spark, folder, "conversations"))
