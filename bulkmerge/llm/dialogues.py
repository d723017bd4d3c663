"""Chat training texts from every speaker's perspective.

Each participant of a dialogue in turn becomes the assistant, whose words are trained on, while all the
others appear as named users. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns before a further part that are repeated at its head, besides the system's, as what its first replies answer.
CARRIED_TURNS = 8

# Text, and the spans of it that the assistant speaks, its end mark included. Carried turns are only context.
_RENDER = """
aggregate(
  concat(carried, turns),
  named_struct('n', 0, 'at', 0, 'texts', cast(array() as array<string>), 'mask', cast(array() as array<struct<start:int,end:int>>)),
  (s, t) -> transform(array(named_struct(
      'head', CASE WHEN t.speaker <=> perspective THEN '<|assistant|>\\n'
                   WHEN t.speaker <=> 'system' THEN '<|system|>\\n'
                   ELSE concat('<|user name=', coalesce(t.speaker, 'unknown'), '|>\\n') END,
      'body', concat(coalesce(t.text, ''), '<|end|>\\n'))),
    r -> named_struct(
      'n', s.n + 1,
      'at', s.at + length(r.head) + length(r.body),
      'texts', array_append(s.texts, concat(r.head, r.body)),
      'mask', if(t.speaker <=> perspective AND s.n >= size(carried),
        array_append(s.mask, named_struct('start', s.at + length(r.head), 'end', s.at + length(r.head) + length(r.body) - 1)),
        s.mask)))[0],
  s -> named_struct('text', array_join(s.texts, ''), 'mask', s.mask))
"""


def _last(turns: str | Column) -> Column:
    """The last CARRIED_TURNS of an array of turns."""
    return F.slice(turns, F.greatest(F.size(turns) - CARRIED_TURNS + 1, F.lit(1)), F.lit(CARRIED_TURNS))


def _carried(parts: DataFrame) -> DataFrame:
    """(c, p, carried) for every part p but the first of a dialogue c: the system's turns and the last ones before it."""
    before = Window.partitionBy("conv_id").orderBy("part")
    # No part but the last is shorter than the others, so that many parts hold enough turns.
    system = F.flatten(F.collect_list(F.filter("turns", lambda t: t["speaker"] == "system")).over(before.rowsBetween(Window.unboundedPreceding, -1)))
    ending = F.flatten(F.collect_list(_last("turns")).over(before.rowsBetween(-CARRIED_TURNS, -1)))
    return parts.select("conv_id", "part", system.alias("system"), ending.alias("ending")).filter("part > 0").select(
        F.col("conv_id").alias("c"),
        F.col("part").alias("p"),
        F.array_sort(F.array_distinct(F.concat("system", _last("ending")))).alias("carried"),
    )


def perspectives(conversations: DataFrame, speaker: str = "role", part_turns: int | None = None) -> DataFrame:
    """(conv_id, perspective, part, n_turns, text, mask) for every participant of a dialogue.

    `conversations` has conv_id, turn, text and the column named by `speaker`; speaker 'system' gives
    instructions and takes no part. `mask` lists the spans (start, end) of `text`, in characters, that
    the assistant speaks. Turns stand in the order of turn (those without a number last), speaker and text.

    Every dialogue is rendered whole, as part 0, unless `part_turns` is given: then so many successive turns make a
    part. Further parts open with the system's turns and the last others before them, which are neither counted
    in `n_turns` nor in `mask`. Repeated rows count once. A null text is an empty turn, a null speaker an
    unknown user, a null conv_id one more dialogue. Control marks inside texts and names are broken up. A
    dialogue in which only the system speaks gives no row, an empty table no rows; other columns are ignored.
    """
    plain = lambda c: F.replace(F.col(c).cast("string"), F.lit("<|"), F.lit("< |"))
    turns = conversations.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("last"), "turn", plain(speaker).alias("speaker"), plain("text").alias("text")).alias("t"),
    ).distinct()
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy("t")) - 1
    parts = (
        turns.withColumn("part", F.lit(0) if part_turns is None else F.floor(nth / part_turns).cast("int"))
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
    )
    speakers = (
        turns.select(F.col("conv_id").alias("c"), F.col("t.speaker").alias("perspective"))
        .filter("perspective <> 'system'")
        .distinct()
    )
    none = F.slice("turns", 1, 0)
    if part_turns is None:
        headed = parts.withColumn("carried", none)
    else:
        same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
        headed = parts.join(_carried(parts), same, "left").select(parts["*"], F.coalesce("carried", none).alias("carried"))
    return (
        headed.join(speakers, F.col("conv_id").eqNullSafe(F.col("c")))
        .withColumn("rendered", F.expr(_RENDER))
        .select("conv_id", "perspective", "part", F.size("turns").alias("n_turns"), "rendered.text", "rendered.mask")
    )
