"""Find pattern matches with their positions, as Spark SQL expressions.

Spark returns the matches of a pattern and, by splitting, the text between them, but not
where they are. Positions follow from summing the lengths of both in order. They count
code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
#: Matches that are located together. Lists grow by copying, so none gets longer than a block, or than the number of blocks.
BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None, where: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``keep``, with positions.

    A match that fails ``keep`` still takes up its text. ``where`` can rule texts out
    cheaply. Null or ruled-out texts give an empty array.
    """

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        new = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value")))
        held = F.concat(state["spans"], new)
        return F.struct(end.alias("at"), (F.when(keep(pair["value"]), held).otherwise(state["spans"]) if keep else held).alias("spans"))

    def block_of(pairs: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
            found = F.aggregate(F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)), start, step)
            return bind(found, lambda f: F.struct(f["at"].alias("at"), F.array_append(state["blocks"], f["spans"]).alias("blocks")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), start, add, lambda state: F.flatten(state["blocks"]))

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        return bind(F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))), block_of)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPANS)
    found = bind(matches, lambda m: F.when(F.size(m) > 0, located(m)).otherwise(none))
    return F.coalesce(found if where is None else F.when(where, found), none)


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans with their kind, and its rank in the order of kinds."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def written(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
