"""Group documents whose word shingles overlap by a Jaccard similarity of at least a threshold.

Every pair above the threshold counts, none is estimated. A set's inverted lists fall into long
and short ones. Two similar sets share so many shingles that, even if they have all their
long lists in common, they still meet in a short one. So only the short lists are merged, and
a pair found there is settled by binary probes of all other shingles of one set in the other.

Equal sets become one first. In each list, sets are then compared with one hub, the set with
the fewest shingles of its own, instead of with all others. Sets that are connected need no
further comparison. Of the pairs still apart, those are compared whose similarity can reach the
threshold. For that, they have to meet in enough short lists; and as every set has a row of
bits, each the parity of the shingles that fall to it, they must not differ in too many bits.

That tells sets apart as long as they are not much larger than the row of bits. Large sets are
therefore split into parts, by the value of their shingles. If two sets reach the threshold, at
least one part does too, so parts are searched in place of the sets. Copies that were edited just
too much to be similar then hardly ever meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.graph import connected_components
from lendlake.llm.tables import read_text_table
from lendlake.llm.words import Words, mix, shingles, words
from lendlake.sources.sinks import cut_lineage

#: Documents from which the order of the lists by length is estimated, about; any order gives the same result.
ORDER_DOCUMENTS = 20_000
#: Sampled documents that a list needs to count as long.
LONG = 4
#: 64-bit numbers that hold a part's parity bits.
PARITY = 16
#: Shingles above which a set is split into four, sixteen or more parts.
PART = 64 * PARITY
#: Bytes of text taken at a time, and parts whose parity bits are counted in one go (8 kB each); both bound a task's memory.
GROUP, COUNTED = 1 << 18, 512
#: Pairs up to which their ids (48 bytes a pair) are sent to all tasks; more are joined by a shuffle.
FEW_PAIRS = 500_000
#: Ids of copies up to which they are sent to all tasks; for more, the texts are shuffled.
FEW_COPIES = 3_000_000


def _sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in rising order, and where each row's begin."""
    keys, row = shingles(found, size)
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(found.last - found.first + 1))


def _long_lists(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles with long lists in a bounded sample of different texts, and their lengths there."""
    total = docs.count()
    mark = F.xxhash64("text")
    sample = docs.where(F.pmod(mark, F.lit(max(1, total // ORDER_DOCUMENTS))) == 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), group=GROUP):
                yield pa.RecordBatch.from_arrays([pa.array(_sets(found, size)[0].view(np.int64))], names=["shingle"])

    lists = sample.select("text").mapInArrow(emit, "shingle long").groupBy("shingle").count().where(F.col("count") >= LONG).toArrow()
    keys, count = np.asarray(lists["shingle"]).view(np.uint64), np.asarray(lists["count"])
    order = np.argsort(keys)
    return keys[order], count[order]


def _parts(keys: np.ndarray, row: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles with their row and the number of their part, in rising order.

    Sets are split by size. A set whose larger partners may be split once more is there in both ways.
    """
    own, partner = (2 * np.ceil(np.log2(np.maximum(size, PART) / PART) / 2).astype(np.int64) for size in (n, n * 100 / percent))
    again = (partner > own)[row]
    keys, row, times = np.concatenate([keys, keys[again]]), np.concatenate([row, row[again]]), np.concatenate([own[row], partner[row[again]]])
    part = (1 << times) + ((keys >> np.uint64(10)).astype(np.int64) & ((1 << times) - 1))
    order = np.lexsort((keys, part, row))
    return keys[order], row[order], part[order]


def _short_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: size of its set, a 128-bit key of the set, and its parts.

    Each part has its number, its size, the lists that are merged, as 32 bits of their shingle, and its parity
    bits. Two lists of a part may share a number; their sets are then compared in vain.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_long_lists(docs, size))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, count = shared.value
        for batch in batches:
            for found in words(batch.column("text"), group=GROUP):
                sets, splits = _sets(found, size)
                n = np.diff(splits)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (mix(sets), mix(sets ^ np.uint64(0x5851F42D4C957F2D)))]
                marks = [(s[splits[1:]] - s[splits[:-1]]).view(np.int64) for s in sums]

                sets, row, number = _parts(sets, np.repeat(np.arange(len(n)), n), n, percent)
                new = np.ones(len(sets), bool)
                new[1:] = (number[1:] != number[:-1]) | (row[1:] != row[:-1])
                begin, part = np.flatnonzero(new), np.cumsum(new) - 1
                many = np.diff(np.append(begin, len(sets)))
                length = np.zeros(len(sets), np.int64)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, sets), len(keys) - 1)
                    length = np.where(keys[at] == sets, count[at], 0)
                ranked = sets[np.lexsort((sets, length, part))]
                needed = many - -(-percent * many // 100) + 1  # without the longest lists, as many as a similar part can share
                kept = np.arange(len(sets)) - begin[part] < needed[part]
                lists = (ranked[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                short = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(needed)]), pa.int32()), pa.array(lists))
                parts = pa.StructArray.from_arrays([pa.array(number[begin]), pa.array(many), short, _parity(sets, part, len(begin))], ["part", "n", "short", "bits"])
                parts = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[begin], np.arange(len(n) + 1)), pa.int32()), parts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(found.first, found.last - found.first), pa.array(n), *map(pa.array, marks), parts], names=["doc_id", "n_shingles", "mark1", "mark2", "parts"])

    return docs.mapInArrow(emit, "doc_id long, n_shingles long, mark1 long, mark2 long, parts array<struct<part:long,n:long,short:array<int>,bits:array<long>>>")


def _parity(keys: np.ndarray, part: np.ndarray, parts: int) -> pa.Array:
    """Parity bits of each part's shingles, which are in order of their parts."""
    width = 64 * PARITY
    cell = part * width + (keys & np.uint64(width - 1)).astype(np.int64)
    bits = [np.zeros(0, np.uint8)]
    for first in range(0, parts, COUNTED):
        last = min(first + COUNTED, parts)
        begin, end = np.searchsorted(part, [first, last])
        odd = np.bincount(cell[begin:end] - first * width, minlength=(last - first) * width) & 1
        bits.append(np.packbits(odd.astype(np.uint8)))
    return pa.ListArray.from_arrays(pa.array(np.arange(parts + 1) * PARITY, pa.int32()), pa.array(np.concatenate(bits).view(np.int64)))


def _can_link(n: Column, m: Column, bits: Column, others: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can be similar enough, given their sizes and parity bits."""
    apart = sum((F.bit_count(bits[i].bitwiseXOR(others[i])) for i in range(PARITY)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (100 * (n + m - apart) >= percent * (n + m + apart))


def _meet_enough(n: Column, m: Column, lists: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that meet in so many short lists can be similar enough.

    Of the set whose short lists end first in the common order, only shingles of long lists can still be shared.
    """
    long = F.greatest(F.ceil(percent * n / 100), F.ceil(percent * m / 100)) - 1
    return (100 + percent) * (lists + long) >= percent * (n + m)


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose sets are similar enough, by probing one in the other.

    Of rows that repeat an id, one is compared.
    """
    pairs = cut_lineage(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"), "a", "b")
    if pairs.count() <= FEW_PAIRS:
        ends = F.broadcast(ends)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    both = ends.join(texts, "id").select("a", "b", "id", "text").repartition("a", "b").sortWithinPartitions("a", "b", "id")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            a, b, ids = (np.asarray(batch.column(c)) for c in ("a", "b", "id"))
            good = []
            for found in words(batch.column("text"), group=GROUP):
                sets, splits = _sets(found, size)
                for i in range(found.last - found.first):
                    pair, own = (a[found.first + i], b[found.first + i]), sets[splits[i] : splits[i + 1]]
                    if held is None or held[0] != pair:
                        held = (pair, own.copy(), ids[found.first + i])
                        continue
                    if held[2] == ids[found.first + i]:
                        continue
                    held = (*held[:2], ids[found.first + i])
                    small, large = sorted((held[1], own), key=len)
                    at = np.searchsorted(large, small)
                    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum()) if len(small) else 0
                    if shared and 100 * shared >= percent * (len(small) + len(large) - shared):
                        good.append(pair)
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in good], pa.int64()), pa.array([p[1] for p in good], pa.int64())], names=["a", "b"])

    return both.mapInArrow(probe, "a long, b long")


def similar_groups(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Sets hold the distinct runs of ``size`` words (a shorter text is one run), A-Z in lower case. Two
    documents link at a Jaccard similarity of at least ``percent``; the component is the smallest
    id reachable. Texts that are null, empty or without words link with nothing. Rows with a null
    ``doc_id`` are reported with a null component and link nothing; rows that repeat an id should repeat its text.
    Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    listed = cut_lineage(_short_lists(rows, size, percent))
    classes = listed.where("n_shingles > 0 and doc_id is not null").groupBy("mark1", "mark2")
    slim = F.transform("parts", lambda p: F.struct(p["part"].alias("part"), p["n"].alias("n"), F.size(p["short"]).alias("lists"), p["bits"].alias("bits")))
    classes = cut_lineage(classes.agg(F.min("doc_id").alias("id"), F.first(slim).alias("parts")))
    parts = classes.select("id", F.inline("parts"))
    sets = parts.drop("lists")

    first = listed.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    lists = first.select(F.col("doc_id").alias("id"), F.inline("parts")).select("id", "part", F.explode("short").alias("list"))
    lists = lists.select("id", (F.shiftleft("part", 32) + F.col("list")).alias("list"))  # the part's number above that of the list
    postings = cut_lineage(_merged_lists(lists, parts))
    hub = postings.groupBy("list").agg(F.min(F.struct("alone", "id")).alias("hub"))
    met = postings.join(hub, "list").where("id <> hub.id").groupBy("id", "part", F.col("hub.id").alias("other")).agg(F.count("*").alias("lists"))
    others = sets.select(F.col("id").alias("other"), "part", F.col("n").alias("m"), F.col("bits").alias("others"))
    met = met.join(sets, ["id", "part"]).join(others, ["other", "part"])
    n, m = F.col("n"), F.col("m")
    met = met.where(_meet_enough(n, m, F.col("lists"), percent) & _can_link(n, m, F.col("bits"), F.col("others"), percent))
    nearest = met.groupBy("id").agg(F.max_by("other", F.struct("lists", "other")).alias("other"))
    nearest = nearest.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    links = cut_lineage(_linked(nearest, rows, size, percent))
    apart = _apart(postings, sets, connected_components(links), percent)
    links = cut_lineage(links.unionAll(_linked(apart, rows, size, percent)))
    found = connected_components(links)
    named = classes.join(found, "id", "left").select("mark1", "mark2", F.coalesce("component", "id").alias("component_id"))
    smallest = listed.join(named, ["mark1", "mark2"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return smallest.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def _merged_lists(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """Short lists of two or more sets, one row per set: ``list``, ``part``, ``id``, and how many lists the part has ``alone``."""
    length = F.count("*").over(Window.partitionBy("list"))
    shared = postings.withColumn("length", length).where("length > 1")
    shared = cut_lineage(shared.select("id", F.shiftright(F.col("list") + (1 << 31), 32).alias("part"), "list"))
    merged = shared.groupBy("id", "part").agg(F.count("*").alias("shared"))
    alone = parts.join(merged, ["id", "part"]).select("id", "part", (F.col("lists") - F.col("shared")).alias("alone"))
    return shared.join(alone, ["id", "part"])


def _apart(postings: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a list, are not connected yet, and can be similar enough in one part."""
    placed = postings.select("list", "part", "id").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("list")
    placed = placed.join(mixed, "list").join(sets, ["id", "part"])
    one, two = placed.alias("one"), placed.alias("two")
    near = _can_link(F.col("one.n"), F.col("two.n"), F.col("one.bits"), F.col("two.bits"), percent)
    pairs = one.join(two, (F.col("one.list") == F.col("two.list")) & (F.col("one.component") < F.col("two.component")) & near)
    pairs = pairs.groupBy(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b"), F.col("one.part").alias("part"))
    met = pairs.agg(F.count("*").alias("lists"), F.first("one.n").alias("n"), F.first("two.n").alias("m"))
    return met.where(_meet_enough(F.col("n"), F.col("m"), F.col("lists"), percent)).select("a", "b").distinct()


def one_of_each(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one row of each group: that of its smallest ``doc_id``.

    Rows that repeat an id count as copies. Rows with a null id all stay.
    """
    groups = similar_groups(docs, **options).where("doc_id is not null").groupBy(F.col("doc_id").alias("copy_id"))
    groups = groups.agg(F.count("*").alias("rows"), F.max(F.expr("doc_id = component_id")).alias("first"))
    copies = cut_lineage(groups.where("rows > 1 or not first"))
    few = F.broadcast if copies.count() <= FEW_COPIES else lambda ids: ids
    single = docs.join(few(copies), docs["doc_id"] == copies["copy_id"], "left_anti")  # null ids too
    repeated = copies.where("first")
    return single.unionByName(docs.join(few(repeated), docs["doc_id"] == repeated["copy_id"], "left_semi").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_text_table(spark, base, "documents"))
