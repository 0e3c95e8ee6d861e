"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of 2**m slots.  Slot k sits at the van der Corput point
of k (its bits reversed).  Each source owns a run of points, as many as its
target fills and at least one, so that no source is too small for the mix.  Any stretch of the sequence therefore holds each source
close to its weight.  The slots of a source are ranked in order, and the slot
of rank r takes the r-th block of the source's shuffled documents; blocks hold
equal numbers of words and start over when a source is used up.  The last
block of a source ends at its target.

Documents only move as ids and sizes.  The order inside a source comes from a
hash, and running totals are built per hash range, so a source that holds most
of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.rows import numbered_rows
from tessera.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Words per block at most; a small corpus gets smaller blocks, so that it has MIN_SLOTS slots.
BLOCK_WORDS = 256
MIN_SLOTS = 1 << 14
#: Documents per hash range of the running totals.
RANGE_DOCS = 2_000
#: Points of the schedule that one row expands to.
CELL = 1 << 14

_SOURCE = ["missing", "name"]


def word_count(text: Column) -> Column:
    """Words of a text (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: list[float], most: int) -> DataFrame:
    """Per source: its words and its target.

    Sources are ordered by code point, null last, and weigh ``weights`` in
    turn.  Targets share all words by weight but stop at ``most`` times the
    source's words; what they leave is shared again.  In order of words per
    weight, the sources that stop come first, so one pass of running sums
    finds the final share: the first that a source can give, and the largest.
    """
    sources = sized.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size"))
    order, by_room = Window.orderBy(*_SOURCE), Window.orderBy("_room", *_SOURCE)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / F.sum("_weight").over(after))
    shared = (sources.withColumn("_weight", weight)
              .withColumn("_limit", F.col("source_size") * most)
              .withColumn("_room", F.col("_limit") / F.col("_weight"))
              .withColumn("_level", level)
              .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_room"), F.col("_level")))
                          .over(everything)))
    target = F.least(F.col("_limit").cast("double"), F.coalesce("_level", "_room") * F.col("_weight"))
    return shared.withColumn("target", target).select(*_SOURCE, "source_size", "target")


def source_slots(sources: DataFrame, block: float) -> DataFrame:
    """Add the whole words that each source gives (``goal``) and its run of points, [``low``, ``high``)."""
    goal = F.when(F.col("target") > 0, F.greatest(F.round("target"), F.lit(1.0))).otherwise(0.0)
    high = F.sum("_slots").over(Window.orderBy(*_SOURCE).rowsBetween(Window.unboundedPreceding, 0))
    return (sources.withColumn("goal", goal.cast("bigint"))
            .withColumn("_slots", F.ceil(F.col("goal") / F.lit(block))).withColumn("high", high)
            .withColumn("low", F.col("high") - F.col("_slots")).drop("_slots"))


def _reversed(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of each number in reverse."""
    out = np.zeros_like(values)
    for t in range(bits):
        out |= (values >> t & 1) << (bits - 1 - t)
    return out


def _ranks(slots: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int) -> np.ndarray:
    """For each slot, the slots before it whose points lie in [low, high).

    The slots below k split into one run per set bit t of k, whose members
    agree with k above t.  The points of a run are evenly spaced, so counting
    it takes two divisions and no task needs to see the other slots.
    """
    ranks = np.zeros_like(slots)
    for t in range(bits):
        start = _reversed(slots >> (t + 1) << (t + 1), bits)
        step = np.int64(1 << (bits - t))
        below = [np.maximum(0, -((start - bound) // step)) for bound in (low, high)]
        ranks += np.where(slots >> t & 1, below[1] - below[0], 0)
    return ranks


def _schedule(bits: int):
    """pandas function: the slots of each cell of points, with their rank in the source."""
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for cell in frame.itertuples(index=False):
                points = np.arange(cell.point, min(cell.point + CELL, cell.high))
                slots = _reversed(points, bits)
                yield pd.DataFrame({"missing": cell.missing, "name": cell.name, "slot": slots,
                                    "rank": _ranks(slots, cell.low, cell.high, bits)})
    return fill


def mix_sources(docs: DataFrame, weights: list[float] = (1, 2, 3), most: int = 3,
                seed: int = 0, row_id: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all ``docs``; returns (documents, pieces).

    ``docs`` needs ``doc_id`` (bigint), ``text`` and ``source``.  Both results
    name rows by ``row_id``, a unique bigint that the caller can give.
    ``documents`` has ``row_id``, ``doc_id``, ``size`` (its words), ``source_size`` and
    ``target`` (words its source has, and is to give).  ``pieces`` says what
    the mix takes in which order: ``slot``, ``row_id``, ``doc_id``, ``epoch`` (0 for the
    first time the source is read), ``first_word`` (from 0) and ``words``.

    A source gives its target in whole words, at least one if it has any, and no
    document is taken more than ``most`` times.  The same input, weights and seed give the same
    plan.  A null source is a source; a null or empty text has no words and is
    never taken.  Rows without a ``doc_id`` are documents too, and rows that
    repeat one are separate documents that end up side by side.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work = scratch_dir(spark, "mix")
    key = F.col("doc_id").cast("bigint")
    (docs.select((F.monotonically_increasing_id() if row_id is None else row_id).alias("row_id"),
                 key.alias("doc_id"), F.isnull("source").alias("missing"),
                 F.xxhash64(key, F.when(key.isNull(), F.col("text")), F.lit(seed)).alias("_at"),
                 F.coalesce("source", F.lit("")).alias("name"), word_count(F.col("text")).alias("size"))
     .write.parquet(f"{work}/sized"))
    sized = spark.read.parquet(f"{work}/sized")
    rows, words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    source_targets(sized, list(weights), most).coalesce(1).write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")

    # rounding up costs each source less than a slot, and its target less than a word
    spare = sources.count() + 1
    bits = (max(MIN_SLOTS, -(-words // BLOCK_WORDS), 2 * spare) - 1).bit_length()
    block = (words + spare) / ((1 << bits) - spare)
    sources = source_slots(sources, block)

    ranges = max(1, rows // RANGE_DOCS)
    placed = (sized.filter("size > 0")
              .withColumn("_range", F.pmod(F.shiftright("_at", 20), F.lit(ranges))))
    inside = Window.partitionBy(*_SOURCE, "_range").orderBy("_at", "doc_id", "size", "row_id")
    earlier = Window.partitionBy(*_SOURCE).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*_SOURCE, "_range").agg(F.sum("size").alias("_sum"))
               .select(*_SOURCE, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    stream = (placed.withColumn("_start", F.sum("size").over(inside) - F.col("size"))
              .join(offsets, [*_SOURCE, "_range"]).join(sources, _SOURCE)
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("_start", F.col("_start") + F.col("_offset") + F.col("epoch") * F.col("source_size"))
              .withColumn("_end", F.least(F.col("_start") + F.col("size"), "goal"))
              .filter("_start < _end"))
    # block r holds the words [ceil(r * block), ceil((r + 1) * block)) of the repeated source
    first = F.floor(F.col("_start") / block)
    last = F.floor((F.col("_end") - 1) / block)
    cut = (stream.withColumns({"_first": F.greatest(first - 1, F.lit(0)), "_last": last})
           .withColumn("rank", F.explode(F.sequence("_first", "_last")))
           .withColumn("_a", F.greatest("_start", F.ceil(F.col("rank") * F.lit(block))))
           .withColumn("_b", F.least("_end", F.ceil((F.col("rank") + 1) * F.lit(block))))
           .filter("_a < _b")
           .select(*_SOURCE, "rank", "row_id", "doc_id", "epoch", (F.col("_a") - F.col("_start")).alias("first_word"),
                   (F.col("_b") - F.col("_a")).alias("words")))
    cells = (sources.filter("low < high")
             .withColumn("point", F.explode(F.sequence(F.col("low"), F.col("high") - 1, F.lit(CELL))))
             .select(*_SOURCE, "low", "high", "point").repartition("point"))
    ranked = cells.mapInPandas(_schedule(bits), "missing boolean, name string, slot bigint, rank bigint")
    # both sides grow with the corpus, but Spark takes the schedule for as small as its cells
    pieces = (ranked.hint("merge").join(cut, [*_SOURCE, "rank"])
              .select("slot", "row_id", "doc_id", "epoch", "first_word", "words"))
    documents = sized.join(sources, _SOURCE).select("row_id", "doc_id", "size", "source_size", "target")
    return documents, pieces


def mixed_documents(docs: DataFrame, **plan) -> DataFrame:
    """The texts of the mix, with the columns of ``docs``.

    A document that is read more than once has one row per reading.  Where a
    source stops inside a document, the text is the words taken, joined by one
    space.
    """
    rows = numbered_rows(docs)
    _, pieces = mix_sources(rows.select("row_id", "row.doc_id", "row.text", "row.source"),
                            row_id=F.col("row_id"), **plan)
    taken = (pieces.groupBy("row_id", "epoch")
             .agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words")))
    joined = rows.join(taken, "row_id")
    text = F.col("row.text")
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    part = F.concat_ws(" ", F.slice(words, F.col("first_word").cast("int") + 1, F.col("words").cast("int")))
    text = F.when(F.col("words") < word_count(text), part).otherwise(text)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
