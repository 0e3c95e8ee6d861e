"""Toxicity by class-conditional Kneser-Ney character models.

Texts are read as a stream of 32 symbols: letters without case, digits and one
separator.  Letters beyond ASCII take one of the 31 by their code point, so an
alphabet of about thirty letters keeps them apart.  Two 4-gram models, one of toxic
and one of ordinary texts, give each symbol a log-likelihood ratio.  Both back
off to the same lower-order counts, taken from the whole corpus, so an
expression that is merely rare says little either way.

Insults are local: a text is judged by its most toxic stretch and by its mean,
both per symbol, so that length does not matter.  A logistic curve turns the
two into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import buffer, slices

ORDER, BITS = 4, 5
GRAMS = 1 << (ORDER * BITS)
DISCOUNT = 0.75
#: Symbols of the stretch whose mean ratio counts.
STRETCH = 10
#: Labelled texts per class that the logistic curve is fitted on.
CALIBRATION = 4000


def _symbols() -> np.ndarray:
    """Symbol of each ASCII byte: 1-26 letters, 27 digits, 0 separator.  255: part of a longer character."""
    out = np.zeros(256, np.uint8)
    for k in range(26):
        out[ord("a") + k] = out[ord("A") + k] = k + 1
    out[ord("0"):ord("9") + 1] = 27
    out[0x80:] = 255
    return out


SYMBOLS = _symbols()


def grams(column) -> tuple[np.ndarray, np.ndarray]:
    """(the symbol 4-gram that ends at each symbol, first 4-gram of each row and the total).

    Every row starts with separators, and runs of separators count as one.
    """
    data, offsets = buffer(column)
    stream = SYMBOLS[data]
    # a longer character counts once, at its last byte, by the last 12 bits of its code point
    last = np.flatnonzero((data >= 0x80) & (data < 0xC0) & (np.append(data[1:], 0) & 0xC0 != 0x80))
    stream[last] = 1 + ((data[last - 1].astype(np.int32) & 0x3F) << 6 | data[last] & 0x3F) % 31
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    keep = stream != 255
    before = np.concatenate([np.zeros(1, np.uint8), stream[:-1]])[:len(stream)]
    keep &= (stream != 0) | ((before != 0) & ~starts[:-1])
    at = np.concatenate([[0], np.cumsum(keep)])
    first = at[offsets]
    stream = stream[keep].astype(np.int32)
    place = np.arange(len(stream)) - np.repeat(first[:-1], np.diff(first))
    out = stream.copy()
    for k in range(1, ORDER):
        out[k:] |= np.where(place[k:] >= k, stream[:-k], 0) << (BITS * k)
    return out, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of 4-grams per kind of text (0: unlabelled, then one per class and half)."""
    total = np.zeros((5, GRAMS), np.int64)
    for batch in slices(batches, "text"):
        found, first = grams(batch.column("text"))
        kind = np.repeat(batch.column("kind").to_numpy(), np.diff(first))
        for k in np.unique(kind):
            total[k] += np.bincount(found[kind == k], minlength=GRAMS)
    kind, gram = np.nonzero(total)
    for at in range(0, len(kind), 1 << 16):
        k, g = kind[at:at + (1 << 16)], gram[at:at + (1 << 16)]
        yield pa.record_batch({"kind": pa.array(k.astype(np.int32)), "gram": pa.array(g.astype(np.int32)),
                               "n": pa.array(total[k, g])})


def log_ratios(toxic: np.ndarray, ordinary: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every 4-gram's last symbol, given the three before it."""
    lower = np.full(1, 1 / (1 << BITS))
    held = everything > 0
    for order in range(1, ORDER):
        # continuation counts: in how many left contexts an n-gram occurs
        seen = held.reshape(-1, 1 << (BITS * (order + 1))).any(axis=0)
        lower = _smoothed(seen.reshape(1 << BITS, -1).sum(axis=0), lower)
    return np.log(_smoothed(toxic, lower) / _smoothed(ordinary, lower)).astype(np.float32)


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probabilities of an order, from those of the order below."""
    counts = counts.reshape(-1, 1 << BITS).astype(np.float64)
    lower = np.broadcast_to(lower.reshape(-1, 1 << BITS) if lower.size > 1 else lower.reshape(1, 1),
                            (lower.size >> BITS or 1, 1 << BITS))
    lower = np.tile(lower, (len(counts) // len(lower), 1))
    total = counts.sum(axis=1, keepdims=True)
    left = DISCOUNT * (counts > 0).sum(axis=1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = (np.maximum(counts - DISCOUNT, 0) + left * lower) / total
    return np.where(total > 0, out, lower).ravel()


def features(column, ratios: np.ndarray) -> np.ndarray:
    """Per row: the highest mean ratio of a stretch, and the mean of the whole text."""
    found, first = grams(column)
    total = np.concatenate([[0.0], np.cumsum(ratios[found], dtype=np.float64)])
    counts = np.diff(first)
    out = np.zeros((len(counts), 2))
    full = counts > 0
    out[full, 1] = (total[first[1:]] - total[first[:-1]])[full] / counts[full]
    ends = np.arange(1, len(found) + 1)
    begins = np.maximum(ends - STRETCH, np.repeat(first[:-1], counts))
    if len(found):
        out[full, 0] = np.maximum.reduceat((total[ends] - total[begins]) / STRETCH, first[:-1][full])
    return out


def _curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (and a last constant) of a logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return w


class ToxicityModel:
    """Log ratios of all 4-grams and the weights of the curve; a few megabytes at any corpus size."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray):
        self.ratios, self.weights = ratios, weights

    def scores(self, column) -> np.ndarray:
        x = features(column, self.ratios) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all texts of ``docs`` and from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Counts cover every document.  Labelled texts are counted in two halves, and
    the curve is fitted on at most CALIBRATION texts per class, each scored by
    the half that it is not in.  Null texts and labels count as absent.  With
    one class only, every score is that class's share.
    """
    spark = docs.sparkSession
    known = (labels.filter("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")))
    texts = docs.filter("text is not null").select("doc_id", "text")
    kind = F.coalesce(1 + 2 * F.col("toxic") + F.col("half"), F.lit(0)).cast("int")
    # labels grow with the corpus, so they are never broadcast, however few they are now
    counted = (texts.join(known.hint("merge"), "doc_id", "left").select(kind.alias("kind"), "text")
               .mapInArrow(_count, "kind int, gram int, n bigint")
               .groupBy("kind", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((5, GRAMS))
    counts[counted["kind"], counted["gram"]] = counted["n"]
    everything = counts.sum(axis=0)
    halves = [log_ratios(counts[4 - h], counts[2 - h], everything) for h in (0, 1)]

    sample = None
    for toxic in (0, 1):
        part = known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id", F.lit(1))).limit(CALIBRATION)
        sample = part if sample is None else sample.unionByName(part)
    shared = spark.sparkContext.broadcast(np.stack(halves))

    def cross(batches):
        for batch in slices(batches, "text"):
            half = batch.column("half").to_numpy()
            x = np.where(half[:, None] == 0, *(features(batch.column("text"), r) for r in shared.value))
            yield pa.record_batch({"toxic": batch.column("toxic"), "top": x[:, 0], "mean": x[:, 1]})

    # the sample has a proven bound of 2 * CALIBRATION ids
    seen = (texts.join(F.broadcast(sample), "doc_id")
            .mapInArrow(cross, "toxic int, top double, mean double").toPandas())
    weights = np.zeros(3)
    rates = known.agg(F.avg("toxic")).first()[0]
    if seen["toxic"].nunique() == 2:
        weights = _curve(seen[["top", "mean"]].to_numpy(), seen["toxic"].to_numpy())
        # undo the balance of the sample: the curve gives odds at the classes' true shares
        drawn = seen["toxic"].mean()
        weights[-1] += np.log(rates / (1 - rates)) - np.log(drawn / (1 - drawn))
    elif len(seen):
        weights[-1] = 30.0 if seen["toxic"].iloc[0] else -30.0
    return ToxicityModel(log_ratios(counts[3] + counts[4], counts[1] + counts[2], everything), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``; a null or empty text scores as bland.

    Only ``text`` is read.  An input column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        parts = [shared.value.scores(part.column("text")) for part in slices([batch], "text")]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("toxicity", score("text"))
