"""Language identification in two steps: the language family, then the language.

Texts are described by how often each hashed run of three bytes occurs.  One
linear support vector machine per family tells it from all others.  Within the
family that wins, one machine per pair of languages votes.  All machines are
fitted on a bounded sample; predictions read whole texts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import buffer, slices

#: Families of closely related languages; a language not listed is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
FEATURES = 1 << 12
#: Most documents that the machines are fitted on, equally many per language.
SAMPLE = 4000
UNKNOWN = "und"
#: Shares of trigrams are small; machines see them times this.
_SCALE = 100.0


def family(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def _trigrams(column) -> tuple[np.ndarray, np.ndarray]:
    """(feature of the three bytes up to each byte, offsets of the rows); A-Z count as a-z.

    Every row is read as if two spaces came before it.
    """
    data, offsets = buffer(column)
    low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint32)
    before = np.concatenate([np.full(2, 32, np.uint32), low])
    first, second = before[:-2].copy(), before[1:-1].copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    second[starts] = first[starts] = 32
    first[offsets[:-1][np.diff(offsets) > 1] + 1] = 32
    code = (first << np.uint32(16) | second << np.uint32(8) | low) * np.uint32(0x9E3779B1)
    return code >> np.uint32(20), offsets


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) by dual coordinate descent."""
    rng, w, alpha = np.random.default_rng(0), np.zeros(x.shape[1]), np.zeros(len(x))
    norm = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            slope = y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - slope / norm[i])
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


class LanguageModel:
    """Machines for families and for pairs of languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        self.langs = sorted(set(langs))
        self.families = sorted({family(lang) for lang in self.langs})
        of = np.array([family(lang) for lang in langs])
        self.pairs = [p for p in combinations(self.langs, 2) if family(p[0]) == family(p[1])]
        machines = [fit_machine(x, np.where(of == f, 1.0, -1.0)) for f in self.families]
        for a, b in self.pairs:
            rows = (langs == a) | (langs == b)
            machines.append(fit_machine(x[rows], np.where(langs[rows] == a, 1.0, -1.0)))
        self.weights = np.array(machines).astype(np.float32).reshape(-1, FEATURES)

    def predict(self, column) -> tuple[np.ndarray, np.ndarray]:
        """(language, confidence) of each text."""
        code, offsets = _trigrams(column)
        size, n = np.diff(offsets), len(offsets) - 1
        margins = np.zeros((len(self.weights), n))
        full = size > 0
        for k, w in enumerate(self.weights):
            if len(code):
                margins[k, full] = np.add.reduceat(w[code], offsets[:-1][full], dtype=np.float64) / size[full]
        sure = 1 / (1 + np.exp(-np.clip(4 * _SCALE * margins, -30, 30)))
        best = margins[:len(self.families)].argmax(axis=0)
        votes, least = np.zeros((len(self.langs), n)), np.ones((len(self.langs), n))
        for (a, b), p in zip(self.pairs, sure[len(self.families):]):
            for lang, q in ((a, p), (b, 1 - p)):
                k = self.langs.index(lang)
                votes[k] += (q > 0.5) + q / len(self.langs)
                least[k] = np.minimum(least[k], q)
        outside = np.array([self.families.index(family(lang)) for lang in self.langs])[:, None] != best
        winner = np.where(outside, -1, votes).argmax(axis=0)
        score = sure[best, np.arange(n)] * least[winner, np.arange(n)]
        return np.array(self.langs, object)[winner], score


def _shares(batches):
    for batch in slices(batches, "text", 1 << 20):
        code, offsets = _trigrams(batch.column("text"))
        rows = [(np.bincount(code[a:b], minlength=FEATURES) / max(1, b - a)).astype(np.float32)
                for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.record_batch({"lang": batch.column("lang"),
                               "shares": pa.array([r.tobytes() for r in rows], pa.binary())})


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null are left out.

    The sample has at most SAMPLE different texts, drawn by a hash and equally
    many per language (one at least).  Returns None if there is no labelled text.
    """
    known = docs.filter("lang is not null and length(text) > 0").select("text", "lang")
    texts = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    counts = {r["lang"]: r["texts"] for r in texts.collect()}
    if not counts:
        return None
    most = max(1, SAMPLE // len(counts))
    # draw twice as many as needed, then cut to the exact number
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, 2 * most / n)])[F.col("lang")]
    place = F.xxhash64("text")
    drawn = known.filter(F.pmod(place, F.lit(1 << 40)) < share * (1 << 40)).distinct()
    first = Window.partitionBy("lang").orderBy(place, "text")
    drawn = drawn.withColumn("_place", F.row_number().over(first)).filter(F.col("_place") <= most)
    rows = drawn.select("text", "lang").mapInArrow(_shares, "lang string, shares binary").toPandas()
    rows = rows.sort_values(["lang", "shares"])
    langs, shares = rows["lang"].to_numpy(), b"".join(rows.pop("shares"))
    return LanguageModel(np.frombuffer(shares, np.float32).reshape(-1, FEATURES) * np.float32(_SCALE), langs)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``language``, a struct of ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A null text or one without letters is ``und`` with score 0, and so is
    everything without a model.  An input column named ``language`` is replaced.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        parts = [shared.value.predict(p.column("text")) for p in slices([batch], "text")]
        langs, scores = zip(*parts) if parts else ([[]], [[]])
        return pd.DataFrame({"lang_pred": np.concatenate(langs), "score": np.concatenate(scores)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(letters, predict("text")).otherwise(unknown))
