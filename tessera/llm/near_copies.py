"""Join of documents whose word n-grams overlap, by MinHash with Bayesian pruning.

1. Documents with the same set of n-grams form one class at once.
2. Bands of MinHash values bring candidates together.  Inside a band's group,
   pairs are compared a few MinHash values at a time.  A pair is dropped as
   soon as the posterior probability that its similarity reaches the
   threshold falls below a tolerance.  What survives links documents into
   clusters.
3. Every pair of a cluster is verified exactly from the n-grams themselves.

Groups are cut into blocks of bounded size and blocks meet in pairs, so no
task holds a whole group.  Tasks return counts and spanning links, never all
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices, spans, window_hashes, window_rows, word_hashes
from tessera.operators.graph import component_roots
from tessera.session import scratch_dir

#: Words per n-gram, and the similarity that makes two documents copies.
SHINGLE = 5
THRESHOLD = 0.8
#: A pair at the threshold misses all bands with probability (1 - 0.8**5)**36, below 1e-6.
BANDS, BAND_ROWS = 36, 5
#: MinHash values compared per step, and the posterior below which a pair is dropped.
STEP = 20
TOLERANCE = 1e-6
#: Documents of one group that a task compares with as many others.
BLOCK = 512

_PAIRS = 1 << 18
_SIGNED = "doc_id bigint, set_a bigint, set_b bigint, signature binary"


def _shingles(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct n-gram hashes row after row, first of each row and the total).

    A text with fewer words than ``size`` has its whole word sequence as one n-gram.
    """
    data, starts, ends, first = spans(column)
    words = word_hashes(data, starts, ends)
    at, row = window_rows(first, size)
    hashes = window_hashes(words, size)[at]
    counts = np.diff(first)
    for short in range(1, size):
        few = np.flatnonzero(counts == short)
        if len(few):
            whole = mix(window_hashes(words, short)[first[:-1][few]] + np.uint64(short))
            hashes, row = np.concatenate([hashes, whole]), np.concatenate([row, few])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(row) != 0)
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _signatures(size: int):
    """Arrow function: identity of each n-gram set and its MinHash values (16 bits each)."""
    rng = np.random.default_rng(11)
    by = (rng.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * 2 + 1).astype(np.uint32)
    plus = rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, first = _shingles(batch.column("text"), size)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            small = (grams >> np.uint64(32)).astype(np.uint32)
            low = np.full((len(full), len(by)), 0xFFFFFFFF, np.uint32)
            for k, row in enumerate(full):
                for at in range(first[row], first[row + 1], 1 << 12):
                    part = small[at:min(at + (1 << 12), first[row + 1])]
                    values = by[:, None] * part[None, :]
                    values += plus[:, None]
                    np.minimum(low[k], values.min(axis=1), out=low[k])
            # the high half of a minimum is mostly zero: mix before keeping 16 bits
            low = (low * np.uint32(0x9E3779B1)) >> np.uint32(16)
            ids = [np.add.reduceat(mix(grams + np.uint64(k)), first[:-1][full]).view(np.int64)
                   for k in (1, 2)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(full)),
                "set_a": pa.array(ids[0]), "set_b": pa.array(ids[1]),
                "signature": pa.array([r.tobytes() for r in low.astype(np.uint16)], pa.binary())})

    return sign


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After each STEP values, the fewest matches with which a pair stays a candidate.

    With a uniform prior, m matches in n values leave the similarity with a
    Beta(m + 1, n - m + 1) distribution.  Its tail above the threshold equals
    the chance of at most m successes in n + 1 trials at the threshold.
    """
    out = []
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _blocks(members: DataFrame, group: Column, size: Column) -> DataFrame:
    """Deal members of large groups into blocks; one copy per pair of blocks they take part in.

    Adds ``group``, ``block``, ``i`` and ``j`` (i <= j); a group of up to BLOCK
    members is the single pair (0, 0).
    """
    many = F.ceil(size / F.lit(BLOCK)).cast("int")
    block = F.pmod(F.xxhash64("doc_id", F.lit(5)), many).cast("int")
    other = F.explode(F.sequence(F.lit(0), many - 1))
    return (members.withColumns({"group": group, "block": block}).withColumn("_other", other)
            .withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
            .drop("_other"))


def _pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within consecutive groups of the given sizes, in bounded portions."""
    firsts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 1]):
        first = firsts[sizes == size]
        a, b = np.triu_indices(size, 1)
        groups = max(1, _PAIRS // len(a))
        for at in range(0, len(first), groups):
            base = first[at:at + groups, None]
            yield (base + a).ravel(), (base + b).ravel()


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of n nodes over the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``keys`` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            if held:
                change[0] |= values[0] != held[-1].column(key)[-1].as_py()
        cuts = np.flatnonzero(change)
        if len(cuts):
            ready = [*held, batch.slice(0, cuts[-1])]
            if sum(b.num_rows for b in ready):
                yield pa.Table.from_batches(ready)
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _group_sizes(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, bool)
    change[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.diff(np.append(np.flatnonzero(change), table.num_rows))


def _likely_links(threshold: float, tolerance: float):
    """Arrow function: spanning links of the pairs that pass the Bayesian comparison."""
    fewest = fewest_matches(threshold, tolerance)
    keys = ["group", "i", "j"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_groups(batches, keys):
            ids = table.column("doc_id").to_numpy()
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16)
            values = values.reshape(len(ids), -1)
            found = []
            for a, b in _pairs(_group_sizes(table, keys)):
                matches = np.zeros(len(a), np.int32)
                for step, least in enumerate(fewest):
                    part = slice(step * STEP, (step + 1) * STEP)
                    matches += (values[a, part] == values[b, part]).sum(axis=1, dtype=np.int32)
                    stay = matches >= least
                    a, b, matches = a[stay], b[stay], matches[stay]
                if len(a):
                    root = _roots(len(ids), a, b)
                    node = np.flatnonzero(root != np.arange(len(ids)))
                    found.append((node, root[node]))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pa.record_batch({"a": pa.array(ids[a]), "b": pa.array(ids[b])})

    return link


def _verified(size: int, threshold: float):
    """Arrow function: per document of a block pair its exact links, and what they join it to."""

    def verify(key, table):
        _, once = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        ids, block = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        copies = table.column("copies").to_numpy()
        grams, first = _shingles(table.column("text"), size)
        counts = np.diff(first)
        row = np.repeat(np.arange(len(ids)), counts)
        names, gram, held = np.unique(grams, return_inverse=True, return_counts=True)
        shared = held > 1
        column = np.cumsum(shared) - 1
        row, gram = row[shared[gram]], column[gram[shared[gram]]]
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        width = 4096
        for at in range(0, int(shared.sum()), width):
            lo, hi = np.searchsorted(gram, [at, at + width])
            part = np.zeros((len(ids), min(width, int(shared.sum()) - at)), np.float32)
            part[row[lo:hi], gram[lo:hi] - at] = 1
            both += part @ part.T
        union = counts[:, None] + counts[None, :] - both
        linked = both >= threshold * union - 1e-9
        np.fill_diagonal(linked, False)
        if key[1].as_py() != key[2].as_py():
            linked &= block[:, None] != block[None, :]
        root = _roots(len(ids), *np.nonzero(np.triu(linked)))
        return pa.table({"doc_id": pa.array(ids), "root": pa.array(ids[root]),
                         "links": pa.array(linked @ copies, pa.int64())})

    return verify


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE,
                tolerance: float = TOLERANCE) -> DataFrame:
    """Class and number of near copies of every document.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``.  Two documents are
    linked when the Jaccard similarity of their sets of ``size``-word n-grams
    is at least ``threshold``.  Returns ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` that links lead to) and ``links`` (other documents linked to
    this one directly).

    A text with fewer than ``size`` words counts as one n-gram.  A null text or
    one without words is linked to nothing, and so is a row without a
    ``doc_id``.  There is one result row per input row; equal rows count as
    copies of each other.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = scratch_dir(spark, "near-copies")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    (texts.filter("doc_id is not null and text is not null")
     .mapInArrow(_signatures(size), _SIGNED).write.parquet(f"{work}/signed"))
    signed = spark.read.parquet(f"{work}/signed")
    same = ["set_a", "set_b"]
    (signed.groupBy(*same)
     .agg(F.min(F.struct("doc_id", "signature")).alias("least"), F.count(F.lit(1)).alias("copies"))
     .select(*same, "least.*", "copies").write.parquet(f"{work}/sets"))
    sets = spark.read.parquet(f"{work}/sets")

    width = 2 * BAND_ROWS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring("signature", b * width + 1, F.lit(width))))
    members = sets.select("doc_id", F.explode(keys).alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = (_blocks(members.join(shared, "band"), F.col("band"), F.col("n"))
                  .join(sets.select("doc_id", "signature"), "doc_id")
                  .select("group", "i", "j", "doc_id", "signature"))
    likely = (candidates.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
              .mapInArrow(_likely_links(threshold, tolerance), "a bigint, b bigint"))
    clusters = component_roots(likely)

    sized = clusters.join(clusters.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root")
    held = (sized.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "copies"), "doc_id")
            .join(texts, "doc_id"))
    blocks = _blocks(held, F.col("root"), F.col("n"))
    (blocks.select("group", "i", "j", "block", "doc_id", "copies", "text").groupBy("group", "i", "j")
     .applyInArrow(_verified(size, threshold), "doc_id bigint, root bigint, links bigint")
     .write.parquet(f"{work}/verified"))
    verified = spark.read.parquet(f"{work}/verified")
    roots = component_roots(verified.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))

    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (sets.select(*same, "doc_id", "copies").join(links, "doc_id", "left")
               .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select(*same, F.coalesce("root", "doc_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    found = (signed.select("doc_id", *same).join(classes, same)
             .groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("links").alias("links")))
    return (texts.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))
