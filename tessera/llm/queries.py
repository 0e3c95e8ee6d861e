"""Corpus jobs over a folder of tables: one function per job, taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import decode_ids, encode_texts
from tessera.llm.exact_search import top_products
from tessera.llm.language import fit_languages, identify_languages
from tessera.llm.lexical import rank_documents
from tessera.llm.mixing import mix_sources
from tessera.llm.near_copies import near_copies
from tessera.llm.near_search import nearest_vectors
from tessera.llm.packing import pack_documents
from tessera.llm.repeats import remove_repeats
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.llm.urls import judge_urls

#: Score from which a document counts as toxic.
TOXIC = 0.3
#: Host, start of the path, and what the rule says about URLs that fit.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(parts: int) -> Column:
    """Fold of a document by the checksum of its id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that start earlier are cut out."""
    kept = remove_repeats(read(spark, folder, "documents"))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and what its source is to give."""
    documents, pieces = mix_sources(read(spark, folder, "documents"))
    taken = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return (documents.join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels to learn from; the third fold is held out."""
    return read(spark, folder, "labels").filter(_fold(4) != 2).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out fold."""
    docs = read(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, folder)))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def packed_bins(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read(spark, folder, "documents"))


def top_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th vector by inner product of components in 256ths."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = read(spark, folder, "embeddings").filter(usable).select(F.col("vec_id").alias("id"), parts.alias("vector"))
    found = top_products(vectors, vectors.filter("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every 20th one."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors, vectors.filter("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt without the held-out fold."""
    docs = read(spark, folder, "documents")
    known = identify_languages(docs, fit_languages(docs.filter(_fold(5) != 0)))
    return known.select("doc_id", (_fold(5) == 0).alias("held_out"), "language.lang_pred", "language.score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL by rules, and by learnt path templates where none fits."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens, and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents closest to each benchmark item by the terms they share."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10)
