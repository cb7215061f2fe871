"""Queries of the training-data operators over a folder of tables."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import (bpe, exact_dedup, masked_lm, packing, pivot_search, quality, resampling, simhash, substrings, toxicity, training,
                           vector_codes, vector_dedup, warc)
from sentiflow.session import work_dir
from sentiflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document's labels serve only to measure the classifiers."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~held_out())
    return quality.fit_quality(*training.labelled_sample(docs, labels, "quality"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out())
    return toxicity.fit_toxicity(*training.labelled_sample(docs, labels, "toxic"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: fingerprint and group of each."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that the corpus repeats."""
    docs = substrings.remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json"), with_ids=False)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    coded = bpe.encode_and_decode(read_table(spark, folder, "documents", ["doc_id", "text"]), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the text of each document is to a language model of all documents."""
    return masked_lm.pseudo_likelihood(read_table(spark, folder, "documents", ["doc_id", "text"]))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding"]).where(pivot_search.is_complete("embedding"))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return pivot_search.top_products(whole.where("vec_id % 20 = 0"), whole, k=20)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that are nearly the same, and the one of each that stays."""
    return vector_dedup.vector_groups(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each document's quality; 1 is predicted from 0.3 on."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = quality.score_texts(docs, quality_model(spark, docs, folder), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each document's toxicity; 1 is predicted from 0.5 on."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = quality.score_texts(docs, toxicity_model(spark, docs, folder), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, find each in the index, and read it back."""
    pages, archive = read_table(spark, folder, "pages", ["page_id", "url", "html"]), work_dir(spark, "archives")
    index = warc.CaptureIndex(warc.write_archives(pages, archive))
    key = F.pandas_udf(lambda urls, ids: urls.combine(ids.astype("Int64"), lambda u, i: warc.reversed_key(u, None if i is pd.NA else int(i))), "string")
    found = warc.read_captures(index.find(pages.select(key("url", "page_id").alias("key"))), archive)
    length, digest = F.octet_length("payload").cast("bigint"), F.sha2("payload", 256)
    stored = F.col("record_type") == "response"  # measured on what was read; a revisit has only its header
    return found.select("page_id", F.when(stored, length).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                        F.when(stored, digest).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def sample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much they resemble the benchmark."""
    docs, target = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["text"])
    return resampling.resample(docs, target)


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of every vector, its error, and the error summed over its label."""
    codes, books = vector_codes.compress(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))
    codes = codes.checkpoint()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a digest of every text without white space."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    digests = docs.select("doc_id", F.sha2(exact_dedup.without_space("text"), 256).alias("text_sha256"))
    return exact_dedup.copy_groups(docs).join(digests, "doc_id")


EXACT_COPIES_SQL = """
with bare as (
    select doc_id, length(coalesce(text, '')) as characters,
           sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) as text_sha256
    from documents),
kept as (
    select *, first_value(doc_id) over (partition by text_sha256 order by characters desc, doc_id) as keep_id,
           count(*) over (partition by text_sha256) as group_size
    from bare)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, text_sha256 from kept
"""
