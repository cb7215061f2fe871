"""Hashed term counts, document frequencies and TF-IDF in long form.

Long form is one row per (document, bucket) with the count or weight, which
lets models be merged, checked in SQL and joined without building 65,536-wide
vectors.  Counting happens inside each row (sort the row's buckets and take
run lengths), so the feature table comes out of a single narrow stage with
no shuffle.  Document frequencies then aggregate at most 65,536 keys per
partition before the shuffle, and weight tables are bounded by the feature
width, which is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import text as T
from sentiflow.functions.hashing import FEATURE_WIDTH, md5_buckets

MIN_DOC_FREQ = 5


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def bucket_counts(buckets: Column) -> Column:
    """``array<int>`` of buckets to ``array<struct<feature, count>>``, one entry per distinct bucket."""
    def runs(s: Column) -> Column:
        n = F.size(s)
        ends = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                        lambda i: (i == n) | (F.try_element_at(s, i) != F.try_element_at(s, i + 1)))
        ends = F.when(n > 0, ends).otherwise(F.array().cast("array<int>"))
        return _let(ends, lambda e: F.transform(e, lambda end, k: F.struct(
            F.element_at(s, end).alias("feature"),
            (end - F.when(k == 0, F.lit(0)).otherwise(F.element_at(e, k))).cast("bigint").alias("count"))))
    return _let(F.array_sort(buckets), runs)


def hashed_counts(df: DataFrame, id_cols: list[str], buckets: Column) -> DataFrame:
    """Long-form counts ``(*id_cols, feature, count)``; rows without tokens give no rows."""
    entries = df.select(*id_cols, F.explode(bucket_counts(buckets)).alias("_e"))
    return entries.select(*id_cols, F.col("_e.feature").alias("feature"), F.col("_e.count").alias("count"))


def ml_tokens(text: Column | str) -> Column:
    """Tokens of the ML pipeline: cleaned text, Spark ML ``Tokenizer`` split (empty tokens kept)."""
    return T.tokenize(T.clean_text(text), keep_empty=True)


def model_tokens(text: Column | str) -> Column:
    """Tokens of the saved-model layout: cleaned text split on white space, empty tokens dropped."""
    return T.tokenize(T.clean_text(text), keep_empty=False)


def term_vectors(df: DataFrame, text: str, output: str, width: int = FEATURE_WIDTH) -> DataFrame:
    """Add Spark ML's ``HashingTF`` counts of the cleaned text, as ``struct<indices, values>``; rows without a text go."""
    tokens = df.where(F.col(text).isNotNull()).withColumn("_tokens", ml_tokens(text))
    counted = HashingTF(numFeatures=width, inputCol="_tokens", outputCol="_vector").transform(tokens)
    vector = F.unwrap_udt("_vector")
    return counted.withColumn(output, F.struct(vector["indices"].alias("indices"), vector["values"].alias("values"))).drop("_tokens", "_vector")


def murmur_term_counts(df: DataFrame, id_cols: list[str], text: str,
                       width: int = FEATURE_WIDTH) -> DataFrame:
    """The same counts in long form, ``(*id_cols, feature, count)``."""
    entries = (term_vectors(df.select(*id_cols, F.col(text).alias("_text")), "_text", "_terms", width)
               .select(*id_cols, F.explode(F.arrays_zip("_terms.indices", "_terms.values")).alias("_e")))
    return entries.select(*id_cols, F.col("_e.indices").alias("feature"), F.col("_e.values").cast("bigint").alias("count"))


def md5_term_counts(df: DataFrame, id_cols: list[str], text: str, width: int = FEATURE_WIDTH) -> DataFrame:
    """Saved-model term counts of the cleaned text (MD5 buckets), in long form."""
    counts = hashed_counts(df, id_cols, md5_buckets(model_tokens(text), width))
    return counts.withColumn("feature", F.col("feature").cast("bigint"))


def md5_term_vectors(df: DataFrame, columns: list[str], text: str, width: int = FEATURE_WIDTH) -> DataFrame:
    """The same counts with one row per row of ``df``: ``(*columns, indices, values)``."""
    bags = df.select(*columns, bucket_counts(md5_buckets(model_tokens(text), width)).alias("_bag"))
    return bags.select(*columns, F.col("_bag.feature").alias("indices"), F.col("_bag.count").alias("values"))


def buckets_by_row(counts: DataFrame, rows: DataFrame, id_col: str = "row_no") -> DataFrame:
    """Give each row its long-form counts as ``indices`` and ``values``, which are empty for a row without any."""
    bags = counts.groupBy(id_col).agg(F.collect_list("feature").alias("indices"), F.collect_list("count").alias("values"))
    return rows.join(bags, id_col, "left").select(*rows.columns, *(F.coalesce(c, F.array().cast(bags.schema[c].dataType)).alias(c) for c in ("indices", "values")))


def md5_term_buckets(df: DataFrame, columns: list[str], text: str, width: int = FEATURE_WIDTH) -> DataFrame:
    """The bucket of every token as ``(*columns, indices)``, for sums over rows, which count repeats by themselves."""
    return df.select(*columns, md5_buckets(model_tokens(text), width).alias("indices"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Rows holding each bucket at least once (counts has one row per row and bucket)."""
    return counts.groupBy("feature").agg(F.count(F.lit(1)).alias("df"))


def idf_weights(counts: DataFrame, n_docs: Column, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``ln((m + 1) / (df + 1))`` per bucket seen, 0 below the minimum document frequency.

    ``n_docs`` is the number of training rows ``m``, including rows without
    tokens; pass it as a scalar-subquery column.
    """
    return weigh(document_frequency(counts), n_docs, min_doc_freq)


def weigh(freq: DataFrame, n_docs: Column, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``idf_weights`` from document frequencies (``feature``, ``df``) already counted."""
    weight = F.when(F.col("df") >= min_doc_freq,
                    F.log((n_docs + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return freq.select(F.col("feature"), F.col("df").cast("bigint"), weight.alias("weight"))


def tfidf(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """``count * weight`` per (row, bucket); buckets unseen in training weigh 0.

    The weight table has at most one row per bucket of the feature width, so
    it is broadcast.
    """
    w = F.broadcast(weights.select("feature", "weight"))
    joined = counts.join(w, "feature", "left")
    return joined.withColumn("value", F.col("count") * F.coalesce(F.col("weight"), F.lit(0.0))).drop(
        "weight")


def squared_norms(counts: DataFrame, id_cols: list[str], value: str = "count") -> DataFrame:
    return counts.groupBy(*id_cols).agg(F.sum(F.col(value) * F.col(value)).alias("norm2"))
