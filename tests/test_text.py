from pyspark.sql import functions as F

from sentiflow.functions import text as T

# Cleaning examples: input, expected output of the full chain.
CLEANING = [
    ("@sam Great day!", "Great day "),
    ("@sam_lee hi", " lee hi"),
    ("see http://t.co/ab1 now", "see  now"),
    ("http://a.io/x-y?q=1 ok", " y q 1 ok"),
    ("HTTP://A.IO", "HTTP   A IO"),
    ("don't #stop", "don t  stop"),
    ("me@mail.com", "me com"),
    ("A &amp; B", "A  amp  B"),
    ("café", "caf "),
    ("a😀b", "a b"),
    ("a\tb\nc", "a b c"),
    ("\thi ", " hi"),
    ("@only", ""),
    ("!!!", "   "),
]


def test_clean_chain(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEANING)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", T.clean_text("s").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEANING))] == [e for _, e in CLEANING]


def test_single_steps(spark):
    df = spark.createDataFrame([("@sam_lee hi me@mail.com",), ("  x  ",), ("http://a.io/x-y?q=1 ok",),
                                ("e\u0301\r\n\t\U0001F600\u00e9",), (None,)], "s string")
    rows = df.select(T.strip_mentions("s").alias("m"), T.trim_spaces("s").alias("t"),
                     T.strip_urls("s").alias("u"), T.blank_non_alnum("s").alias("b"),
                     T.strip_non_word("s").alias("w")).collect()
    assert rows[0].m == "_lee hi me.com"
    assert rows[1].t == "x "
    assert rows[2].u == "-y?q=1 ok"
    # e + combining accent gives two spaces' worth (e kept), CR LF two, tab one, emoji one, é one
    assert rows[3].b == "e" + " " * 6
    assert rows[3].w == "e\r\n\t"
    assert rows[4].m is None and rows[4].b is None


def test_tokenize_like_ml_tokenizer(spark):
    df = spark.createDataFrame([("Good  Day ",), (" a b",), ("",), ("   ",)], "s string")
    rows = df.select(T.tokenize("s", keep_empty=True).alias("k"), T.tokenize("s").alias("d")).collect()
    assert [r.k for r in rows] == [["good", "", "day"], ["", "a", "b"], [""], []]
    assert [r.d for r in rows] == [["good", "day"], ["a", "b"], [], []]


def test_cleaned_text_is_ascii_alnum(spark, sf001):
    tw = spark.read.parquet(f"{sf001}/tweets.parquet")
    bad = tw.select(T.clean_text("tweet").alias("c")).where(~F.col("c").rlike("^[A-Za-z0-9 ]*$"))
    assert bad.count() == 0
