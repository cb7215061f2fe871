"""Text operators against brute force on small rows, odd ones included."""

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from sentiflow.llm import bpe, masked_lm, packing, quality, simhash, substrings, toxicity, training
from sentiflow.llm.components import connected_components
from sentiflow.llm.words import split_words, text_chunks

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, fingerprint string, n_words int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, shared passages, a long text, a single long word, blanks, nulls, repeated rows."""
    rng = np.random.default_rng(0)
    vocabulary = [f"{a}{b}" for a in "klmnprst" for b in ("a", "E", "io", "ü", "ou.")]

    def text(n):
        return " ".join(rng.choice(vocabulary, n))

    shared, base = text(60), text(200)
    texts = [base, base, base.replace(" ka ", " zz ", 1), base.upper(), text(50) + " " + shared + "\n" + text(40), shared + "  " + text(30),
             text(20000), "x" * 3000, "", " \t\n", None, None, "one", "one two", "a " * 80, "Café   naïve \U0001f600", text(34), text(35)]
    result = [(i, t, f"s{i % 3}" if i % 5 else None, "clash", 1) for i, t in enumerate(texts)]
    return [*result, result[4], (None, "no key at all", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return WORD.findall((text or "").encode())


def brute_fingerprint(text):
    words = words_of(text.translate({c: c + 32 for c in range(65, 91)}) if text else "")
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    while True:
        new = {n: min([root[n], *(root[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == root:
            return root
        root = new


def test_words(rows):
    texts = [r[1] for r in rows]
    words = split_words(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        own = [words.data[s:e].tobytes() for s, e in zip(words.starts[words.first[i]:words.first[i + 1]], words.ends[words.first[i]:])]
        assert own == words_of(text)
    hashes = {}
    for s, e, h in zip(words.starts, words.ends, words.hashes()):
        assert hashes.setdefault(words.data[s:e].tobytes(), h) == h
    assert len(set(hashes.values())) == len(hashes)
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [t for b in text_chunks([batch], size=500) for t in b["text"].to_pylist()] == texts


def test_simhash_groups(docs, rows):
    found = simhash.simhash_groups(docs).collect()
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    assert len(found) == len(rows)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in found)
    classes = smallest_reachable(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {c: min(k for k, p in prints.items() if k is not None and classes[p] == c)
                for c in {classes[p] for k, p in prints.items() if k is not None}}
    assert {r.doc_id: r.component_id for r in found} == {k: smallest.get(classes[p]) for k, p in prints.items()}


def test_near_fingerprints_finds_every_pair(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 5).tolist()
    prints = {b ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 1, 2, 3, 2)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for distance in (1, 2, 3):
        pairs = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), distance).collect()
        close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
        assert {(r.a, r.b) for r in pairs} == close


def test_one_document_of_each_group_stays(docs, rows):
    kept = simhash.keep_one_per_group(docs)
    groups = simhash.simhash_groups(docs).collect()
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({r.doc_id: 1 for r in groups if r.doc_id == r.component_id})


def test_documents_that_share_a_key_are_told_apart(spark):
    a, b, c = ("made up text number one " * 5, "something else that has no copy " * 5, "a third one without a key " * 5)
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (None, c), (None, "unlike all others, it has words of its own"), (None, None), (4, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame([(*r, 0, True) for r in rows], "doc_id bigint, text string, fingerprint int, kept boolean"))
    assert kept.columns == ["doc_id", "text", "fingerprint", "kept"]
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert found == Counter([(1, a), (2, b), (3, c), (None, "unlike all others, it has words of its own"), (4, "")])


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("window", [4, 35])
def test_repeats_are_removed(docs, rows, window, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_TEXT", 20_000)  # several chunks
    found = substrings.remove_repeats(docs, window=window).collect()
    texts = [words_of(r[1]) for r in rows]
    count = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    expected = Counter()
    for row, w in zip(rows, texts):
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        expected[row[0], len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == expected
    assert all(sum(p.stop - p.start for p in r.repeats) == r.n_removed for r in found)


def test_packing(docs, rows, tokenizers_folder):
    from tokenizers import Tokenizer
    file = f"{tokenizers_folder}/byte_bpe_50k.json"
    encoder, pieces = Tokenizer.from_file(file), packing.pack(docs, file, length=256).toPandas()
    ids = {r[0]: np.array([*encoder.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4") for r in rows}
    total = sum(len(ids[r[0]]) for r in rows)
    stream = pieces.sort_values(["sequence_id", "offset"])
    assert (stream.sequence_id * 256 + stream.offset).tolist() == [0, *stream.length.cumsum()[:-1]]
    assert stream.length.sum() == total
    for p in pieces.itertuples():
        own = ids[None if pd.isna(p.doc_id) else int(p.doc_id)]
        part = own[p.start:p.start + p.length].tobytes()
        assert (p.ids, p.ids_crc32, p.doc_tokens) == (part, zlib.crc32(part), len(own))
    covered = pieces.groupby("doc_id", dropna=False)["length"].sum()
    assert all(n == len(ids[None if pd.isna(k) else int(k)]) * (2 if k == 4 else 1) for k, n in covered.items())


def test_every_sequence_has_the_mixture():
    schedule = packing.Schedule([60_000, 30_000, 10_000], [None] * 3, 1000, 100)
    share = np.diff(schedule.served(np.arange(0, 101, 10)), axis=0) / 10_000
    assert np.abs(share - [0.6, 0.3, 0.1]).max() <= 0.011
    places = np.sort(np.concatenate([schedule.place(q, np.arange(t // 100)) for q, t in enumerate(schedule.totals)]))
    assert places.tolist() == list(range(0, 100_000, 100))


def test_shares_of_many_sources():
    totals = [300 * (1 + i % 7) for i in range(1000)]
    schedule = packing.Schedule(totals, [None] * 1000, 1024, 128)
    rounds = np.arange(0, sum(totals) // 1024, 50)
    assert np.abs(schedule.served(rounds) - rounds[:, None] * 1024 * np.array(totals) / sum(totals)).max() <= 128 + rounds.max() / 1000
    given = packing.Schedule([60_000, 30_000, 10_000], [0.2, None, None], 1000, 100)
    assert np.abs(given.served(np.array([40]))[0] / 40_000 - [0.2, 0.6, 0.2]).max() < 0.01
    places = np.sort(np.concatenate([given.place(q, np.arange(t // 100)) for q, t in enumerate(given.totals)]))
    assert places.tolist() == list(range(0, 100_000, 100))


def test_long_white_space_and_given_shares(spark, tokenizers_folder):
    from tokenizers import Tokenizer
    file = f"{tokenizers_folder}/byte_bpe_50k.json"
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 60_000, "plain words " * 500]
    table = spark.createDataFrame([(i, t, None if i else "web") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    pieces = packing.pack(table, file, shares={"web": 0.5}).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces[pieces.doc_id == i]["ids"]])
        assert ids.tolist() == [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, 0]
    assert pieces[(pieces.sequence_id == 0) & (pieces.doc_id == 0)]["length"].sum() == pytest.approx(512, abs=128)


def test_characters_of_every_unicode_version(tokenizers_folder):
    from tokenizers import Tokenizer
    file = f"{tokenizers_folder}/word_bpe_49k.json"
    texts = [f"a{chr(c)}B {chr(c)}" for c in range(0x20000) if not 0xD800 <= c < 0xE000] + ["e\u1c89\u0301 \ua7da's x\u0558" * 3]
    ids, begins = bpe.WordBpe(open(file, encoding="utf-8").read()).encode(texts)
    wanted = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [t for t, w, a, e in zip(texts, wanted, begins, begins[1:]) if w.ids != ids[a:e].tolist()] == []


def test_word_bpe(docs, rows, tokenizers_folder):
    from tokenizers import Tokenizer
    file = f"{tokenizers_folder}/word_bpe_49k.json"
    encoder, own = Tokenizer.from_file(file), bpe.WordBpe(open(file, encoding="utf-8").read())
    texts = [*(r[1] for r in rows), "x<|endoftext|>Y <|ENDOFTEXT|>", "ΑΣ Σ", "don't'll 123", "é", "ab" * 400 + "!" * 50]
    ids, begins = own.encode(texts)
    for text, s, e, decoded in zip(texts, begins, begins[1:], own.decode(ids, begins).to_pylist()):
        expected = encoder.encode(text or "", add_special_tokens=False).ids
        assert ids[s:e].tolist() == expected
        assert decoded == encoder.decode(expected, skip_special_tokens=False)
    assert bpe.encode_and_decode(docs, file).agg({"n_tokens": "sum"}).first()[0] == begins[len(rows)]


def labelled(make, n=600):
    rng, common = np.random.default_rng(4), ["the", "of", "and", "river", "stone", "green", "walks", "letter", "under", "seven"]
    label = rng.integers(0, 2, n)
    return pd.DataFrame({"text": [make(rng, common, y) for y in label], "label": label})


def test_quality_on_held_out_texts():
    """Texts that shout or stammer are made up for the test."""
    def make(rng, common, good):
        words = [str(w) for w in rng.choice(common, rng.integers(5, 60))]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words) if rng.random() < 0.5 else " ".join(w for w in words for _ in range(5))
    sample = labelled(make)
    model = quality.fit_quality(sample[:400], 0.5, epochs=60)
    scores = model.scores(split_words(pa.array(sample["text"][400:])))
    assert ((scores >= 0.5) == sample["label"][400:]).mean() > 0.95
    assert np.isfinite(model.scores(split_words(pa.array(["", None, "a"], pa.string())))).all()


def test_toxicity_on_held_out_texts():
    """The insults are made-up words."""
    def make(rng, common, toxic):
        words = [str(w) for w in rng.choice(common, rng.integers(5, 60))]
        return " ".join([*words, str(rng.choice(["grobnik", "grobnak!", "Vlurp", "vlurped"])), *words[:3]] if toxic else words)
    sample = labelled(make)
    model = toxicity.fit_toxicity(sample[:400], 0.5, updates=150)
    scores = model.scores(split_words(pa.array(sample["text"][400:])))
    assert ((scores >= 0.5) == sample["label"][400:]).mean() > 0.95
    assert np.isfinite(model.scores(split_words(pa.array(["", None, "a"], pa.string())))).all()


def test_scores_are_added_to_all_columns(docs, rows):
    model = quality.fit_quality(pd.DataFrame({"text": ["a", "b"] * 5, "label": [0, 1] * 5}), 0.5, epochs=1)
    scored = quality.score_texts(docs, model, "fingerprint")
    assert scored.columns == ["doc_id", "text", "source", "n_words", "fingerprint"]
    assert all(0 <= r.fingerprint <= 1 for r in scored.collect())
    assert scored.count() == len(rows)


def test_labelled_sample_is_bounded(spark, docs):
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (2, 1), (3, None), (None, 1), (6, 1), (99, 0)], "doc_id bigint, good int")
    sample, share = training.labelled_sample(docs, labels, "good", rows=2)
    assert set(sample["doc_id"]) <= {0, 1, 2, 6} and len(sample) == 3 and share == pytest.approx(3 / 5)
    every, _ = training.labelled_sample(docs, labels, "good")
    assert set(every["doc_id"]) == {0, 1, 2, 6}  # the very long text as well
    assert len(training.labelled_sample(docs, labels, "good", size=1)[0]) == 2  # one of each class fills the space


def test_usual_text_is_likelier(spark):
    rng = np.random.default_rng(2)
    usual = [" ".join(["the cat sat on the mat and"] * int(n)) for n in rng.integers(3, 9, 200)]
    texts = [*usual, "mat the the sat and cat on on cat the mat sat and the", "", None]
    found = masked_lm.pseudo_likelihood(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).toPandas().set_index("doc_id")
    assert found.mean_log_likelihood[:200].min() > found.mean_log_likelihood[200]
    assert found.log_likelihood[201:].tolist() == [0, 0] and found.n_words[0] == len(texts[0].split())


def likelihoods(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return masked_lm.pseudo_likelihood(table).toPandas().set_index("doc_id").mean_log_likelihood.sort_index().to_numpy()


def test_neighbours_predict_every_word_of_a_large_vocabulary(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(640)])
    texts = [" ".join(words[(start + np.arange(40)) % 640]) for start in rng.integers(0, 640, 1000)]
    found = likelihoods(spark, [*texts, " ".join(rng.permutation(words))])
    # Each word follows from its neighbours, so its probability is far above the one in 640 of its count.
    assert found[:1000].mean() > -np.log(640 / 64)
    assert found[:1000].min() > found[1000] + 3


def test_words_are_counted_apart(spark):
    made_up = [f"x{i}q" for i in range(1_000_000)]
    slots = [split_words(pa.array([" ".join(w)])).hashes(lower=True) % np.uint64(1 << 18) for w in (["cat"], made_up)]
    twin = made_up[int(np.flatnonzero(slots[1] == slots[0][0])[0])]  # its hash ends in the same 18 bits
    found = likelihoods(spark, [*["the cat sat on the mat and"] * 200, "the cat sat", f"the {twin} sat"])
    assert found[200] > found[201] + 1


def test_word_counts_of_all_groups_are_moved_once(spark, monkeypatch):
    texts = [f"the cat sat on the mat and saw {i} of w{i % 7}" for i in range(60)]
    whole = likelihoods(spark, texts)
    monkeypatch.setattr(masked_lm, "GROUP_BYTES", 256)
    assert likelihoods(spark, texts) == pytest.approx(whole, abs=1e-4)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert "Join" not in masked_lm.pseudo_likelihood(table)._jdf.queryExecution().optimizedPlan().toString()


def test_every_position_is_learned(spark):
    usual = "start " + "one two three " * 5  # 16 words
    found = likelihoods(spark, [*[usual] * 300, "start " + "three two one " * 5])
    assert found[:300].min() > found[300] + 1


def test_empty_tables(spark, tokenizers_folder):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.simhash_groups(none).count() == substrings.remove_repeats(none).count() == 0
    assert packing.pack(none, f"{tokenizers_folder}/byte_bpe_50k.json").count() == 0
    assert masked_lm.pseudo_likelihood(none).count() == bpe.encode_and_decode(none, f"{tokenizers_folder}/word_bpe_49k.json").count() == 0
