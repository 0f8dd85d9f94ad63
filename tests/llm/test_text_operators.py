"""Language identification, quality rules, mixing, packing, token files and vector search on small rows."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import language_id, queries
from marquee.llm.mixing import mix_sources
from marquee.llm.packing import deal, pack
from marquee.llm.quality import quality_rules
from marquee.llm.token_ids import vocabulary_path
from marquee.llm.tokens_file import read_tokens, write_tokens
from marquee.llm.vector_search import top_k

from .corpus import SCHEMA, WORD, documents, rows, texts_by_id, thue_morse


def encoded(end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {doc: [*tokenizer.encode(text, add_special_tokens=False).ids, end] for doc, text in texts_by_id().items()}


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in language_id.start_weights(3, 4, rng).items()}
    data, labels = rng.integers(0, 256, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(language_id.probabilities(w, data)[0][np.tile(labels, 7), np.arange(35)]).mean()
    for name, gradient in language_id.gradients(w, data, labels).items():
        at = (int(data[3, 2]), 2) if name.endswith("_in") else (1, 0)
        value = w[name][at]
        w[name][at] = value + 1e-5
        above = loss()
        w[name][at] = value - 1e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
        w[name][at] = value


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.train(*language_id.sample(docs, F.col("doc_id") % 4 != 0))
    found = language_id.identify(docs.where("doc_id % 4 = 0"), model).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95 and found.score.between(0, 1).all()


def test_every_label_is_learned(spark):
    docs = spark.range(230).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.concat(F.lit("l"), "id").alias("lang"))
    assert len(set(language_id.sample(docs, F.lit(True))[1])) == 230
    assert language_id.sample(docs.limit(0), F.lit(True)) == ([], [])


def test_texts_without_letters_have_no_language(spark):
    model = language_id.train([b"abc abc", b"xyz xyz"], ["a", "b"], steps=5)
    found = language_id.identify(documents(spark), model).collect()
    assert len(found) == len(rows())
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert language_id.identify(documents(spark), language_id.train([], [])).where("lang_pred != 'und'").count() == 0


def test_texts_stay_where_no_language_is_known(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted(r[1] for r in rows() if any(c.isalpha() for c in r[1] or ""))
    assert corpus_pipeline.least_score(4) == pytest.approx(0.35) and corpus_pipeline.least_score(2) > 0.5 and corpus_pipeline.least_score(1) == 1


def test_quality_counts_equal_brute_force(spark):
    found = {r.doc_id: r for r in quality_rules(documents(spark)).collect()}
    for doc, text in texts_by_id().items():
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_held_against_the_frequent_words_of_their_corpus(spark):
    # Made-up languages, each with its own frequent words, and a text that has none of them.
    rng = np.random.default_rng(4)
    make = lambda n: ["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(n)]
    frequent = {lang: make(10) for lang in ("aa", "bb")}
    text = lambda lang: " ".join(w if rng.random() < 0.6 else frequent[lang][rng.integers(10)] for w in make(300))
    docs = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 25)]
    bad = (100, " ".join(make(300)), "aa")
    short, other = (101, " ".join(make(9)), "cc"), (102, " ".join(make(300)), "cc")
    for more in ([], [short, other]):
        found = {r.doc_id: r for r in quality_rules(spark.createDataFrame([*docs, bad, *more], "doc_id long, text string, lang string")).collect()}
        assert all(found[d[0]].kept for d in docs) and not found[100].kept
    assert found[102].kept and found[102].word_distance is None  # nothing to compare its words with


def test_mix_comes_near_its_targets(spark):
    found = [(r.source, r.mix) for r in mix_sources(documents(spark)).collect()]
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for source, mix in found:
        taken[source] += mix.size * mix.copies
        target[source] = mix.target
        largest[source] = max(largest[source], mix.size)
        assert 0 <= mix.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(m.size for _, m in found))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(map(str, found)) == sorted(map(str, ((r.source, r.mix) for r in mix_sources(documents(spark)).collect())))
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    ids = encoded(1)
    pieces = pack(documents(spark), vocabulary_path(), 1, capacity=256).collect()
    used, tokens = defaultdict(list), Counter()
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start : p.start + p.length] and p.doc_tokens == len(ids[p.doc_id])
        used[p.sequence_id].append((p.offset, p.length))
        tokens[p.doc_id] += p.length
    assert tokens == {doc: n * len(ids[doc]) for doc, n in Counter(r[0] for r in rows()).items()}
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(1).integers(1, 900, 400)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in deal(lengths, 1024, 1.0, 1 / 512):
        cost[sequence] += length + length * length / 512
    assert max(cost.values()) < 1.7 * np.median(list(cost.values())) and len(cost) == -(-int(lengths.sum()) // 1024)


def test_token_files_round_trip(spark, scratch_dir):
    ids = encoded(2)
    corpus = write_tokens(documents(spark), f"{scratch_dir}/tokens", vocabulary_path(), 2)
    found = sorted(read_tokens(spark, corpus).collect(), key=lambda r: r.start)
    at = 0
    for doc, r in zip(sorted(r[0] for r in rows()), found, strict=True):
        assert (r.doc_id, r.start, r.n_tokens) == (doc, at, len(ids[doc]))
        assert r.ids_crc32 == zlib.crc32(np.array(ids[doc], "<u4").tobytes())
        at += r.n_tokens


def test_texts_that_collide_modulo_powers_of_two_keep_their_own_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = thue_morse("ab")
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), vocabulary_path(), 1).collect()
    ids = {d: [i for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == d for i in np.frombuffer(p.ids, "<u4").tolist()] for d in (0, 1)}
    assert ids == {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for d, t in enumerate(texts)}


def test_the_fifth_of_ids_is_held_out_and_taken_words_are_copies(spark, scratch_dir):
    documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    for r in queries.document_languages(spark, scratch_dir).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    for r in queries.mixed_documents(spark, scratch_dir).collect():
        assert r.taken == r.copies * r.size <= 3 * r.size


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-3, 3, 4).astype(float).tolist()) for i in range(90)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (203, [float("inf")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    expected = []
    for q, x in vectors[::10]:
        scored = sorted((-int(64 * 64 * np.dot(x, y)), i) for i, y in vectors if i != q)[:20]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, top_k(table, F.col("vec_id") % 10 == 0).collect())) == expected
    assert top_k(table.limit(0), F.lit(True)).count() == 0
