"""Deduplication operators against brute force over small rows."""

import hashlib
from collections import Counter, defaultdict

import numpy as np

from marquee.llm import byte_dedup, passage_dedup, repeats
from marquee.llm.byte_dedup import COVER, PERIOD, SuffixSorter, dedup_bytes
from marquee.llm.components import components
from marquee.llm.line_dedup import dedup_lines, kept_text, later_lines
from marquee.llm.near_duplicates import near_duplicates, stretch
from marquee.llm.passage_dedup import SuffixAutomaton, dedup_passages

from .corpus import LOWER, SCHEMA, WORD, documents, rows, texts_by_id, thue_morse

sha = lambda b: hashlib.sha256(b).hexdigest()


def test_lines_stay_in_their_first_document(spark):
    texts = texts_by_id()
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    expected = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        expected[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = dedup_lines(documents(spark)).collect()
    assert len(found) == len(rows())
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == expected
    assert all(kept_text(texts[r.doc_id], r.keep) == r.text and r.kept_sha256 == sha(r.text.encode()) for r in found)
    assert sum(r.n_dropped for r in found) >= 7


def test_lines_that_collide_modulo_powers_of_two_stay(spark):
    rows = [(i, text, None, None, 0, "", 0) for i, text in enumerate(thue_morse("ab"))]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.n_dropped for r in dedup_lines(docs).collect()] == [0, 0]
    assert [r.n_removed for r in dedup_bytes(docs).collect()] == [1024 - len(strip_repeats(t, [x[1] for x in rows])) for _, t, *_ in rows]


def strip_repeats(text, texts, window=200):
    """``text`` without each character that a string of ``window`` characters covers which starts twice in ``texts``."""
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    gone = {i + k for i in range(len(text) - window + 1) if seen[text[i : i + window]] > 1 for k in range(window)}
    return "".join(c for i, c in enumerate(text) if i not in gone)


def test_a_line_that_spans_ranges_keeps_its_first_document():
    import pyarrow as pa

    batch = lambda docs: pa.RecordBatch.from_pydict({"h1": [1] * len(docs), "h2": [1] * len(docs), "doc": docs, "mark": pa.array([0] * len(docs), pa.int32()), "pos": pa.array([0] * len(docs), pa.int32())})
    for part in ([3, 5], [7, 9]):
        out = [r for b in later_lines([batch(part)]) for r in b.to_pylist()]
        assert [(r["doc"], r["first_doc"], r["open"]) for r in out] == [(d, part[0], True) for d in part]


def test_repeated_byte_strings_leave_every_document(spark):
    texts = {doc: text.encode() for doc, text in texts_by_id().items()}
    windows = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = dedup_bytes(documents(spark)).collect()
    assert len(found) == len(rows())
    for r in found:
        text = texts[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept), r.kept_sha256) == (len(text), int(gone.sum()), runs, kept, sha(kept))


def test_difference_cover_and_suffix_order():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    rng = np.random.default_rng(3)
    part = rng.integers(97, 100, 310).astype(np.uint8)
    text = np.concatenate([part, rng.integers(97, 100, 310).astype(np.uint8), part])
    again = SuffixSorter(text, 200).repeated(np.arange(len(text) - 199))
    assert again.tolist() == [*range(111), *range(620, 731)]


def test_earlier_passages_leave_later_documents(spark):
    seen, expected = set(), {}
    for doc, text in texts_by_id().items():
        words = WORD.findall(text)
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = True
            seen.add(window)
        expected[doc] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = dedup_passages(documents(spark)).collect()
    assert len(found) == len(rows())
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_common_anchors_are_split_without_changing_results(spark, monkeypatch):
    expected = [sorted(map(str, f(documents(spark)).collect())) for f in (dedup_passages, dedup_bytes)]
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", 240)
    monkeypatch.setattr(byte_dedup, "SHARD_BYTES", 30)
    assert [sorted(map(str, f(documents(spark)).collect())) for f in (dedup_passages, dedup_bytes)] == expected


def test_passages_that_are_alike_are_not_held_together():
    import pyarrow as pa

    batch = lambda docs: pa.RecordBatch.from_pydict({"anchor": [1] * len(docs), "doc": docs, "mark": pa.array([0] * len(docs), pa.int32()), "start": pa.array([0] * len(docs), pa.int32()), "content": [b"x" * 100] * len(docs)})
    parts = [t.column("doc").to_pylist() for t in repeats.groups((batch(list(range(i, i + 10))) for i in range(0, 1000, 10)), 2000)]
    assert max(map(len, parts)) <= 40 and all(p[0] == 0 for p in parts) and sorted({d for p in parts for d in p}) == list(range(1000))


def test_runs_are_settled_alike_in_batches_of_any_size():
    import pyarrow as pa

    rng = np.random.default_rng(6)
    rows = sorted(zip(*(rng.integers(0, k, 400).tolist() for k in (9, 5, 6, 3)), strict=True))
    table = pa.table({**{k: [r[i] for r in rows] for i, k in enumerate(("anchor", "context", "doc", "start"))}, "mark": [0] * 400, "known": [0] * 400})
    for everywhere in (False, True):
        settled = lambda size: [r for b in repeats.settle(everywhere)(iter(table.to_batches(size))) for r in b.to_pylist()]
        assert settled(400) == settled(7) == settled(1)


def test_suffix_automaton_finds_the_longest_match():
    automaton = SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2, 4])
    automaton.add([5, 1, 2, 3])
    assert automaton.matches([9, 1, 2, 4, 5, 1, 2, 3, 1, 7]) == [0, 1, 2, 3, 1, 2, 3, 4, 4, 0]


def test_near_duplicate_groups_equal_brute_force(spark):
    sets = {}
    for doc, text in texts_by_id().items():
        words = WORD.findall(text.translate(LOWER))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    found = near_duplicates(documents(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {doc: (len(s), root[doc]) for doc, s in sets.items()}
    assert len(found) == len(rows()) and len(set(root.values())) < len(root) - 5


def test_only_the_stretch_of_possible_partners_is_read():
    lists = [[0, 2, 3, 7], [1, 8], [2, 4, 5, 6, 9]]
    heads = np.cumsum([0, *map(len, lists)])
    places = np.array([e * 10 + s for e, x in enumerate(lists) for s in x])
    for low, high in ((3, 7), (0, 10), (9, 10), (0, 1)):
        first, n = stretch(places, heads, np.array([2, 0, 1]), low, high, 10)
        assert [[int(p) % 10 for p in places[a : a + k]] for a, k in zip(first, n, strict=True)] == [[s for s in lists[e] if low <= s < high] for e in (2, 0, 1)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (dedup_lines, dedup_bytes, dedup_passages, near_duplicates):
        assert operator(none).count() == 0
