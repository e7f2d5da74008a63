"""Repeated passages, spelling variants and conversation tries against plain definitions, on made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from dendrospark.llm import prefix_trie, repeated_passages, spelling_variants

DOCUMENTS = "doc_id long, text string, version string, spans string, n_words string"


def without_repeats(texts: list, width: int) -> list:
    """(doc_id, words, removed words, kept text) by looking every window up in all documents."""
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in texts]
    for doc, words in split:
        for i in range(len(words) - width + 1) if doc is not None else ():
            window = tuple(words[i : i + width])
            first[window] = min(first.get(window, doc), doc)
    rows = []
    for (doc, text), (_, words) in zip(texts, split):
        gone = set()
        for i in range(len(words) - width + 1) if doc is not None else ():
            if first[tuple(words[i : i + width])] < doc:
                gone |= set(range(i, i + width))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        rows.append((doc, len(words), len(gone), None if text is None else kept))
    return sorted(rows, key=str)


@pytest.mark.parametrize("least", [1_000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, least):
    if least == 2:  # send all repeated minimisers the way of busy ones
        found = repeated_passages.busy_minimisers
        monkeypatch.setattr(repeated_passages, "busy_minimisers", lambda t, w: found(t, w, often=2, least=2))
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n))
    common, long = prose(20), prose(9_000)
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, long), (6, "Other case " + long), (7, long.upper()), (8, "a " * 40), (9, "a " * 50)]
    texts += [(20 + i, f"{prose(i)}\n{common}  {prose(12)} {common}") for i in range(30)]
    texts += [(30, common), (30, texts[12][1]), (31, texts[-1][1]), (None, common), (None, common), (-5, prose(13))]
    documents = spark.createDataFrame([(*row, "x", "y", "z") for row in texts], DOCUMENTS)
    kept = repeated_passages.remove_repeats(documents)
    assert kept.columns == ["doc_id", "text", "version", "spans", "n_words", "n_removed"]
    assert sorted(map(tuple, kept.select("doc_id", "n_words", "n_removed", "text").collect()), key=str) == without_repeats(texts, 13)
    assert {tuple(r) for r in kept.select("version", "spans").collect()} == {("x", "y")}
    assert repeated_passages.remove_repeats(documents.limit(0)).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(900)} | {"z" * 300, "z" * 301, "y" + "z" * 299}
    counts = {word: rng.choice([2, 3, 20, 30, 30, 400]) for word in sorted(words)}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    found = spelling_variants.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == expected
    assert spelling_variants.variants(found.select("word", "n").limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 ?!", "Running, RUNNING; running-running!", "ÉTUDIANT Étudiant", "étudiant", "ab" * 9_000, "once upon"]
    found = spelling_variants.word_counts(spark.createDataFrame([(t, "x") for t in texts], "text string, word string"))
    assert {tuple(r) for r in found.collect()} == {("running", 4), ("Étudiant", 2)}  # only A-Z are lower-cased
    assert {tuple(r) for r in spelling_variants.word_counts(found.selectExpr("word as text"), min_count=1).collect()} == {("running", 1), ("Étudiant", 1)}


def test_trie_equals_brute_force(spark):
    # Made-up turns: a long chain, hot openings, ties in turn, nulls, repeated rows, and conversations without turns.
    rng = random.Random(4)
    rows = [(c, t, "user" if t % 2 else None, rng.choice(["hi", "hé", None])) for c in range(40) for t in range(c % 7)]
    rows += [(50, t, "user", "hi") for t in range(37)] + [(51, t, "user", "hi") for t in range(20)]
    rows += [(52, None, "user", "first"), (52, 0, "user", "b"), (52, 0, "user", "a"), (52, 0, "user", "a"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, depth string")
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    talks.pop(None)
    talks |= {c: [] for c in range(0, 60) if c not in talks}

    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    expected = set()
    for path, own in members.items():
        ends = ",".join(map(str, sorted(c for c in own if len(talks[c]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        expected.add((min(own), len(path), parent, len(own), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    assert {tuple(r) for r in prefix_trie.trie_report(turns, ids).collect()} == expected
    assert prefix_trie.trie_report(turns.limit(0)).count() == 0
