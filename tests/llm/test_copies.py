"""Repeated passages and near copies against brute force, on made-up texts."""

import random

import pytest

from dialtone.llm import debruijn, nearcopies, suffixes
from dialtone.llm.nearcopies import components, near_copies


def _texts():
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcde", k=pick.randint(1, 4)))
    passage = [word() for _ in range(70)]
    texts = [None, "", " \n", "one two", "One  two", "same " * 90]
    for i in range(40):
        words = [word() for _ in range(pick.randint(1, 150))]
        if i % 3 == 0:
            words[5:5] = passage[i % 7:]
        texts.append(pick.choice([" ", "\n", "  "]).join(words))
        if i % 5 == 0:
            words[len(words) // 2] = "changed"
            texts += [" ".join(words), " ".join(words)]
    return texts


def _words(text):
    return (text or "").encode().split()


def test_removed_words(documents):
    texts, seen = _texts(), set()
    got = {r.doc_id: r for r in debruijn.remove_repeated(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = _words(text)
        keep = [True] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                keep[start:start + 20] = [False] * 20
            seen.add(window)
        kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), keep.count(False), kept)


def test_repeated_passages(documents):
    texts = _texts()
    spans = suffixes.repeated_passages(documents(texts)).collect()
    places = {}
    for i, text in enumerate(texts):
        words = _words(text)
        for start in range(len(words) - 49):
            places.setdefault(tuple(words[start:start + 50]), []).append((i, start))
    want = {(i, w) for at in places.values() if len(at) > 1 for i, start in at for w in range(start, start + 50)}
    assert {(s.doc_id, w) for s in spans for w in range(s.start, s.end)} == want
    for s in spans:
        source = _words(texts[s.source_doc])[s.source_start:s.source_start + s.n_words]
        assert _words(texts[s.doc_id])[s.start:s.end] == source
        assert s.is_copy == ((s.source_doc, s.source_start) != (s.doc_id, s.start))


def test_repeated_rows_keep_their_words(documents):
    pick = random.Random(5)
    say = lambda n: " ".join("".join(pick.choices("abcde", k=6)) for _ in range(n))
    shared, own = say(30), say(40)
    texts = [shared, f"{own} {shared}", f"{own} {shared}", f"{say(5)} {own}"]
    got = debruijn.remove_repeated(documents(texts, [1, 2, 2, 3])).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 30, 0), (2, 70, 30), (2, 70, 30), (3, 45, 40)]


def test_one_row_for_each_occurrence(documents):
    pick = random.Random(4)
    say = lambda n: " ".join("".join(pick.choices("abcde", k=6)) for _ in range(n))
    passage = say(200)
    docs = documents([f"{say(10 + i)} {passage} {say(20)}" for i in range(6)])
    want = [(i, 10 + i, 210 + i, 200, 0, 10, i > 0) for i in range(6)]
    for parts in (1, 2, 3, 6):  # copies lie in the same slice or in different ones
        dealt = docs.repartitionByRange(parts, (docs.doc_id + 1) / 2)
        assert sorted(map(tuple, suffixes.repeated_passages(dealt).collect())) == want


def _groups(texts):
    sets = []
    for text in texts:
        words = _words((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("block", [2_000, 3])
def test_near_copies(documents, monkeypatch, block):
    monkeypatch.setattr(nearcopies, "BLOCK_SETS", block)
    texts = _texts()
    assert sorted(map(tuple, near_copies(documents(texts)).collect())) == _groups(texts)


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (50, 40)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {i: 0 for i in range(1, 21)} | {50: 40}


def test_empty_table(documents):
    empty = documents([])
    assert debruijn.remove_repeated(empty).collect() == []
    assert suffixes.repeated_passages(empty).collect() == []
    assert near_copies(empty).collect() == []
