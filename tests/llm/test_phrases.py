"""Phrase counts, passages and scores against plain counting; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import phrases, queries

SCHEMA = "doc_id long, text string, lang string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(docs):
    """Counts of all phrases by language, and of all words under the empty phrase."""
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            own = counts["und" if lang is None else lang]
            own[()] += len(words)
            for size in range(1, 5):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(docs, least, share, top):
    found = []
    for lang, counts in plain_counts(docs).items():
        frequent = {x: a for x, a in counts.items() if len(x) > 1 and a >= least}
        covered = {x[i:j] for x, a in frequent.items() for i in range(len(x)) for j in range(i + 2, len(x) + 1)
                   if j - i < len(x) and 100 * a >= share * counts[x[i:j]]}
        rows = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, cut = min((2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, counts[()], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up_documents():
    draw = random.Random(11)
    words = ["a", "b", "C", "é", "d d", "E\x1cf", "zz", "É"]
    boiler = "all rights reserved by the owner of this page and its many friends"
    docs = []
    for i in range(300):
        parts = [draw.choice(words) + draw.choice([" ", "  ", "\t", " ", " ", ". ", "\n"]) for _ in range(draw.randrange(60))]
        if i % 3 == 0:
            parts.insert(len(parts) // 2, f". {boiler if i % 2 else boiler.title()} ; ")
        docs.append((i, "".join(parts), draw.choice(["en", "fr", None, "und"])))
    docs += [(1000, None, "en"), (1001, "", None), (1002, "a b " * 30000, "en"), (1003, "x" * 3000000 + " a b", "en")]
    return docs + docs[:20]


@pytest.mark.parametrize("block, cut", [(phrases.BLOCK, phrases.SLICE), (50, 64)])
def test_equals_plain_counting(spark, monkeypatch, block, cut):
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "SLICE", cut)
    docs = made_up_documents()
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    for least, share, top in ((5, 80, 2000), (2, 100, 7)):
        found = phrases.collocations(table, least, share, top).collect()
        assert sorted(map(tuple, found)) == plain_collocations(docs, least, share, top)


def test_passages_are_joined_up_to_where_texts_differ(spark):
    text = "one two three four five six seven eight nine ten"
    docs = [(i, text if i % 2 else text + f" eleven{i % 4} twelve thirteen", "en") for i in range(16)]
    found = phrases.passages(phrases.phrase_counts(spark.createDataFrame(docs, SCHEMA), 3)).collect()
    assert {(x.phrase, x["size"], x["count"]) for x in found} == {
        (text, 10, 16), *((f"{' '.join(['eight nine ten', f'eleven{i}', 'twelve thirteen'])}", 6, 4) for i in (0, 2))}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_all_documents(spark, odd_dir):
    docs = [(x.doc_id, x.text, x.lang) for x in queries.load_table(spark, odd_dir, "documents").collect()]
    assert sorted(map(tuple, queries.frequent_phrases(spark, odd_dir).collect())) == plain_collocations(docs, 30, 80, 2000)
