"""Text operators on small made-up rows, against plain versions of what they compute."""

import base64
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, exact_dedup, language_model, license_rules, licenses, packing, sharding, simhash
from quarry.llm.graph import components
from quarry.session import materialize

SCHEMA = "doc_id bigint, text string, row string, _row int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test: missing and empty texts, a repeated row, copies that differ in blanks, a long text.
    long = "one two three four five six seven eight nine " * 3000
    rows = [(1, "a b c d"), (2, " a b c  d"), (2, " a b c  d"), (3, None), (4, ""), (None, "abcd"), (5, long),
            (6, long + "eleven"), (7, "É ß 👍 İK"), (8, "Licensed under the MIT License, and CC BY-SA 4.0; CC-BY."), (8, "other")]
    return spark.createDataFrame([(*row, "x", 0) for row in rows], SCHEMA)


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 45), (7, 7), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, 45: 40, 50: 40}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_exact_duplicates(docs):
    found = exact_dedup.exact_duplicates(docs).collect()
    group = [r for r in found if r.doc_id in (1, 2, None)]
    assert {(r.keep_id, r.group_size) for r in group} == {(2, 4)} and sum(r.kept for r in group) == 1
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id in (3, 4)} == {(3, 2)}
    assert sum(r.kept for r in found) == 7
    weak = exact_dedup.exact_duplicates(docs, digest=lambda text: F.lit("same")).collect()
    assert sorted((r.row, r.keep_row) for r in weak) == sorted((r.row, r.keep_row) for r in found)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def _plain_fingerprint(text, words):
    import xxhash

    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_pairs(spark, docs):
    for row in docs.where("doc_id != 5 and doc_id != 6").collect():
        text = row.text or ""
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == _plain_fingerprint(text, 3)
    draw = np.random.default_rng(3)
    prints = {0, -1, 2**63 - 1, -2**63}
    for seed in draw.integers(-2**63, 2**63 - 1, 60):
        for bits in range(5):
            flip = sum(1 << int(b) for b in draw.choice(63, bits, replace=False))
            prints.add(int(seed) ^ flip)
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint bigint")
    for bits in (1, 2, 3):
        expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        assert {tuple(r) for r in simhash.close_pairs(frame, bits).collect()} == expected


def test_cells_of_few_fingerprints_are_not_broadcast(spark):
    prints = materialize(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    plan = simhash.close_pairs(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_near_duplicates(docs):
    found = {r.row: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == docs.count()
    by_id = {r.doc_id: r.component_id for r in found.values()}
    assert by_id[6] == 5 and by_id[4] == 3 and by_id[2] == 1
    assert sum(r.kept for r in found.values()) == 7
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}" if i % 2 else None) for i in range(997)] + [(1, "big")] * 6
    frame = spark.createDataFrame(rows, "doc_id bigint, source string")
    found = sharding.mixture_shards(frame, "doc_id", "source", 8).collect()
    sizes = [sorted(r.slot for r in found if r.shard == shard) for shard in range(8)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert sum(map(len, sizes)) == len(rows) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    for source in {r.source for r in found}:
        held = [sum(r.source == source for r in found if r.shard == shard) for shard in range(8)]
        assert max(held) - min(held) <= 2
    assert sharding.mixture_shards(frame.limit(0), "doc_id", "source", 8).count() == 0


def test_byte_bpe_matches_tiktoken(spark, docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    with open(path, "rb") as lines:
        assert base64.b64encode(tokens[100]) == lines.read().splitlines()[100].split()[0]
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    encode, decode = byte_bpe.encoder(spark, tokens), byte_bpe.decoder(spark, tokens)
    found = docs.select("text", encode("text").alias("ids")).withColumn("bytes", decode("ids"))
    for row in found.collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


def test_language_model(spark, docs):
    found = {(r.doc_id, r.n_tokens): r for r in language_model.score_texts(docs, F.col("doc_id") != 8).collect()}
    assert found[(8, 2)].n_known == 1 and not found[(8, 2)].learned
    assert found[(3, 1)].score == found[(4, 1)].score < 0
    assert all(r.score > r.base_score for r in found.values() if r.n_tokens > 1000)
    blank = language_model.score_texts(docs, F.lit(False)).collect()
    assert len({round(r.score / r.n_tokens, 9) for r in blank}) == 1 and {r.base_score for r in blank} == {0.0}
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_learned_weights_favour_what_explains_the_text():
    step = lambda bucket, pair, word: (bucket << 40) + (pair + 2**19 << 20) + word + 2**19
    weights = language_model.learn_weights(np.array([step(3, 0, -40), step(5, 1, -8)]), np.array([90, 90]), 10**6)
    assert weights[3, 0] > 0.9 and weights[5, 1] > 0.9


def test_licenses(docs):
    found = {(r.doc_id, r.n_words): r for r in licenses.scan_licenses(docs).collect()}
    row = found[(8, 13)]
    assert {(p.label, p["count"], p.first_word, p.last_word) for p in row.places} == {("mit", 1, 3, 3), ("cc-by", 2, 6, 11)}
    assert {m.label for m in row.matches} == {"mit", "cc-by-sa-4.0"}
    assert found[(3, 0)].places == found[(3, 0)].matches == []
    assert all(not r.places for key, r in found.items() if key != (8, 13))


def test_license_rules_and_repeated_statements(spark):
    import re

    rules = license_rules.rules()
    assert len(rules) > 200
    gate = re.compile(licenses.keyword_pattern([keyword for _, keyword, _ in rules]))
    assert all(gate.search(phrase) for phrase in licenses.PHRASES)
    text = "words before it " + "GNU Affero General Public License version 3. " * 5000
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert len(row.matches) == 5000 and {m.label for m in row.matches} == {"agpl-3.0"}


def test_packing_holds_every_token_once(spark):
    sizes = {i: (i * 37) % 90 + 1 for i in range(500)} | {900: 1000, 901: None, 902: 0}
    items = spark.createDataFrame(list(sizes.items()), "doc_id bigint, size bigint")
    found = packing.pack(items, [32, 64, 128]).collect()
    held = {}
    for row in found:
        assert row.used == sum(row.sizes) <= row.length and row.length in (32, 64, 128)
        for key, start, size in zip(row.doc_ids, row.starts, row.sizes):
            held.setdefault(key, []).append((start, size))
    assert set(held) == {key for key, size in sizes.items() if size}
    for key, parts in held.items():
        place = 0
        for start, size in sorted(parts):
            assert start == place
            place += size
        assert place == sizes[key]
    assert sum(r.used for r in found) / sum(r.length for r in found) > 0.95
    assert packing.pack(items.limit(0), [32]).count() == 0
