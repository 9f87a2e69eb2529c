"""The secret scan against plain versions of its rules; all credentials here are made up for the tests."""

import math
import random
import re

from pyspark.sql import functions as F

from quarry.llm import queries, secrets

FORMS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                               re.IGNORECASE | re.ASCII), lambda m: len(m[2]) >= 6),
         ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
         ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
TEXTS = [
    None, "", "no secrets here", "é𝒳 password=ab12cd34 and Token : 'zz' then API_KEY=\"q1w2e3r4t5\"",
    "secret: token:abcdef", "token==abcdef secret=token=abcdefg", "PASSWD=1 " * 3 + "passwd=1234567",
    "AKIA" + "Q7" * 8 + " AKIA12 AKIAAKIA" + "Z" * 20, "f" * 24 + "g" + "a" * 23 + " " + "0123456789abcdef" * 2,
    "key 9fK2xQ7vLp0ZrT4mWc8Y end", "password='" + "a" * 30000 + "' " + "ab12 " * 2000,
    " ".join(f"{i:032x}" for i in range(2500)),
]


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, form, keeps) in enumerate(FORMS)
             for m in form.finditer(text or "") if keeps(m)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_stand_where_plain_matching_finds_them(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("full", F.lit(1))
    found = {row.doc_id: row.secrets for row in secrets.scan_secrets(docs).collect()}
    assert len(found) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        assert [(x.start, x.end, x.kind) for x in found[doc_id] if x.kind != "random"] == plain_spans(text)
        assert all((text or "")[x.start:x.end] == x.match for x in found[doc_id])
    assert [x.match for x in found[9]] == ["9fK2xQ7vLp0ZrT4mWc8Y"]


def test_entropy_is_the_highest_of_all_windows(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice(secrets.BASE64[:some]) for _ in range(size))
             for some in (1, 4, 20, 67) for size in (0, 19, 20, 21, 70)]

    def plain(text):
        windows = [text[i:i + 20] for i in range(len(text) - 19)]
        return max((-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in windows), default=None)

    rows = (spark.createDataFrame([(text,) for text in texts], "text string")
            .select("text", secrets.entropy(F.col("text"), secrets.BASE64).alias("bits")).collect())
    for row in rows:
        expected = plain(row.text)
        assert row.bits is None if expected is None else abs(row.bits - expected) < 1e-9


def test_only_random_strings_that_are_not_allowed_count(spark):
    cases = {"b7Qz0LxT9vKc2RmW5yHd": True, "9F8E7D6C5B4A39281706F": True, "antidisestablishmentarianism1": False,
             "3f2b8c1e-9d47-4a6b-8e05-c7d1f2a3b4e5": False, "src/main/resources/v2/table_01": False,
             "EXAMPLEb7Qz0LxT9vKc2RmW5yHd": False, "11112222333344445555": False, "a1" * 15: False}
    rows = (spark.createDataFrame([(text,) for text in cases], "text string")
            .select("text", secrets.looks_random(F.col("text")).alias("random")).collect())
    assert {row.text: row.random for row in rows} == cases


def test_own_allow_list_empty_tables_and_repeated_rows(spark):
    row = (1, "id b7Qz0LxT9vKc2RmW5yHd")
    docs = spark.createDataFrame([row, row], "doc_id long, text string")
    assert [len(x.secrets) for x in secrets.scan_secrets(docs).collect()] == [1, 1]
    assert [len(x.secrets) for x in secrets.scan_secrets(docs, allowed=["^b7"]).collect()] == [0, 0]
    assert secrets.scan_secrets(docs.limit(0)).collect() == []


def test_all_documents_have_a_row(spark, odd_dir):
    import hashlib

    found = queries.leaked_secrets(spark, odd_dir).collect()
    texts = {row.doc_id: row.text for row in queries.load_table(spark, odd_dir, "documents").collect()}
    assert len(found) == len(texts)
    for row in found:
        spans = plain_spans(texts[row.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == kind for s in spans) for kind, _, _ in FORMS]
