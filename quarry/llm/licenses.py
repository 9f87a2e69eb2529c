"""Finding license statements with ordered signature rules, in DataFrame functions only.

One regular expression over the keywords of all rules decides which texts are looked at.  These are reduced
to lower-case words and cut into windows, so that the work on a window is bounded however long the text is.
Within a window only rules whose keyword occurs are tried.  Of overlapping detections the one that contains the
other stays, else the one whose rule comes first.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.license_rules import rules

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Phrases that alone tell a license, and their labels.  Each holds a keyword of the rules.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
WINDOW = 2000
LONGEST = 300  # characters that a detection may have; windows overlap by as much on either side


def keyword_pattern(keywords: list[str]) -> str:
    """A regular expression for any of ``keywords`` without regard to the case of A-Z, as in GPL, GPLv3 and 0BSD."""
    by_letter = defaultdict(list)
    for word in sorted(set(keywords), key=lambda word: (-len(word), word)):  # commons before common
        by_letter[word[0]].append(word[1:].replace(" ", BETWEEN))
    ends = r"(?![a-uw-z]|[^\x00-\x7F])"
    return "(?i)(?<![a-z])(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by_letter.items()) + ")" + ends


def _length(texts: Column) -> Column:
    return F.aggregate(texts, F.lit(0), lambda total, text: total + F.length(text))


def _detections(window: Column, signatures: Column) -> Column:
    """All matches in a window of the rules whose keyword it holds: label, rule, start and end."""
    tried = F.transform(F.filter(signatures, lambda rule: F.array_contains(window["keywords"], rule["keyword"])), lambda rule: F.struct(
        rule["label"].alias("label"), rule["rule"].alias("rule"),
        F.regexp_extract_all(window["text"], rule["pattern"], F.lit(0)).alias("found"),
        F.split(window["text"], rule["pattern"], -1).alias("between")))

    def spans(hit: Column) -> Column:
        placed = F.transform(hit["found"], lambda match, i: F.struct(
            match.alias("match"), (_length(F.slice(hit["between"], F.lit(1), i + 1))
                                   + _length(F.slice(hit["found"], F.lit(1), i))).alias("start")))
        return F.transform(placed, lambda span: F.struct(
            hit["label"].alias("label"), hit["rule"].alias("rule"), F.trim(span["match"]).alias("match"),
            span["start"].alias("start"), (span["start"] + F.length(span["match"])).alias("end")))

    return F.flatten(F.transform(F.filter(tried, lambda hit: F.size(hit["found"]) > 0), spans))


def _contains(outer: Column, inner: Column) -> Column:
    return ((outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])
            & (outer["end"] - outer["start"] > inner["end"] - inner["start"]))


def _resolved(window: Column) -> Column:
    """The window's own detections that no other one suppresses."""
    found = window["found"]

    def stays(one: Column) -> Column:
        beaten = F.exists(found, lambda other: _contains(other, one) | (
            (other["start"] < one["end"]) & (one["start"] < other["end"]) & (other["rule"] < one["rule"])
            & ~_contains(one, other)))
        return (one["start"] >= window["low"]) & (one["start"] < window["high"]) & ~beaten

    return F.transform(F.filter(found, stays), lambda one: F.struct(one["label"].alias("label"), one["match"].alias("match")))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and rule detections of every text.

    Returns the key, ``n_words``, ``places`` (a list with phrase label, count, first and last word for each phrase
    that occurs) and ``matches`` (label and words of each detection).  A word is a run of digits, letters and
    characters beyond ASCII.  NULL counts as empty and has no places or matches.
    """
    table = [{"label": label, "rule": i, "keyword": keyword, "pattern": f" (?:{pattern})(?= )"}
             for i, (label, keyword, pattern) in enumerate(rules())]
    signatures = F.from_json(F.lit(json.dumps(table)), "array<struct<label:string,rule:int,keyword:string,pattern:string>>")
    gate = keyword_pattern([keyword for _, keyword, _ in rules()])
    full = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("full"))
    words = F.concat(F.lit(" "), F.trim(F.translate(F.regexp_replace("full", BETWEEN, " "), CAPITALS, CAPITALS.lower())), F.lit(" "))
    normal = full.select(key, F.regexp_count("full", F.lit(WORD)).cast("long").alias("n_words"),
                         F.when(F.col("full").rlike(gate), words).alias("words"))

    def place(phrase: str, label: str) -> Column:
        return F.struct(F.lit(label).alias("label"), F.lit(len(phrase.split())).alias("length"),
                        F.split("words", f" {phrase}(?= )", -1).alias("around"))

    def blanks(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    around = F.array(*[place(phrase, label) for phrase, label in PHRASES.items()])
    places = F.transform(F.filter("around", lambda x: F.size(x["around"]) > 1), lambda x: F.struct(
        x["label"].alias("label"), (F.size(x["around"]) - 1).cast("long").alias("count"),
        blanks(x["around"][0]).cast("long").alias("first_word"),
        (F.col("n_words") - x["length"] - blanks(F.element_at(x["around"], -1)) + 1).alias("last_word")))
    parts = F.regexp_extract_all("words", F.lit(f"(?s).{{1,{WINDOW}}}"), F.lit(0))
    windows = F.transform("parts", lambda own, i: F.struct(
        F.coalesce(F.right(F.get("parts", i - 1), F.lit(LONGEST)), F.lit("")).alias("before"), own.alias("own"),
        F.coalesce(F.left(F.get("parts", i + 1), F.lit(LONGEST)), F.lit("")).alias("after")))
    joined = F.transform("windows", lambda w: F.struct(
        F.concat(w["before"], w["own"], w["after"]).alias("text"), F.length(w["before"]).alias("low"),
        (F.length(w["before"]) + F.length(w["own"])).alias("high")))
    keyed = F.transform("windows", lambda w: F.struct(
        w["text"].alias("text"), w["low"].alias("low"), w["high"].alias("high"),
        F.array_distinct(F.regexp_extract_all(w["text"], F.lit(gate), F.lit(0))).alias("keywords")))
    found = F.transform("windows", lambda w: F.struct(
        w["low"].alias("low"), w["high"].alias("high"), _detections(w, signatures).alias("found")))
    return (normal.select(key, "n_words", F.when(F.col("words").isNotNull(), around).alias("around"), parts.alias("parts"))
            .select(key, "n_words", places.alias("places"), "parts")
            .withColumn("windows", windows).drop("parts")
            .withColumn("windows", joined).withColumn("windows", keyed).withColumn("windows", found)
            .select(key, "n_words", F.coalesce("places", F.array()).alias("places"),
                    F.coalesce(F.flatten(F.transform("windows", _resolved)), F.array()).alias("matches")))
