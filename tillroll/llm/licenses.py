"""Licence scan: which licences and rights notices a text holds, and where.

Texts are reduced to lower-case words. A rule is tried only on texts that hold its keyword, so
most texts meet no pattern at all. Where detections overlap, the order of the rules decides: one
that lies wholly within another of higher priority is dropped, so the GPL named inside an Affero
GPL notice isn't reported as a licence of its own. Fixed phrases are reported wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import add_columns
from tillroll.llm.license_rules import NAMES, NOTICES, TEXTS
from tillroll.llm.words import PUNCTUATION_AND_BLANKS, cleaning_table

#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_PLACES = T.ArrayType(T.StructType().add("label", "string").add("first_word", "long").add("last_word", "long").add("score", "double"))


class Rule(NamedTuple):
    """A licence's label, a word that every match contains, a pattern of words, and how sure a match is."""

    label: str
    keyword: str
    pattern: str
    score: float


def default_rules() -> list[Rule]:
    """All signatures in order of priority: identifier tags, licence texts, names, then bare notices."""
    labels = dict.fromkeys(label for label, _, _ in TEXTS + NAMES if label[0].isupper() or label[0].isdigit())
    words = {label: re.sub("[^a-z0-9]+", " ", label.lower()) for label in labels}
    longest_first = sorted(labels, key=lambda label: -len(words[label]))
    return [*(Rule(label, "spdx", f"spdx licen[cs]e identifier {words[label]}", 1.0) for label in longest_first),
            *(Rule(*row, 0.9) for row in TEXTS), *(Rule(*row, 0.7) for row in NAMES), *(Rule(*row, 0.3) for row in NOTICES)]


class LicenseScanner:
    """Finds rules and phrases in one text at a time."""

    def __init__(self, rules: list[Rule], phrases: dict[str, str]):
        self.cleaning = cleaning_table(PUNCTUATION_AND_BLANKS)
        self.rules = [(rule, re.compile(b" (?:%s)(?= )" % rule.pattern.encode())) for rule in rules]
        # A lookahead finds places that overlap, too.
        self.phrases = [(label, phrase.count(" "), re.compile(b"(?= %s )" % re.escape(phrase.encode()))) for phrase, label in phrases.items()]
        self.by_keyword: dict[bytes, list[int]] = {}
        for priority, rule in enumerate(rules):
            self.by_keyword.setdefault(rule.keyword.encode(), []).append(priority)
        self.first_words: dict[bytes, list[int]] = {}
        for at, phrase in enumerate(phrases):
            self.first_words.setdefault(phrase.encode().split()[0], []).append(at)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """The number of words, the places of phrases and the detections, as (label, first word, last word, score)."""
        words = text.translate(self.cleaning).split()
        held = set(words)
        rules = sorted(at for word in self.by_keyword.keys() & held for at in self.by_keyword[word])
        phrases = sorted(at for word in self.first_words.keys() & held for at in self.first_words[word])
        if not rules and not phrases:
            return len(words), [], []
        line = b" " + b" ".join(words) + b" "
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        places = []
        for label, more, pattern in (self.phrases[at] for at in phrases):
            first = np.searchsorted(blanks, [match.start() for match in pattern.finditer(line)])
            places += [(label, int(word), int(word) + more, 0.5) for word in first]

        found: list[tuple] = []
        starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of detections so far; ends never fall
        for rule, pattern in (self.rules[at] for at in rules):
            spans = np.array([match.span() for match in pattern.finditer(line)], np.int64).reshape(-1, 2)
            if not len(spans):
                continue
            before = np.searchsorted(starts, spans[:, 0], side="right")
            spans = spans[np.append(-1, ends)[before] < spans[:, 1]]
            found += [(rule.label, int(first), int(last) - 1, rule.score) for first, last in np.searchsorted(blanks, spans)]
            order = np.argsort(np.concatenate([starts, spans[:, 0]]), kind="stable")
            starts = np.concatenate([starts, spans[:, 0]])[order]
            ends = np.maximum.accumulate(np.concatenate([ends, spans[:, 1]])[order])
        return len(words), places, found


def scan_licenses(documents: DataFrame, text: str = "text", rules: list[Rule] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """The documents with `n_words`, `places` of phrases and `detections`, each with label, words covered and score.

    Words are runs of letters, digits and characters beyond ASCII, counted from 0. A null text
    has none. Columns that already have one of these names are replaced, all others are kept.
    """
    rules = default_rules() if rules is None else rules
    phrases = PHRASES if phrases is None else phrases
    schema = T.StructType().add("n_words", "long").add("places", _PLACES).add("detections", _PLACES)
    scanners: list[LicenseScanner] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not scanners:  # once per Python worker
            scanners.append(LicenseScanner(rules, phrases))
        rows = [scanners[0].scan(value.as_py() or b"") for value in texts.cast(pa.binary())]
        spans = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        keys = ("label", "first_word", "last_word", "score")
        lists = [pa.array([[dict(zip(keys, place)) for place in row[at]] for row in rows], spans) for at in (1, 2)]
        return [pa.array([row[0] for row in rows], pa.int64()), *lists]

    return add_columns(documents, text, schema, compute)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its length in words, where fixed phrases stand, the labels found, and the surest detection's score."""
    scanned = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"), F.array_max("places.first_word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("places.score", "detections.score")), F.lit(0.0)).alias("score"))
