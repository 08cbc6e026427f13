"""Source audit, filter audit and licence scan against brute force, with odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.oracle import compare, duckdb_for
from tillroll.llm import divergence, filter_audit, licenses

# Made-up documents: missing and repeated ids, texts, languages and sources, blank and very long texts.
ODD_ROWS = [
    (1, "the cat the dog", "en", "a", 1), (1, "the cat the dog", "en", "a", 1), (None, "the cat the dog", "en", "a", 1),
    (2, "the cat the dog", "en", "b", 1), (3, None, "en", "c", 1), (4, "", None, None, 1), (5, "", None, None, 1),
    (6, " \t\n", "fr", "a", 1), (7, "MUCH SHOUTING Here Ünïcode ünïcode ÜNÏCODE x", "fr", "b", 1),
    (8, "ünïcode the $ symbol", "fr", None, 1), (9, "ünïcode the Cat", "fr", "b", 1), (10, "word " * 300_000 + "end", "en", "a", 1),
    (11, "cat dog bird " * 60, "en", "b", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    columns = "doc_id long, text string, lang string, source string, rank int"
    rng = random.Random(5)
    more = [(100 + i, " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"]) for _ in range(rng.randrange(40))),
             rng.choice(["en", "fr"]), rng.choice("abcd"), i) for i in range(200)]
    spark.createDataFrame(ODD_ROWS + more, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1, 0), (1, 0, 1), (7, None, 1), (10, 1, None), (None, 1, 1), *((100 + i, i % 2, i % 3 % 2) for i in range(90))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("report,sql", [(divergence.source_audit, divergence.SOURCE_AUDIT_SQL),
                                        (filter_audit.audited_filters, filter_audit.AUDITED_FILTERS_SQL)])
def test_audits_match_sql(spark, sf001, odd_folder, report, sql):
    for folder in (sf001, odd_folder):
        problems = compare(report(spark, folder), duckdb_for(folder), sql)
        assert not problems, "\n".join(problems)


def test_audits_of_no_documents_are_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.audit_sources(none).count() == 0
    rows, failing = filter_audit.failing_ids(none)
    assert rows.count() == 0 and {name: table.count() for name, table in failing.items()} == dict.fromkeys("ABCDE", 0)


def test_skyband_keeps_what_fewer_than_k_others_dominate():
    rng = np.random.default_rng(3)
    for n, k in ((1, 1), (40, 3), (1500, 7)):
        high, low = rng.integers(1, 30, n), rng.integers(1, 30, n)
        items = [f"{i:05}é" for i in rng.permutation(n)]
        dominated = [sum(high[j] >= high[i] and low[j] <= low[i] and items[j] < items[i] for j in range(n)) for i in range(n)]
        kept = divergence.skyband(high, low, pa.array(items), k)
        assert sorted(kept.tolist()) == [i for i in range(n) if dominated[i] < k]


def test_shares_stay_exact_for_counts_beyond_a_billion():
    for count, total in ((0, 1), (7, 9), (3 * 10 ** 12, 4 * 10 ** 15 + 1)):
        found = divergence._shares(np.array([count]), np.array([total]))[0]
        assert found == 1 + 10 ** 9 * (count + 1) // total


def test_phrases_are_found_wherever_they_stand(spark, odd_folder):
    texts = ["CC-BY, cc by; cc  BY", "all rights reserved. ALL RIGHTS\nreserved", "ccby cc, bye", "general public license" * 2,
             "ünder the General Public License ©", None, "", "a a a a"]
    phrases = licenses.PHRASES | {"a a": "double"}
    rows = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string")
    found = {r.text: r for r in licenses.scan_licenses(rows, phrases=phrases).collect()}
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words))
                      if words[at: at + len(phrase.split())] == phrase.split())
        assert found[text].n_words == len(words)
        assert sorted((p.first_word, p.label) for p in found[text].places) == want


@pytest.mark.parametrize("text,labels", [
    # Notices as projects write them; the names around them are made up.
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("GNU Affero General Public License v3 or later", ["AGPL-3.0-or-later"]),
    ("the GNU Lesser General Public License and the GNU General Public License, version 2", ["GPL-2.0-only", "LGPL"]),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["MIT"]),
    ("Copyright (c) 2019 Example Makers", ["copyright"]),
    ("She was permitted to use the library on the common", []),
])
def test_the_rule_of_higher_priority_hides_what_it_contains(text, labels):
    scanner = licenses.LicenseScanner(licenses.default_rules(), {})
    assert sorted({label for label, *_ in scanner.scan(text.encode())[2]}) == labels


@pytest.mark.parametrize("alternative", [0, -1])
def test_every_match_holds_the_keyword(alternative):
    # One text per rule, written from its pattern without options.
    def chosen(group):
        return "" if group[2] else group[1].split("|")[alternative]

    rules = licenses.default_rules()
    scanner = licenses.LicenseScanner(rules, {})
    for rule in rules:
        text = re.sub(r"\[a-z[^]]*\]\{[^}]*\}", "word ", rule.pattern.replace("[cs]", "s").replace("[0-9]{2}", "19"))
        while "(?:" in text:
            text = re.sub(r"\(\?:([^()]*)\)(\??)", chosen, text)
        text = re.sub(" +", " ", re.sub(r".\?", "", text))
        assert rule.keyword in text.split(), rule
        assert scanner.scan(text.encode())[2], rule


def test_scan_of_many_overlapping_detections_and_empty_tables(spark):
    text = "gnu gpl 3 0 " * 50_000
    rows = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    counts = [len(r.detections) for r in licenses.scan_licenses(rows).collect()]
    assert counts == [50_000] * 2
    assert licenses.scan_licenses(rows.limit(0)).count() == 0
