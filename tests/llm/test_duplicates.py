"""Near copies, repeated passages and benchmark passages against brute force, on made-up texts."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import decontaminate, jaccard_join, neighbours, repeats


def made_up_texts(seed=1, n=60):
    """Random words, with copies, near copies, a passage in many texts, and odd rows."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(3000)] + ["É", "Łx"]

    def words(k):
        return [str(w) for w in rng.choice(vocabulary, k)]

    texts = [words(int(k)) for k in rng.integers(1, 400, n)]
    passage = words(90)
    for i in range(0, n, 3):
        texts.append(texts[i][:20] + passage + words(30))
        near = list(texts[i])
        for at in rng.integers(0, len(near), max(1, len(near) // 50)):
            near[at] = "changed"
        texts += [near, texts[i]]
    return [" ".join(t) for t in texts] + [None, "", " \n", "One Two", "one two", "one two three", "la " * 700, "la " * 300]


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = made_up_texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(df).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert jaccard_join.group_similar(df.limit(0)).count() == 0


def test_one_row_of_near_copies_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (2, three), (1, three + " end"), (5, None), (6, None)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (None, two), (1, three + " end"), (5, None), (6, None)])


def test_removed_repeats_equal_brute_force(spark):
    texts = made_up_texts(seed=2)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in repeats.remove_repeats(rows).collect()}
    for i, d in enumerate(data):
        covered = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                covered[k:k + 400] = True
        assert bytes(found[i].kept) == np.frombuffer(d, np.uint8)[~covered].tobytes()
        assert found[i].n_removed == covered.sum()
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = [f"q{i}" for i in range(30)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = ["clean text " * 50, "before " + " ".join(item) + " after", "X. " + ", ".join(changed).upper() + "!", " ".join(item[:8]), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_overlaps(documents, tests).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontaminate.decontaminate(documents, tests).collect()} == {0, 3, 4, 5}
    assert decontaminate.decontaminate(documents, tests.limit(0)).count() == len(texts)


def test_overlaps_equal_brute_force(spark):
    # Made-up items of every length; texts hold them with up to four words replaced, cut short, or alone.
    rng = np.random.default_rng(3)
    items = [[f"q{w}" for w in rng.integers(0, 400, n)] for n in [*range(1, 16), 13, 13, 20, 30]]
    texts = []
    for item in items:
        for replaced in (0, 1, 2, 3, 3, 3, 4):
            copy = list(item)
            for at in rng.choice(len(item), min(replaced, len(item)), replace=False):
                copy[at] = "other"
            texts += [copy, [f"x{w}" for w in rng.integers(0, 99, 20)] + copy + ["end"] * int(rng.integers(0, 3))]
        texts += [item[:10], item[2:]]

    def best(text, item):
        if len(item) < 5:
            return len(item) if text == item else 0
        return max(sum(text[shift + i:shift + i + 1] == [item[i]] for i in range(first, min(first + 13, len(item))) if shift + i >= 0)
                   for shift in range(-len(item), len(text)) for first in range(max(1, len(item) - 12)))

    expected = {(t, i): equal for t, text in enumerate(texts) for i, item in enumerate(items)
                if set(text) & set(item) for equal in [best(text, item)] if equal >= min(10, len(item))}
    documents = spark.createDataFrame([(t, " ".join(text)) for t, text in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(item), "?") for i, item in enumerate(items)], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r.equal_words for r in decontaminate.find_overlaps(documents, tests).collect()}
    assert found == expected
    twice = decontaminate.find_overlaps(documents.unionByName(documents), tests)
    assert {(r.doc_id, r.item_id): r.equal_words for r in twice.collect()} == expected and twice.count() == len(expected)


def test_decontamination_judges_rows_whatever_their_ids(spark):
    item = " ".join(f"q{i}" for i in range(30))
    rows = [(1, item, 5), (1, "clean", 5), (None, item, 5), (None, "clean", 5), (2, item, 5), (2, item, 5), (None, None, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = decontaminate.decontaminate(documents, tests)
    assert kept.columns == documents.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "clean", 5), (None, "clean", 5), (None, None, 5)])


def test_cut_texts_keep_their_own_replacement_characters(spark):
    # The repeated bytes end inside a character: é and ê share their first byte.
    passage = "".join(f"{i} " for i in range(200))
    texts = ["\ufffd a é" + passage + "é b", "c è" + passage + "ê d", "\ufffd alone"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()}
    assert {i: r.text for i, r in kept.items()} == {0: "\ufffd a é b", 1: "c è d", 2: "\ufffd alone"}
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_pipeline_cuts_passages_of_fifty_words_but_leaves_leaks_to_be_found(spark, tmp_path):
    # Made-up texts; both passages have less than 400 bytes.
    shared, leaked = (" ".join(f"{letter}{i}" for i in range(55)) for letter in "ab")
    assert len(shared) < 400
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["uno " + shared + " two", "three " + shared + " four", "five " + leaked, "six " + leaked, None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    cut = dict(corpus_pipeline.STAGES)["suffix-array dedup"](spark, documents, str(tmp_path))
    assert [r.text for r in cut.orderBy("doc_id").collect()] == ["unotwo", "threefour", *texts[2:]]
    left = corpus_pipeline.drop_benchmark_passages(spark, cut, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {0, 1, 4}


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]  # a large group of copies
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        expected = np.lexsort((np.arange(3000), -score))[:5]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        if 100 <= q < 400:
            assert own == expected.tolist()
        hits += len(set(own) & set(expected.tolist()))
    assert len(found) == 300 and hits >= 0.9 * 300
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0
