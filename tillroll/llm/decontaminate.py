"""Benchmark decontamination with spaced seeds.

A spaced seed hashes only some words of a window and ignores the rest, so a copied
passage is still found where words at ignored positions were replaced. Test items and
training texts are joined on seed hashes; around each hit the aligned words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bitfilter import hash_filter, may_hold
from tillroll.llm.columns import free_name
from tillroll.llm.words import PUNCTUATION_AND_BLANKS, mix, slices, word_hashes
from tillroll.session import materialize

#: A passage is copied if, of so many aligned words in a row, at least so many are equal.
WINDOW_WORDS, EQUAL_WORDS = 13, 10
#: Seeds over a window of words: 1 counts, 0 is ignored. Wherever the words of a copied passage
#: were replaced, at least one of the seeds lies on equal words only.
SEEDS = ("11111", "110111", "111101", "110010101")
#: Texts with fewer words than this are shorter than every seed and are hashed as a whole.
SHORTEST_SEED = min(map(len, SEEDS))


def _seed_hashes(words: np.ndarray, starts: np.ndarray, seed: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the seed's window lies within one text, and the hashes there."""
    n, span = len(words), len(seed)
    if n < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.full(n - span + 1, int(seed, 2), np.uint64)
    for k in (k for k, counts in enumerate(seed) if counts == "1"):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[k: n - span + 1 + k]
    crosses = np.zeros(n + 1, np.int64)
    inner = starts[(starts > 0) & (starts < n)]
    np.add.at(crosses, np.maximum(inner - span + 1, 0), 1)
    np.add.at(crosses, inner, -1)
    at = np.flatnonzero(np.cumsum(crosses)[: n - span + 1] == 0)
    return at, mix(rolled[at])


def _whole_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts too short for any seed begin, and the hashes of all their words."""
    sizes = np.diff(starts)
    short = np.flatnonzero((sizes > 0) & (sizes < SHORTEST_SEED))
    rolled = sizes[short].astype(np.uint64)
    for k in range(SHORTEST_SEED - 1):
        longer = sizes[short] > k
        rolled[longer] = rolled[longer] * np.uint64(0xD6E8FEB86659FD93) + words[starts[short[longer]] + k]
    return starts[short], mix(rolled)


def _all_hashes(words: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [*(_seed_hashes(words, starts, seed) for seed in SEEDS), _whole_hashes(words, starts)]


def _test_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            words, starts = word_hashes(part.column(1), PUNCTUATION_AND_BLANKS)
            for at, hashes in _all_hashes(words, starts):
                item = np.searchsorted(starts, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(item)), pa.array(hashes.view(np.int64)), pa.array(at - starts[item])],
                    names=["test_row", "seed_hash", "test_at"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            words, starts = word_hashes(part.column(1), PUNCTUATION_AND_BLANKS)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["test_row", "test_words"])


def find_overlaps(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, equal_words): texts that hold a passage of a test item.

    `documents` has doc_id and text, `tests` item_id and text; other columns are ignored.
    Words are compared without case and punctuation. Of 13 words in a row, 10 must be equal;
    of an item with fewer words than that, 10 or all. Items of one to four words say too little
    to be told from chance inside a text, so only a text of the same words matches them. Null and
    empty texts match nothing. Repeated ids give one pair each.
    """
    spark = documents.sparkSession
    numbered = materialize(tests.select(F.monotonically_increasing_id().alias("test_row"), "item_id", F.lower("text").alias("text")), "tests")
    seeds = materialize(numbered.select("test_row", "text").mapInArrow(
        _test_seeds, "test_row long, seed_hash long, test_at long"), "test-seeds")
    known = spark.sparkContext.broadcast(hash_filter(seeds, "seed_hash"))

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of words around possible hits, with the hits in them."""
        for batch in batches:
            for part in slices(batch, 1):
                words, starts = word_hashes(part.column(1), PUNCTUATION_AND_BLANKS)
                hits = [(at[keep], hashes[keep]) for at, hashes in _all_hashes(words, starts)
                        for keep in [may_hold(known.value, hashes)]]
                at, hashes = (np.concatenate(x) for x in zip(*hits))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                text = np.searchsorted(starts, at, side="right") - 1
                new = np.concatenate([[True], (np.diff(at) > 2 * WINDOW_WORDS) | (np.diff(text) > 0)])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at)) - 1
                begin = np.maximum(at[first] - WINDOW_WORDS, starts[text[first]])
                end = np.minimum(at[last] + 2 * WINDOW_WORDS, starts[text[first] + 1])
                region = np.cumsum(new) - 1
                offsets = pa.array(np.append(first, len(at)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(text[first])),
                    pa.array([words[a:b].view(np.int64) for a, b in zip(begin, end)], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(at - begin[region]))],
                    names=["doc_id", "words", "hashes", "at"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = materialize(documents.select("doc_id", F.lower("text")).mapInArrow(
        regions, f"doc_id {id_type}, words array<long>, hashes array<long>, at array<long>")
        .withColumn("region", F.monotonically_increasing_id()), "regions")
    hits = found.select("region", F.explode(F.arrays_zip("hashes", "at")).alias("hit")) \
        .select("region", F.col("hit.hashes").alias("seed_hash"), "hit.at")
    aligned = hits.join(seeds, "seed_hash").select("region", "test_row", (F.col("at") - F.col("test_at")).alias("shift")).distinct()
    test_words = numbered.select("test_row", "text").mapInArrow(_words, "test_row long, test_words array<long>") \
        .join(numbered.select("test_row", "item_id"), "test_row")
    equal = F.transform("test_words", lambda word, i: F.coalesce(
        F.when(i + F.col("shift") >= 0, (F.get("words", (i + F.col("shift")).cast("int")) == word).cast("int")), F.lit(0)))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("equal") - WINDOW_WORDS + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice("equal", i, F.lit(WINDOW_WORDS)), F.lit(0), lambda a, b: a + b)))
    return aligned.join(found.select("region", "doc_id", "words"), "region").join(test_words, "test_row") \
        .withColumn("equal", equal).select("doc_id", "item_id", best.alias("equal_words"),
                                           F.least(F.size("equal"), F.lit(EQUAL_WORDS)).alias("needed")) \
        .where(F.col("equal_words") >= F.col("needed")) \
        .groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"))


def decontaminate(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no passage of a test item.

    Each row is judged by its own text, so ids may be missing or shared.
    """
    key = free_name(documents, "_row")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    leaked = find_overlaps(keyed.select(F.col(key).alias("doc_id"), "text"), tests).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaked, key, "left_anti").select([F.col(f"`{c}`") for c in documents.columns])


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
