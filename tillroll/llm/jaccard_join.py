"""N-gram Jaccard join: groups of texts whose sets of word shingles are nearly equal.

Sort the shingles of two similar texts by any order that holds for all texts, and their
first few must have one in common. Texts are compared only if that is so under several
orders at once. All orders put frequent shingles last, so a passage that many texts share
rarely brings them together; equal sets are one text, and large groups are linked to a
few of their members before the pairs that remain are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bitfilter import hash_filter, may_hold
from tillroll.llm.words import mix, shingle_hashes, slices, word_hashes
from tillroll.operators.graph import link_components
from tillroll.session import free_finished_shuffles, materialize, release

SHINGLE_WORDS = 5
#: Texts are linked when 100 * shared shingles >= PERCENT * all shingles of the two.
PERCENT = 75
#: Slots in which shingles are counted to tell frequent ones; each task reports its fullest.
SLOT_BITS, REPORTED_SLOTS = 20, 4096
#: One value per order; it decides the order of equally frequent shingles.
ORDERS = (0x243F6A8885A308D3, 0x13198A2E03707344)
#: How often large groups are linked to one of their members before pairs are formed.
PIVOT_ROUNDS = 2


def _sets(part: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text."""
    shingles, first = shingle_hashes(*word_hashes(part), SHINGLE_WORDS)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(shingles[a:b])


def _signature(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ mix(shingles).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _full_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for part in slices(batch, 0):
            counts += np.bincount(_slot(np.concatenate([np.zeros(0, np.uint64), *_sets(part.column(0))])), minlength=len(counts))
    top = np.argpartition(counts, -REPORTED_SLOTS)[-REPORTED_SLOTS:]
    top = top[counts[top] > 1]
    yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(counts[top])], names=["slot", "n"])


def _ranked(shingles: np.ndarray, frequency: np.ndarray, order: int) -> np.ndarray:
    """Values that sort the shingles: first by how frequent they are, then by the order's own hash."""
    return frequency[_slot(shingles)] << np.uint64(58) | mix(shingles ^ np.uint64(order)) >> np.uint64(6)


def _prefix(shingles: np.ndarray, frequency: np.ndarray, order: int) -> np.ndarray:
    """The first shingles under an order, sorted: as many as two linked texts cannot both do without."""
    length = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    ranked = _ranked(shingles, frequency, order)
    return np.sort(np.partition(ranked, length - 1)[:length]) if len(ranked) else ranked


def _least_shared(shingles: np.ndarray, frequency: np.ndarray) -> int:
    """How many of a text's first shingles are also first ones elsewhere, if it is linked to any text.

    At most a quarter of its shingles is missing from the other text. Among those not frequent,
    the first ones are a sample drawn by hash, so their number is close to its mean: eight standard
    deviations below it lie fewer than one in 10**14 linked texts. Small sets need just one.
    """
    n, rare = len(shingles), int((frequency[_slot(shingles)] == 0).sum())
    missing = n - -(-PERCENT * n // 100)
    length = missing + 1
    if rare <= length:
        return 1
    mean = length * (1 - missing / rare) * 4 * rare / (3 * rare + n)  # the other text may be a third larger
    return max(1, int(mean - 8 * (length / 3) ** 0.5))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def _reachable(a: str, b: str) -> Column:
    """Whether two sets can still be linked if the first shingle they share has these places in them.

    `a` and `b` are the sets' columns: `n`, the number of shingles, and `place`, how many come before.
    Nothing before it is shared, so the sets have at most what follows in common.
    """
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + PERCENT) * left >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that pass all filters, the cheapest first, and are similar enough."""
    def look_up(found: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            found = found.join(sets.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return found

    sized = look_up(pairs, "n").where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    common = look_up(sized, "firsts", "needed").withColumn("common", F.array_intersect("firsts_a", "firsts_b")) \
        .where(F.size("common") >= F.greatest("needed_a", "needed_b"))
    placed = [F.struct(F.col(f"n_{side}").alias("n"), (F.array_position(f"firsts_{side}", F.array_min("common")) - 1).alias("place")).alias(side * 2)
              for side in ("a", "b")]
    agreed = common.select("a", "b", "n_a", "n_b", *placed).where(_reachable("aa", "bb")).select("a", "b", "n_a", "n_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return look_up(agreed, "shingles").where((100 + PERCENT) * shared >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def group_similar(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id linked to it by any steps.

    `documents` has doc_id and text. Words are runs of non-blanks, with A-Z as a-z. A text of
    fewer than five words has its whole word sequence as its only shingle; one without words,
    or null, has none and is linked to nothing. Rows with the same id are documents of their
    own that share it; a null id is never the smallest of a group that has another.
    """
    spark, texts = documents.sparkSession, documents.select("text")
    slots = texts.mapInArrow(_full_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << SLOT_BITS, np.int64)
    counts[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    frequency = spark.sparkContext.broadcast(np.minimum(np.log2(counts) // 2, 31).astype(np.uint64))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()  # equal sets of one task need only one prefix
        for batch in batches:
            for part in slices(batch, 1):
                sets = list(_sets(part.column(1)))
                ids = [_signature(s) if len(s) else None for s in sets]
                new = [s is not None and s not in met and not met.add(s) for s in ids]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                    _lists([_prefix(s, frequency.value, ORDERS[0]) if own else s[:0] for s, own in zip(sets, new)]),
                    pa.array([_least_shared(s, frequency.value) if own else 0 for s, own in zip(sets, new)], pa.int64())],
                    names=["doc_id", "n_shingles", "set_id", "prefix", "needed"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = materialize(documents.select("doc_id", "text").mapInArrow(
        prefixes, f"doc_id {id_type}, n_shingles long, set_id long, prefix array<long>, needed long"), "prefixes")
    shared = materialize(
        described.select("set_id", F.explode("prefix").alias("first")).groupBy("first")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("first"), "shared")
    free_finished_shuffles(spark)
    members = _members(described, shared)
    release(shared)
    free_finished_shuffles(spark)
    sets = _candidate_sets(texts, members, frequency)
    free_finished_shuffles(spark)
    links = _links(members, sets)
    release(members, sets)
    labels = link_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group_id"))
    release(links)
    of_set = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least_id")) \
        .join(labels, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    of_group = of_set.groupBy("group_id").agg(F.min("least_id").alias("component_id"))
    groups = of_set.join(of_group, "group_id").select("set_id", "component_id")
    return described.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _members(described: DataFrame, shared: DataFrame) -> DataFrame:
    """Which sets hold which shared first shingles, (first, set_id), if they hold as many as a link takes.

    `place` tells how many of the set's `n` shingles come before, `share` how much of its first
    shingles others have too.
    """
    # The upper six bits hold the frequency; only the others are spread evenly.
    known = described.sparkSession.sparkContext.broadcast(hash_filter(shared.select(F.shiftleft("first", 6).alias("h")), "h"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(2)
            values = prefixes.flatten().to_numpy().view(np.uint64)
            keep = np.flatnonzero(may_hold(known.value, values << np.uint64(6)))
            row = np.repeat(np.arange(len(batch)), np.asarray(prefixes.value_lengths().fill_null(0)))[keep]
            start = np.cumsum([0, *prefixes.value_lengths().fill_null(0).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(values[keep].view(np.int64)), pa.array(keep - start[row])], names=["set_id", "n", "first", "place"])

    held = described.where("size(prefix) > 0").select("set_id", F.col("n_shingles").alias("n"), "prefix") \
        .mapInArrow(reduce, "set_id long, n long, first long, place long")
    held = materialize(held.join(shared, "first").select("first", "set_id", "n", "place").distinct(), "held")
    needed = described.where("needed > 0").groupBy("set_id").agg(
        F.max("needed").alias("needed"), F.max(F.size("prefix")).alias("length"))
    enough = materialize(held.groupBy("set_id").agg(F.count("*").alias("n")).join(needed, "set_id")
                         .where("n >= needed").select("set_id", (F.col("n") / F.col("length")).alias("share")), "enough")
    members = materialize(held.join(enough, "set_id"), "members")
    release(held, enough)
    return members


def _candidate_sets(texts: DataFrame, members: DataFrame, frequency) -> DataFrame:
    """The shingles of every set among the members, and its first ones under the other order."""
    wanted = members.select("set_id").distinct()
    known = texts.sparkSession.sparkContext.broadcast(hash_filter(wanted, "set_id"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in slices(batch, 0):
                sets = [s for s in _sets(part.column(0)) if len(s)]
                ids = np.array([_signature(s) for s in sets], np.int64)
                keep = [i for i in np.flatnonzero(may_hold(known.value, ids.view(np.uint64)))
                        if ids[i] not in met and not met.add(ids[i])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[keep]), pa.array([len(sets[i]) for i in keep], pa.int64()),
                     pa.array([_least_shared(sets[i], frequency.value) for i in keep], pa.int64()),
                     _lists([_prefix(sets[i], frequency.value, ORDERS[1]) for i in keep]), _lists([sets[i] for i in keep])],
                    names=["set_id", "n", "needed", "firsts", "shingles"])

    found = texts.mapInArrow(collect, "set_id long, n long, needed long, firsts array<long>, shingles array<long>")
    return materialize(found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect every two sets which similar pairs connect."""
    links, labelled = None, members.withColumn("label", F.col("set_id"))
    for k in range(PIVOT_ROUNDS):
        # Compare every set with one member of each of its buckets: as many pairs as rows.
        # First the one that has most in common with others: copies of one text may be nearer to it than
        # to each other. Then any, by hash.
        rank = F.struct(F.lit(0.0) if k else -F.col("share"), F.xxhash64(F.lit(k), "set_id"))
        pivot = F.min_by(F.struct("set_id", "label", "n", "place"), rank)
        pairs = labelled.alias("own").join(labelled.groupBy("first").agg(pivot.alias("pivot")), "first") \
            .where((F.col("label") != F.col("pivot.label")) & _reachable("own", "pivot")) \
            .select(F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b")).distinct()
        found = _verified(pairs, sets)
        links = materialize(found if links is None else links.union(found), "links")
        before, labelled = labelled, materialize(_relabelled(members, links), "labelled")
        release(before)
        free_finished_shuffles(members.sparkSession)
    # Of the buckets that still hold several groups, all pairs across groups.
    mixed = labelled.groupBy("first").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.mode("label").alias("main")) \
        .where("low < high").select("first", "main")
    right = materialize(labelled.join(mixed, "first"), "mixed")
    release(labelled)
    pairs = right.where("label != main").alias("x").join(right.alias("y"), "first") \
        .where("x.label != y.label and (y.label = y.main or x.set_id < y.set_id)").where(_reachable("x", "y")) \
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    found = materialize(links.union(_verified(pairs, sets)), "links")
    release(links, right)
    free_finished_shuffles(members.sparkSession)
    return found


def _relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    labels = link_components(links)
    return members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "first", "set_id", "n", "place", "share", F.coalesce("component", "set_id").alias("label"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet"))
