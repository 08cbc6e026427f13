"""Language-model scoring with Katz backoff.

Counts of one to five are discounted after Good and Turing; what the discounts free goes to
unseen words, and, per context, to shorter n-grams through weights that make each
distribution sum to one.

Every n-gram of the training texts counts and stays in a Parquet table. The log-probability
of a text is a sum over its n-grams: one seen in training adds its gain over backing off, and
its weight as the context of the next word. Those with at least a fixed share of all training
tokens, of which at most 1 / share exist, are also held in memory; a text's others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import replace_columns
from tillroll.llm.hashindex import HashIndex
from tillroll.llm.words import slices, word_hashes
from tillroll.session import free_finished_shuffles, materialize

ORDER = 2
#: Least share of the training tokens for an n-gram that is held in memory.
LEAST_SHARE = 1e-6
#: Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text a start mark, its words and an end token; and where each text begins."""
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    begins = np.concatenate([[0], np.cumsum(counts + 2)])
    out = np.full(begins[-1], _START, np.uint64)
    out[np.arange(len(words)) + np.repeat(begins[:-1] + 1 - starts[:-1], counts)] = words
    out[begins[1:] - 1] = _END
    return out, begins


def _longer(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of an n-gram from those of its first and its last n - 1 words; see `_gram`."""
    def turned(h: np.ndarray, bits: int) -> np.ndarray:
        return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))

    one, two, three = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    start = np.uint64(42 + 0x27D4EB2F165667C5 + 8)
    h = turned(((context << np.uint64(1)) ^ suffix) * two, 31) * one ^ start
    h = turned(h, 27) * one + np.uint64(0x85EBCA77C2B2AE63)
    h = (h ^ (h >> np.uint64(33))) * two
    h = (h ^ (h >> np.uint64(29))) * three
    return h ^ (h >> np.uint64(32))


def _gram() -> Column:
    """The same hash as `_longer`, from the columns `context` and `suffix`."""
    return F.xxhash64(F.shiftleft("context", 1).bitwiseXOR(F.col("suffix")))


def _grams(words: np.ndarray, order: int) -> list[np.ndarray]:
    """Per length up to `order`, the hash of the n-gram that ends at each token, or 0 where a text is too short."""
    levels = [words]
    for _ in range(1, order):
        before, last = levels[-1][:-1], levels[-1][1:]
        whole = (before != 0) & (last != 0) & (words[1:] != _START)
        levels.append(np.concatenate([np.zeros(1, np.uint64), np.where(whole, _longer(before, last), np.uint64(0))]))
    return levels


def _counted(parts: Iterator[list[np.ndarray]], names: list[str], limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Distinct hashes with their counts, summed over as many parts as fit into `limit` values.

    A part has the hashes and then, for each of `names`, an array of values that they stand for.
    """
    held: list[list[np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        keys, *values = (np.concatenate(column) for column in zip(*held))
        held.clear()
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(v[first].view(np.int64)) for v in values), pa.array(counts)], names=[*names, "n"])

    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) >= limit:
            yield flush()
    if held:
        yield flush()


def _discounts(counts: DataFrame) -> np.ndarray:
    """What share of a count of 0, 1, ... DISCOUNTED is kept, after Good and Turing.

    Where the counts of counts give no share between 0 and 1, half an occurrence is taken off.
    """
    k = DISCOUNTED
    of = {row.n: row.types for row in counts.where(F.col("n") <= k + 1).groupBy("n").agg(F.count("*").alias("types")).collect()}
    kept = np.ones(k + 1)
    rest = (k + 1) * of.get(k + 1, 0) / of[1] if of.get(1) else 1.0
    for r in range(1, k + 1):
        turing = (r + 1) * of.get(r + 1, 0) / (r * of[r]) if of.get(r) else 0.0
        share = (turing - rest) / (1 - rest) if rest != 1 else 0.0
        kept[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return kept


class KatzModel:
    """The frequent n-grams: what each adds to the log10 probability of a text."""

    def __init__(self, tokens: int, types: int, unseen: float):
        self.tokens, self.types, self.unseen = tokens, types, unseen
        self.levels: list[HashIndex] = []
        self.counts: list[np.ndarray] = []
        self.gains: list[np.ndarray] = []
        self.weights: list[np.ndarray] = []

    def add(self, rows: pa.Table) -> None:
        """Add the n-grams (gram, n, gain, weight) that are one word longer than the last ones."""
        self.levels.append(HashIndex(rows.column("gram").to_numpy().view(np.uint64)))
        # The last entry is read at position -1, for what is not held.
        for held, name in ((self.counts, "n"), (self.gains, "gain"), (self.weights, "weight")):
            held.append(np.append(rows.column(name).to_numpy(), 0))

    def positions(self, words: np.ndarray) -> list[np.ndarray]:
        """Per level, where the n-gram that ends at each token is held, or -1."""
        return [level.find(grams) for level, grams in zip(self.levels, _grams(words, len(self.levels)))]

    def log10(self, found: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each token given those before it; n-grams not held count as unseen."""
        logs = np.log10(self.unseen) + self.gains[0][found[0]]
        for level in range(1, len(found)):
            context = np.concatenate([[-1], found[level - 1][:-1]])
            logs = logs + self.weights[level - 1][context] + self.gains[level][found[level]]
        return logs


def _looked_up(rows: DataFrame, table: DataFrame, key: str, least: int) -> DataFrame:
    """Join `table`, which has each key once. Its frequent keys, a bounded number, go to all executors,
    so only rows with a rare key are shuffled and no task gets all rows of a frequent one."""
    frequent = F.broadcast(table.where(F.col("times") >= least).drop("times"))
    rare = rows.join(frequent.select(key), key, "left_anti").join(table.where(F.col("times") < least).drop("times"), key)
    return rows.join(frequent, key).unionByName(rare)


def train(texts: DataFrame, order: int = ORDER, least_share: float = LEAST_SHARE) -> tuple[KatzModel, DataFrame]:
    """The model of frequent n-grams, and the table (gram, base, added) of all others.

    Words are runs of non-blanks with A-Z as a-z, and one end token closes each text. A
    null text is empty. Without any text every token is an unseen one, with probability 1.
    `added` is what an n-gram adds to the score of a text, `base` what a word adds to its base score.
    """
    texts = texts.select("text")

    def counter(length: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def parts() -> Iterator[list[np.ndarray]]:
                for batch in batches:
                    for part in slices(batch, 0):
                        grams = _grams(_tokens(part.column(0))[0], length)
                        if length == 1:
                            yield [grams[0], grams[0]]
                        else:
                            at = np.flatnonzero(grams[-1])
                            yield [grams[-1][at], grams[-2][at - 1], grams[-2][at]]
            yield from _counted(parts(), ["gram"] if length == 1 else ["context", "suffix"])
        return count

    start, n = int(_START.view(np.int64)), F.col("n")
    words = materialize(texts.mapInArrow(counter(1), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "words")
    counts = words.where(F.col("gram") != start)
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    kept = _discounts(counts)
    seen = (counts.agg(F.sum(_share(n, kept) * n).alias("seen")).first().seen or 0.0) / max(size.tokens, 1)
    unseen = max(1 - seen, 0.5 / (size.tokens + 1)) if size.tokens else 1.0
    model = KatzModel(size.tokens, size.types, unseen)
    least = max(1, int(np.ceil(size.tokens * least_share)))
    scale = (1 - unseen) / seen / size.tokens if seen else 1.0
    log = F.log10(_share(n, kept) * n * scale)
    level = words.select("gram", "n", log.alias("log"), (log - float(np.log10(unseen))).alias("gain"))
    base, others = F.log10((n + 0.1) / 0.1), None

    for length in range(2, order + 2):
        if length <= order:
            grams = materialize(texts.mapInArrow(counter(length), "context long, suffix long, n long")
                                .groupBy("context", "suffix").agg(F.sum("n").alias("n")), "grams")
            free_finished_shuffles(texts.sparkSession)
            left = _share(n, _discounts(grams)) * n
            shorter = level.select(F.col("gram").alias("suffix"), F.col("log").alias("lower"), n.alias("times"))
            grams = _looked_up(grams.withColumn("left", left), shorter, "suffix", least)
            # Where nothing was discounted, one unseen word more is counted.
            total = F.when(F.col("times") - F.col("left") < 0.5 * F.col("times") / (F.col("times") + 1), F.col("times") + 1).otherwise(F.col("times"))
            contexts = materialize(
                grams.groupBy("context").agg(F.sum("n").alias("times"), F.sum("left").alias("left"), F.sum(F.pow(F.lit(10.0), "lower")).alias("lower"))
                .withColumn("total", total)
                .select("context", "times", "total", F.log10((1 - F.col("left") / F.col("total")) / (1 - F.col("lower"))).alias("weight")), "contexts")
            free_finished_shuffles(texts.sparkSession)
            weighted = level.join(contexts.select(F.col("context").alias("gram"), "weight"), "gram", "left").fillna(0.0, ["weight"])
        else:
            weighted = level.withColumn("weight", F.lit(0.0))
        in_memory = (n >= least) | (F.col("gram") == start)
        model.add(weighted.where(in_memory).select("gram", "n", "gain", "weight").toArrow())
        rest = weighted.where(~in_memory).select("gram", base.alias("base"), (F.col("gain") + F.col("weight")).alias("added"))
        others, base = rest if others is None else others.unionByName(rest), F.lit(None).cast("double")
        if length <= order:
            log = F.log10(F.col("left") / F.col("total"))
            level = _looked_up(grams, contexts, "context", least).select(
                _gram().alias("gram"), "n", log.alias("log"), (log - F.col("weight") - F.col("lower")).alias("gain"))
            if length < order:
                level = materialize(level, "level")
    return model, others


def _share(count: Column, kept: np.ndarray) -> Column:
    """The share of a count that its discount keeps."""
    table = F.array(*[F.lit(float(k)) for k in kept])
    return F.when(count > DISCOUNTED, F.lit(1.0)).otherwise(F.get(table, F.least(count, F.lit(DISCOUNTED)).cast("int")))


def score(documents: DataFrame, model: KatzModel, others: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, base_score and score.

    `documents` has doc_id and text; other columns are carried along. `score` is the log10
    probability of the whole text; all words never seen in training are one unknown word.
    `base_score` is that of single words with 0.1 added to each count. A null text is empty.
    """
    documents = replace_columns(documents, ["n_tokens", "n_known", "base_score", "score", "row", "rare"])
    carried = [c for c in documents.columns if c != "text"]
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*(documents.schema[c] for c in carried), *T._parse_datatype_string(
        "n_tokens long, n_known long, base_score double, score double, rare array<long>").fields])
    total = np.log10(model.tokens + 0.1 * (model.types + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(carried)):
                words, begins = _tokens(part.column(len(carried)))
                found = sent.value.positions(words)
                real = words != _START
                grams = np.stack(_grams(words, len(found)), axis=1)
                rare = (np.stack(found, axis=1) < 0) & (grams != 0) & real[:, None]
                base = np.log10(sent.value.counts[0][found[0]] + 0.1) - total

                def per_text(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(np.where(real, values, 0), begins[:-1])

                ends = np.concatenate([[0], np.cumsum(rare.sum(axis=1))])[begins]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[rare].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(carried)], pa.array(np.diff(begins) - 1), pa.array(per_text((found[0] >= 0).astype(np.int64))),
                     pa.array(per_text(base)), pa.array(per_text(sent.value.log10(found))), lists], names=schema.names)

    rows = materialize(documents.select(*[F.col(f"`{c}`") for c in carried], "text").mapInArrow(scored, schema)
                       .withColumn("row", F.monotonically_increasing_id()), "scores")
    more = rows.select("row", F.explode("rare").alias("gram")).join(others, "gram").groupBy("row").agg(
        F.count("base").alias("more_known"), F.sum("base").alias("more_base"), F.sum("added").alias("more_score"))

    def plus(column: str, added: str) -> Column:
        return (F.col(column) + F.coalesce(added, F.lit(0))).alias(column)

    return rows.drop("rare").join(more, "row", "left").select(
        *[F.col(f"`{c}`") for c in carried], "n_tokens", plus("n_known", "more_known"),
        plus("base_score", "more_base"), plus("score", "more_score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of nine tenths of them; `held_out` marks the others."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    model, others = train(documents.where(~F.col("held_out")))
    return score(documents, model, others).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
