"""Removal of long byte strings that occur more than once anywhere in the corpus.

Suffixes are compared by prefix polynomial hashes: whether two of them agree on any stretch
is one look at each side, and a binary search over stretches finds how far they agree. Only
suffixes near common anchors are compared. An anchor is the string with the least hash in a
window, 145 bytes of 400; equal windows have equal anchors at equal offsets.

Windows are settled in three steps, coarse to fine: all that share an anchor (up to 256 of 400
bytes), then 16 neighbours at a time, then each by itself. A set of neighbours is repeated if the bytes
that it spans are, and cannot hold a repeated one if the bytes common to its windows are not.
Each step counts hashes, so passages shared by any number of texts are spread evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bitfilter import hash_filter, may_hold
from tillroll.llm.columns import free_name, replace_columns
from tillroll.llm.words import mix, powers, slices, text_bytes
from tillroll.session import materialize

#: Bytes of the shortest passage that is looked for, unless another length is given, and the fewest that may be.
WINDOW, LEAST_WINDOW = 400, 48
STEP = 16

_BASE = np.uint64(0x2545F4914F6CDD1D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, np.uint64)


class _Sizes:
    """Bytes of a window and of its anchor, and how many neighbouring windows may share an anchor, a power of two."""

    def __init__(self, window: int):
        if window < LEAST_WINDOW:
            raise ValueError(f"repeated passages must have {LEAST_WINDOW} bytes at least, not {window}")
        self.window, self.spread = window, 1 << (2 * window // 3).bit_length() - 1
        self.anchor = window - self.spread + 1


class _Hashes:
    """Prefix polynomial hashes of some bytes: the hash of any stretch in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray, mark: np.ndarray | int = 0) -> np.ndarray:
        """Hashes of [start, end), different for different marks."""
        marks = np.asarray(mark).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(((self.sums[end] - self.sums[start]) * self.inverse[start]) ^ marks)


def _anchors(hashes: _Hashes, starts: np.ndarray, sizes: _Sizes) -> tuple[np.ndarray, ...]:
    """Per anchor: its text, its position, and the first and last window start that have it."""
    n = int(starts[-1])
    if n < sizes.window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(n - sizes.anchor + 1)
    least = (hashes.of(at, at + sizes.anchor) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width < sizes.spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    window = np.arange(len(anchor))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(anchor)]
    whole = np.flatnonzero(window + sizes.window <= starts[text + 1])
    window, anchor, text = window[whole], anchor[whole], text[whole]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)])[: len(window)])
    last = np.append(first[1:], len(window)) - 1
    return text[first], anchor[first], window[first], window[last]


def _merged(rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of one row that touch or overlap, as one."""
    order = np.lexsort((begin, rows))
    rows, begin, end = rows[order], begin[order], end[order]
    if not len(rows):
        return rows, begin, end
    reach = np.maximum.accumulate(end + rows * (1 << 40)) - rows * (1 << 40)
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (begin[1:] > reach[:-1])])
    first = np.flatnonzero(new)
    return rows[first], begin[first], reach[np.append(first[1:], len(rows)) - 1]


class _Kinds:
    """The kinds of surroundings of possibly repeated anchors in some texts, each kind once."""

    def __init__(self, texts: pa.Array, anchors: np.ndarray, sizes: _Sizes):
        self.window = sizes.window
        data, self.starts = text_bytes(texts)
        self.hashes = _Hashes(data)
        text, anchor, first, last = _anchors(self.hashes, self.starts, sizes)
        keys = self.hashes.of(anchor, anchor + sizes.anchor)
        keep = np.flatnonzero(may_hold(anchors, keys))
        text, anchor, first, last, keys = (x[keep] for x in (text, anchor, first, last, keys))
        begin = np.maximum(anchor - sizes.spread + 1, self.starts[text])
        end = np.minimum(anchor + sizes.window, self.starts[text + 1])
        self.kind, one, which, self.counts = np.unique(
            self.hashes.of(begin, end, (anchor - begin) << 12 | (end - begin)),
            return_index=True, return_inverse=True, return_counts=True)
        here = np.flatnonzero(self.counts[which] > 1)
        self.repeated = _merged(text[here], begin[here], end[here])
        self.text, self.anchor, self.first, self.last, self.keys, self.begin, self.end = (
            x[one] for x in (text, anchor, first, last, keys, begin, end))

    def take(self, keep: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(x[keep] for x in (self.kind, self.anchor, self.first, self.last, self.begin))

    def neighbours(self, kind, anchor, first, last, begin, step: int) -> tuple[np.ndarray, ...]:
        """The windows first..last of each kind in sets of `step`, cut at equal offsets from the anchor.

        Per set: the row of its kind, an id, its first and last window, the hash of all bytes
        that it spans, and the hash of the bytes which all its windows have.
        """
        least, most = (anchor - last) // step, (anchor - first) // step
        sizes = most - least + 1
        row = np.repeat(np.arange(len(kind)), sizes)
        k = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + least[row]
        at = anchor[row]
        low, high = np.maximum(at - (k + 1) * step + 1, first[row]), np.minimum(at - k * step, last[row])
        spans = self.hashes.of(low, high + self.window, (at - low) << 12 | (at - high))
        common = self.hashes.of(at - k * step, at - k * step + self.window - step + 1, k)
        return row, mix(kind[row] ^ k.astype(np.uint64)), low, high, spans, common


def _batch(**columns: np.ndarray | None) -> pa.RecordBatch:
    """Columns of longs; hashes keep their bits, and None is a column of nulls."""
    size = next(len(x) for x in columns.values() if x is not None)
    return pa.RecordBatch.from_arrays([
        pa.nulls(size, pa.int64()) if x is None else pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, pa.int64())
        for x in columns.values()], names=list(columns))


def _settled(sets: DataFrame, wanted: DataFrame, key: str, name: str) -> DataFrame:
    """The wanted sets of windows, each once, with how many of them span the same bytes."""
    sets = materialize(sets.join(wanted.select(key), key, "left_semi").dropDuplicates(["set_id", "low"]), name)
    counts = materialize(sets.groupBy("spans").agg(F.count("*").alias("n")), name + "-counts")
    return materialize(sets.join(counts, "spans").drop("spans"), name + "-counted")


def find_repeats(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches (doc, begin, end) of the texts (doc long, text), in bytes, that repeated windows cover.

    A window is repeated if its `window` bytes also start anywhere else, in the same text or another.
    Stretches of one text may overlap. Shorter texts, null ones included, have none.
    """
    context, sizes = texts.sparkSession.sparkContext, _Sizes(window)

    def anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                data, starts = text_bytes(part.column(0))
                hashes = _Hashes(data)
                _, anchor, _, _ = _anchors(hashes, starts, sizes)
                keys, counts = np.unique(hashes.of(anchor, anchor + sizes.anchor), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["anchor", "n"])

    counts = texts.select("text").mapInArrow(anchor_counts, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    anchors = context.broadcast(hash_filter(counts.where("n > 1").select("anchor"), "anchor"))

    def kinds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All kinds, and apart from them the stretches that are repeated within a part already."""
        for batch in batches:
            for part in slices(batch, 1):
                kinds, docs = _Kinds(part.column(1), anchors.value, sizes), part.column(0).to_numpy()
                text, begin, end = kinds.repeated
                yield _batch(doc=docs[text], begin=begin - kinds.starts[text], end=end - kinds.starts[text], kind=None, anchor=None, n=None)
                start = kinds.starts[kinds.text]
                yield _batch(doc=docs[kinds.text], begin=kinds.begin - start, end=kinds.end - start,
                             kind=kinds.kind, anchor=kinds.keys, n=kinds.counts)

    found = materialize(texts.select("doc", "text").mapInArrow(
        kinds_of, "doc long, begin long, end long, kind long, anchor long, n long"), "kinds")
    local = found.where("kind is null").select("doc", "begin", "end")
    totals = materialize(found.where("kind is not null").groupBy("kind", "anchor").agg(F.sum("n").alias("total")), "totals")
    places = materialize(found.select("doc", "begin", "end", "kind").join(totals.select("kind", "total"), "kind"), "places")
    alike = places.where("total > 1").select("doc", "begin", "end")
    singles = places.where("total = 1").select("kind", "doc", F.col("begin").alias("start"))

    open_anchors = materialize(totals.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("total").alias("least"))
                               .where("kinds > 1 and least = 1").select("anchor"), "open-anchors")
    open_kinds = materialize(totals.join(open_anchors, "anchor").select("kind"), "open-kinds")
    some_kinds = context.broadcast(hash_filter(open_kinds, "kind"))

    def coarse_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                kinds = _Kinds(part.column(0), anchors.value, sizes)
                own = kinds.take(may_hold(some_kinds.value, kinds.kind))
                row, set_id, low, high, spans, common = kinds.neighbours(*own, STEP)
                yield _batch(kind=own[0][row], set_id=set_id, low=low - own[4][row], high=high - own[4][row], spans=spans, common=common)

    coarse = _settled(texts.select("text").mapInArrow(
        coarse_sets, "kind long, set_id long, low long, high long, spans long, common long"), open_kinds, "kind", "coarse")
    shared = materialize(coarse.groupBy("common").agg(F.count("*").alias("sets"), F.min("n").alias("least"))
                         .where("sets > 1 and least = 1").select("common"), "shared")
    open_sets = materialize(coarse.join(shared, "common").select("set_id"), "open-sets")
    some_sets = context.broadcast(hash_filter(open_sets, "set_id"))

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                kinds = _Kinds(part.column(0), anchors.value, sizes)
                kind, anchor, _, _, begin = own = kinds.take(may_hold(some_kinds.value, kinds.kind))
                row, set_id, low, high, _, _ = kinds.neighbours(*own, STEP)
                keep = np.flatnonzero(may_hold(some_sets.value, set_id))
                row, set_id, low, high = row[keep], set_id[keep], low[keep], high[keep]
                window, _, at, _, spans, _ = kinds.neighbours(kind[row], anchor[row], low, high, begin[row], 1)
                at = at - begin[row][window]
                yield _batch(kind=kind[row][window], set_id=set_id[window], low=at, high=at, spans=spans)

    fine = _settled(texts.select("text").mapInArrow(
        single_windows, "kind long, set_id long, low long, high long, spans long"), open_sets, "set_id", "fine")
    repeated = coarse.where("n > 1").select("kind", "low", "high").union(fine.where("n > 1").select("kind", "low", "high"))
    partly = repeated.join(singles, "kind").select(
        "doc", (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + F.col("high") + window).alias("end"))
    return local.union(alike).union(partly)


def _whole_characters(data: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widen spans of UTF-8 bytes so that no character is cut in two."""
    starts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
    return starts[np.searchsorted(starts, begin, side="right") - 1], starts[np.searchsorted(starts, end)]


def remove_repeats(documents: DataFrame, text: str = "text", whole_characters: bool = False, window: int = WINDOW,
                   spared: DataFrame | None = None) -> DataFrame:
    """Add `kept`, the bytes of each text that no repeated window covers, `n_removed` and `n_spans`.

    Repeats are judged on the texts as given, so every copy of a passage goes. `n_spans` counts
    the stretches taken out. `documents` has doc_id; rows may share an id, or have none. Null
    texts count as empty. Clashing columns are replaced. With `whole_characters`, a character of
    which a repeat covers some bytes goes too, so `kept` is valid UTF-8. `window` is the length in
    bytes from which on a passage counts. Rows whose `xxhash64(doc_id, text)` is in the column `row` of
    `spared` stay whole, though what they share with others is cut there.
    """
    documents = replace_columns(documents, ["kept", "n_removed", "n_spans"])
    key = free_name(documents, "_doc")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", text))
    spans = find_repeats(keyed.select(F.col(key).alias("doc"), F.col(text).alias("text")), window)
    if spared is not None:
        spans = spans.join(spared.select(F.col("row").alias("doc")), "doc", "left_anti")
    spans = spans.groupBy(F.col("doc").alias(key)).agg(F.collect_set(F.struct("begin", "end")).alias("_spans"))
    spans = materialize(spans, "spans")
    carried = documents.columns
    schema = T.StructType([*documents.schema.fields, *T._parse_datatype_string("kept binary, n_removed long, n_spans long").fields])
    at = carried.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                kept, removed, counts = [], [], []
                for value, own in zip(part.column(at), part.column(len(carried))):
                    data = (value.as_py() or "").encode()
                    own = own.values if own.is_valid else None
                    begin, end = (own.field(c).to_numpy() if own is not None else np.zeros(0, np.int64) for c in ("begin", "end"))
                    if whole_characters:
                        begin, end = _whole_characters(data, begin, end)
                    _, begin, end = _merged(np.zeros(len(begin), np.int64), begin, end)
                    kept.append(b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)])))
                    removed.append(len(data) - len(kept[-1]))
                    counts.append(len(begin))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(carried)], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
                    names=schema.names)

    return keyed.join(spans, key, "left").select(*[F.col(f"`{c}`") for c in carried], "_spans").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
