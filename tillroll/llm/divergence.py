"""Which words set a source apart from its language, and how far sources lie from each other.

For every source of a language, the audit lists the words that it uses more than the language
as a whole, those with the greatest divergence first, and every other source of the language by
its total divergence. Boilerplate, scraped menus or machine-made text show up at the top.

How far a word diverges depends on totals that are only known once all texts are counted. It
never falls as the word's count in the source rises or its count in the language falls, though.
So each partition keeps its skyband: the words with fewer than k others ahead of them in all of
group count (higher), language count (lower) and UTF-8 order (earlier). No other word can be
among the first k. The skybands of all partitions are then put together and ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import cleaning_table, split_words
from tillroll.session import materialize

#: Every ASCII byte but letters: words are runs of letters and of all characters beyond ASCII.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: A word counts if at least so many documents of the language hold it.
LEAST_DOCUMENTS = 3
#: How many words are listed per source.
TOP = 200
#: Shares are whole numbers of billionths, so that sums don't depend on their order.
UNIT = 1_000_000_000

#: Distinct words that a task counts, and rows of counts that it compares, before it passes them on.
_HELD_WORDS, _HELD_ROWS = 300_000, 200_000


def count_terms(documents: DataFrame) -> DataFrame:
    """How often each (lang, source) has a term, `n`, and in how many documents, `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cleaning_table(NOT_LETTERS)
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                terms = pa.array(list(n), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(pa.scalar(source, pa.string()), len(n)), terms,
                     pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            langs, sources, texts = (batch.column(i) for i in range(3))
            for row in range(batch.num_rows):
                n, docs = counts.setdefault((langs[row].as_py(), sources[row].as_py()), (Counter(), Counter()))
                own: set[bytes] = set()
                for words in split_words(texts[row].as_py(), table):
                    n.update(words)
                    own.update(words)
                docs.update(own)
                if len(own) and sum(len(held) for held, _ in counts.values()) > _HELD_WORDS:
                    yield from flush()
        yield from flush()

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    return documents.select(filled("lang"), filled("source"), filled("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def skyband(high: np.ndarray, low: np.ndarray, items: pa.Array, k: int) -> np.ndarray:
    """Positions of the points that fewer than `k` others dominate.

    One point dominates another if its `high` is at least as large, its `low` at most as large
    and its item earlier in UTF-8 order.
    """
    place = pc.rank(items, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((place, low, -high))  # whatever dominates a point comes before it
    runs = np.flatnonzero(np.diff(high[order], prepend=-1) | np.diff(low[order], prepend=-1))
    in_run = np.arange(len(order)) - np.repeat(runs, np.diff(runs, append=len(order)))
    order = order[in_run < k]  # the first k of equal counts dominate the rest
    kept = order[:0]
    for start in range(0, len(order), 512):
        block = order[start: start + 512]
        ahead = np.concatenate([kept, block])
        dominates = (low[ahead] <= low[block][:, None]) & (place[ahead] < place[block][:, None])
        dominates[:, len(kept):] &= high[block] >= high[block][:, None]
        kept = np.concatenate([kept, block[dominates.sum(axis=1) < k]])
    return kept


def _skybands(k: int):
    """Reduce rows (lang, source, term, n, total) to the skyband of each group within a partition."""

    def reduce(rows: pa.Table) -> pa.Table:
        groups = pc.binary_join_element_wise(rows["lang"], rows["source"], "\0").combine_chunks().dictionary_encode()
        codes = groups.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        n, total = rows["n"].to_numpy(), rows["total"].to_numpy()
        terms = rows["term"].combine_chunks()
        kept = [part[skyband(n[part], total[part], terms.take(pa.array(part)), k)]
                for part in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(part)]
        return rows.take(pa.array(np.concatenate(kept)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            held.append(batch)
            waiting += batch.num_rows
            if waiting >= _HELD_ROWS:
                held, waiting = reduce(pa.Table.from_batches(held)).combine_chunks().to_batches(), 0
        if sum(batch.num_rows for batch in held):
            yield from reduce(pa.Table.from_batches(held)).combine_chunks().to_batches()

    return run


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), a thousand at a time so that no product overflows."""
    quotient, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + more
    return quotient + 1


def _pair_sums(groups: dict[str, tuple[pa.Array, np.ndarray]]):
    """Sum the divergence of every two sources of a language over a partition's terms (lang, uses)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                names, totals = groups[lang]
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("uses")
                step = max(1, (1 << 20) // len(names))
                for part in (own.slice(at, step) for at in range(0, len(own), step)):
                    uses = pc.list_flatten(part)
                    counts = np.zeros((len(part), len(names)), np.int64)
                    counts[pc.list_parent_indices(part).to_numpy(),
                           pc.index_in(pc.struct_field(uses, "source"), names).to_numpy()] = pc.struct_field(uses, "n").to_numpy()
                    shares = _shares(counts, totals)
                    total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                    for source in range(len(names)):
                        gap = shares[:, [source]] - shares
                        total[source] += (gap * gap // shares).sum(axis=0)
        for lang, total in sums.items():
            names = groups[lang][0]
            at = np.arange(total.size)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), total.size), names.take(pa.array(at // len(names))),
                 names.take(pa.array(at % len(names))), pa.array(total.ravel())], names=["lang", "source", "item", "value"])

    return run


def audit_sources(documents: DataFrame, top: int = TOP, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): what sets each source of a language apart.

    `documents` has lang, source and text; null values count as empty ones, repeated rows as
    documents of their own, and other columns are ignored. Part `pair` has every other source
    of the language. Part `term` has up to `top` terms that the source uses more than the
    language. Ties go to the item that is earlier in UTF-8 order. No document, no row.
    """
    uses = F.struct("source", "n")
    terms = materialize(
        count_terms(documents).groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(uses).alias("uses"))
        .where(F.col("docs") >= least_documents).drop("docs"), "terms")
    counts = terms.select("lang", "term", "total", F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("types"), F.sum("total").alias("lang_tokens"))
    groups = materialize(
        documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("tokens")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0), "groups")

    # One number per source; the report itself has a row for every two sources of a language.
    known: dict[str, list] = {}
    for row in groups.orderBy("lang", "source").collect():
        known.setdefault(row.lang, []).append(row)
    sums = terms.select("lang", "uses").mapInArrow(_pair_sums({
        lang: (pa.array([r.source for r in rows], pa.string()), np.array([r.tokens + r.types for r in rows], np.int64))
        for lang, rows in known.items()}), "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.groupBy("lang").agg(F.collect_list("source").alias("others"))
    pairs = groups.join(others, "lang").select("lang", "source", F.explode("others").alias("item")) \
        .where(F.col("item") != F.col("source")).join(sums, ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    def share(count: str, tokens: str) -> Column:
        return F.expr(f"1 + cast({count} + 1 as decimal(20)) * {UNIT} div ({tokens} + types)")

    candidates = counts.select("lang", "source", "term", "n", "total").mapInArrow(
        _skybands(top), "lang string, source string, term string, n long, total long")
    apart = candidates.join(groups, ["lang", "source"]) \
        .withColumn("p", share("n", "tokens")).withColumn("q", share("total", "lang_tokens")).where("p > q") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the documents apart within its language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text"))


#: The same report in DuckDB's SQL, by comparing every term.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
terms AS (
    SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (
    SELECT lang, count(*) AS types, sum(total) AS tokens FROM terms GROUP BY lang),
counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL),
sizes AS (
    SELECT lang, source, coalesce(n, 0) AS tokens
    FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN (SELECT lang, source, sum(n) AS n FROM counts GROUP BY ALL) USING (lang, source)),
shares AS (
    SELECT s.lang, s.source, t.term, coalesce(n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // (s.tokens + l.types) AS p,
           1 + 1000000000::HUGEINT * (t.total + 1) // (l.tokens + l.types) AS q
    FROM sizes s JOIN langs l USING (lang) JOIN terms t USING (lang)
    LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = t.term),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sizes a JOIN sizes b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
