"""How text filters interact: what each removes, alone and after the others, in any order.

Every filter stores the ids of the rows that fail it. A left semi join with such a table gives
what the filter removes, a left anti join what it keeps; chained over the first filters of an
order, they give its survivors. Spark answers `id IN (table)` with one join that keeps both
sides apart, so one pass over the ids, without any text, serves every prefix of every order.
Rows that fail the same filters share an outcome, and each step only adds up outcomes.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: The filter that fails copies of a text with a smaller doc_id.
COPIES = "E"


def text_filters() -> dict[str, Column]:
    """When a text fails, by the columns `text` and `words`: too short, repetitive, shouting, full of symbols."""
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * capitals > 10 * F.length("text"),
        "D": F.rlike("text", F.lit("[#$%&*|]")),
    }


def failing_ids(documents: DataFrame, filters: dict[str, Column] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents as rows (row, doc_id, part), `part` being the language, and a table of failing rows per filter.

    Rows have a key of their own, as ids may be missing or repeated. Null texts and languages
    count as empty. A row without an id is never a copy, and rows that share both id and text
    aren't copies of each other. `filters` are conditions like those of `text_filters`, the default.
    """
    filters = text_filters() if filters is None else filters
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).withColumn("words", words) \
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                *[fails.alias(f"fails_{name}") for name, fails in filters.items()])
    rows = materialize(rows, "rows")
    tables = {name: materialize(rows.where(f"fails_{name}").select("row"), f"fails-{name}") for name in filters}
    # Counting down to one row per text spreads a text that a third of all rows share; so does joining by text and id.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    tables[COPIES] = materialize(rows.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti").select("row"), "copies")
    return rows.select("row", "doc_id", "part"), tables


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each step of each order of the filters does, per part.

    `rows` has row, part, good and toxic (both boolean); `failing` gives each filter, named by
    one letter, a table of the rows that fail it. The result has part, filter_order, step, and
    counts of rows: `kept` after the step, `removed` by it, `redundant` ones that fail its filter
    but went earlier, `unique_fails` that fail no other filter, good and toxic ones among the
    removed, and `shapley`, what the filter removes summed over all orders. Without rows it is empty.
    """
    outcome = F.concat(*[F.when(F.col("row").isin(table), name).otherwise("") for name, table in failing.items()])
    outcomes = rows.select("part", "good", "toxic", outcome.alias("outcome")).groupBy("part", "outcome").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = ["".join(order) for order in permutations(failing)]
    steps = outcomes.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(failing))))) \
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    fails = F.contains("outcome", "filter")
    gone = F.expr("translate(outcome, substring(filter_order, 1, step - 1), '') <> outcome")

    def total(of: Column, count: str = "n") -> Column:
        return F.sum(F.when(of, F.col(count)).otherwise(0))

    return steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("outcome") == F.col("filter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost")) \
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents in all 120 orders, with what they cost in labelled documents."""
    rows, failing = failing_ids(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(rows.join(labels, "doc_id", "left"), failing)


#: The same report in DuckDB's SQL, filter by filter on every row.
AUDITED_FILTERS_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (
    SELECT id, count(word) AS words, count(DISTINCT word) AS types
    FROM (SELECT id, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS word FROM docs) GROUP BY id),
tags AS (
    SELECT doc_id, max(coalesce(quality, 0) = 1) AS good, max(coalesce(toxic, 0) = 1) AS toxic FROM labels GROUP BY doc_id),
marked AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, MAP {
        'A': coalesce(words, 0) < 100,
        'B': coalesce(100 * types < 80 * words, false),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)} AS fails
    FROM docs LEFT JOIN words USING (id) LEFT JOIN tags USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
    SELECT [a.l, b.l, c.l, d.l, e.l] AS o FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
steps AS (SELECT o, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
outcomes AS (SELECT part, fails, good, toxic, count(*) AS n FROM marked GROUP BY ALL),
tested AS (
    SELECT part, o, step, n, good, toxic, fails[o[step]] AS now,
           len(list_filter(o[:step - 1], lambda l: fails[l])) > 0 AS gone,
           len(list_filter(o, lambda l: fails[l])) = 1 AS alone
    FROM outcomes, steps),
summed AS (
    SELECT part, o, step, coalesce(sum(n) FILTER (NOT now AND NOT gone), 0) AS kept,
           coalesce(sum(n) FILTER (now AND NOT gone), 0) AS removed, coalesce(sum(n) FILTER (now AND gone), 0) AS redundant,
           coalesce(sum(n) FILTER (now AND alone), 0) AS unique_fails,
           coalesce(sum(n) FILTER (now AND NOT gone AND good), 0) AS good_lost,
           coalesce(sum(n) FILTER (now AND NOT gone AND toxic), 0) AS toxic_lost
    FROM tested GROUP BY ALL)
SELECT part, array_to_string(o, '') AS filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, o[step]) AS shapley
FROM summed
"""
