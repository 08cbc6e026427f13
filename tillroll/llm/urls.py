"""URL filtering: site rules first, then logistic regression on the address itself.

The model sees hashed character n-grams of host and path. It is fitted once on a small
table of labelled URLs; its weights become one constant array, so scoring is a plain
column expression that runs inside the scan of the page table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sites to block or allow, by host (with its subdomains) and start of the path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4, 5)
#: Weights of the model: the number of hashed n-gram slots.
SLOTS = 4096


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is `host/path...` and covers all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + site)) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _slots(host: Column, path: Column) -> Column:
    """The slot of every n-gram of the address; digits count as one character class."""
    address = F.concat(F.lit("^"), host, F.lit("|"), F.regexp_replace(path, "[0-9]+", "0"), F.lit("$"))
    grams = [F.when(F.length(address) >= n, F.transform(
        F.sequence(F.lit(1), F.length(address) - (n - 1)),
        lambda at, n=n: F.pmod(F.hash(F.substring(address, at, F.lit(n))), F.lit(SLOTS)))).otherwise(
            F.array().cast("array<int>")) for n in GRAM_SIZES]
    return F.concat(*grams)


def fit_weights(labelled: DataFrame) -> list[float]:
    """Weights of all slots and, last, the intercept, from rows (url, blocked as 0 or 1).

    The table is meant to be small, some thousand rows. Rows with a null label are left out;
    with labels of one kind only, the model gives that kind's verdict everywhere.
    """
    known = labelled.where(F.col("blocked").isNotNull()).select(
        F.array_distinct(_slots(host_of(F.col("url")), path_of(F.col("url")))).alias("slots"),
        F.col("blocked").cast("double").alias("label"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                         lambda slot: F.array_contains("slots", slot).cast("double"))
    rows = known.coalesce(1).select("label", array_to_vector(vector).alias("features"))
    if rows.isEmpty():
        return [0.0] * SLOTS + [-1.0]
    model = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(rows)
    return [float(w) for w in model.coefficients] + [max(-1e3, min(1e3, float(model.intercept)))]


def filter_urls(pages: DataFrame, weights: list[float], rules: dict[str, str] | None = None) -> DataFrame:
    """One row (page_id, host, path, rule, verdict, block_probability) per page.

    The verdict is that of the longest fitting rule, else the model's: block from a
    probability of one half. A null URL, or one without `://`, has an empty host and path.
    """
    rules = SITE_RULES if rules is None else rules
    table = F.expr(f"array({', '.join(f'{w!r}D' for w in weights)})")  # folded into one constant
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    logit = F.aggregate(F.array_distinct(_slots(F.col("host"), F.col("path"))), F.lit(weights[-1]),
                        lambda total, slot: total + F.get(table, slot))
    scored = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                          (1 / (1 + F.exp(-logit))).alias("block_probability"))
    verdict = F.when(F.col("block_probability") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")
