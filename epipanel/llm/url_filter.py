"""URL filter: host and path rules first, then a ratio of two character models.

One variable-order Markov model is learnt from accepted URLs and one from
rejected URLs. A URL that no rule decides is blocked if its characters are
likelier under the second model, by more than a threshold calibrated on the
labelled URLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epipanel.llm.text import UPPER
from epipanel.session import saved

# Longest context is three characters. Over the 33 symbols that URLs are
# reduced to, there can be no more than 33^4 (1.2 million) different grams.
GRAM = 4
SYMBOLS = 33
SMOOTHING = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest ``host/path`` rule that holds for the URL's host or a parent domain."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(rows: DataFrame) -> DataFrame:
    at = F.explode(F.sequence(F.lit(1), F.length("spelled") - GRAM + 1))
    return rows.withColumn("at", at).withColumn("gram", F.substring("spelled", F.col("at"), F.lit(GRAM)))


def _log_ratios(rows: DataFrame) -> DataFrame:
    """Per gram, the log ratio of its last character's chance among rejected and accepted URLs.

    Each order's estimate is smoothed with that of the next shorter context,
    so a context that was never seen leaves the shorter one's estimate as it is.
    """
    model = (
        _grams(rows)
        .groupBy("gram")
        .agg(F.sum(F.col("accepted").cast("int")).alias("good"), F.sum(F.col("rejected").cast("int")).alias("bad"))
    )
    chance = {"good": F.lit(1 / SYMBOLS), "bad": F.lit(1 / SYMBOLS)}
    for order in range(GRAM):
        context = Window.partitionBy(F.substring("gram", GRAM - order, order))
        whole = Window.partitionBy(F.substring("gram", GRAM - order, order + 1))
        for kind in chance:
            seen = F.sum(kind).over(whole) + SMOOTHING * chance[kind]
            model = model.withColumn(f"{kind}_chance", seen / (F.sum(kind).over(context) + SMOOTHING))
            chance[kind] = F.col(f"{kind}_chance")
    return model.select("gram", F.log(chance["bad"] / chance["good"]).alias("ratio"))


def _threshold(scored: DataFrame) -> float | None:
    """Halfway between the mean scores of both kinds of URL; none without both kinds.

    Means hardly move if some of the URLs taken for accepted are not.
    """
    good, bad = scored.agg(
        F.avg(F.when(F.col("accepted"), F.col("score"))), F.avg(F.when(F.col("rejected"), F.col("score")))
    ).first()
    return None if good is None or bad is None else (good + bad) / 2


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    rejected_terms: Sequence[str],
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every URL; returns (id, host, path, rule, verdict, score).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest one
    that fits decides. The models learn from URLs whose host holds one of
    ``rejected_terms`` and from the others that no rule blocks. ``score`` is
    the mean log ratio per character. A null URL, or one without ``://``, has
    an empty host and path and is allowed, as is every URL when one of the
    two kinds is missing. One row comes out for each row that goes in; other
    columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    plain = F.regexp_replace(F.translate(F.concat("host", "path"), UPPER + "123456789", UPPER.lower() + "0" * 9), "[^a-z0./-]", "~")
    rejected = F.lit(False)
    for term in rejected_terms:
        rejected |= F.col("host").contains(term)
    rows = (
        pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
        .withColumn("rejected", rejected)
        .withColumn(
            "accepted",
            ~F.col("rejected") & (F.col("host") != "") & ~F.coalesce(F.col("rule").isin(blocking), F.lit(False)),
        )
        .withColumn("spelled", F.concat(F.lit("^" * (GRAM - 1)), plain, F.lit("$")))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = saved(rows, "url_filter")
    scores = (
        _grams(rows.select("row", "spelled"))
        .join(F.broadcast(_log_ratios(rows)), "gram")
        .groupBy("row")
        .agg(F.avg("ratio").alias("score"))
    )
    scored = saved(rows.drop("spelled").join(scores, "row"), "url_filter")
    threshold = _threshold(scored)
    verdict = F.lit("allow")
    if threshold is not None:
        verdict = F.when((F.col("score") >= threshold) & (F.col("host") != ""), "block").otherwise("allow")
    for rule, own in rules.items():
        verdict = F.when(F.col("rule") == rule, own).otherwise(verdict)
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
