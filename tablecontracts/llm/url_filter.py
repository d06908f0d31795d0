"""URL filtering by declared host rules and by token rules mined from labelled urls.

FP-growth finds token combinations (host parts, path parts, query keys) that go
with one verdict often enough and surely enough. Urls that no declared rule fits
take the verdict of the surest mined rule whose tokens they all hold; an inverted
index from each rule's rarest token finds it. Without labels of their own, the
urls that a declared rule decides serve as labels; what is mined then mostly
repeats those rules on other hosts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.sources.tables import TableFolder, new_work_dir

#: Items of a labelled url up to which FP-growth lists all their combinations.
_MOST_ITEMS = 12
#: Host and path prefix, with the verdict for urls on that host or below it.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, A-Z as a-z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without a ://."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it and the start of the path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = F.when(F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest),
                      F.lit(rule)).otherwise(fits)
    return fits


def url_tokens(url: Column) -> Column:
    """Distinct host parts, path parts that are no plain number, and query keys of a url."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    parts = F.filter(F.split(path_of(url), "/"), lambda part: ~part.rlike("^[0-9]+$"))
    return F.array_distinct(F.concat(
        _named("host:", F.split(host_of(url), r"\.")), _named("path:", parts), _named("query:", keys)))


def _named(kind: str, values: Column) -> Column:
    return F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(kind), v))


def mine_rules(labelled: DataFrame, least_support: float = 0.005, least_count: int = 5,
               least_confidence: float = 0.9, most_tokens: int = 3) -> DataFrame:
    """Token combinations that go with one verdict (labelled: tokens, verdict).

    Returns tokens (sorted), verdict, confidence and support (the share of all
    labelled rows). A rule is left out where one with fewer of its tokens has
    the same verdict and is as sure. A rule needs `least_count` rows, however many
    there are in all, so that rare hosts count too; among few rows the share
    `least_support` is enough. Without rows there are none. Rules have
    `most_tokens` tokens at most.
    """
    spark = labelled.sparkSession
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    total, longest = baskets.agg(F.count("*"), F.max(F.size("items"))).first()
    if not total:
        return spark.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double")
    support = min(least_support, (least_count - 0.5) / total)
    if longest <= _MOST_ITEMS:
        sets = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    else:
        sets = _small_sets(baskets, math.ceil(support * total), most_tokens + 1)
    split = sets.where(F.size("items") <= most_tokens + 1).select(
        F.array_sort(F.filter("items", lambda i: ~i.startswith("verdict:"))).alias("tokens"),
        F.get(F.filter("items", lambda i: i.startswith("verdict:")), F.lit(0)).alias("verdict"), "freq")
    whole = split.where("verdict is null").select("tokens", F.col("freq").alias("all"))
    rules = split.where("verdict is not null and size(tokens) > 0").join(whole, "tokens").select(
        "tokens", F.substring_index("verdict", ":", -1).alias("verdict"),
        (F.col("freq") / F.col("all")).alias("confidence"), (F.col("freq") / F.lit(total)).alias("support"),
    ).where(F.col("confidence") >= least_confidence)
    # Each rule is compared with those of all its proper parts, which are few.
    parts = rules.select("tokens", "verdict", "confidence", F.explode(_parts(F.col("tokens"), most_tokens)).alias("part"))
    wider = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("surer"))
    repeated = parts.join(wider, ["part", "verdict"]).where("surer >= confidence").select("tokens", "verdict").distinct()
    return rules.join(repeated, ["tokens", "verdict"], "left_anti")


def _small_sets(baskets: DataFrame, least: int, most: int) -> DataFrame:
    """The same sets of items as FP-growth finds, with their `freq`, of `most` items at most.

    FP-growth lists every frequent combination, which doubles with each item that
    long baskets share. Here a set grows by one item at a time, and from frequent items
    alone.
    """
    # Equal baskets are one row with their number.
    baskets = baskets.groupBy(F.array_sort("items").alias("basket")).agg(F.count("*").alias("n"))
    rows = baskets.select("basket", "n", F.explode("basket").alias("item"))
    common = rows.groupBy("item").agg(F.sum("n").alias("freq")).where(F.col("freq") >= least)
    held = rows.join(common, "item").groupBy("basket", "n").agg(F.array_sort(F.collect_list("item")).alias("held"))
    found = [common.select(F.array("item").alias("items"), "freq")]
    grown = F.expr("transform(held, h -> array(h))")
    for _ in range(1, most):
        # Each set is extended by the items after its last one, so that it comes up once.
        grown = F.flatten(F.transform(grown, lambda s: F.transform(
            F.filter("held", lambda h: h > F.element_at(s, -1)), lambda h: F.array_append(s, h))))
        sets = held.select("n", F.explode(grown).alias("items")).groupBy("items").agg(F.sum("n").alias("freq"))
        found.append(sets.where(F.col("freq") >= least))
    return reduce(DataFrame.unionAll, found)


def _parts(tokens: Column, most: int) -> Column:
    """All sorted combinations of fewer tokens than there are, for sorted tokens (`most` at most)."""
    return F.filter(F.transform(F.sequence(F.lit(1), F.lit(2 ** most - 1)), lambda mask: F.filter(
        tokens, lambda _, k: F.pmod(F.floor(mask / F.pow(F.lit(2), k)), F.lit(2)) == 1)),
        lambda part: (F.size(part) > 0) & (F.size(part) < F.size(tokens)))


def matched_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest rule whose tokens a url (column url) all holds; urls without one are left out."""
    held = urls.select("url", url_tokens(F.col("url")).alias("held")).select("url", "held", F.explode("held").alias("token"))
    often = held.groupBy("token").agg(F.count("*").alias("n"))
    index = (rules.select("*", F.explode("tokens").alias("token")).join(often, "token", "left")
             .groupBy("tokens", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))
    whole = held.join(index, "token").where(F.size(F.array_except("tokens", "held")) == 0)
    return whole.groupBy("url").agg(
        F.max_by("verdict", F.struct("confidence", "support", F.array_join("tokens", " "))).alias("verdict"))


def judge_urls(pages: DataFrame, work: str, rules: dict[str, str] = RULES,
               labels: DataFrame | None = None) -> DataFrame:
    """Every row of `pages` (page_id, url) with host, path, rule and verdict (allow or block).

    Declared rules come first, mined ones next; urls that neither fits are
    allowed. Null urls, and those without ://, have an empty host and path and
    are allowed. Rules are mined from `labels` (url, verdict) that were given
    independently of the declared rules; without them, from what the declared
    rules decide. `work` is a folder for the mined rules and the verdicts of
    distinct urls.
    """
    spark = pages.sparkSession
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    declared = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    judged = judged.withColumn("declared", F.when(F.col("rule").isNotNull(), declared[F.col("rule")]))
    distinct = judged.where("url is not null").select("url", "declared").distinct()
    if labels is None:
        labels = distinct.where("declared is not null").select("url", F.col("declared").alias("verdict"))
    labelled = labels.where("url is not null and verdict is not null").select("url", "verdict").distinct()
    mine_rules(labelled.select(url_tokens(url).alias("tokens"), "verdict")).write.parquet(f"{work}/rules")
    matched_verdicts(distinct.where("declared is null"), spark.read.parquet(f"{work}/rules")).write.parquet(f"{work}/verdicts")
    mined = spark.read.parquet(f"{work}/verdicts").select("url", F.col("verdict").alias("mined"))
    return judged.join(mined, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("declared", "mined", F.lit("allow")).alias("verdict"),
        (F.col("declared").isNull() & F.col("mined").isNotNull()).alias("by_mined_rule"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(TableFolder(spark, folder).table("pages"), new_work_dir(spark, "url-filter"))
