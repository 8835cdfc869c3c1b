"""URL filter by association rules.

Every URL is a basket of tokens: the labels of its host, the parts of its path and the names
of its parameters. Spark's FP-growth finds token combinations that go with a verdict among
all URLs, labelled or not. Rules below a confidence or support are dropped, and so are those that the
same rule without one of its tokens makes as surely. An inverted index from a rule's rarest token finds the rules that
may match a URL, and the rule's other tokens are then checked.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbook.session import shared_dir

VERDICT = "verdict="  # no token holds an equals sign

SiteRules = dict[str, str]  # host and start of the path, as in "example.net/en/": allow or block


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_rule(host_: Column, path_: Column, rules: SiteRules) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's; else null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # longer ones are asked first
        site, _, start = rule.partition("/")
        here = F.concat(F.lit("."), host_).endswith(f".{site}") & path_.startswith(f"/{start}")
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def tokens(url: Column) -> Column:
    """Different tokens of a URL, each with the part that it is from; empty for a null URL."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(f"{kind}:"), t))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    parts = F.concat(named("host", F.split(host(url), r"[.]")),
                     named("path", F.split(F.translate(path(url), "=", "/"), "/")), named("name", names))
    return F.array_distinct(parts)


def mine(baskets: DataFrame, support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """Rules ``tokens``, ``verdict``, ``confidence`` and ``support`` from rows with ``tokens`` and ``verdict``.

    The verdict is null where none is known. Such rows count against every rule whose tokens they
    have, so what is common among them is not judged by the few rows that have a verdict. A rule
    holds for at least ``support`` of the rows, of which at least ``confidence`` have its verdict, and
    has any number of tokens. Tokens that occur in exactly the same rows are mined as one, as every
    choice of them would make a rule of its own. ``rarest`` is the token of a rule that the fewest rows have.
    No rows give no rules.
    """
    total = baskets.count()
    spark = baskets.sparkSession
    shared_dir(spark)
    schema = "tokens array<string>, verdict string, confidence double, support double, rarest string"
    if total == 0:
        return spark.createDataFrame([], schema)
    # Rows are told apart by their tokens: what is in the same rows has the same sum of their hashes.
    places = baskets.select("tokens", F.xxhash64("tokens").cast("decimal(20,0)").alias("row")).select(
        F.explode("tokens").alias("token"), "row").groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows"))
    together = places.where(F.col("n") >= support * total).groupBy("n", "rows").agg(
        F.min("token").alias("item"), F.array_sort(F.collect_list("token")).alias("members")).checkpoint()
    # Every URL has few tokens, so few of them reach the support.
    frequent = F.array(*[F.lit(r.item) for r in together.select("item").collect()]).cast("array<string>")
    known = F.array_compact(F.array(F.concat(F.lit(VERDICT), "verdict")))
    basket = F.concat(F.array_intersect("tokens", frequent), known).alias("items")
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets.select(basket))
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 99).alias(
        "verdict"), "confidence", "support")
    # A rule says nothing new if it is as sure without one of its tokens.
    shorter = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("c"))
    parts = F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("part")
    wider = rules.select("tokens", "verdict", "confidence", parts).join(shorter, ["part", "verdict"]).where("c >= confidence")
    rules = rules.join(wider.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")
    return rules.withColumn("item", F.explode("tokens")).join(together, "item").groupBy("tokens", "verdict").agg(
        F.first("confidence").alias("confidence"), F.first("support").alias("support"), F.min_by("item", F.struct("n", "item")).alias("rarest"),
        F.array_sort(F.flatten(F.collect_list("members"))).alias("every")).select(
        F.col("every").alias("tokens"), "verdict", "confidence", "support", "rarest")


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``url`` and ``verdict`` of every different URL, null included, by the surest rule that matches it.

    Among equally sure rules the one with more support decides, then the one whose verdict
    comes last in the alphabet. URLs that no rule matches get ``default``.
    """
    different = urls.select("url").distinct().withColumn("tokens", tokens(F.col("url")))
    index = rules.withColumnsRenamed({"tokens": "needs", "rarest": "token"})
    best = F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("verdict")
    met = different.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    found = met.groupBy("url").agg(best)
    return different.select("url").join(found, "url", "left").select("url", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def filter_urls(pages: DataFrame, site_rules: SiteRules, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest site rule that fits a URL decides. These verdicts are also the labels from
    which token rules are mined, and those judge the URLs that no site rule fits. The mined rules
    must hold among all pages, not only among those that a site rule fits. A null URL
    or one without ``://`` has an empty host and path and is allowed. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    rows = rows.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    rows = rows.withColumn("rule", site_rule(F.col("host"), F.col("path"), site_rules))
    given = F.create_map(*[F.lit(x) for kv in site_rules.items() for x in kv])[F.col("rule")]
    baskets = rows.select(tokens(F.col("url")).alias("tokens"), given.alias("verdict"))
    open_ = rows.where("rule is null")
    verdicts = judge(open_, mine(baskets)).withColumnRenamed("url", "judged")
    columns = [id_col, "host", "path", "rule"]
    named = open_.join(verdicts, F.col("url").eqNullSafe(F.col("judged")), "left").select(*columns, "verdict")
    return rows.where("rule is not null").select(*columns, given.alias("verdict")).union(named)
