"""URL filter: given rules first, then association rules mined from labelled pages.

A URL's tokens are its host labels, the words of its path and its query keys. FP-growth finds
token combinations that are frequent among pages labelled bad; a combination blocks if enough
of the labelled pages that have it are bad. Combinations are matched through an inverted index
from token to rule: a URL is blocked if it has all tokens of a rule.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import stored


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(host: F.Column, path: F.Column, rules: list[tuple[str, str]]) -> F.Column:
    """Struct of ``rule`` and ``verdict`` of the longest of ``rules`` that fits, or null.

    A rule is a verdict and a host with a path, such as ``("block", "example.com/en/")``.
    It fits the host and its subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: F.Column) -> F.Column:
    """Distinct tokens of a URL, marked by the part they come from; runs of digits count as ``0``."""
    host, path = url_parts(url)

    def marked(text: F.Column, separators: str, mark: str) -> F.Column:
        words = F.split(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), separators)
        return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))

    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    keys = F.regexp_replace(query, r"=[^&]*", "")
    return F.array_distinct(F.concat(marked(host, r"\.", "h:"), marked(path, r"[^\p{L}0-9]+", "p:"), marked(keys, "&", "q:")))


def mine_rules(pages: DataFrame, labels: DataFrame, min_confidence: float = 0.6, min_pages: int = 20) -> DataFrame:
    """``tokens``, ``confidence`` and ``support`` (in bad pages) of the combinations that mark bad pages.

    A page is labelled by the row of ``labels`` with its id (the lowest ``quality`` if there are
    several), and counts once for each of its URLs. A combination must occur in ``min_pages`` bad pages,
    since fewer are easily bad by chance; its confidence is the share of bad ones among all
    labelled pages that have it. Tokens that occur in exactly the same bad pages are mined
    as one, so a long URL that many pages share is one rule instead of one for each of its parts.
    """
    judged = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("page_id")).agg(F.min("quality").alias("quality"))
    known = pages.where("url is not null").select("page_id", "url").distinct().join(judged, "page_id")
    known = stored(known.select("quality", F.xxhash64("page_id", "url").alias("page"), url_tokens(F.col("url")).alias("tokens")), "labelled-urls")
    bad = known.where("quality = 0").select("page", F.explode("tokens").alias("token"))
    same_pages = (F.count("*"), F.bit_xor("page"), F.sum(F.xxhash64("page").cast("decimal(38,0)")))
    occurs = bad.groupBy("token").agg(*(column.alias(name) for column, name in zip(same_pages, ("pages", "mix", "sum"))))
    folded = occurs.where(F.col("pages") >= min_pages).groupBy("pages", "mix", "sum").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    folded = stored(folded.select(F.col("tokens")[0].alias("token"), "tokens"), "url-token-groups")
    baskets = bad.join(folded.select("token"), "token").groupBy("page").agg(F.collect_list("token").alias("items")).cache()
    count = baskets.count()
    if not count:
        return pages.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support long")
    frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_pages - 0.5) / count)).fit(baskets).freqItemsets
    parts = frequent.select(F.array_sort("items").alias("set"), F.explode("items").alias("token")).join(folded, "token")
    rules = stored(parts.groupBy("set").agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("rule")).select("rule"), "url-rules")
    baskets.unpersist()
    tried = matching_rules(known, rules).groupBy("rule").agg(F.count("*").alias("all"), F.count_if(F.col("quality") == 0).alias("support"))
    return tried.select(F.col("rule").alias("tokens"), (F.col("support") / F.col("all")).alias("confidence"), "support").where(
        (F.col("confidence") >= min_confidence) & (F.col("support") >= min_pages)
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``urls``, once for each ``rule`` (an array) whose words are all among their ``tokens``.

    The inverted index lists each rule under its longest token, which is rarely one that most URLs have.
    """
    longest = F.array_max(F.transform("rule", lambda token: F.struct(F.length(token), token.alias("token"))))["token"]
    index = rules.withColumn("token", longest)
    return urls.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("rule", "tokens")) == 0).drop("token")


def blocked_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that have all tokens of some rule, with the surest such rule as ``mined``."""
    urls = pages.where("url is not null").select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    found = matching_rules(urls, rules.select(F.col("tokens").alias("rule"), "confidence"))
    return found.groupBy("url").agg(F.max_by("rule", F.struct("confidence", -F.size("rule"), "rule")).alias("mined"))


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], min_confidence: float = 0.6, min_pages: int = 20
) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``mined`` and ``verdict`` (allow or block) of every page.

    A given rule that fits decides; else a page is blocked if mined combinations match
    it, and allowed if not. A null URL has no tokens and is allowed unless a given rule
    fits. Repeated rows are judged alike; other columns are ignored.
    """
    mined = blocked_urls(pages, mine_rules(pages, labels, min_confidence, min_pages))
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).join(mined, "url", "left")
    given = given_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("given", given).select(
        "page_id", "url", "host", "path", "given.rule", "mined",
        F.coalesce("given.verdict", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )
