"""Filtering web addresses by given rules, and by rules mined from what these decide.

The given rules judge part of the addresses. Frequent-pattern growth finds the
combinations of address tokens (host endings, path words, query names) that go with a
verdict among them; those with enough support and confidence judge the rest. A mined rule
is indexed under its rarest token, so an address is only compared with the few rules
whose rarest token it has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.sources.tables import work_dir

#: Verdicts of hosts with their subdomains, for paths that begin as given.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
FIT_ROWS = 200_000
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
_FIT_TOKENS = 12
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of an address; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of an address: host endings, path words and query names."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    endings = F.transform(labels, lambda x, i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    words = F.filter(F.split(F.translate(path, _UPPER, _LOWER), r"[^\p{L}]+"), lambda x: x != "")
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    return F.array_distinct(F.concat(endings, F.transform(words, lambda x: F.concat(F.lit("path:"), x)),
                                     F.transform(names, lambda x: F.concat(F.lit("query:"), x))))


def _telling_tokens(sample: DataFrame, min_support: float) -> dict[str, float]:
    """For each frequent token, by how many rows a verdict exceeds its usual share there.

    There are at most (tokens of an address) / ``min_support`` frequent tokens.
    """
    usual = {row["verdict"]: row["count"] for row in sample.groupBy("verdict").count().collect()}
    total = sum(usual.values())
    verdicts = list(usual)
    seen = sample.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("verdict") == v).alias(f"v{i}") for i, v in enumerate(verdicts)])
    return {row["token"]: max(row[f"v{i}"] - row["n"] * usual[v] / total for i, v in enumerate(verdicts))
            for row in seen.where(F.col("n") >= min_support * total).collect()} if total else {}


def mine_rules(labelled: DataFrame, fit_rows: int = FIT_ROWS, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with a verdict: ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``verdict``. About ``fit_rows`` rows are mined. Tokens
    below ``min_support`` can't be in a rule and are left out. Of an address with more than
    12 others, those count that tell most about the verdict, which bounds the number of
    combinations.
    """
    share = max(1, labelled.count() // fit_rows)
    sample = labelled.where(F.pmod(F.xxhash64("tokens"), F.lit(share)) == 0)
    strength = _telling_tokens(sample, min_support)
    known = F.map_from_arrays(F.array(*map(F.lit, strength)).cast("array<string>"), F.array(*map(F.lit, strength.values())).cast("array<double>"))
    rated = F.transform("tokens", lambda x: F.struct(F.try_element_at(known, x).alias("strength"), x.alias("token")))
    told = F.slice(F.sort_array(F.filter(rated, lambda x: x["strength"].isNotNull()), False), 1, _FIT_TOKENS)
    items = sample.select(F.concat(F.transform(told, lambda x: x["token"]), F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items")).cache()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    path = work_dir(labelled.sparkSession, "url-rules")
    then = F.get("consequent", F.lit(0))
    (model.associationRules.where(then.startswith("verdict:"))
     .select(F.col("antecedent").alias("tokens"), F.regexp_replace(then, "^verdict:", "").alias("verdict"), "confidence", "support").write.parquet(path))
    items.unpersist()
    return labelled.sparkSession.read.parquet(path)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] | None = None,
               default: str = "allow", **mining) -> DataFrame:
    """A verdict for each address: that of the longest given rule, else of the surest mined one.

    ``rules`` maps a host and the beginning of a path, such as ``example.org/es/``, to
    ``allow`` or ``block``; it also fits subdomains, and should have a few hundred entries
    at most. Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` (the given rule, or null) and
    ``verdict`` for every input row. Mined rules with equal confidence rank by support, then
    ``block`` first; where none fits, ``default`` holds. A null address has no host or path.
    """
    rules = RULES if rules is None else rules
    url = F.col(url_col).cast("string")
    host, path = host_and_path(url)
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.get(F.array(*(F.lit(v) for v in rules.values())), F.array_position(F.array(*map(F.lit, rules)), F.col("rule")).cast("int") - 1)
    judged = (pages.select(F.col(id_col).cast("long").alias("page_id"), url.alias("url"), host.alias("host"), path.alias("path"))
              .withColumn("rule", rule).withColumn("given", verdict if rules else F.lit(None).cast("string"))
              .withColumn("tokens", tokens(F.col("url"), F.col("host"), F.col("path"))))
    mined = mine_rules(judged.where("given is not null").select("tokens", F.col("given").alias("verdict")), **mining)
    # a rule's rarest token is the one that fewest rules share, so index lists stay short
    each = mined.withColumn("rule_tokens", F.col("tokens")).withColumn("token", F.explode("tokens"))
    spread = each.groupBy("token").agg(F.count("*").alias("n"))
    index = (each.join(spread, "token").groupBy("rule_tokens", "verdict", "confidence", "support")
             .agg(F.min(F.struct("n", "token")).getField("token").alias("token")))
    addresses = judged.where("given is null").select("tokens").distinct()
    found = (addresses.withColumn("token", F.explode("tokens")).join(index, "token")
             .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
             .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).getField("verdict").alias("mined")))
    return (judged.join(found, "tokens", "left")
            .select("page_id", "url", "host", "path", "rule", F.coalesce("given", "mined", F.lit(default)).alias("verdict")))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Whether the address of each stored page is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
