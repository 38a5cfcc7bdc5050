"""Allowing or blocking URLs by rules, and by boosted trees where no rule fits.

The URLs that rules decide are the labelled examples. Trees learn from their
lexical features which URLs look like blocked ones and judge all others. Rules
and features are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk.session import staged

ALLOW, BLOCK = "allow", "block"
#: Verdict and the host and path that a URL must lie under.
RULES = ((ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"), (BLOCK, "net/fr/"))
#: Most labelled URLs used: half for the statistics of host suffixes, half for the trees. Larger tables are sampled by a hash.
LEARN_ROWS = 40_000
#: Examples that the overall share of blocked URLs counts for in a suffix's share.
PRIOR = 5.0

FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "blocked_1", "seen_1", "blocked_2", "seen_2")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    after = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as ``(rule, verdict)``, else null.

    A rule fits its host and all subdomains, for paths that start with its own.
    Each rule is one comparison a URL, which suits lists of up to some hundred.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add length, depth, share of digits, entropy of the characters, number of parameters and of host labels.

    Reads ``url``, ``host`` and ``path``. Characters outside ASCII count as one.
    """
    plain = F.regexp_replace(F.coalesce("url", F.lit("")), r"[^\x00-\x7F]", "ÿ")
    urls = urls.withColumn("_plain", plain).withColumn("length", F.length("_plain").cast("double"))
    size = F.greatest(F.col("length"), F.lit(1.0))
    share = lambda sign: (F.col("length") - F.length(F.replace(F.col("_plain"), sign))) / size
    bits = F.aggregate(F.array_distinct(F.split("_plain", "")), F.lit(0.0), lambda sum_, sign: sum_ - F.when(sign != "", share(sign) * F.log2(share(sign))).otherwise(0.0))
    return urls.select(
        *[c for c in urls.columns if c != "_plain"],
        F.regexp_count("path", F.lit("/[^/]+")).cast("double").alias("depth"),
        (F.regexp_count("_plain", F.lit("[0-9]")) / size).alias("digits"),
        bits.alias("entropy"),
        F.regexp_count("_plain", F.lit("[?&][^?&#=]+=")).cast("double").alias("parameters"),
        F.regexp_count("host", F.lit(r"[^.]+")).cast("double").alias("labels"),
    )


def suffix_statistics(labelled: DataFrame, labels: int, overall: float) -> DataFrame:
    """Share of blocked URLs and logarithm of their number per last ``labels`` labels of the host."""
    seen = labelled.groupBy(F.substring_index("host", ".", -labels).alias(f"suffix_{labels}")).agg(F.sum("blocked").alias("blocked"), F.count("*").alias("n"))
    share = (F.col("blocked") + PRIOR * overall) / (F.col("n") + PRIOR)
    return seen.select(f"suffix_{labels}", share.alias(f"blocked_{labels}"), F.log1p("n").alias(f"seen_{labels}"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. Where none fits, ``rule`` is null and the
    trees decide. If the rules block no URL of the table, or every one they fit,
    the trees have nothing to learn and the others share that verdict; without
    any fitting rule all are allowed. A null URL counts as empty. Rows that
    repeat an id or a URL are judged alike and all kept.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    known = parts.filter("found is not null").select("url", "host", "path", (F.col("found.verdict") == BLOCK).cast("int").alias("blocked")).distinct()
    known = known.withColumn("draw", F.pmod(F.xxhash64("url"), F.lit(1 << 30)))
    blocked, n = known.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.count("*")).first()
    if blocked in (0, n):
        judged = parts.withColumn("judged", F.lit(BLOCK if blocked else ALLOW))
    else:
        limit = int((1 << 30) * min(1.0, LEARN_ROWS / n))
        chosen = staged(lexical_features(known.filter(F.col("draw") < limit)), "labelled-urls")
        # Two halves, so that a suffix's share never holds the label of the URL it is used for.
        by_suffix = [staged(suffix_statistics(chosen.filter("draw % 2 = 0"), k, blocked / n), "suffixes") for k in (1, 2)]

        def with_features(urls: DataFrame) -> DataFrame:
            for k, table in zip((1, 2), by_suffix, strict=True):
                urls = urls.withColumn(f"suffix_{k}", F.substring_index("host", ".", -k)).join(F.broadcast(table), f"suffix_{k}", "left")
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls.fillna({"blocked_1": blocked / n, "blocked_2": blocked / n, "seen_1": 0.0, "seen_2": 0.0}))

        examples = staged(with_features(chosen.filter("draw % 2 = 1")).select("blocked", "features").coalesce(4), "url-features").coalesce(4)
        kinds = examples.agg(F.countDistinct("blocked")).first()[0]
        if kinds < 2:
            judged = parts.withColumn("judged", F.lit(BLOCK if 2 * blocked >= n else ALLOW))
        else:
            trees = GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=3, stepSize=0.3, seed=11, cacheNodeIds=False).fit(examples)
            judged = trees.transform(with_features(lexical_features(parts))).withColumn("judged", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "judged").alias("verdict"))
