"""Judge page addresses by rules and, where none fits, by boosted trees.

A rule names a host and the beginning of a path. Addresses that a rule settles
are also the labelled examples from which gradient-boosted trees learn to judge
the rest, by lexical features: length, depth, share of digits, entropy,
parameters and what is known of the host's suffix, its domain and the path's
first folder. A rule bound to a path tells of that path only, never of the
whole suffix. Features are Spark SQL functions and the trees are fitted and
applied by Spark's own library.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.tables import join_summary, read, stored

#: Host and path of each rule with its verdict; the longest fitting rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Most labelled addresses that the trees are fitted on.
TRAINING_URLS = 5000
TREES, DEPTH = 10, 4
#: Parts into which hosts are dealt; a labelled address learns only from the other parts.
FOLDS = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_part(url: Column, part: str) -> Column:
    """The ``host`` (lower case) or ``path`` of an address; empty if null or without ``://``."""
    group = {"host": 1, "path": 2}[part]
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found, _UPPER, _UPPER.lower()) if part == "host" else found


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: the host is the rule's or below it, and the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.length(url).cast("double")
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    counted = lambda text, characters: (F.length(text) - F.length(F.translate(text, characters, ""))).cast("double")
    return {
        "length": length,
        "host_length": F.length(host).cast("double"),
        "host_parts": counted(host, "."),
        "host_hyphens": counted(host, "-"),
        "depth": counted(path, "/"),
        "digit_share": F.coalesce(F.try_divide(counted(url, "0123456789"), length), F.lit(0.0)),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": counted(url, "=&"),
    }


def with_blocked_share(rows: DataFrame, key: str, telling: Column) -> DataFrame:
    """``rows`` with ``{key}_blocked``, the share of blocked addresses among the ``telling`` labelled ones of equal ``key``.

    For a labelled address, those of its own fold don't count. Without any the share is a half.
    """
    parts = range(FOLDS)
    of_part = lambda n: F.when(F.col("_fold") == n, F.col("_label"))
    summary = rows.filter(telling & F.col("_label").isNotNull()).groupBy(key).agg(
        *[F.count(of_part(n)).alias(f"_told_{n}") for n in parts], *[F.sum(of_part(n)).alias(f"_blocks_{n}") for n in parts]
    )
    counts = lambda n: F.col("_label").isNull() | (F.col("_fold") != n)
    total = lambda name: sum((F.when(counts(n), F.coalesce(f"{name}_{n}", F.lit(0))).otherwise(0) for n in parts), F.lit(0.0))
    share = (total("_blocks") + 1) / (total("_told") + 2)
    return join_summary(rows, summary, [key]).select(*rows.columns, share.alias(f"{key}_blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with host, path, the fitting ``rule`` (or null) and the ``verdict``, allow or block.

    ``pages`` needs url; former columns of those names are replaced. Where no
    rule fits, the trees decide. They learn from suffixes that have both allowed
    and blocked addresses, if there are any: where all labels of a suffix agree,
    they can't show what sets its addresses apart. If no address is labelled the rest is allowed,
    and if all labels agree the rest gets the same verdict. Null and odd
    addresses are judged like any other, by their empty host and path.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.coalesce("url", F.lit(""))
    judged = (
        pages.select(F.struct(*own).alias("_page"), url.alias("_url"))
        .withColumns({"host": url_part(F.col("_url"), "host"), "path": url_part(F.col("_url"), "path")})
        .withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules), "_suffix": F.substring_index("host", ".", -1)})
        .withColumns({
            "_domain": F.substring_index("host", ".", -2), "_folder": F.regexp_extract("path", "^/[^/]*/", 0),
            "_fold": F.pmod(F.xxhash64("host"), F.lit(FOLDS)),
        })
    )
    blocked = F.lit(False)
    for rule, verdict in rules.items():
        blocked = F.when(F.col("rule") == rule, F.lit(verdict == "block")).otherwise(blocked)
    judged = judged.withColumn("_label", F.when(F.col("rule").isNotNull(), blocked.cast("double")))
    suffixes = judged.groupBy("_suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("_suffix_rows"),
        F.coalesce(F.min("_label") < F.max("_label"), F.lit(False)).alias("_mixed"),
    )
    whole_host = F.col("rule").isin([r for r in rules if not r.partition("/")[2]])
    known = join_summary(judged, suffixes, ["_suffix"])
    for key, telling in {"_suffix": whole_host, "_domain": whole_host, "_folder": F.lit(True)}.items():
        known = with_blocked_share(known, key, telling)
    features = lexical_features(F.col("_url"), F.col("host"), F.col("path"))
    featured = known.withColumns({f"_{k}": v for k, v in features.items()})
    names = [*(f"_{k}" for k in features), "_suffix_rows", "_suffix_blocked", "_domain_blocked", "_folder_blocked"]
    vectors = VectorAssembler(inputCols=names, outputCol="_features").transform(featured)
    labelled = vectors.filter(F.col("_label").isNotNull()).select("_url", "_features", "_label", "_mixed")
    for usable in (labelled.filter("_mixed"), labelled):
        sample = stored(usable.orderBy(F.xxhash64("_url"), "_url").limit(TRAINING_URLS), "labelled-urls")
        kinds = [r[0] for r in sample.select("_label").distinct().collect()]
        if len(kinds) == 2:
            break
    if len(kinds) == 2:
        trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=TREES, maxDepth=DEPTH, seed=7)
        vectors = trees.fit(sample).transform(vectors)
        learned = vector_to_array("probability")[1] >= 0.5
    else:
        learned = F.lit(kinds == [1.0])
    block = F.coalesce(F.col("_label") == 1, learned)
    return vectors.select("_page.*", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the address of every page."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"))
