"""Allow or block URLs by domain rules, and by boosted trees where no rule fits.

The trees learn from the URLs that the rules judge. They see only the URL's
letters: lengths, path depth, share of digits, entropy, parameter counts, and
how often the rules block its domain.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from egress.llm.frames import bind, store

ALLOW, BLOCK = "allow", "block"
# URLs the trees are fitted to, about; all other steps see every URL.
TRAINING_URLS = 200_000
# A domain counts as this many URLs of the average kind before its own are known.
PRIOR_URLS = 10.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the ``rules`` (``domain/path``) whose domain and path start fit, else null."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        result = F.when(fits, rule).otherwise(result)
    return result


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.char_length(text)

    def bits(chars: Column) -> Column:
        share = lambda c: (n - F.char_length(F.replace(text, c))) / n
        return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))

    return F.when(n > 0, bind(F.filter(F.split(text, ""), lambda c: c != ""), bits)).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "url_length": F.char_length(url).cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "path_length": F.char_length(path).cast("double"),
        "host_parts": count(host, r"[^.]+"),
        "path_depth": count(path, r"[^/]+"),
        "digit_ratio": count(url, r"[0-9]") / F.greatest(F.char_length(url), F.lit(1)),
        "hyphens": count(host, "-"),
        "parameters": count(url, r"[?&][^=&#]*="),
        "has_fragment": url.contains("#").cast("double"),
        "secure": url.startswith("https:").cast("double"),
        "entropy": _entropy(url),
    }


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rules`` maps ``domain/path start`` to ``allow`` or ``block``. A rule fits its
    domain and all subdomains; the longest one wins. ``score`` is the trees'
    probability of ``block`` and null where a rule decides. If the rules judge URLs
    of one kind only, there is nothing to learn, and the rest gets that verdict
    (``allow`` if they judge none).
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    given = F.lit(None).cast("string")
    for name, verdict in rules.items():
        given = F.when(F.col("rule") == name, verdict).otherwise(given)
    domain = F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)
    rows = rows.withColumns({"rule": rule, "domain": domain} | lexical_features(F.col("url"), F.col("host"), F.col("path")))
    features = list(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    rows = store(rows.withColumn("given", given).drop("url"), "urls")

    judged = rows.where("given is not null").withColumn("label", (F.col("given") == BLOCK).cast("double"))
    kinds = judged.agg(F.count("label").alias("n"), F.avg("label").alias("blocked")).first()
    chosen = ["page_id", "host", "path", "rule"]
    if not kinds["n"] or kinds["blocked"] in (0.0, 1.0):
        other = BLOCK if kinds["blocked"] == 1.0 else ALLOW
        return rows.select(*chosen, F.coalesce("given", F.lit(other)).alias("verdict"), F.lit(None).cast("double").alias("score"))

    average = F.lit(float(kinds["blocked"]))
    domains = judged.groupBy(F.col("domain").alias("of_domain")).agg(
        ((F.sum("label") + PRIOR_URLS * average) / (F.count("label") + PRIOR_URLS)).alias("domain_blocked"),
        F.log1p(F.count("label").cast("double")).alias("domain_urls"),
    )
    known = rows.join(domains, F.col("domain") == F.col("of_domain"), "left").drop("of_domain")
    known = known.fillna({"domain_blocked": float(kinds["blocked"]), "domain_urls": 0.0})
    vectors = VectorAssembler(inputCols=[*features, "domain_blocked", "domain_urls"], outputCol="features")
    part = min(1.0, TRAINING_URLS / kinds["n"])
    sample = known.where("given is not null").withColumn("label", (F.col("given") == BLOCK).cast("double"))
    sample = sample.where(F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(1_000_000)) < part * 1_000_000)
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(vectors.transform(sample).select("features", "label"))
    scored = model.transform(vectors.transform(known))
    blocked = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(
        *chosen,
        F.coalesce("given", F.when(blocked >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("given").isNull(), blocked).alias("score"),
    )
