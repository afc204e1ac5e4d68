"""Allow or block URLs: stated rules first, then a model trained on the URLs that the rules decide.

A rule names a host and the start of a path.  It fits a URL whose host is the
rule's or below it and whose path starts with the rule's; the longest fitting
rule wins.  URLs that no rule fits are judged by gradient-boosted trees over
lexical features: length, depth, digit ratio, character entropy, parameter
counts, and how often the rules block URLs with the same suffixes.

Everything is written with DataFrame functions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


#: About so many labelled URLs at most train the trees.
TRAIN_URLS = 20_000
_TREES, _DEPTH = 20, 4
#: A suffix counts as if it had been seen so many more times at the overall rate.
_PRIOR = 5
_LEXICAL = ["length", "depth", "digit_ratio", "entropy", "parameters"]
_SUFFIXES = ["domain", "site", "section"]
_RATES = [f"{suffix}_rate" for suffix in _SUFFIXES]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://`."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; of equally long ones the first given."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features and the suffixes of `url`, `host` and `path`."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    # Entropy from the count of each distinct character, which is what its removal takes away.
    def bits(mark: Column) -> Column:
        share = (length - F.char_length(F.replace(url, mark, F.lit("")))) / length
        return -share * F.log2(share)
    marks = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(F.filter(marks, lambda m: m != ""), F.lit(0.0), lambda total, mark: total + bits(mark))
    domain = F.substring_index("host", ".", -1)
    return urls.withColumns({
        "length": length.cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
        "domain": domain,
        "site": F.substring_index("host", ".", -2),
        "section": F.concat(domain, F.lit("/"), F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit(""))),
    })


def _with_rates(urls: DataFrame, labelled: DataFrame, share: float) -> DataFrame:
    """Add how often the labelled URLs with the same suffixes are blocked; `share` where there are none."""
    for suffix, rate in zip(_SUFFIXES, _RATES, strict=True):
        seen = labelled.groupBy(suffix).agg(((F.sum("blocked") + _PRIOR * share) / (F.count("*") + _PRIOR)).alias(rate))
        urls = urls.join(seen, suffix, "left").fillna(share, rate)
    return urls


def filter_urls(pages: DataFrame, rules: Sequence[Rule], train_urls: int = TRAIN_URLS) -> DataFrame:
    """One row per page: page_id, host, path, rule (or null), verdict (allow or block) and score.

    `score` is the trees' probability of a block, for pages with a rule too.  A
    missing URL, or one without `://`, has an empty host and path and is judged
    by the trees.  Where the rules decide no URL the verdict is allow, where
    they decide all alike it is theirs; the score is then 0 or 1."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    urls = urls.withColumn("host", host).withColumn("path", path)
    urls = _with_features(urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    urls = stored(urls.withColumn("blocked", F.when(F.col("found").isNotNull(), (F.col("found.verdict") == "block").cast("double"))), "urls")

    labelled = urls.filter("blocked is not null")
    count, share = labelled.agg(F.count("*"), F.avg("blocked")).first()
    if not count or share in (0.0, 1.0):
        scored = urls.withColumn("score", F.lit(share or 0.0))
    else:
        # For training, suffixes are counted on one half of the labelled URLs and the trees fitted on the
        # other, half of which hide their suffixes: so the trees also learn to judge a URL whose suffixes
        # are new by its other features.
        place = F.pmod(F.xxhash64("url"), F.lit(1 << 20))
        train = labelled.filter((place % 2 == 1) & (place < (1 << 20) * min(1.0, 2 * train_urls / count)))
        train = _with_rates(train, labelled.filter(place % 2 == 0), share)
        train = train.withColumns({rate: F.when(place % 4 == 1, F.lit(share)).otherwise(F.col(rate)) for rate in _RATES})
        assembler = VectorAssembler(inputCols=[*_LEXICAL, *_RATES], outputCol="features")
        train = stored(assembler.transform(train).select("features", "blocked").coalesce(2), "labelled-urls")
        urls = assembler.transform(_with_rates(urls, labelled, share))
        if train.select("blocked").distinct().count() < 2:
            scored = urls.withColumn("score", F.lit(share))
        else:
            model = GBTClassifier(labelCol="blocked", maxIter=_TREES, maxDepth=_DEPTH, stepSize=0.3, seed=1).fit(train)
            scored = model.transform(urls).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")
