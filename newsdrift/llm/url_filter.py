"""Allow or block URLs using curated rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from newsdrift import limits
from newsdrift.llm.frames import hash_sample, salted_join
from newsdrift.scratch import materialize

# Statistics are computed for host and path suffixes, and for the first path segment, both alone and per domain.
_SUFFIXES = ("top_level_domain", "domain", "extension", "section", "domain_section")
# Suffixes with fewer URLs are treated as unknown, because their block rate would leak the labels.
_MIN_SUFFIX_URLS = 20
_TRAINING_PARTITIONS = 4


class Rule(NamedTuple):
    """Matches URLs on a lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted `trees`, the `suffixes` statistics they use, and the fraction of labelled URLs that are blocked.

    If the training data lacks either class, `trees` is None and every URL gets `blocked_share` as its probability.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `block_probability` for each row."""
        urls = urls.select("page_id", "url")
        if self.trees is None:
            return urls.withColumn("block_probability", lit(self.blocked_share))
        scored = self.trees.transform(
            _with_features(urls, self.suffixes, self.blocked_share, "page_id")
        )
        return scored.select(
            "page_id",
            "url",
            vector_to_array("probability")[1].alias("block_probability"),
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII only. Empty without a `://`."""
    return translate(
        _url_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty without a `://`."""
    return _url_part(url, 2)


def match_longest_rule(url: Column | str, rules: Iterable[Rule]) -> Column:
    """Return a struct of the longest matching `rule` (host + path) and its `verdict`. Ties go to the first listed."""
    host = concat(lit("."), url_host(url))
    path = url_path(url)
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return the features derived from the URL string alone. A null URL is treated as empty."""
    full_url = coalesce(url, lit(""))
    host = url_host(url)
    path = url_path(url)
    query = _url_part(url, 3)
    return {
        "length": length(full_url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": _digit_ratio(full_url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(full_url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "query_length": length(query),
    }


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train on rows of `url` and a boolean `blocked`. Rows with a null in either are dropped; other columns are ignored.

    Rows are deduplicated. Suffix statistics use all rows, while the trees use a hash sample of at most `max_examples`.
    """
    labelled = materialize(
        labelled.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    base_rate = labelled.agg(avg("label")).first()[0] or 0.0
    by_suffix = labelled.select(
        "label", explode(array(*_suffix_keys("url"))).alias("suffix")
    ).groupBy("suffix")
    suffix_stats = materialize(
        by_suffix.agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
    )
    if base_rate in (0, 1):
        return UrlModel(None, suffix_stats, base_rate)
    sample = hash_sample(labelled, max_examples)
    examples = _with_features(sample, suffix_stats, base_rate, "url").select(
        "url", "label", "features"
    )
    # Fixed partitioning and row order make the classifier's sampling of split points reproducible.
    examples = examples.repartition(_TRAINING_PARTITIONS, "url").sortWithinPartitions(
        "url", "label"
    )
    examples = materialize(examples.drop("url").coalesce(_TRAINING_PARTITIONS))
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    return UrlModel(classifier.fit(examples), suffix_stats, base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each row, including duplicates.

    If no rule matches, `rule` is null and the URL is blocked when its probability exceeds `threshold`. A null or
    malformed URL has an empty host and path and is classified by the model. Other columns are ignored.
    """
    scored = model.score(pages).withColumn("ruling", match_longest_rule("url", rules))
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "ruling.rule",
        coalesce("ruling.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
    )


def _url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group_index
    )


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""

    def compute_entropy(value: Column) -> Column:
        distinct_chars = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
        probabilities = transform(
            distinct_chars,
            lambda char: 1 - length(replace(value, char)) / length(value),
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    # Bind the text to a lambda argument so it is evaluated once rather than once per character.
    return transform(array(text), compute_entropy)[0]


def _suffix_keys(url: str) -> list[Column]:
    host, path = url_host(url), lower(url_path(url))
    domain = substring_index(host, ".", -2)
    extension = regexp_extract(path, r"\.\w+$", 0)
    section = substring_index(path, "/", 2)
    suffixes = [
        substring_index(host, ".", -1),
        domain,
        extension,
        section,
        concat(domain, section),
    ]
    return [
        xxhash64(lit(name), suffix).alias(name)
        for name, suffix in zip(_SUFFIXES, suffixes)
    ]


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, base_rate: float, salt_by: str
) -> DataFrame:
    """Add the `features` vector: the lexical features plus each suffix's URL count and block rate."""
    df, features = urls.select("*", *_suffix_keys("url")), list(
        lexical_features("url").values()
    )
    can_broadcast = suffix_stats.count() <= limits.MAX_BROADCAST_KEYS
    for name in _SUFFIXES:
        lookup = suffix_stats.toDF(name, f"{name}_urls", f"{name}_blocked")
        if can_broadcast:
            df = df.join(broadcast(lookup), name, "left")
        else:
            df = salted_join(df, lookup, name, salt_by, "left")
        n_urls = zeroifnull(f"{name}_urls")
        n_blocked = zeroifnull(f"{name}_blocked")
        has_min_support = n_urls >= _MIN_SUFFIX_URLS
        features += [
            when(has_min_support, n_urls).otherwise(0),
            when(has_min_support, n_blocked / n_urls).otherwise(base_rate),
        ]
    return df.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
