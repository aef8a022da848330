"""Rule-based URL filtering, with a gradient-boosted tree classifier on lexical features for unmatched URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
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
    right,
    size,
    sort_array,
    split,
    split_part,
    transform,
    translate,
    when,
    xxhash64,
)

from holdfast.limits import task_count
from holdfast.llm.expressions import let, text_or_empty, unique_column_name
from holdfast.sources.workspace import Workspace, resolve_checkpoint_dir, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Suffixes that are target-encoded by block rate: the host's last label, its last two labels, and the path's extension.
_SUFFIXES = {
    "top_level": ("host", r"[^.]{0,63}\z"),
    "domain": ("host", r"(?:[^.]{0,63}\.)?[^.]{0,63}\z"),
    "extension": ("path", r"\.[^./]{1,8}\z"),
}
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host and all its subdomains on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if no match).

    The host follows the first ``://`` and is lower-cased. A null ``url``, or one without ``://``, has an empty host
    and path. Ties between equally long rules go to the one listed first.
    """
    parsed = pages.withColumns(_host_and_path(text_or_empty("url")))
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and the suffix statistics used to train it."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 100_000,
        trees: int = 20,
        depth: int = 4,
    ) -> UrlClassifier:
        """Train on at most ``max_examples`` distinct pairs of ``url`` and ``verdict``, sampled by hash.

        Rows with a null are ignored. If all examples share one verdict, it is predicted for every URL; with no
        examples, every URL is allowed. The sample limit also bounds the size of the suffix table, which is broadcast.
        """
        spark = labelled.sparkSession
        pairs = (
            labelled.select(
                "url", (col("verdict") == BLOCK).cast("double").alias("label")
            )
            .dropna()
            .distinct()
        )
        with Workspace(spark) as workspace:
            examples = workspace.store(
                pairs.orderBy(xxhash64("url"), "label").limit(max_examples), "examples"
            )
            example_count, block_rate = examples.agg(
                count("*"), coalesce(avg("label"), lit(0.0))
            ).first()
            if block_rate in (0, 1):
                return cls(None, None, block_rate)
            suffix_stats = materialize(
                _suffix_statistics(examples, example_count, block_rate), "url_suffixes"
            )
            repartitioned = examples.repartition(
                task_count(spark, example_count, 10_000)
            )
            train_df = workspace.store(
                _with_features(repartitioned, suffix_stats, block_rate, "features"),
                "features",
            )
            resolve_checkpoint_dir(spark)
            estimator = GBTClassifier(
                maxIter=trees,
                maxDepth=depth,
                stepSize=0.3,
                minInstancesPerNode=3,
                seed=1,
            )
            return cls(estimator.fit(train_df), suffix_stats, block_rate)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``block_probability``. A null ``url`` is treated as an empty string."""
        if self.trees is None:
            return pages.withColumn("block_probability", lit(self.block_rate))
        features_col = unique_column_name(pages, "_features")
        prob_col = unique_column_name(pages, "_chances")
        model = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        model = model.setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(
            _with_features(pages, self.suffixes, self.block_rate, features_col)
        )
        return scored.withColumn(
            "block_probability", vector_to_array(col(prob_col))[1]
        ).drop(features_col, prob_col)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlClassifier | None = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules`` and fall back to the classifier's verdict for URLs that match no rule.

    If no ``model`` is given, one is trained on the URLs labelled by the rules. A row's verdict depends only on its
    ``url``, so duplicate rows get the same verdict. Empty input gives an empty result.
    """
    labelled = apply_rules(pages, rules)
    scored = (model or UrlClassifier.fit(labelled)).score(labelled)
    predicted = when(col("block_probability") > block_above, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL, keyed by name. ``url`` must not be null."""
    host, path = _host_and_path(url).values()
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    def first_char_code(segment: int) -> Column:
        return F.ascii(split_part(path, lit("/"), lit(segment + 1)))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "is_secure": lower(url).startswith("https:").cast("int"),
        "first_segment_initial": first_char_code(1),
        "second_segment_initial": first_char_code(2),
    }


def _host_and_path(url: Column) -> dict[str, Column]:
    host = translate(regexp_extract(url, _HOST_AND_PATH, 1), _UPPER, _UPPER.lower())
    return {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, using run lengths of the sorted characters as their counts."""

    def compute_entropy(sorted_chars: Column) -> Column:
        runs = regexp_extract_all(array_join(sorted_chars, ""), lit(r"(?s)(.)\1*+"), 0)
        probabilities = transform(runs, lambda run: length(run) / size(sorted_chars))
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(sort_array(split(text, "")), compute_entropy)


def _suffix_keys(url: Column) -> list[Column]:
    parts = _host_and_path(url)
    return [
        concat(
            lit(f"{kind} "), regexp_extract(right(parts[part], lit(127)), pattern, 0)
        )
        for kind, (part, pattern) in _SUFFIXES.items()
    ]


def _suffix_statistics(
    examples: DataFrame, example_count: int, block_rate: float
) -> DataFrame:
    """Compute each suffix's smoothed block rate and its relative frequency in the examples."""
    smoothed_rate = (F.sum("label") + _PRIOR_EXAMPLES * block_rate) / (
        count("*") + _PRIOR_EXAMPLES
    )
    exploded = examples.select(
        "label", explode(array(*_suffix_keys(col("url")))).alias("suffix")
    )
    return exploded.groupBy("suffix").agg(
        array(smoothed_rate, count("*") / example_count).alias("statistics")
    )


def _with_features(
    pages: DataFrame, suffix_stats: DataFrame, block_rate: float, output_col: str
) -> DataFrame:
    url = text_or_empty("url")
    suffix_col = unique_column_name(pages, "_suffix")
    stats_col = unique_column_name(pages, "_statistics")
    pages = pages.withColumn(
        output_col,
        array(*(value.cast("double") for value in lexical_features(url).values())),
    )
    for join_key in _suffix_keys(url):
        joined = pages.join(
            broadcast(suffix_stats.toDF(suffix_col, stats_col)),
            join_key == col(suffix_col),
            "left",
        )
        suffix_features = coalesce(stats_col, lit([block_rate, 0.0]))
        pages = joined.withColumn(output_col, concat(output_col, suffix_features)).drop(
            suffix_col, stats_col
        )
    return pages.withColumn(output_col, array_to_vector(col(output_col)))
