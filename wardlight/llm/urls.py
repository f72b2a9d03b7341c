"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions entirely in the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.corpus import row_key, settle, with_lookup_columns
from wardlight.plans.joins import salted_lookup_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_host_and_path(url_column: str) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col(url_column), F.lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _digest(host_column: str, path_column: str) -> Column:
    return F.unhex(F.sha2(F.concat(host_column, F.lit("#"), path_column), 256))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(*VERDICTS)
    )
    normalized = valid_rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    deduplicated = normalized.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    digest = _digest("host", "path")
    return deduplicated.withColumns(
        {"rule_digest": digest, "prefix": F.substring(digest, 1, prefix_bytes)}
    )


def _hash_url_expressions(pages: DataFrame, key: Column, rules: DataFrame) -> DataFrame:
    """Hash each URL's host-suffix and path-prefix pairs, using only label counts and path lengths found in the rules.

    The collected lists of lengths are small, since their size is bounded by the longest rule.
    """
    path_length = F.length("path")
    label_counts, prefix_lengths, lengths_without_trailing_slash = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            F.collect_set(F.size(F.split("host", r"\."))),
            F.collect_set(path_length),
            F.collect_set(F.when(~F.col("path").endswith("/"), path_length)),
        ).first()
    )

    def is_candidate_length(length: Column) -> Column:
        return (F.substring("path", length, 1) == "/") | (
            F.array_contains(lengths_without_trailing_slash, length)
            & (length <= path_length)
        )

    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(prefix_lengths, is_candidate_length),
        lambda length: F.substring("path", 1, length),
    )
    parsed_urls = pages.select(key.alias("key"), "url").withColumns(
        _parse_host_and_path("url")
    )
    with_suffixes = parsed_urls.select(
        "key", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")
    )
    expressions = with_suffixes.select(
        "key", "suffix", F.explode(prefixes).alias("start")
    )
    return expressions.select("key", _digest("suffix", "start").alias("digest"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and the `verdict` to each row of `pages`, based on its `url`.

    The host follows the first `://`, up to `/`, `?` or `#`, with A-Z lowercased; the path then runs up to `?`
    or `#`. Both are empty for a null URL or one without `://`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by longer host, then `block`. If no rule matches, `rule` is
    null and the verdict is `default`. Rules with a null host or an unknown verdict are ignored; a null path
    matches every path.

    Expressions are joined to rules on the first `prefix_bytes` of their SHA-256, then verified on the full digest.
    Rules are broadcast if their measured size is small; otherwise the join is salted to handle skew, since one
    suffix matches most of the web.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"the default verdict must be one of {VERDICTS}, not {default!r}"
        )
    key = row_key(id_column, "url")
    hashed_rules = settle(_hash_rules(rules, prefix_bytes), "url_rules")
    expressions = _hash_url_expressions(pages, key, hashed_rules).withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    )
    candidates = salted_lookup_join(
        expressions, hashed_rules, ["prefix"], spread_by=["key"]
    )

    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), rule.alias("rule"), "verdict"
    )
    best_matches = candidates.groupBy("key").agg(
        F.max(F.when(F.col("digest") == F.col("rule_digest"), precedence)).alias("best")
    )
    return with_lookup_columns(
        pages.withColumns(_parse_host_and_path("url")),
        key,
        best_matches,
        rule=lambda match: match["best"]["rule"],
        verdict=lambda match: F.coalesce(match["best"]["verdict"], F.lit(default)),
    )
