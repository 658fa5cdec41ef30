"""URL filtering with allowlists and blocklists of any size, using only built-in Spark functions.

Each distinct URL is expanded into the (host suffix, path prefix) lookup keys that a rule could match. These are joined
to the rules on the first four bytes of their SHA-256 digest, and candidates are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.sql import with_columns, named_columns
from stopclock.llm.frames import join_lookup, unused_column_name
from stopclock.llm.texts import clean_text
from stopclock.operators.joins import attach

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the resulting `verdict`.

    `rules` has `host`, `path` and `verdict` ('allow' or 'block'). A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to 'block'.
    If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first '://' to the next '/', '?' or '#' and is ASCII-lowercased; the path continues up to
    '?' or '#'. Both are empty if the URL is null or has no '://'. Rules without a host or verdict are ignored, and a
    rule without a path matches every path. Rules are deduplicated. All rows and columns of `pages` are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}.")
    rules = rules.select(
        _ascii_lower(clean_text("host")).alias("host"),
        clean_text("path").alias("path"),
        "verdict",
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").distinct()
    host, path = (
        F.regexp_extract(clean_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})

    lookup_keys = _expand_lookup_keys(
        parsed.select("host", "path").distinct(), *_collect_rule_lengths(rules)
    )
    hashed = _with_digest(lookup_keys, "suffix", "path_prefix", prefix_bytes)
    candidates = attach(
        hashed, _group_rules_by_prefix(rules, prefix_bytes), ["prefix"], "inner"
    )
    matches = with_columns(
        candidates, best="array_max(filter(rules, rule -> rule.digest = digest))"
    ).filter("best IS NOT NULL")
    best_matches = matches.groupBy("host", "path").agg(*named_columns(best="max(best)"))
    match_col = unused_column_name(parsed)
    joined = join_lookup(
        parsed, {"host": F.col("host"), "path": F.col("path")}, best_matches, match_col
    )
    best_rule = F.col(match_col)["best"]
    verdict = F.coalesce(best_rule["verdict"], F.lit(default))
    return joined.withColumns({"rule": best_rule["rule"], "verdict": verdict}).drop(
        match_col
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the verdicts and collect the rules' distinct host label counts and path lengths.

    The size of both lists is bounded by the length of the longest rule.
    """
    rule_stats = rules.agg(
        *named_columns(
            labels="collect_set(size(split(host, '[.]')))",
            lengths="collect_set(length(path))",
            unclear=f"count_if(verdict NOT IN ('{ALLOW}', '{BLOCK}'))",
        )
    ).first()
    if rule_stats.unclear:
        raise ValidationError(
            f"{rule_stats.unclear} URL rule(s) have a verdict other than {ALLOW} or {BLOCK}."
        )
    return sorted(rule_stats.labels), sorted(rule_stats.lengths)


def _expand_lookup_keys(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one row per host `suffix` and `path_prefix`, limited to sizes that occur in the rules."""
    labels, lengths = (
        F.lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    suffixes = F.transform(
        labels,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(lengths, lambda n: F.left("path", n))
    by_suffix = urls.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    return by_suffix.withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))


def _with_digest(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    # '#' is a safe delimiter because it never occurs in a URL's host or path.
    digests = with_columns(
        df, digest=f"unhex(sha2(concat({host_col}, '#', {path_col}), 256))"
    )
    return with_columns(digests, prefix=f"substring(digest, 1, {prefix_bytes})")


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group `rules` by hash prefix into small arrays of structs that sort by precedence."""
    rule_struct = "struct(length(host) + length(path), length(host), verdict, concat(host, path) AS rule, digest)"
    hashed = _with_digest(rules, "host", "path", prefix_bytes)
    return hashed.groupBy("prefix").agg(
        *named_columns(rules=f"collect_list({rule_struct})")
    )
