"""Filter URLs against allowlists and blocklists of any size, using an equi-join on hash prefixes.

Each URL is expanded into expressions: every host suffix combined with every directory prefix of
its path. A rule is one such expression. The join key is the first four bytes of the SHA-256; the
full digest then verifies the match, and the longest verified rule takes precedence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.corpus import read_table, sanitize_text
from stampbook.llm.lookups import enrich_with_lookup
from stampbook.operators.joins import disable_broadcast, salted_join
from stampbook.storage.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4
# Crawl rules as (verdict, host, path prefix).
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule` and the `verdict`.

    `rules` has `verdict`, `host` and `path` columns. A rule matches its host and all subdomains,
    ignoring ASCII case, if its path is a prefix of the URL's. The longest rule wins; ties go to
    the longer host, then to `block`. If no rule matches, `rule` is null and `default` applies.

    A null URL or one without `://` has an empty host and path. A rule without a host or verdict is
    ignored, and one without a path matches every path. Duplicate rows are preserved and rules are
    deduplicated; either table may be empty. Existing columns with the four names are overwritten.
    """
    rules = materialize(_hash_rules(rules, prefix_bytes), "url-rules")
    url = sanitize_text("url")
    url_parts = {
        "host": _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
    }
    urls = pages.select(
        [part.alias(name) for name, part in url_parts.items()]
    ).distinct()
    expressions = _hash_url_expressions(urls, rules).withColumn(
        "prefix", _digest_prefix("digest", prefix_bytes)
    )
    candidates = salted_join(
        disable_broadcast(expressions), rules, ["prefix"], "inner", "path"
    )
    matches = candidates.filter(
        (F.col("digest") == F.col("rule_digest"))
        & F.col("path").startswith(F.col("rule_path"))
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return enrich_with_lookup(
        pages, url_parts, materialize(best_matches, "url-winners"), output_cols
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Hash each rule's host and directory. A path ending mid-segment uses its parent directory."""
    host = _ascii_lower(F.col("host"))
    path = sanitize_text("path")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        F.col("verdict"),
        rule.alias("rule"),
    )
    hashed = rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        _digest(host, _directory_prefix(path, _count_occurrences(path, "/"))).alias(
            "rule_digest"
        ),
        path.alias("rule_path"),
        (_count_occurrences(host, ".") + 1).alias("labels"),
        _count_occurrences(path, "/").alias("depth"),
        precedence.alias("precedence"),
    )
    return hashed.distinct().withColumn(
        "prefix", _digest_prefix("rule_digest", prefix_bytes)
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the `digest` of each URL expression, skipping those too deep to match any rule."""
    max_labels, max_depth = rules.agg(F.max("labels"), F.max("depth")).first()
    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        F.sequence(
            F.lit(1), F.least(_count_occurrences(host, ".") + 1, F.lit(max_labels or 1))
        ),
        lambda num_labels: F.call_function(
            "substring_index", host, F.lit("."), -num_labels
        ),
    )
    directories = F.transform(
        F.sequence(
            F.lit(0), F.least(_count_occurrences(path, "/"), F.lit(max_depth or 0))
        ),
        lambda depth: _directory_prefix(path, depth),
    )
    expanded = urls.withColumn("suffix", F.explode(suffixes))
    expanded = expanded.withColumn("directory", F.explode(directories))
    digest = _digest(F.col("suffix"), F.col("directory"))
    return expanded.select("host", "path", digest.alias("digest"))


def _directory_prefix(path: Column, depth: Column) -> Column:
    """Return the path up to and including its first `depth` slashes."""
    prefix = F.call_function("substring_index", path, F.lit("/"), depth)
    return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def _digest(host: Column, directory: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, directory), 256))


def _digest_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, -10).cast("long")


def _count_occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules and return each page's verdict and matching rule."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in CRAWL_RULES]
    rules = spark.tvf.inline(F.array(*rule_structs)).toDF("verdict", "host", "path")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


PAGE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
