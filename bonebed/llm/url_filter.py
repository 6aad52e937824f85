"""Allow or block URLs using an arbitrarily large set of host and path rules.

Each URL is expanded into the candidate expressions a rule could match: a host suffix followed by a path prefix.
Candidates are equi-joined to the rules on a SHA-256 hash prefix. Matches are verified against the full digest, and the
longest verified rule takes precedence.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from bonebed.llm.frames import restore_columns, stash_columns, stored
from bonebed.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bits: int = 32
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the applied ``rule`` (or null), and the ``verdict``.

    ``rules`` has the columns host, path and verdict. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path; a null path matches every path. The longest host plus path takes precedence. Ties prefer block
    over allow, then the last rule in code point order. Duplicate rules and rules without a host or verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, includes any port, and is ASCII-lowercased. A URL
    that is null or lacks ``://`` has an empty host and path, and gets the ``default`` verdict like any unmatched URL.
    """
    rules = _hash_rules(rules, prefix_bits)
    # Safe to collect: the size of both lists is bounded by the length of the longest rule.
    host_depths, path_lengths = rules.agg(
        collect_set("host_labels"), collect_set("path_length")
    ).first()
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    # Paths that differ only beyond the longest rule path match the same rules, so truncate them to share one lookup.
    truncated_path = left(path, lit(max(path_lengths, default=0)))
    row_hash = xxhash64(url, *{"page_id"}.intersection(pages.columns))
    parsed = stash_columns(
        pages, host=_lower_ascii(host), path=path, stem=truncated_path, lot=row_hash
    )

    lookup_keys = stored(parsed.select("host", "stem").distinct())
    suffixes = array(
        *[substring_index("host", ".", -depth) for depth in host_depths or [0]]
    )
    prefixes = transform(lit(path_lengths or [0]), lambda length: left("stem", length))
    candidates = (
        lookup_keys.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
        .select("host", "stem", _digest(col("suffix"), col("prefix")).alias("digest"))
        .withColumn("hash_prefix", _hash_prefix(col("digest"), prefix_bits))
    )
    prefix_matches = lookup_join(
        candidates, rules, ["hash_prefix"], "inner", row_id=["host", "stem"]
    )
    precedence = struct(F.length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    verified_match = when(col("digest") == col("rule_digest"), precedence)
    best_matches = stored(
        prefix_matches.groupBy("host", "stem").agg(
            F.max(verified_match).alias("winner")
        )
    )
    joined = lookup_join(parsed, best_matches, ["host", "stem"], row_id=["lot"])
    verdict = coalesce("winner.verdict", lit(default))
    return restore_columns(
        joined, pages, "host", "path", rule=col("winner.rule"), verdict=verdict
    )


def _hash_rules(rules: DataFrame, prefix_bits: int) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    invalid_verdict_error = raise_error(
        concat(lit("a rule's verdict must be allow or block, not "), verdict)
    )
    hashed = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        concat(host, path).alias("rule"),
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
        size(split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
        _digest(host, path).alias("rule_digest"),
    )
    return stored(
        hashed.distinct().withColumn(
            "hash_prefix", _hash_prefix(col("rule_digest"), prefix_bits)
        )
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of a host and path. The ``#`` separator is unambiguous, as a URL's host cannot contain it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _hash_prefix(digest: Column, bits: int) -> Column:
    return shiftright(
        conv(F.hex(substring(digest, 1, 7)), 16, 10).cast("long"), 56 - min(bits, 56)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
