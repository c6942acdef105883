"""URL allowlist and blocklist filtering using built-in Spark functions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least frequent
in the input URLs. Each URL looks up candidate rules by its own tokens and is tested only against their
regexes, so the cost per URL is nearly independent of the number of rules.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    from_json,
    length,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from nestegg.llm.columns import let, lower_ascii, text_or_empty, with_struct_fields
from nestegg.operators.frames import create_literal_df, alias_columns, all_not_null
from nestegg.operators.joins import lookup_join, salted_join
from nestegg.session import materialize, configure_session

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Exclude rule tokens next to a wildcard, since they may match only part of a URL token.
WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Catch-all token added to every URL. Rules with no whole token are indexed under it.
ANY_TOKEN = ""
# Roughly 10,000 rules.
MAX_INLINE_BYTES = 2 * 2**20


def url_host(url: Column) -> Column:
    """Extract the host and any port, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the rule table for ``judge_urls`` from a few (verdict, rule) pairs. Read large lists from files instead."""
    return create_literal_df(spark, {"verdict": "string", "rule": "string"}, rules)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` (or null) and ``verdict`` for each ``url``.

    ``rules`` has the columns ``verdict`` (allow or block) and ``rule``, a host and path prefix such as
    ``example.org/forum/``. ``*`` is a wildcard in either part. A rule matches its host and all subdomains.
    The longest matching rule wins; ties go to block rules, then to the last rule in sort order. If none matches,
    the verdict is ``default``. Rules with a null field are ignored, rules are deduplicated, and an unknown verdict
    fails the job. A URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated,
    and duplicate rows get the same result.

    An index of up to ``max_inline_bytes`` is inlined in the query plan to avoid shuffling pages; larger ones are joined.
    """
    configure_session(pages.sparkSession)
    url = text_or_empty("url")
    parsed_df = pages.drop("rule", "verdict").withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    index = materialize(
        index_rules(rules, parsed_df.select(explode(_tokens()).alias("token"))), "rules"
    )
    n_rules, index_bytes = index.agg(
        count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    result_df = (
        _match_by_inline_index(parsed_df, index, n_rules)
        if (index_bytes or 0) <= max_inline_bytes
        else _match_by_join(parsed_df, index)
    )
    return result_df.withColumn("verdict", coalesce("verdict", lit(default)))


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in ``tokens``, and add its regex as ``expression``."""
    verdict_error = raise_error(concat(lit("unknown verdict: "), "verdict"))
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    host = lower_ascii(substring_index("rule", "/", 1))
    path = regexp_extract("rule", r"(?s)/.*", 0)
    # Paths match by prefix, so treat them as ending in a wildcard.
    whole_tokens = regexp_extract_all(
        concat(host, lit("/"), path, lit("*")), lit(WHOLE_TOKEN_PATTERN), 0
    )
    distinct_rules = (
        rules.filter(all_not_null("rule", "verdict"))
        .select("rule", verdict.alias("verdict"))
        .distinct()
    )
    candidates = distinct_rules.withColumn("token", explode_outer(whole_tokens))
    rule_tokens = candidates.select("token", lit(True).alias("is_in_rules")).distinct()
    token_counts = (
        lookup_join(tokens, rule_tokens, "token")
        .filter("is_in_rules")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    indexed_rules = (
        candidates.join(token_counts, "token", "left")
        .groupBy("rule", "verdict")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    index_columns = alias_columns(
        token=coalesce("token", lit(ANY_TOKEN)),
        expression=_build_rule_regex(host, path),
    )
    return indexed_rules.select(*index_columns, "rule", "verdict")


def _match_by_inline_index(
    parsed_df: DataFrame, index: DataFrame, n_rules: int
) -> DataFrame:
    """Match URLs against the index as a literal hash table. Spark maps are unsuitable because lookups are linear."""

    def get_bucket_id(token: Column) -> Column:
        return pmod(F.hash(token), lit(len(buckets)))

    buckets: list[list[dict]] = [[] for _ in range(n_rules + 1)]
    for bucket_id, entry in index.select(
        get_bucket_id(col("token")), struct("*")
    ).collect():
        buckets[bucket_id].append(entry.asDict())
    hash_table = from_json(lit(json.dumps(buckets)), ArrayType(ArrayType(index.schema)))

    def get_matching_rules(token: Column) -> Column:
        return F.filter(
            hash_table[get_bucket_id(token)],
            lambda entry: when(entry["token"] == token, _matches_rule(entry)),
        )

    best_match = array_max(
        transform(flatten(transform(_tokens(), get_matching_rules)), _rule_precedence)
    )
    return with_struct_fields(
        parsed_df,
        let(
            best_match,
            lambda match: struct(
                *alias_columns(rule=match["rule"], verdict=match["verdict"])
            ),
        ),
    )


def _match_by_join(parsed_df: DataFrame, index: DataFrame) -> DataFrame:
    distinct_urls = materialize(
        parsed_df.select("host", "path").distinct(), "addresses"
    )
    candidates = salted_join(
        distinct_urls.withColumn("token", explode(_tokens())), index, ["token"]
    )
    best_matches = (
        candidates.filter(_matches_rule(candidates))
        .groupBy("host", "path")
        .agg(F.max(_rule_precedence(candidates)).alias("best"))
    )
    # Spark can split a hot URL's skewed partition when joining to a materialized table, but not to an aggregate.
    verdicts = materialize(
        best_matches.select("host", "path", "best.rule", "best.verdict"), "verdicts"
    )
    return parsed_df.join(verdicts, ["host", "path"], "left")


def _tokens() -> Column:
    url_tokens = regexp_extract_all(concat("host", "path"), lit(TOKEN_PATTERN), 0)
    return array_append(array_distinct(url_tokens), ANY_TOKEN)


def _matches_rule(entry: Column | DataFrame) -> Column:
    return regexp_instr(concat("host", "path"), entry["expression"]) > 0


def _rule_precedence(entry: Column | DataFrame) -> Column:
    return struct(
        *alias_columns(
            length=length(entry["rule"]), verdict=entry["verdict"], rule=entry["rule"]
        )
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regex for a concatenated host and path. Path wildcards match lazily and never backtrack."""

    def escape_regex(text: Column) -> Column:
        return regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")

    host_pattern = regexp_replace(escape_regex(host), r"\*+", "[^/]*")
    path_pattern = regexp_replace(escape_regex(path), r"\*+([^*]*)", "(?>.*?$1)")
    return concat(
        lit(r"(?s)^(?:[^/]*\.)?"), host_pattern, lit(r"(?=/|\z)"), path_pattern
    )
