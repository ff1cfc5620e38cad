"""Rule-based URL allow/block filtering using only built-in DataFrame functions.

A rule is a pair of globs. Its ``host`` must match a URL's host or one of its parent domains, and its ``path`` must
match a prefix of the URL's path. ``*`` matches any characters and ``^`` matches a token boundary, where a token is
a run of ASCII letters and digits. A matching URL contains all of the rule's complete literal tokens, so each rule
is indexed by just one of them: the least frequent among the URLs. Joining URL tokens to this inverted index yields
a few candidate rules per URL, and only their regular expressions are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    translate,
)

from flowsieve.llm.corpus import sanitized_text
from flowsieve.operators.joins import broadcast_or_salted_join, compute_salt
from flowsieve.storage import materialize

RULE_SCHEMA = "action string, host string, path string, priority int"

_TOKEN_CHARACTER = "A-Za-z0-9"
_TOKEN_BOUNDARY = f"(?:(?<![{_TOKEN_CHARACTER}])|(?![{_TOKEN_CHARACTER}]))"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Added to every URL as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""
_BYTES_PER_RULE = 200


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return (page_id, host, path, rule, priority, verdict) for each row of ``pages`` (page_id, url).

    Among the matching ``rules`` (action, host, path, priority), precedence goes to the highest priority, then the
    longest pattern, then ``block`` over ``allow``, then the name that sorts last. If no rule matches, ``rule`` and
    ``priority`` are null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path follows up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. In a rule, a null host or path matches
    anything and a null priority defaults to 0. Rules with a null action are skipped. Null ids and duplicate
    rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    url = sanitized_text("url")
    host = _ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2)
    # Shuffle on a materialized surrogate key to avoid skew from frequent ids, hosts or duplicate rows.
    row_id = monotonically_increasing_id().alias("row")
    parsed_urls = materialize(
        pages.select(row_id, "page_id", host.alias("host"), path.alias("path"))
    )
    host_path = concat("host", "path")
    token_array = array_union(
        split(host_path, f"[^{_TOKEN_CHARACTER}]+"), array(lit(_MATCH_ALL_TOKEN))
    )
    url_tokens = parsed_urls.select(
        "row", "host", "path", explode(token_array).alias("token")
    )

    rule_index = _index_by_rarest_token(_compile_rules(rules), url_tokens)
    matches = _join_on_tokens(url_tokens, rule_index).filter(
        regexp_like(host_path, col("expression"))
    )
    best_matches = matches.groupBy("row").agg(F.max("rank").alias("winner"))
    verdict = coalesce("winner.action", lit(default)).alias("verdict")
    return parsed_urls.join(best_matches, "row", "left").select(
        "page_id", "host", "path", "winner.rule", "winner.priority", verdict
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY)), lit("*"), lit(wildcard_regex)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to regexes, returning one row (rank, expression, token) per distinct rule and literal token."""
    host = _ascii_lower(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _glob_to_regex(path, ".*"),
    )
    token_pattern = rf"(?<![{_TOKEN_CHARACTER}*])[{_TOKEN_CHARACTER}]++(?!\*)"
    literal_tokens = regexp_extract_all(
        concat(host, lit("/"), path, lit("*")), lit(token_pattern), 0
    )
    rank = struct(
        coalesce("priority", lit(0)).alias("priority"),
        length(name).alias("length"),
        "action",
        name.alias("rule"),
    )
    return (
        rules.filter(col("action").isNotNull())
        .select(
            rank.alias("rank"),
            regex.alias("expression"),
            explode_outer(literal_tokens).alias("token"),
        )
        .fillna({"token": _MATCH_ALL_TOKEN})
        .distinct()
    )


def _index_by_rarest_token(rule_tokens: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest token as (token, rank, expression). Drops rules with a token found in no URL."""
    rule_tokens = materialize(rule_tokens)
    frequencies = (
        _join_on_tokens(url_tokens, rule_tokens.select("token").distinct())
        .groupBy("token")
        .count()
    )
    rarest = F.min(struct(coalesce("count", lit(0)).alias("urls"), "token"))
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rank", "expression")
        .agg(rarest.alias("rarest"))
        .filter("rarest.urls > 0")
        .select("rarest.token", "rank", "expression")
    )


def _join_on_tokens(url_tokens: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on ``token``, broadcasting ``lookup`` if its measured size allows and salting the join key otherwise."""
    lookup = materialize(lookup)
    size_bytes = lookup.agg(
        F.sum(octet_length(to_json(struct("*"))) + _BYTES_PER_RULE)
    ).first()[0]
    return broadcast_or_salted_join(
        url_tokens, lookup, ["token"], compute_salt("row"), size_bytes or 0
    )
