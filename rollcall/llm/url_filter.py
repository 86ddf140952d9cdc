"""Allow and block lists for URLs, with each rule indexed by its rarest literal token.

A rule is ``host/path``. It fits its host and all subdomains, where the URL's path starts with the rule's;
without a ``/`` it fits every path. ``*`` stands for any characters: ``ads*.net``, ``*/casino/*.php``.

A URL meets only the rules filed under one of its own tokens, so a list of a million rules costs a few
regular expressions per URL. Everything is a built-in expression.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.llm.frames import join_columns, join_counted
from rollcall.operators.broadcasts import broadcast_if_small
from rollcall.session import stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Next to a wildcard, or at the open end of a path, a rule's letters may be only part of a URL's token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | Column) -> tuple[Column, Column]:
    """The lower-cased host and the path, without query and fragment. Both are empty without a ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _tokens(text: Column, pattern: str) -> Column:
    """The distinct tokens, and the empty one: every URL has it, so it files the rules that have no other."""
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(""))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Each rule with its regular expression over host and path, and the tokens it could be filed under."""

    def translated(part: Column, wildcard: str) -> Column:
        return F.replace(
            F.regexp_replace(part, r"[^A-Za-z0-9*]", r"\\$0"),
            F.lit("*"),
            F.lit(wildcard),
        )

    host = _ascii_lower(F.regexp_extract("rule", "^[^/]*", 0))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    ending = F.when(path == "", F.lit(r"(?:/|\z)")).otherwise(translated(path, ".*"))
    usable = (
        rules.filter("rule != '' AND verdict IN ('allow', 'block')")
        .select("rule", "verdict")
        .distinct()
    )
    return usable.select(
        "rule",
        "verdict",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), translated(host, "[^/]*"), ending).alias(
            "regex"
        ),
        F.explode(
            _tokens(
                F.concat(host, F.when(path == "", "/").otherwise(path)), _WHOLE_TOKEN
            )
        ).alias("token"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """File each rule under that one of its tokens which the fewest ``urls`` have.

    A rule with a token that no URL has can never fit, and is left out.
    """
    options = _compile_rules(rules)
    wanted = broadcast_if_small(options.select("token").distinct())
    frequencies = (
        url_tokens.groupBy("token")
        .agg(*exprs("count(*) AS urls"))
        .join(wanted, "token", "left_semi")
    )
    rarest = "min(struct(coalesce(urls, 0) AS urls, token = '' AS is_fallback, token)) AS best"
    filed = (
        options.join(frequencies, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(*exprs(rarest))
    )
    return stage(
        filed.filter("best.urls > 0").select(
            "best.token", "best.urls", "rule", "verdict", "regex"
        ),
        "rules",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict`` to rows with ``page_id`` and ``url``.

    ``rules`` has ``rule`` and ``verdict`` (``allow`` or ``block``); null, empty and other rows are ignored.
    The longest fitting rule decides; among equally long ones ``block`` wins, then the last by code point.
    Without one, ``rule`` is null and the verdict is ``default``. Every row is judged by its own URL,
    whether or not its id is null or repeated. A null URL has an empty host and path.
    """
    host, path = split_url("url")
    located = pages.withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    url_tokens = located.select(
        "page_id",
        address.alias("address"),
        F.explode(_tokens(address, _TOKEN_PATTERN)).alias("token"),
    )

    index = index_rules(rules, url_tokens)
    candidates = join_counted(
        url_tokens, index, "token", counted_by="urls", spread_by=["page_id", "address"]
    )
    winners = (
        candidates.filter("regexp_like(address, regex)")
        .groupBy("page_id", "address")
        .agg(*exprs("max(struct(length(rule), verdict, rule)) AS best"))
        .select("page_id", "address", "best.rule", "best.verdict")
    )
    judged = join_columns(
        located, winners, {"page_id": F.col("page_id"), "address": address}, "left"
    )
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
