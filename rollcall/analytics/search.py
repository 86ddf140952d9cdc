"""Name search over all current and historical taxpayers.

Candidate pairs come from equi-joins on short substrings (blocking keys), and only those pairs are compared.
Small query batches are broadcast, which avoids shuffling the names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs, numbers
from rollcall.functions.text import folded_words, strip
from rollcall.operators.broadcasts import is_broadcastable, never_broadcast
from rollcall.operators.edits import blocking_keys_expr
from rollcall.operators.skew import salted_join
from rollcall.session import stage

BLOCKING_KEY_BYTES = 4

# Shorter query terms must match exactly, because even one edit would match unrelated words.
MIN_FUZZY_LENGTH = 4


def search_names(searches: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Return taxpayers whose name or acronym contains each query as a case-insensitive literal substring.

    A query's leading bytes are its blocking key, which is joined to the byte n-grams at every offset in a
    name. Only the first occurrence of a query is kept, so matches are not duplicated.
    """
    queries = searches.selectExpr(
        "search_id", f"lower({strip('search_text')}) AS needle"
    ).filter("needle != ''")
    # Each key width adds a lookup per offset, so all queries shorter than a full key share one width.
    min_width = queries.selectExpr(
        f"least(min(octet_length(needle)), {BLOCKING_KEY_BYTES})"
    ).first()[0]
    width_expr = f"IF(octet_length(needle) < {BLOCKING_KEY_BYTES}, {min_width}, {BLOCKING_KEY_BYTES})"
    key_widths = {min_width, BLOCKING_KEY_BYTES}
    queries = queries.selectExpr(
        "*", f"substring(binary(needle), 1, {width_expr}) AS anchor"
    )
    names = taxpayers.selectExpr(
        "*", "lower(raison_sociale) AS name", "lower(sigle) AS acronym"
    )
    ngrams = (
        names.selectExpr("*", "concat(name, ' ', acronym) AS text")
        .selectExpr("*", "binary(text) AS bytes")
        .selectExpr("*", f"explode({numbers(sorted(key_widths))}) AS width")
        .selectExpr("*", "explode(sequence(1, length(bytes))) AS place")
        .filter("place + width - 1 <= length(bytes)")
        .selectExpr("*", "substring(bytes, place, width) AS anchor")
    )
    matched_on = """CASE WHEN contains(name, needle) THEN IF(contains(acronym, needle), 'both', 'name')
                         WHEN contains(acronym, needle) THEN 'acronym' END"""
    if is_broadcastable(queries):
        is_first_match = "place = octet_length(substring_index(text, needle, 1)) + 1"
        candidates = ngrams.join(F.broadcast(queries), "anchor").filter(is_first_match)
    else:
        # Shuffle only ids and blocking keys for this join, then join the names back to the few candidates.
        candidates = _salted_join(
            ngrams.select("niu_id", "anchor").distinct(), queries, "anchor"
        ).join(names, "niu_id")
    return candidates.selectExpr(
        "search_id",
        "niu_id",
        "niu",
        "raison_sociale",
        "is_active",
        f"{matched_on} AS matched_on",
    ).filter("matched_on IS NOT NULL")


def _salted_join(name_keys: DataFrame, searches: DataFrame, join_key: str) -> DataFrame:
    """Join the names' blocking keys to a query batch that is too large to broadcast, salting hot keys."""
    return salted_join(
        name_keys, never_broadcast(searches), [join_key], spread_by=["niu_id"]
    )


def fuzzy_name_search(
    searches: DataFrame, taxpayers: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top matches per query, ignoring case, accents and word order and allowing one edit per term.

    Every query term must match some word of the name. Matches are ranked by total edit distance, then
    active taxpayers first, then by id. ``hits`` is the match count before the ``places`` limit is applied.
    """
    query_terms = (
        searches.selectExpr(
            "search_id", f"array_distinct({folded_words('search_text')}) AS words"
        )
        .selectExpr(
            "search_id", "size(words) AS words_wanted", "explode(words) AS wanted"
        )
        .selectExpr("*", f"int(length(wanted) >= {MIN_FUZZY_LENGTH}) AS errors_allowed")
        .selectExpr(
            "*",
            "explode(sequence(length(wanted) - errors_allowed, length(wanted) + errors_allowed)) AS size",
        )
        .selectExpr("*", f"explode({blocking_keys_expr('wanted', 'size')}) AS half")
    )
    name_terms = taxpayers.selectExpr(
        "niu_id",
        "raison_sociale",
        "is_active",
        f"explode(array_distinct({folded_words('raison_sociale')})) AS word",
    ).selectExpr("*", f"explode({blocking_keys_expr('word', 'length(word)')}) AS half")

    # Each term is at most one edit away, so the total distance is the number of terms without an exact match.
    candidates = (
        name_terms.join(F.broadcast(query_terms), "half")
        if is_broadcastable(query_terms)
        else _salted_join(name_terms, query_terms, "half")
    )
    matches = (
        candidates.filter("levenshtein(word, wanted, 1) BETWEEN 0 AND errors_allowed")
        .groupBy("search_id", "words_wanted", "niu_id", "raison_sociale", "is_active")
        .agg(
            *exprs(
                "collect_set(wanted) AS found",
                "collect_set(IF(word = wanted, word, NULL)) AS exact",
            )
        )
        .filter("size(found) = words_wanted")
        .selectExpr(
            "search_id",
            "niu_id",
            "raison_sociale",
            "is_active",
            "words_wanted - size(exact) AS distance",
        )
    )
    matches = stage(matches, "matches")
    rank_expr = "row_number() OVER (PARTITION BY search_id ORDER BY distance, is_active DESC, niu_id)"
    top_matches = matches.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {places}"
    )
    hit_counts = matches.groupBy("search_id").agg(*exprs("count(*) AS hits"))
    return top_matches.join(hit_counts, "search_id").select(
        "search_id", "place", "niu_id", "raison_sociale", "distance", "hits"
    )
