"""Find strings that are one edit apart using equi-joins instead of an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.sql import struct
from rollcall.operators.broadcasts import never_broadcast


def find_one_edit_pairs(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return all row pairs ``a, b`` whose ``text`` is at Levenshtein distance 1, with the smaller text first.

    Only rows with equal ``group_cols`` are paired. Within a group, texts must be distinct and ASCII.

    Each text gets a join key per character and per insertion point, built from the prefix and suffix
    around it. Two texts share a key exactly when they differ by one substitution (two character keys
    match) or one insertion (a character key matches an insertion key). A key is therefore shared by at
    most one text per letter of the alphabet, plus one, so common prefixes and suffixes cause no skew.
    Keys and texts are shuffled as hashes, and candidate pairs are verified against the original texts.
    """
    id_expr = f"xxhash64({', '.join([*group_cols, 'text'])}) AS id"
    prefix_args = ", ".join([*group_cols, "substring(bytes, 1, at)"])
    gap_key, char_key = (
        f"xxhash64({prefix_args}, substring(bytes, at + {offset}))" for offset in (1, 2)
    )
    keys_df = (
        df.selectExpr(id_expr, *group_cols, "binary(text) AS bytes")
        .selectExpr("*", "explode(sequence(0, length(bytes))) AS at")
        .selectExpr(
            "id",
            f"explode(IF(at < length(bytes), array({gap_key}, {char_key}), array({gap_key}))) AS key",
        )
    )
    candidates_df = (
        keys_df.toDF("id_a", "key")
        .join(never_broadcast(keys_df.toDF("id_b", "key")), "key")
        .filter("id_a < id_b")
    )
    rows_df = df.selectExpr(
        id_expr, f"{struct('text', *df.drop('text').columns)} AS row"
    )
    conditions = [
        "levenshtein(row_a.text, row_b.text, 1) = 1",
        *(f"row_a.{name} = row_b.{name}" for name in group_cols),
    ]
    return (
        candidates_df.select("id_a", "id_b")
        .distinct()
        .join(rows_df.toDF("id_a", "row_a"), "id_a")
        .join(rows_df.toDF("id_b", "row_b"), "id_b")
        .filter(" AND ".join(conditions))
        .selectExpr("least(row_a, row_b) AS a", "greatest(row_a, row_b) AS b")
    )


def symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return each pair from ``find_one_edit_pairs`` in both directions, as ``source`` and ``target``."""
    return pairs_df.selectExpr(
        "inline(array(struct(a AS source, b AS target), struct(b AS source, a AS target)))"
    )


def blocking_keys_expr(word: str, length: str) -> str:
    """Return SQL for two blocking keys of ``word``. Any word of ``length`` within one edit shares at least one.

    A single edit cannot affect both halves of the other word: either its first half is a prefix of
    this word, or its second half is a suffix.
    """
    prefix_length = f"int({length} DIV 2)"
    return (
        f"array(concat({length}, '<', left({word}, {prefix_length})), "
        f"concat({length}, '>', right({word}, {length} - {prefix_length})))"
    )
