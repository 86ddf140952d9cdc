"""Fill-in-the-middle (FIM): move a span of each text to the end, so that a left-to-right model learns infilling.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Spark derives the split
points and the format from a hash of the id. Vectorized Arrow kernels do the rest per batch, with no loop over rows:
texts are split into lists of units, the lists are flattened, each unit is assigned a role by its position, and the
units of each role are selected, regrouped by text and concatenated.
"""

import functools
import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import unique_column_name
from rollcall.llm.texts import split_at_offsets, flatten_texts, iter_row_ranges
from rollcall.session import repartition_scan

PLAIN = "plain"
PREFIX, MIDDLE, SUFFIX = ROLES = range(3)
# Segment order for each FIM format.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _is_token_start(data: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return _is_character_start(data) & ~(is_letter & np.roll(is_letter, 1))


def _is_line_start(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


# Each detector flags the bytes that start a unit. A token is a run of ASCII letters, or any other single character.
_UNIT_START_DETECTORS = {
    "character": _is_character_start,
    "token": _is_token_start,
    "line": _is_line_start,
}


@dataclass(frozen=True)
class InfillRules:
    """Settings for splitting and marking texts. Vary ``seed``, e.g. per epoch, for different splits and formats."""

    unit: str = "token"
    # Percentage of texts to rearrange, and percentage of those that use the suffix-first format.
    rearranged_percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    # Sentinel tokens that precede the prefix, the middle and the suffix.
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if self.unit not in _UNIT_START_DETECTORS:
            raise ValueError(
                f"the unit is one of {', '.join(_UNIT_START_DETECTORS)}, not {self.unit!r}"
            )
        has_nested_sentinels = any(
            first in second
            for first, second in itertools.permutations(self.sentinels, 2)
        )
        sentinel_suffixes = tuple(
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        )
        if has_nested_sentinels or any(
            sentinel.startswith(sentinel_suffixes) for sentinel in self.sentinels
        ):
            raise ValueError(
                "sentinels that contain or overlap each other could not be told from the text"
            )


def _seeded_random_columns(seed: int) -> list[Column]:
    """Return four unsigned 32-bit integer columns derived from the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _choose_form(
    text: Column, rearrange_rand: Column, order_rand: Column, rules: InfillRules
) -> Column:
    contains_sentinel = functools.reduce(
        operator.or_,
        (F.contains(text, F.lit(sentinel)) for sentinel in rules.sentinels),
    )
    is_plain = (
        (text == "")
        | (rearrange_rand % 100 >= rules.rearranged_percent)
        | contains_sentinel
    )
    return (
        F.when(is_plain, PLAIN)
        .when(order_rand % 100 < rules.suffix_first_percent, "spm")
        .otherwise("psm")
    )


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each text into a list of units without copying the underlying data."""
    data, text_offsets = flatten_texts(texts)
    is_unit_start = np.append(_UNIT_START_DETECTORS[unit](data), True)
    is_unit_start[text_offsets] = True
    unit_offsets = np.flatnonzero(is_unit_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(unit_offsets, text_offsets).astype(np.int32),
        split_at_offsets(data, unit_offsets),
    )


def _split_segments(
    units: pa.ListArray, prefix_ends: pa.Array, middle_ends: pa.Array
) -> list[pa.Array]:
    """Split each list into prefix, middle and suffix, given the exclusive end positions of the first two."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        np.arange(len(flat_units), dtype=np.int32),
        pc.take(units.offsets, parent_indices),
    )
    past_end_flags = (
        pc.greater_equal(positions, pc.take(ends, parent_indices)).cast(pa.int8())
        for ends in (prefix_ends, middle_ends)
    )
    roles, segments = pc.add(*past_end_flags), []
    for role in ROLES:
        role_mask = pc.equal(roles, pa.scalar(role, pa.int8()))
        offsets = np.searchsorted(
            pc.filter(parent_indices, role_mask), np.arange(len(units) + 1)
        ).astype(np.int32)
        segments.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, pc.filter(flat_units, role_mask)), ""
            )
        )
    return segments


def _apply_infilling(
    texts: pa.Array, forms: pa.Array, split_rands: list[pa.Array], rules: InfillRules
) -> pa.StructArray:
    units = split_units(texts, rules.unit)
    unit_counts = pc.list_value_length(units).cast(pa.int64())
    split_points = [
        pa.array(rand.to_numpy() % (unit_counts.to_numpy() + 1), pa.int32())
        for rand in split_rands
    ]
    segments = _split_segments(
        units, pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
    )
    output = texts.cast(pa.string())
    for form, order in FORMS.items():
        output_parts = [
            part for role in order for part in (rules.sentinels[role], segments[role])
        ]
        output = pc.if_else(
            pc.equal(forms, form),
            pc.binary_join_element_wise(*output_parts, ""),
            output,
        )
    lengths = (
        pc.utf8_length(segments[role]).cast(pa.int64()) for role in (PREFIX, MIDDLE)
    )
    columns = [
        unit_counts,
        *(pc.if_else(pc.equal(forms, PLAIN), None, length) for length in lengths),
        output,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_units", "prefix_chars", "middle_chars", "output"]
    )


def fill_in_middle(docs: DataFrame, rules: InfillRules = InfillRules()) -> DataFrame:
    """Add the training text as ``output``, with its ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Two split points, sampled uniformly from the ``n_units + 1`` unit boundaries of the whole text, define a prefix,
    a middle and a suffix, any of which may be empty; equal split points give an empty middle. The ``psm`` format
    emits prefix, suffix and middle, each after its sentinel, and ``spm`` starts with the suffix. Texts that are not
    sampled, are null or empty, or contain a sentinel are ``plain``: they pass through with null lengths.

    The random values depend only on the seed and ``doc_id``, so reruns are deterministic and rows with the same
    id get the same values; a null id is treated as the empty string. No shuffle is needed.
    """

    @F.arrow_udf(
        "n_units BIGINT, prefix_chars BIGINT, middle_chars BIGINT, output STRING"
    )
    def infill_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, forms, *split_rands in batches:
            for row_range in iter_row_ranges(texts):
                yield _apply_infilling(
                    texts[row_range],
                    forms[row_range],
                    [rand[row_range] for rand in split_rands],
                    rules,
                )

    text, (*split_rand_cols, rearrange_rand, order_rand) = F.coalesce(
        "text", F.lit("")
    ), _seeded_random_columns(rules.seed)
    result_col = unique_column_name(docs, "_infilled")
    with_form_df = repartition_scan(docs).withColumn(
        "form", _choose_form(text, rearrange_rand, order_rand, rules)
    )
    infilled_df = with_form_df.withColumn(
        result_col, infill_udf(text, "form", *split_rand_cols)
    )
    return infilled_df.withColumns(
        {name: F.col(result_col)[name] for name in infill_udf.returnType.names}
    ).drop(result_col)


def restore_text(rules: InfillRules = InfillRules()) -> Column:
    """Reconstruct the input text of ``fill_in_middle`` using only the ``output`` and ``form`` columns."""
    restored = F.when(F.col("form") == PLAIN, F.col("output"))
    for form, order in FORMS.items():
        remainder, segments = F.col("output"), {}
        for role in reversed(order):
            segments[role], remainder = (
                F.substring_index(remainder, rules.sentinels[role], side)
                for side in (-1, 1)
            )
        restored = restored.when(
            F.col("form") == form, F.concat(*(segments[role] for role in ROLES))
        )
    return restored
