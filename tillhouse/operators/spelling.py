"""Fuzzy matching of strings at an edit distance of one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bit_xor,
    col,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import tiled_join
from tillhouse.runtime import checkpoint


def find_pairs_one_edit_apart(
    df: DataFrame, scope_col: str, text_col: str
) -> DataFrame:
    """Pair each distinct string with those one edit away in its scope, as `other_<text_col>`.

    An edit inserts, deletes or substitutes a code point. Two such strings become equal after
    deleting a code point from one, or from both at the same position. The join key is therefore a
    128-bit hash of each deletion variant (Bocek et al., 2007), and cost is linear in string length.
    """
    other_text_col = f"other_{text_col}"
    texts_df = checkpoint(
        df.select(scope_col, text_col)
        .distinct()
        .withColumn("_id", monotonically_increasing_id())
    )
    variants_df = checkpoint(_hash_deletion_variants(texts_df, scope_col, text_col))
    other_variants_df = variants_df.toDF(
        "_other_id", "_form", "_other_first", "_other_last"
    )
    either_is_original = isnull("_first") | isnull("_other_first")
    positions_overlap = greatest("_first", "_other_first") <= least(
        "_last", "_other_last"
    )
    return (
        tiled_join(variants_df, other_variants_df, "_form")
        .filter(
            (col("_id") != col("_other_id")) & (either_is_original | positions_overlap)
        )
        .join(texts_df, "_id")
        .join(
            texts_df.toDF(scope_col, other_text_col, "_other_id"),
            ["_other_id", scope_col],
        )
        .select(scope_col, text_col, other_text_col)
    )


def _hash_deletion_variants(
    texts_df: DataFrame, scope_col: str, text_col: str
) -> DataFrame:
    """Return each variant's hash (`_form`) and its `_first` and `_last` deletion position, if any.

    A hash is the XOR of one term per (code point, position). A deletion shifts later code points
    by one position, so each variant's hash combines a prefix XOR with a suffix XOR.
    """
    position = col("_place")
    code_point = col("_letter")
    text_window = Window.partitionBy("_id").orderBy(position)
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_hash64(seed: int) -> Column:
        unshifted_xor, shifted_xor = (
            bit_xor(
                when(code_point.isNotNull(), xxhash64(lit(seed), code_point, index))
            )
            for index in (position, position - 1)
        )
        parts = (
            unshifted_xor.over(preceding_window),
            shifted_xor.over(running_window),
            shifted_xor.over(full_window),
        )
        return reduce(
            Column.bitwiseXOR, map(zeroifnull, parts), xxhash64(lit(seed), scope_col)
        )

    # Append a null sentinel: deleting it changes nothing, so its variant is the original string.
    code_points = array_remove(split(text_col, ""), "")
    exploded_code_points = posexplode(
        array_append(code_points, lit(None).cast("string"))
    )
    deleted_position = when(code_point.isNotNull(), position)
    return (
        texts_df.repartition("_id")
        .select("_id", scope_col, exploded_code_points.alias("_place", "_letter"))
        .withColumn(
            "_form",
            struct(compute_hash64(0).alias("low"), compute_hash64(1).alias("high")),
        )
        .groupBy("_id", "_form")
        .agg(
            F.min(deleted_position).alias("_first"),
            F.max(deleted_position).alias("_last"),
        )
    )
