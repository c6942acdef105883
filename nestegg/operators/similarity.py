"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison.

Uses the symmetric delete algorithm: if two strings are one edit apart, deleting at most one character
from each makes them equal. Each distinct string and its single-character deletions are hashed, and only
strings that share a hash are compared, so the cost scales with the number of characters and matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    when,
    xxhash64,
)

from nestegg.operators.frames import alias_columns, all_not_null, union_by_name
from nestegg.operators.graphs import connected_components
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize, get_shuffle_partitions

# Rows with the same text are split into tiles (salt buckets) of about this size before pairing.
TILE_ROWS = 1_000


def get_distinct_spellings(df: DataFrame) -> DataFrame:
    """Return each distinct (``scope``, ``text``) with its minimum ``id`` as ``spelling`` and row count as ``size``."""
    spellings = df.groupBy("scope", "text").agg(
        *alias_columns(spelling=F.min("id"), size=count("*"))
    )
    return materialize(spellings, "spellings")


def find_one_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return unique pairs of spellings in the same scope at edit distance 1, with columns suffixed _a and _b."""
    # Spark estimates the size of the hashes from the source strings and might broadcast them. A sort-merge
    # join also lets both sides reuse one shuffle.
    hashes = _deletion_hashes(spellings).hint("merge")
    candidates = (
        hashes.toDF("spelling_a", "hash")
        .join(hashes.toDF("spelling_b", "hash"), "hash")
        .filter(col("spelling_a") < col("spelling_b"))
        .drop("hash")
        .distinct()
    )
    pairs = candidates.join(_suffix_columns(spellings, "a"), "spelling_a").join(
        _suffix_columns(spellings, "b"), "spelling_b"
    )
    return pairs.filter(
        (col("scope_a") == col("scope_b")) & (levenshtein("text_a", "text_b", 1) == 1)
    )


def find_fuzzy_pairs(df: DataFrame) -> DataFrame:
    """Return row pairs (``id_a`` < ``id_b``) in the same ``scope`` whose ``text`` has edit ``distance`` 0 or 1.

    Distinct strings are matched first and then expanded to row pairs. Rows with a very common string
    are split into tiles, which spreads pair generation across many tasks.
    """
    spellings = get_distinct_spellings(df).withColumn(
        "tiles", ceil(col("size") / TILE_ROWS)
    )
    self_match_columns = [
        col(name).alias(f"{name}_{side}") for side in "ab" for name in spellings.columns
    ]
    matches = union_by_name(
        [
            spellings.filter(col("size") > 1).select(
                *self_match_columns, lit(0).alias("distance")
            ),
            find_one_edit_pairs(spellings).withColumn("distance", lit(1)),
        ]
    )
    for side in "ab":
        matches = matches.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        )
    tile = pmod(xxhash64("id"), "tiles").alias("tile")
    members = lookup_join(df, spellings, "scope", "text").select("id", "spelling", tile)
    pairs = (
        matches.repartition(
            get_shuffle_partitions(df.sparkSession), "spelling_a", "tile_a"
        )
        .join(_suffix_columns(members, "a"), ["spelling_a", "tile_a"])
        .join(_suffix_columns(members, "b"), ["spelling_b", "tile_b"])
        .filter((col("distance") == 1) | (col("id_a") < col("id_b")))
    )
    pair_columns = alias_columns(
        id_a=least("id_a", "id_b"), id_b=greatest("id_a", "id_b"), scope=col("scope_a")
    )
    return pairs.select(*pair_columns, "distance")


def find_fuzzy_groups(df: DataFrame) -> DataFrame:
    """Group rows by transitive fuzzy matches and return each matched row with its group's minimum id and size.

    Unlike ``find_fuzzy_pairs``, this never returns more rows than its input, however common a string is.
    """
    spellings = get_distinct_spellings(df)
    components = connected_components(
        find_one_edit_pairs(spellings).select("spelling_a", "spelling_b")
    )
    labelled = spellings.join(
        components.toDF("spelling", "group_id"), "spelling", "left"
    )
    labelled = labelled.withColumn("group_id", coalesce("group_id", "spelling"))
    group_sizes = (
        labelled.groupBy("group_id")
        .agg(F.sum("size").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    spelling_groups = materialize(
        lookup_join(labelled, group_sizes, "group_id").filter(
            all_not_null("group_size")
        ),
        "spelling-groups",
    )
    members = lookup_join(df, spelling_groups, "scope", "text").filter(
        all_not_null("group_id")
    )
    return members.select("id", "scope", "group_id", "group_size")


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*(f"{name}_{side}" for name in df.columns))


def _deletion_hashes(spellings: DataFrame) -> DataFrame:
    """Hash each spelling's full text and each of its distinct single-character deletions.

    A string's hash is the XOR of its (character, position) hashes. A deletion shifts the following
    characters left by one, so a running XOR yields all hashes in time linear in the string's length.
    An empty sentinel character is appended; deleting it gives the full text.
    """

    def hash_char_at(position: Column) -> Column:
        return when(col("character") != "", xxhash64("character", position)).otherwise(
            0
        )

    characters = spellings.repartition(
        get_shuffle_partitions(spellings.sparkSession), "spelling"
    ).select(
        "spelling",
        xxhash64("scope").alias("scope_hash"),
        posexplode(array_append(split("text", ""), "")).alias("place", "character"),
    )
    window = Window.partitionBy("spelling").orderBy("place")
    char_hash = hash_char_at(col("place"))
    shifted_hash = hash_char_at(col("place") - 1)
    total_shifted_xor = bit_xor(shifted_hash).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefix_correction = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    hashes = characters.select(
        "spelling",
        xxhash64(
            "scope_hash",
            total_shifted_xor.bitwiseXOR(prefix_correction).bitwiseXOR(char_hash),
        ).alias("hash"),
        col("character").eqNullSafe(lag("character").over(window)).alias("repeats"),
    )
    return hashes.filter(~col("repeats")).drop("repeats")
