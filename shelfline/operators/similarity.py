"""Exact Jaccard similarity join between two shops' listings, based on the words in their names.

Listings with the same words are deduplicated into one word set before comparison. Candidate pairs are generated by
prefix filtering (Chaudhuri et al., 2006; Wang et al., 2012): with every set sorted rarest word first, two sets with
enough overlap must share one word in their prefixes, and two words if the prefixes are extended by one. The filter
has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from shelfline.functions.numbers import integer_divide
from shelfline.functions.text import fold, words
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import (
    with_pushdown_barrier,
    materialize,
    staging_folder,
)
from shelfline.shops import COMPARED_SHOPS

# Names with up to this many words get word-pair signatures. Longer names would generate too many pairs.
MAX_WORDS_FOR_PAIR_SIGNATURES = 40
# Approximate block size used when cross joining the listings of matching word sets.
_LISTINGS_PER_BLOCK = 16


def find_similar_listings(
    flat: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    shops: tuple[str, str] = COMPARED_SHOPS,
) -> DataFrame:
    """Return all cross-shop listing pairs with similarity at or above `threshold`, along with their price gap."""
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above 1/2 and at most 1")
    tokenized = flat.filter(col("source_name").isin(*shops)).select(
        "id",
        "price",
        (col("source_name") == shops[0]).alias("in_first"),
        sort_array(array_distinct(words(fold("name")))).alias("words"),
    )
    with staging_folder(flat.sparkSession) as staging:
        listings = materialize(
            tokenized.filter(array_size("words") > 0).distinct(), staging
        )
        counts = materialize(listings.groupBy("in_first", "words").count(), staging)
        word_sets = materialize(
            _rank_words_by_rarity(counts.drop("count"), staging), staging
        )
        matches = materialize(_match_word_sets(word_sets, threshold), staging)
        block_pairs = materialize(
            _build_block_pairs(matches, listings, counts, staging)
        )
    repartitioned = block_pairs.repartition("words_a", "words_b", "block_a", "block_b")
    pairs = repartitioned.withColumn("a", explode("listings_a")).withColumn(
        "b", explode("listings_b")
    )
    ids = col("a.id").alias("id_a"), col("b.id").alias("id_b")
    return pairs.select(
        *ids, "similarity", try_subtract("a.price", "b.price").alias("price_gap")
    )


def _build_block_pairs(
    matches: DataFrame, listings: DataFrame, counts: DataFrame, staging: str
) -> DataFrame:
    """Split each word set's listings into blocks and pair each block with every block of each matching set.

    A block pair expands to few rows, so the work for a name that is skewed in either shop can be spread across tasks.
    """
    block_counts = counts.select(
        "in_first",
        "words",
        _ceil_div(col("count"), _LISTINGS_PER_BLOCK).alias("blocks"),
    )
    joined = skew_safe_join(
        listings, block_counts, ["in_first", "words"], "inner", counts
    )
    grouped = joined.groupBy(
        "in_first", "words", pmod(xxhash64("id"), col("blocks")).alias("block")
    )
    blocks = materialize(
        grouped.agg(collect_list(struct("id", "price")).alias("listings")), staging
    )

    sides = zip(
        "ab",
        _split_by_shop(block_counts, "words"),
        _split_by_shop(blocks, "words", "block", "listings"),
    )
    for side, side_block_counts, side_blocks in sides:
        words_col = f"words_{side}"
        block_col = f"block_{side}"
        with_counts = skew_safe_join(matches, side_block_counts, [words_col], "inner")
        exploded = with_counts.withColumn(
            block_col, explode(sequence(lit(0), col("blocks") - 1))
        ).drop("blocks")
        matches = skew_safe_join(exploded, side_blocks, [words_col, block_col], "inner")
    return matches


def _split_by_shop(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by shop, suffixing the given columns with '_a' for the first shop and '_b' for the second."""
    first, second = (
        df.filter(col("in_first") == in_first).withColumnsRenamed(
            {name: name + suffix for name in columns}
        )
        for in_first, suffix in ((True, "_a"), (False, "_b"))
    )
    return first.drop("in_first"), second.drop("in_first")


def _match_word_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    first, second = _split_by_shop(_build_signatures(word_sets, threshold), "words")
    # Prevent a broadcast join: Spark's size estimate ignores that each set explodes into many signatures.
    candidates = skew_safe_join(first, second.hint("merge"), ["signature"], "inner")
    with_overlap = with_pushdown_barrier(
        candidates, shared=array_size(array_intersect("words_a", "words_b"))
    )
    overlap = col("shared")
    union_size = array_size("words_a") + array_size("words_b") - overlap
    matches = with_overlap.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "words_a", "words_b", (overlap / union_size).alias("similarity")
    ).distinct()


def _rank_words_by_rarity(word_sets: DataFrame, staging: str) -> DataFrame:
    """Add each set's `size` and a `ranked` array of its words that occur in both shops, sorted rarest first."""
    occurrences = word_sets.select("*", explode("words").alias("word"))
    pair_count = count_if("in_first").cast("double") * count_if(~col("in_first"))
    shared_words = materialize(
        occurrences.groupBy("word")
        .agg(pair_count.alias("pairings"))
        .filter(col("pairings") > 0),
        staging,
    )
    return (
        skew_safe_join(occurrences, shared_words, ["word"], "inner")
        .groupBy("in_first", "words")
        .agg(
            sort_array(collect_list(struct("pairings", "word")))["word"].alias("ranked")
        )
        .withColumn("size", array_size("words").cast("long"))
    )


def _build_signatures(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate hash signatures such that any two sets meeting the similarity threshold share at least one.

    A pair signature includes the sizes of both sets. This determines the required overlap and avoids generating
    candidates within large groups of similar names that fall just below the threshold. Words that never occur in
    the other shop are excluded from `ranked`; they are treated as the rarest, so each shortens the prefix by one.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("size")
    partner_size = col("partner_size")
    min_overlap = _ceil_div(size * numerator, denominator)

    def get_prefix(overlap: Column, required_matches: int) -> Column:
        length = greatest(array_size("ranked") - overlap + required_matches, lit(0))
        return F.slice("ranked", 1, length.cast("int"))

    needs_word_signatures = (size == 1) | (
        size * denominator > MAX_WORDS_FOR_PAIR_SIGNATURES * numerator
    )
    single_words = word_sets.filter(needs_word_signatures).withColumn(
        "word", explode(get_prefix(min_overlap, 1))
    )

    first_size = when(col("in_first"), size).otherwise(partner_size)
    word_pairs = (
        word_sets.filter(size.between(2, MAX_WORDS_FOR_PAIR_SIGNATURES))
        .withColumn(
            "partner_size",
            explode(
                sequence(min_overlap, integer_divide(size * denominator, numerator))
            ),
        )
        .withColumn(
            "prefix",
            get_prefix(
                _ceil_div((size + partner_size) * numerator, numerator + denominator), 2
            ),
        )
        .select("*", posexplode("prefix").alias("position", "word"))
        .withColumn("earlier_word", explode(F.slice("prefix", 1, col("position"))))
    )
    pair_signature = xxhash64("earlier_word", "word", first_size, size + partner_size)
    return single_words.select(
        "in_first", "words", xxhash64("word").alias("signature")
    ).union(word_pairs.select("in_first", "words", pair_signature))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return integer_divide(dividend + (divisor - 1), divisor)
