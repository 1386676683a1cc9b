"""SimHash fingerprints and exact Hamming distance search, using only built-in DataFrame functions.

Fingerprints within ``radius`` bits of each other differ in at most that many blocks, so by the pigeonhole principle
their remaining blocks match. Each combination of remaining blocks is the join key of one hash table (Manku, Jain and
Das Sarma, 2007).
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from stocktake.sinks.workspace import setting

# Keys are sized so that a bucket holds at most this many unrelated fingerprints on average.
BUCKET_SIZE = 64


def compute_simhashes(df: DataFrame, words_col: str, lane_bits: int) -> DataFrame:
    """Replace the array column ``words_col`` with its 64-bit ``simhash``, weighting each word by its byte length.

    Rows without words are dropped, and identical rows are deduplicated. The other columns must uniquely determine
    the words.

    Bit votes are pre-aggregated before the shuffle, in counters of ``lane_bits`` bits packed into longs. Narrower lanes
    are faster and give the same fingerprints, but a row's total weight must be below 2 ** (``lane_bits`` - 1).
    """
    key_cols = [name for name in df.columns if name != words_col]
    lane_mask = sum(1 << start for start in range(0, 64, lane_bits))
    majority_bit = lane_bits - 2
    vote_exprs = (
        f"sum((shiftrightunsigned(bits, {bit}) & {lane_mask}) * weight) AS votes_{bit}"
        for bit in range(lane_bits)
    )
    # Adding the bias carries into a lane's majority bit if and only if the lane has a majority. Comparing each lane
    # separately would generate a method too large for the JVM to compile.
    bias_expr = f"({2**majority_bit - 1} - shiftright(total, 1)) * {lane_mask} AS bias"
    majority_exprs = (
        f"shiftleft(shiftright(votes_{bit} + bias, {majority_bit}) & {lane_mask}, {bit})"
        for bit in range(lane_bits)
    )
    # A plain explode would make the optimizer add an empty-array filter that evaluates the words a second time.
    features = df.select(*key_cols, explode_outer(words_col).alias("word")).selectExpr(
        *key_cols,
        "xxhash64(word) AS bits",
        "bigint(coalesce(octet_length(word), 0)) AS weight",
    )
    # Lanes cannot overflow, and ANSI overflow checks would cost more than the sums themselves.
    with setting(df.sparkSession, "spark.sql.ansi.enabled", "false"):
        votes = features.groupBy(*key_cols).agg(
            F.sum("weight").alias("total"), *map(expr, vote_exprs)
        )
    return (
        votes.filter("total > 0")
        .selectExpr("*", bias_expr)
        .selectExpr(*key_cols, f"{' | '.join(majority_exprs)} AS simhash")
    )


@dataclass(frozen=True)
class Pigeonholes:
    """Hash tables that together find every pair within ``radius`` bits. Each is keyed on ``key_blocks`` blocks."""

    radius: int
    key_blocks: int

    @classmethod
    def sized_for(cls, n_fingerprints: int, radius: int) -> "Pigeonholes":
        """Choose the fewest tables that keep buckets small. Extra tables add cost and find the same pairs."""
        key_blocks = 1
        while n_fingerprints > BUCKET_SIZE * 2 ** (
            64 * key_blocks // (radius + key_blocks)
        ):
            key_blocks += 1
        return cls(radius, key_blocks)

    def masks(self) -> list[int]:
        n_blocks = self.radius + self.key_blocks
        block_masks = [
            2**end - 2**start
            for start, end in pairwise(
                64 * block // n_blocks for block in range(n_blocks + 1)
            )
        ]
        return [
            (sum(key_masks) + 2**63) % 2**64 - 2**63
            for key_masks in combinations(block_masks, self.key_blocks)
        ]

    def post(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per hash table, adding the ``bucket`` of its ``simhash`` in that table."""
        bucket_keys = (
            xxhash64(lit(mask), col("simhash").bitwiseAND(mask))
            for mask in self.masks()
        )
        return df.withColumn("bucket", explode(array(*bucket_keys)))

    def are_close(self, left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)) <= self.radius
