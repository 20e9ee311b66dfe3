"""Semi and anti joins that pre-filter the large side with a Bloom filter before the shuffle.

A key set may be too large to broadcast yet match few rows. A Bloom filter of the keys is built at runtime and
broadcast instead, and only the rows that pass it are shuffled for the exact join. Spark injects its own runtime filter
only when the keys come from a small scan with a selective predicate, and never for an anti join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.text import quoted
from bordereau.operators.joins import join_null_safe
from bordereau.sources.scratch import materialize_sized

# Four keys per 64-bit word gives a false positive rate of about 0.5%. The rate rises beyond eight million keys.
KEYS_PER_WORD = 4
MAX_WORDS = 2**21

_BITS_PER_KEY = 5
_KEY_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_key_hash, {6 * n}) & 63))"
    for n in range(_BITS_PER_KEY)
)


class KeyFilter:
    """Filters DataFrames by the distinct rows of ``keys``, a table of any size whose columns are the join keys.

    Matching is null-safe; drop null keys beforehand if they should not match. Building the filter triggers Spark jobs,
    after which it can be reused for any number of DataFrames.
    """

    def __init__(self, keys: DataFrame):
        self.keys = materialize_sized(keys.distinct())
        self.count = self.keys.count()
        num_words = min(self.count // KEYS_PER_WORD + 1, MAX_WORDS)
        self._word = f"shiftrightunsigned(_key_hash, {6 * _BITS_PER_KEY}) % {num_words}"
        keys_by_word = self._hashed(self.keys).groupBy(F.expr(f"{self._word} AS _word"))
        self._words = materialize_sized(
            keys_by_word.agg(F.expr(f"bit_or({_KEY_MASK_SQL}) AS _bits"))
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the key set (semi join)."""
        return join_null_safe(
            self.candidates(rows), self.keys, self.keys.columns, "left_semi"
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the key set (anti join).

        ``rows`` is scanned twice, but only the rows that pass the Bloom filter are shuffled.
        """
        false_positives = join_null_safe(
            self.candidates(rows), self.keys, self.keys.columns, "left_anti"
        )
        return self.ruled_out(rows).union(false_positives)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter (all matches plus a few false positives), without a shuffle."""
        return self._probe(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the Bloom filter, without a shuffle."""
        return self._probe(rows, "left_anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        has_all_bits = F.expr(
            f"{self._word} = _word AND (({_KEY_MASK_SQL}) & ~_bits) = 0"
        )
        return (
            self._hashed(rows)
            .join(F.broadcast(self._words), has_all_bits, how)
            .drop("_key_hash")
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """Add ``_key_hash``. Keys are cast to the key set's schema so that hashes match across column types."""
        cast_exprs = (
            f"try_cast({quoted(key.name)} AS {key.dataType.simpleString()})"
            for key in self.keys.schema
        )
        return rows.withColumn(
            "_key_hash", F.expr(f"xxhash64({', '.join(cast_exprs)})")
        )
