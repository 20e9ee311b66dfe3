"""Byte-level BPE encoding and decoding. Encoding looks up frequent words in a finite-state transducer (FST) lexicon."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.llm.batches import (
    SLICE_BYTES,
    map_text_batches,
    apply_text_udf,
    slice_bounds,
)
from bordereau.llm.bpe_rules import BpeRules, interleave
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.selection import top_k_by_frequency
from bordereau.llm.transducer import Transducer, compile_transducer
from bordereau.sources.scratch import session_folder

MAX_LEXICON_WORDS = 150_000
MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class BpeCodec:
    """Column functions whose output matches the ``tokenizers`` library, regardless of the lexicon's contents."""

    rules: Broadcast
    lexicon_file: str

    def encode(self, text: Column | str) -> Column:
        """Encode text to token IDs without truncation. Null or empty text produces an empty array.

        The result depends only on the text. Added tokens map directly to their IDs. Merges of equal rank are applied
        from left to right.
        """

        def encode_batch(texts: RaggedArray) -> pa.Array:
            return encode_texts(
                texts, self.rules.value, Transducer(SparkFiles.get(self.lexicon_file))
            ).to_lists()

        return apply_text_udf(text, encode_batch, "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token IDs to text. A null array produces an empty string.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = self.rules.value.spellings
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for start, stop in slice_bounds(lengths, SLICE_BYTES // 4):
                    ids = RaggedArray.of_lengths(
                        batch[start:stop].flatten().fill_null(-1).to_numpy(),
                        lengths[start:stop],
                    )
                    texts = token_bytes.spell_out(
                        ids.where((ids.values >= 0) & (ids.values < len(token_bytes)))
                    )
                    yield pa.array(
                        [
                            text.decode(errors="replace")
                            for text in texts.to_byte_strings()
                        ]
                    )

        return F.arrow_udf(decode_batches, "string")(token_ids)


def compile_codec(
    docs: DataFrame, tokenizer_json: str, max_words: int = MAX_LEXICON_WORDS
) -> BpeCodec:
    """Build a codec for ``tokenizer_json`` with a precomputed lexicon of the most frequent words in ``docs``.

    The lexicon holds at most ``max_words`` words of up to 48 bytes, which bounds the data collected to the driver and
    shipped to the executors. Duplicate rows are all counted, frequency ties are broken by the smaller hash, and empty
    input produces a lexicon of only the added tokens. Words outside the lexicon are merged at encoding time.
    """
    spark = docs.sparkSession
    rules = BpeRules(tokenizer_json)
    broadcast_rules = spark.sparkContext.broadcast(rules)
    top_words_df = top_k_by_frequency(
        _count_words(docs, broadcast_rules).where("uses > 1"), "word", max_words
    )
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    lexicon_path = session_folder(spark, "lexicon") / file_name
    lexicon_path.write_bytes(
        compile_lexicon(top_words_df.toArrow()["word"].to_pylist(), rules)
    )
    spark.sparkContext.addFile(lexicon_path.uri())
    return BpeCodec(broadcast_rules, file_name)


def compile_lexicon(words: list[bytes], rules: BpeRules) -> bytes:
    """Return a serialized FST of token IDs for ``words`` and for the added tokens, which no merge produces."""
    entries = dict(
        zip(words, rules.merge(RaggedArray.of_bytes(words)).to_lists().to_pylist())
    )
    return compile_transducer(
        (
            entries | {token: [token_id] for token, token_id in rules.added.items()}
        ).items()
    )


def encode_texts(
    texts: RaggedArray, rules: BpeRules, lexicon: Transducer
) -> RaggedArray:
    words, word_ids = rules.split(texts)
    in_lexicon, token_ids = lexicon.translate(words)
    return interleave(
        in_lexicon, token_ids, rules.merge(words.take(np.flatnonzero(~in_lexicon)))
    ).spell_out(word_ids)


def _count_words(docs: DataFrame, broadcast_rules: Broadcast) -> DataFrame:
    def count_batch_words(_: pa.RecordBatch, texts: RaggedArray) -> pa.Table:
        words, word_ids = broadcast_rules.value.split(texts)
        counts = pa.table(
            {"word": words.to_bytes(), "uses": np.bincount(word_ids.values)}
        )
        return counts.filter(words.lengths <= MAX_LEXICON_WORD_BYTES)

    partial_counts_df = map_text_batches(
        docs.select("text"), count_batch_words, "word binary, uses long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
