"""BPE encoding and decoding of documents, matching the output of the ``tokenizers`` library.

All three operators are narrow transformations that emit one row per input row, including duplicates
and null IDs, and drop other columns. Null text is treated as empty and yields no tokens. Text is
never truncated. Added tokens are recognized in the text, but none are appended automatically.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.errors import ConfigError
from pledgebook.llm.byte_pairs import BytePairCodec
from pledgebook.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_size,
    to_list_array,
    map_batches,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# BPE merges run once per distinct word in a chunk, so larger chunks avoid more repeated work.
ENCODING_CHUNK_BYTES = 6 * 2**20


def broadcast_codec(
    spark: SparkSession, tokenizer_path: str | None
) -> Broadcast[BytePairCodec]:
    """Load a tokenizer and broadcast it to the executors, where workers cache it across tasks.

    If no path is given, load :data:`DEFAULT_TOKENIZER` from the ``TOKENIZER_DIR`` directory.
    """
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    codec = BytePairCodec(Path(tokenizer_path).read_text(encoding="utf-8"))
    return spark.sparkContext.broadcast(codec)


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each document's ``text``, returning ``doc_id`` and ``token_ids``."""
    codec = broadcast_codec(documents.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", ENCODING_CHUNK_BYTES):
            ids = to_list_array(*codec.value.encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    return map_batches(
        select_id_and_text(documents),
        encode_batches,
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown token IDs are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    codec = broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = codec.value.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    input_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(input_df, decode_batches, "doc_id long, text string")


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and their ``decoded`` text, for validating a tokenizer."""
    codec = broadcast_codec(documents.sparkSession, tokenizer_path)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", ENCODING_CHUNK_BYTES):
            ids = to_list_array(*codec.value.encode(batch["text"]))
            texts = codec.value.decode(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, "decoded": texts}
            )

    schema = "doc_id long, token_ids array<int>, decoded string"
    return map_batches(select_id_and_text(documents), round_trip_batches, schema)
