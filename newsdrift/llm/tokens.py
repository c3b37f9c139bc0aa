"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsdrift.llm.batches import (
    lengths_to_offsets,
    sequence_indices,
    release_memory,
    split_batches,
)
from newsdrift.llm.encoder import Encoder
from newsdrift.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 2**21


def tokenize_and_chunk(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and return one row per chunk: `doc_id`, `piece`, `start`, `length`, `ids`.

    Only documents longer than `max_length` tokens are split. The first chunk holds the remainder, so the document
    ends with a full context window. `start` is the chunk's token offset in the document, and `ids` is packed as
    little-endian uint32. Null text is treated as empty and yields only the EOS token. Every row is tokenized
    regardless of its id; other columns are ignored.

    `tokenizer_file` uses the `tokenizers` library format. It defaults to `DEFAULT_TOKENIZER` in the local directory
    set by the TOKENIZER_DIR environment variable. Executors do not need a copy of the file.
    """
    tokenizer_uri = (
        tokenizer_file
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    encoder = Encoder(files.read_text(docs.sparkSession, tokenizer_uri))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            release_memory()
            token_ids, offsets = encoder.encode(batch["text"])
            yield _chunk_token_ids(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    docs = docs.select(docs["doc_id"].cast("long"), "text")
    return docs.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    first_chunk_indices = lengths_to_offsets(-(-doc_lengths // max_length))
    doc_indices = sequence_indices(first_chunk_indices)
    chunk_numbers = np.arange(len(doc_indices)) - first_chunk_indices[doc_indices]
    chunk_lengths = np.where(
        chunk_numbers == 0, (doc_lengths[doc_indices] - 1) % max_length + 1, max_length
    )
    chunk_offsets = lengths_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_numbers.astype(np.int32),
            "start": chunk_offsets[:-1]
            - chunk_offsets[first_chunk_indices[doc_indices]],
            "length": chunk_lengths,
            "ids": [
                chunk.tobytes()
                for chunk in np.split(token_ids.astype("<u4"), chunk_offsets[1:-1])
            ],
        }
    )
