"""Token counts of documents, from the counts of their distinct pre-tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.llm.units import UnitMemory, split_units
from dimstar.llm.words import slices

SLICE_BYTES = 8 << 20


class PieceCounter:
    """Counts the pieces of texts as a SentencePiece BPE model splits them.

    The model marks a space by U+2581 and merges no piece across the start of such a mark, so a word
    with the spaces before it, a pre-token, gets the same pieces wherever it stands.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("this model has pieces that span several words")
        self.memory = UnitMemory(self._sizes)

    def _sizes(self, pretokens: list[bytes], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.zeros(len(pretokens), np.uint32)
        for at in range(0, len(pretokens), 20_000):
            found = self.model.encode([text.decode() for text in pretokens[at : at + 20_000]], num_threads=1)
            sizes[at : at + len(found)] = np.fromiter(map(len, found), np.uint32, len(found))
        # The library marks the start of every text but an empty one; a last space in a text has its mark.
        sizes[(sizes == 0) & ~leads] = 1
        return sizes, np.arange(len(pretokens) + 1)

    def counts(self, texts: pa.Array) -> np.ndarray:
        units = split_units(texts, after_too=False)
        sizes = self.memory.find(units)
        sums = np.concatenate([[0], np.cumsum(self.memory.numbers[sizes], dtype=np.int64)])
        return sums[units.bounds[1:]] - sums[units.bounds[:-1]]


@lru_cache(1)
def _counter(model: bytes) -> PieceCounter:
    """One counter per Python worker, so that later tasks know the pre-tokens of earlier ones."""
    return PieceCounter(model)


def count_tokens(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text under the SentencePiece model file ``model``.

    No begin, end or other special tokens are counted, and their strings inside a text are plain text.
    A Python worker splits each distinct pre-token once; a text's count is the sum over its pre-tokens.
    Nothing is shuffled. Null and empty texts have 0 tokens; a column named n_tokens is replaced.
    """
    documents = documents.drop("n_tokens")
    with open(model, "rb") as file:
        proto = documents.sparkSession.sparkContext.broadcast(file.read())
    at = documents.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(proto.value)
        for batch in batches:
            counts = [np.zeros(0, np.int64), *(counter.counts(part) for _, part in slices(batch.column(at), SLICE_BYTES))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(counts))], names=[*batch.schema.names, "n_tokens"])

    return documents.mapInArrow(count, T.StructType([*documents.schema.fields, T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), model)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
