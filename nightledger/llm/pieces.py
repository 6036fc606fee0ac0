"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Normalisation records the source offset of every output byte. Pieces cover the normalised text
contiguously, so their cumulative lengths give boundaries that the offsets map back to the original.
"""

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from nightledger.llm.arrays import RaggedArray, lengths_to_offsets
from nightledger.llm.piece_model import SPACE_MARK, Normalizer, disable_normalization
from nightledger.llm.tasks import to_python_strings, with_computed_columns
from nightledger.llm.word_cache import WordCache


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Replace ``text`` with token ``ids`` and their byte offsets, ``starts`` and ``ends``.

    No BOS or EOS ids are added. When several pieces share a source character, the last gets its
    span and the others get empty spans. If ``decode`` is set, the ids are also decoded into
    ``decoded`` in the same pass. The model must have byte fallback and no user-defined symbols.

    Null or empty text has no pieces and decodes to an empty string; long text is not truncated.
    Each input row, including duplicates, produces one output row without a shuffle. Other columns
    are preserved unless their names collide with the output columns.
    """
    model = _broadcast_model(docs, model_file)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = _get_codec(model.value)
        ids, starts, ends = codec.encode(to_python_strings(batch["text"]))
        decoded = [codec.decode(ids)] if decode else []
        return [ids.to_arrow(), starts.to_arrow(), ends.to_arrow(), *decoded]

    added_schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * decode
    )
    return with_computed_columns(docs, encode_batch, added_schema, consumed=["text"])


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace ``ids`` with their ``decoded`` text, treating a null array as empty."""
    model = _broadcast_model(encoded, model_file)

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_get_codec(model.value).decode(RaggedArray.of_lists(batch["ids"]))]

    return with_computed_columns(
        encoded, decode_batch, "decoded string", consumed=["ids"]
    )


class PieceCodec:
    """Encoder and decoder for a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._normalizer = Normalizer.of(model)
        self._decoder = SentencePieceProcessor(model_proto=model, num_threads=1)
        segmenter = SentencePieceProcessor(
            model_proto=disable_normalization(model), num_threads=1
        )
        ids = list(range(len(segmenter)))
        pieces = [
            piece.replace(SPACE_MARK, " ").encode()
            for piece in segmenter.id_to_piece(ids)
        ]
        self._lengths = np.where(segmenter.is_byte(ids), 1, list(map(len, pieces)))
        # Text can be split at a character boundary if no piece contains the byte pair across it.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        self._separable[
            *zip(*{pair for piece in pieces for pair in pairwise(piece)})
        ] = False
        self._words = WordCache(segmenter.encode, self._find_cuts)

    def encode(self, texts: list[str]) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return each text's token ids and their start and end offsets in UTF-8 bytes."""
        buffers = (np.frombuffer(text.encode(), np.uint8) for text in texts)
        normalized, source_offsets = map(
            RaggedArray.of_rows, zip(*map(self._normalizer.normalize, buffers))
        )
        ids = self._words.encode(normalized)
        bounds = lengths_to_offsets(self._lengths.take(ids.values))
        # Each text has an extra end offset, so shift positions by the number of preceding texts.
        shifts = ids.owners()
        starts, ends = (
            source_offsets.values.take(pos + shifts)
            for pos in (bounds[:-1], bounds[1:])
        )
        return ids, RaggedArray(starts, ids.offsets), RaggedArray(ends, ids.offsets)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        return pa.array(
            [self._decoder.decode(row) if len(row) else "" for row in ids], pa.string()
        )

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separable.take(np.roll(data, 1).astype(np.uint16) << 8 | data)


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the codec, cached per Python worker so its word cache is reused across tasks."""
    return PieceCodec(model)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    """Read the model, fail fast if it is unsupported, and broadcast it to the executors."""
    model = Path(model_file).read_bytes()
    Normalizer.of(model)
    return df.sparkSession.sparkContext.broadcast(model)
