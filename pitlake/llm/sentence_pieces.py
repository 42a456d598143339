"""Encode texts as SentencePiece token ids using streaming Viterbi, and decode token ids back to text.

The ids match the SentencePiece library's output for both unigram and BPE models. The library itself is only used to
parse the model file and apply the model's text normalization.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pitlake.llm.batches import (
    binary_array,
    byte_buffers,
    sizes_to_offsets,
    map_texts,
    lookup_distinct_indices,
    split_ranges_by_size,
    iter_text_slices,
)
from pitlake.llm.frames import unique_column_name
from pitlake.llm.viterbi import Segmenter, highest_total_score, merge_order

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_Piece = ModelProto.SentencePiece
_SEGMENTATION_STRATEGIES = {
    TrainerSpec.UNIGRAM: highest_total_score,
    TrainerSpec.BPE: merge_order,
}
# Score of a user-defined piece in a unigram model. It outranks any normal pieces covering the same characters.
_USER_DEFINED_SCORE = -0.1
_REMEMBERED_STRETCHES = 2**19
_MAX_CACHED_SEGMENT_BYTES = 128
_PAIR_BITS = 22
_DECODE_BATCH_SIZE = 2**19
# Encoding and verification use about 30 bytes of working memory per byte of text.
_ENCODE_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model data that tasks need for encoding and decoding."""

    serialized: bytes
    kind: int
    ids: dict[str, int]
    # Pieces without a score are split out of the text before the remainder is segmented.
    scores: dict[str, float]
    unknown_id: int
    byte_ids: list[int]
    # Decoded bytes for each id, mid-text and at the start of a text respectively.
    surfaces: list[bytes]
    opening_surfaces: list[bytes]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default the one in ``TOKENIZER_DIR``. Executors do not need a copy of the file."""
    serialized = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = list(model.pieces)
    if (
        trainer.model_type not in _SEGMENTATION_STRATEGIES
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only unigram and byte-pair models that put spaces before words are supported."
        )
    if any(piece.type == _Piece.UNUSED for piece in pieces):
        raise ValueError("Models with unused pieces are not supported.")

    def decode_piece(piece: _Piece, strip_prefix: str = "") -> bytes:
        if piece.type == _Piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: trainer.unk_surface}
        return special_surfaces.get(
            piece.type, piece.piece.removeprefix(strip_prefix).replace(SPACE, " ")
        ).encode()

    def get_ids(piece_type: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type == piece_type
        ]

    added_prefix = (
        SPACE
        if normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        else ""
    )
    scores = {
        pieces[piece_id].piece: pieces[piece_id].score
        for piece_id in get_ids(_Piece.NORMAL)
    }
    if trainer.model_type == TrainerSpec.UNIGRAM:
        scores |= {
            pieces[piece_id].piece: _USER_DEFINED_SCORE
            for piece_id in get_ids(_Piece.USER_DEFINED)
        }
    return PieceModel(
        serialized=serialized,
        kind=trainer.model_type,
        ids={
            pieces[piece_id].piece: piece_id
            for piece_id in get_ids(_Piece.NORMAL) + get_ids(_Piece.USER_DEFINED)
        },
        scores=scores,
        unknown_id=get_ids(_Piece.UNKNOWN)[0],
        byte_ids=sorted(
            get_ids(_Piece.BYTE), key=lambda piece_id: decode_piece(pieces[piece_id])
        ),
        surfaces=[decode_piece(piece) for piece in pieces],
        opening_surfaces=[decode_piece(piece, added_prefix) for piece in pieces],
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` for each full text, and ``round_trip``, true if they decode back to it. Does not shuffle.

    Null and empty texts get an empty array and pass the round-trip check. Out-of-vocabulary characters fall back to
    byte ids, or to the unknown id if the model has none. Invalid UTF-8 bytes are treated as replacement characters.
    Rows are encoded independently, so ids, ties and duplicate rows have no effect, and empty input gives empty output.
    """

    def create_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            is_lossless = pc.equal(decoder(ids), texts.cast(pa.binary()).fill_null(b""))
            return pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "round_trip"]
            )

        return lambda texts: pa.concat_arrays(
            [*map(encode_and_verify, iter_text_slices(texts, _ENCODE_BATCH_BYTES))]
        )

    encoded_col = unique_column_name(docs, "_encoded")
    encoded = map_texts(
        F.make_valid_utf8("text"),
        create_batch_encoder,
        "struct<token_ids: array<int>, round_trip: boolean>",
    )
    fields = {name: F.col(encoded_col)[name] for name in ("token_ids", "round_trip")}
    return docs.withColumn(encoded_col, encoded).withColumns(fields).drop(encoded_col)


def decode_pieces(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to the original text as normalized by the model.

    As in SentencePiece, the whitespace marker U+2581 decodes to a space. Control ids, null ids and null arrays decode
    to an empty string. Out-of-vocabulary ids are treated as unknown, and invalid UTF-8 becomes replacement characters.
    """
    decoder = Decoder(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            for start, end in split_ranges_by_size(
                rows.offsets.to_numpy(), _DECODE_BATCH_SIZE
            ):
                yield decoder(rows[start:end])

    return F.make_valid_utf8(
        F.arrow_udf(decode, "binary")(token_ids.cast("array<int>")).cast("string")
    )


class Decoder:
    """Decodes arrays of token ids to bytes within a single task."""

    def __init__(self, model: PieceModel) -> None:
        self._size = len(model.surfaces)
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(
            [*model.surfaces, *model.opening_surfaces], pa.binary()
        )
        self._is_silent = np.array([not surface for surface in model.surfaces])

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        values = rows.flatten()
        row_offsets = sizes_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ids = values.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        has_output = (
            values.is_valid().to_numpy(zero_copy_only=False) & ~self._is_silent[ids]
        )
        ids = ids[has_output]
        row_offsets = sizes_to_offsets(has_output)[row_offsets]
        ids[row_offsets[:-1][np.diff(row_offsets) > 0]] += self._size
        data, byte_offsets = byte_buffers(self._surfaces.take(ids))
        return binary_array(data, byte_offsets[row_offsets])


class Encoder:
    """Encodes batches of texts within a single task.

    All Viterbi paths converge between two characters that are never adjacent in any piece. The segments between these
    boundaries, mostly words, repeat often, so their token ids are kept in a bounded cache. The cache is stored in
    Arrow arrays, which use a fraction of the memory of the equivalent Python objects.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._segmenter = Segmenter(
            model.scores, _SEGMENTATION_STRATEGIES[model.kind](model.scores)
        )
        unscored = sorted(model.ids.keys() - model.scores.keys(), key=len, reverse=True)
        self._unscored = (
            re.compile(f"({'|'.join(map(re.escape, unscored))})") if unscored else None
        )
        self._forget()
        # Hash collisions between character pairs are safe: they can only make a segment longer.
        self._joinable = np.zeros(2**_PAIR_BITS, bool)
        code_points, piece_offsets = _to_code_points(list(model.ids))
        self._joinable[
            np.delete(_hash_character_pairs(code_points), piece_offsets[1:-1] - 1)
        ] = True

    def _forget(self) -> None:
        self._stretches, self._stretch_ids = pa.chunked_array(
            [], pa.binary()
        ), pa.array([], pa.binary())

    def _pieces(self, text: str) -> Iterator[str]:
        for index, part in enumerate(
            self._unscored.split(text) if self._unscored else [text]
        ):
            yield from [part] if index % 2 else self._segmenter.pieces(part)

    def _encode_stretch(self, segment: bytes) -> bytes:
        model, ids = self._model, array("i")
        for piece in self._pieces(segment.decode("utf-32-le")):
            if piece in model.ids:
                ids.append(model.ids[piece])
            else:
                ids.extend(
                    [model.byte_ids[byte] for byte in piece.encode()]
                    if model.byte_ids
                    else [model.unknown_id]
                )
        return ids.tobytes()

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        cache_indices = lookup_distinct_indices(segments, self._stretches)
        is_miss = cache_indices == len(self._stretches)
        new_segments = segments.filter(is_miss)
        new_ids = pa.array(
            map(self._encode_stretch, new_segments.to_pylist()), pa.binary()
        )
        combined_ids = pa.concat_arrays(
            [new_ids, self._stretch_ids.take(cache_indices[~is_miss])]
        )
        if len(self._stretches) + len(new_segments) > _REMEMBERED_STRETCHES:
            self._forget()
        cacheable = np.flatnonzero(
            pc.binary_length(new_segments).to_numpy() <= _MAX_CACHED_SEGMENT_BYTES
        )[:_REMEMBERED_STRETCHES]
        if len(cacheable):
            self._stretches = pa.chunked_array(
                [*self._stretches.chunks, new_segments.take(cacheable)]
            )
            self._stretch_ids = pa.concat_arrays(
                [self._stretch_ids, new_ids.take(cacheable)]
            )
        return combined_ids.take(
            np.where(is_miss, is_miss.cumsum(), len(new_segments) + (~is_miss).cumsum())
            - 1
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        code_points, row_offsets = _to_code_points(
            [self._normalize(text or "") for text in texts.to_pylist()]
        )
        is_boundary = np.empty(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_hash_character_pairs(code_points)]
        is_boundary[row_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = binary_array(
            code_points, segment_offsets * code_points.itemsize
        ).dictionary_encode()

        data, byte_offsets = byte_buffers(
            self._encode_distinct(segments.dictionary).take(segments.indices)
        )
        ids = data.view(np.int32)
        row_offsets = (
            byte_offsets[np.searchsorted(segment_offsets, row_offsets)] // ids.itemsize
        )
        if not self._model.byte_ids:
            ids, row_offsets = _collapse_repeated_id(
                ids, row_offsets, self._model.unknown_id
            )
        return pa.ListArray.from_arrays(row_offsets.astype(np.int32), ids)


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), sizes_to_offsets([len(text) for text in texts])


def _hash_character_pairs(code_points: np.ndarray) -> np.ndarray:
    """Compute a multiplicative hash of each pair of adjacent characters."""
    golden_ratio = np.uint32(0x9E3779B1)
    return (code_points[:-1] * golden_ratio + code_points[1:]) * golden_ratio >> (
        32 - _PAIR_BITS
    )


def _collapse_repeated_id(
    ids: np.ndarray, row_offsets: np.ndarray, repeated_id: int
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = np.empty(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != repeated_id) | (ids[:-1] != repeated_id)
    keep_mask[row_offsets] = True
    return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask[:-1])[row_offsets]
