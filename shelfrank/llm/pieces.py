"""SentencePiece encoding and decoding of a corpus, producing the same ids as the reference encoder.

Each task pre-tokenizes a batch of texts into words, encodes each distinct word once in trie order, and maps the
ids back to the texts. There is no shuffle, so frequent words cause no skew.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_list_column, list_lengths, offsets
from shelfrank.llm.frames import Kernel, annotate, read_tokenizer_file, valid_utf8_text
from shelfrank.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    UNIGRAM,
    PieceModel,
    read_model_type,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger batches share more words and prefixes; a task needs about twenty times this much memory.
_BATCH_BYTES = 4 << 20


def _make_model_loader(
    df: DataFrame, model_path: str | None, by_score: bool = False
) -> Callable[[], PieceModel]:
    model_proto = read_tokenizer_file(model_path, DEFAULT_MODEL)
    model_type = read_model_type(model_proto)
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"source": (model_proto, UNIGRAM if by_score else model_type)}
    )

    def load_model() -> PieceModel:
        # Workers retain broadcast values between tasks, so storing the model here reuses it and its caches.
        if "model" not in broadcast.value:
            broadcast.value["model"] = PieceModel(*broadcast.value["source"])
        return broadcast.value["model"]

    return load_model


def _pretokenize(model: PieceModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised words, including leading boundary markers, and the offset of each text's first word.

    Words are also split at positions no piece can span, such as before punctuation, giving far fewer distinct words.
    """
    normalised = [
        model.processor.normalize(text).encode()
        for text in texts.fill_null("").to_pylist()
    ]
    text_offsets = offsets(np.array([len(text) for text in normalised]))
    data = np.frombuffer(b"".join(normalised), dtype=np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_word_start = np.zeros(len(data) + 1, dtype=bool)
    is_word_start[1:-1] = model.parts_pieces[data[:-1], data[1:]]
    is_word_start[marker_offsets] = True
    is_word_start[marker_offsets + len(marker)] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of texts to piece ids, sharing one word trie across the batch."""
    words, first_word_indices = _pretokenize(model, texts)
    dict_encoded = words.dictionary_encode()
    sort_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
    ids_per_sorted_word = to_list_column(
        *model.encode_sorted(dict_encoded.dictionary.take(sort_order).to_pylist())
    )
    ids_per_word = ids_per_sorted_word.take(np.argsort(sort_order)).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(first_word_indices),
        ids_per_word.values,
        mask=texts.is_null(),
    )


def _decode(model: PieceModel, id_lists: pa.Array) -> list[str | None]:
    surfaces = pa.array(model.surfaces, pa.binary())
    ids = pc.list_flatten(id_lists)
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces))), ids, None
    )
    text_bytes = pc.binary_join(
        to_list_column(surfaces.take(valid_ids), list_lengths(id_lists)), b""
    )
    texts = pc.if_else(id_lists.is_valid(), text_bytes, None).to_pylist()
    dummy_prefix = (
        b" " if model.processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
    )
    return [
        (
            None
            if text is None
            else text.removeprefix(dummy_prefix).decode(errors="replace")
        )
        for text in texts
    ]


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    verify: bool = False,
    by_score: bool = False,
) -> DataFrame:
    """Encode `text` into a new `piece_ids` column: null for a null text, and an empty array for an empty one.

    `verify` also decodes the ids and adds `round_trip`, which is true if the result equals the text (or it is null).
    It is false where the model is lossy, e.g. if the text contains the marker `▁`, which decodes as a space.
    The model file is read on the driver, from `model_path` or from the TOKENIZER_DIR directory.

    `by_score` selects the path with the highest sum of piece scores, even for a BPE model. That path decodes to the
    same text, but is not the reference encoder's segmentation.
    """
    load_model = _make_model_loader(documents, model_path, by_score)

    def make_kernel() -> Kernel:
        model = load_model()

        def kernel(texts: pa.Array) -> list:
            ids = encode_batch(model, texts)
            if not verify:
                return [ids]
            return [
                ids,
                [
                    a == b
                    for a, b in zip(_decode(model, ids), texts.to_pylist(), strict=True)
                ],
            ]

        return kernel

    schema = "piece_ids array<int>" + (", round_trip boolean" if verify else "")
    return annotate(documents, valid_utf8_text(), schema, make_kernel, _BATCH_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `piece_ids` into a new `text` column.

    The text is null if the array is null or contains a null or out-of-vocabulary id. Control pieces decode to an
    empty string, and byte pieces that are not valid UTF-8 decode to the replacement character.
    """
    load_model = _make_model_loader(encoded, model_path)

    def make_kernel() -> Kernel:
        model = load_model()
        return lambda id_lists: [_decode(model, id_lists)]

    return annotate(
        encoded, F.col("piece_ids"), "text string", make_kernel, _BATCH_BYTES
    )
