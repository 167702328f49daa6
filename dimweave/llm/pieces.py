"""SentencePiece encoding and decoding through distinct marked words."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.llm.chunks import ChunkTable
from dimweave.llm.texts import documents, map_texts
from dimweave.llm.tokenizers import PieceTokenizer

_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])
_DIGESTS = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
)


def _encoder(path: str):
    """A function from texts to their IDs as bytes, and to the texts those decode to."""
    tokenizer = PieceTokenizer(path)
    table = ChunkTable(tokenizer.encode)
    model = tokenizer.model
    begin, end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))

    def encode(texts):
        ids = [begin + x + end for x in table.ids([tokenizer.split(text or "") for text in texts])]
        return ids, [model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]

    return encode


def encode_pieces(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text with begin and end IDs, and decode it again.

    ``ids`` holds little-endian unsigned 32-bit integers and equals the
    library's own encoding of the text. A null text counts as empty.
    """

    def start():
        encode = _encoder(model_path)

        def function(doc_ids, texts):
            ids, decoded = encode(texts)
            return {"doc_id": doc_ids, "ids": ids, "decoded": decoded}

        return function

    return map_texts(documents(docs, id_column, text_column), start, _ENCODED)


def piece_digests(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token count and SHA-256 digests of what ``encode_pieces`` returns, without moving it."""

    def start():
        encode = _encoder(model_path)

        def function(doc_ids, texts):
            ids, decoded = encode(texts)
            return {
                "doc_id": doc_ids,
                "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
            }

        return function

    return map_texts(documents(docs, id_column, text_column), start, _DIGESTS)
