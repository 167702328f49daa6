"""Tokenizers seen as chunk encoders: split a text into chunks, encode each alone.

Both kinds guarantee that a text's IDs are its chunks' IDs in order.
"""

from __future__ import annotations

import os
import re

#: A full stop or comma between a letter or digit and a space. The lower case of İ ends in a mark, which joins what follows.
_CLOSING = re.compile(r"(?<=[^\W_İ])([.,]) ")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """A ``tokenizers`` file that drops white space, so no token spans a space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        one, stop, two, both = self.encode(["a", ".", "b", "A. b"])
        if one + stop + two != both:
            raise ValueError(f"{path} keeps white space or case, so its tokens cannot be counted by word")

    def split(self, text: str) -> list[str]:
        # Fewer distinct chunks, same IDs: closing marks stand alone anyway, and case is
        # dropped, except in the names of special tokens.
        if "<|" not in text:
            text = text.encode().lower().decode()
        text = _CLOSING.sub(r" \1 ", text.replace("\n", " "))
        return [chunk for chunk in text.split(" ") if chunk]

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]


class PieceTokenizer:
    """A ``sentencepiece`` model whose white-space markers only start pieces.

    The library turns each space into a marker and puts one before the text. A
    chunk is a run of markers with the characters up to the next one; it is held
    without its first marker, which the library puts back when encoding it.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        odd = "a   Ａ\n b "
        marked = "▁" + odd.replace(" ", "▁")
        if any(re.search("[^▁]▁", piece) for piece in pieces) or self.model.normalize(odd) != marked:
            raise ValueError(f"{path} has pieces that span words, or changes texts before it splits them")

    def split(self, text: str) -> list[str]:
        if not text:
            return []
        text = text.replace("▁", " ")  # the library tells its marker from a space no more than this
        if "  " not in (marked := f" {text} "):
            return text.split(" ")
        return [chunk[1:] for chunk in re.findall(" +[^ ]+| +$", marked[:-1])]

    def encode(self, chunks: list[str]) -> list[list[int]]:
        # The library returns no IDs for an empty text, but a lone marker is a piece.
        marker = [self.model.piece_to_id("▁")]
        return [ids if chunk else marker for chunk, ids in zip(chunks, self.model.encode(chunks, num_threads=1))]


def load_tokenizer(path: str) -> WordTokenizer | PieceTokenizer:
    return (PieceTokenizer if path.endswith(".model") else WordTokenizer)(path)
