"""Token ids of whole texts, computed inside tasks with the tokenizers library.

Encoding a word is far dearer than looking it up, and most words of a corpus
are repeats. A text is therefore cut before its spaces and line breaks, where a
byte-level tokenizer cuts it anyway, and common pieces are encoded once per
worker. A piece of letters is one word to the tokenizer, so it goes straight to
the tokenizer's merge model.
"""

from __future__ import annotations

import os
from struct import pack

import numpy as np

END_OF_TEXT_ID = 2
END = pack("<I", END_OF_TEXT_ID)
CACHED_PIECES = 1_000_000
MARKS = ",.;:!?"

# Byte-level vocabularies write a printable byte as its Latin-1 character and
# the others, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
SPACE_CHAR = chr(BYTE_CHARS[ord(" ")])

_encoders: dict[str, "Encoder"] = {}


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SpaceRun(Exception):
    """A piece borders on more white space, where the cut may be wrong."""


class Pieces(dict):
    """Ids of pieces of text as bytes; the first ``CACHED_PIECES`` are kept,
    which hold the common ones."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.line_break = self.whole("\n")

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer as a whole."""
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():
            if piece.isascii():
                written = piece.replace(" ", SPACE_CHAR)
            else:
                written = piece.encode().decode("latin-1").translate(BYTE_CHARS)
            tokens = self.merge(written)
            ids = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        elif piece[-1:].isspace() or piece[1:2].isspace():
            raise SpaceRun
        elif piece[:1] == "\n":
            ids = self.line_break + self[piece[1:]]
        elif piece[-1:] in MARKS and (word := piece.rstrip(MARKS))[-1:].isalnum():
            ids = self[word] + self[piece[len(word):]]
        else:
            ids = self.whole(piece)
        if len(self) < CACHED_PIECES:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts with one byte-level vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.known = Pieces(Tokenizer.from_file(path))

    def _ids(self, text: str) -> bytes:
        if "\0" not in text:
            pieces = text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
            try:
                return b"".join(map(self.known.__getitem__, pieces))
            except SpaceRun:
                pass
        return self.known.whole(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text followed by the end id; a null text is empty."""
        return [np.frombuffer(self._ids(text or "") + END, "<u4") for text in texts]


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, made on first use."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
