"""Token ids of whole texts, encoding each distinct chunk of text once.

A tokenizer with a split pattern never merges across the places where its
pattern always splits. Cutting a text at those places gives short chunks
that repeat all over a corpus; their ids are kept as packed bytes, so a
document's ids are a join of byte strings and the tokenizer itself only sees
chunks that are new to the task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from struct import pack

import numpy as np

# The characters that Unicode calls white space, which the tokenizers' split
# patterns mean by \s. Python's own \s and str.split() add U+001C to U+001F.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NOT_SPACE = re.compile(f"[^{WHITE_SPACE}]+")
_SPACED = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
_PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-^`{-~]*)")
# Byte-level tokenizers write a byte as the character of that number where it
# is printable, and the others, in order, as the characters from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SYMBOLS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path`` if given, else the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """Chunks between white space, for tokenizers that drop white space."""
    return _NOT_SPACE.findall(text) if _SEPARATORS.search(text) else text.split()


def split_spaced(text: str) -> list[str]:
    """Chunks that keep one leading space, for byte-level tokenizers; joined, they give the text."""
    return _SPACED.findall(text)


class Chunks(dict[str, bytes]):
    """Ids of ``before + chunk`` by chunk; a chunk is encoded when it is first looked up.

    After a space, a chunk that is empty or begins or ends with white space has no entry.
    """

    def __init__(self, encoder: ChunkEncoder, before: str = ""):
        super().__init__()
        self.encoder, self.before = encoder, before

    def __missing__(self, chunk: str) -> bytes:
        encoder = self.encoder
        if len(self) > encoder.max_chunks:
            self.clear()
        plain = _PLAIN.fullmatch(chunk)
        if plain:
            word, marks = plain.groups()
            ids = self.get(word)
            if ids is None:
                ids = self[word] = encoder.encode_word(self.before + word)
            if marks:
                ids = self[chunk] = ids + encoder.known[marks]
            return ids
        if self.before:
            if chunk.strip() != chunk or not chunk:
                raise KeyError(chunk)
            first, *rest = split_spaced(chunk)
            if rest:  # lines end inside; such chunks hardly repeat, but their parts do
                return self[first] + b"".join(map(encoder.known.__getitem__, rest))
        ids = self[chunk] = encoder.encode_whole([self.before + chunk])[0]
        return ids


class ChunkEncoder:
    """Encodes texts with a tokenizers file through a bounded store of known chunks.

    ``keep_space`` tells whether the tokenizer keeps white space. A chunk of
    Latin letters, with or without ASCII punctuation behind it, goes straight
    to the tokenizer's merge model; any other new chunk takes the tokenizer's
    full path. Texts that hold one of its special strings go to the tokenizer
    whole, because such a string also changes how white space beside it splits.
    """

    def __init__(self, path: str, keep_space: bool, max_chunks: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's share is one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.keep_space = keep_space
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_chunks = max_chunks
        self.known, self.after_space = Chunks(self), Chunks(self, " ")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        return [self.encode_text(text) if text else b"" for text in texts]

    def encode_text(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.encode_whole([text])[0]
        if self.keep_space and " " in text:
            # Cut at each space. A space beside other white space splits by its
            # neighbours, so such parts have no entry and the text falls through.
            first, *rest = text.split(" ")
            if first and not first[-1].isspace():
                try:
                    return self.encode_text(first) + b"".join(map(self.after_space.__getitem__, rest))
                except KeyError:
                    pass
        return b"".join(map(self.known.__getitem__, split_spaced(text) if self.keep_space else split_words(text)))

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks from ``split_words``, which are not kept."""
        return list(map(Chunks(self).__getitem__, chunks))

    def forget(self) -> None:
        """Free the known chunks; at the end of a task, as the process may go on with other work."""
        self.known.clear()
        self.after_space.clear()

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids by the tokenizer's full path."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_word(self, word: str) -> bytes:
        """Ids of Latin letters, with or without a space before them, by the merge model."""
        if not self.keep_space:
            word = word.lower()
        if word.isascii():
            symbols = word.replace(" ", _BYTE_SYMBOLS[32])
        else:
            symbols = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return pack(f"<{len(tokens := self.model.tokenize(symbols))}I", *[t.id for t in tokens])


@cache
def chunk_encoder(path: str, keep_space: bool) -> ChunkEncoder:
    """The worker process's encoder; it stays between tasks."""
    return ChunkEncoder(path, keep_space)
