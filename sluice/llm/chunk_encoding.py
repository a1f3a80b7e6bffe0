"""Encode whole texts with a ``tokenizers`` vocabulary, one encoding per distinct chunk.

Neither vocabulary kind used here merges across the start of a word: the
byte-level one keeps a space with the word after it, the word-level one drops
white space.  A text therefore encodes as its chunks do, one after the other.
Workers remember the ids of chunks they have met, so that the library runs on
new words only.

The library spends most of its time per new word on patterns that look for the
word's ends.  A plain word, letters and then perhaps marks, has known ends, so its
parts go straight to the library's merging step.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import chain

import numpy as np

# Chunks that a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED_CHUNKS = 1 << 20
WORD_START = re.compile(r"(?<=\S)(?= \S)")
# White space that the byte-level vocabulary may take together, or apart from the word after it; and the mark used for cutting.
IRREGULAR_SPACE = re.compile(r"^ |[^\S\n]\Z|\s[^\S\n]|[^\S\n]\s|\n\n(?:[\n<]|\Z)|\0")
# Letters, then marks: two parts for every vocabulary here.  An apostrophe may start an ending and "<" a special token.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")


def byte_characters() -> dict[int, str]:
    """For ``str.translate``: how byte-level vocabularies write a space and the accented letters of plain words."""
    from tokenizers.pre_tokenizers import ByteLevel

    written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {code: written(chr(code))[0][0] for code in (32, *range(0xC0, 0x100))}


def read_vocabulary(path: str | None, name: str) -> str:
    """The tokenizer file's text; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class ChunkEncoder:
    """Encodes texts to arrays of ids, without special tokens around them."""

    _ready: dict[int, ChunkEncoder] = {}

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        described = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = described["model"].get("end_of_word_suffix") is not None
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.written = byte_characters()
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, vocabulary: str) -> ChunkEncoder:
        """This worker's encoder for a vocabulary; it outlives a task."""
        key = hash(vocabulary)
        if key not in cls._ready:
            cls._ready[key] = cls(vocabulary)
        return cls._ready[key]

    def chunks(self, text: str) -> list[str]:
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        # Most texts have single spaces and line ends only, which is quicker to see than to search for the rest.
        single = text.replace("\n", "").isprintable() and not any(gap in text for gap in ("  ", " \n", "\n ", "\n\n"))
        if (not single or text[:1] == " " or text[-1:] == " ") and IRREGULAR_SPACE.search(text):
            return WORD_START.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks: plain words by their parts, all others whole."""
        known, merged = self.known, self.tokenizer.model.tokenize
        others = []
        for chunk in chunks:
            plain = PLAIN_WORD.fullmatch(chunk)
            if not plain:
                others.append(chunk)
                continue
            for part in plain.groups():
                if part not in known:
                    word = (part.lower() if self.drops_space else part).translate(self.written)
                    known[part] = array(self.kind.char, [token.id for token in merged(word)]).tobytes() if part else b""
            if plain[2]:
                known[chunk] = known[plain[1]] + known[plain[2]]
        for start in range(0, len(others), 10_000):
            some = others[start: start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            known.update(zip(some, [array(self.kind.char, e.ids).tobytes() for e in encoded], strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text; null counts as empty."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        split = [self.chunks(text or "") for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), self.kind) for chunks in split]
