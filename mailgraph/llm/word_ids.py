"""Whole texts to token ids with a ``tokenizers`` file, encoding each distinct word once.

Sub-word tokenizers never join text across the start of a run of white space,
so the ids of a text are the ids of its blank-separated chunks one after the
other. Most chunks repeat, and only those not met lately go to the library.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

from mailgraph.llm.memo import Memo

MEMO_BYTES, PART_BYTES = 96 << 20, 40 << 20
_BLANK_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
# One word of Latin-1 letters with ASCII punctuation behind it: the tokenizer cuts it there and nowhere else.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(_OTHERS)}


def blank_chunks(text: str) -> list[str]:
    """Cut ``text`` before every blank that starts a run of white space; the blank itself is left out."""
    return _CUT.split(text) if _BLANK_AFTER_SPACE.search(text) else text.split(" ")


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``blank_leads`` says that the tokenizer keeps a blank as the start of the
    word behind it; otherwise it drops white space and lowers all letters.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, blank_leads: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.blank_leads = blank_leads
        self.memo = Memo(self._follower, MEMO_BYTES)
        self.parts = Memo(self._by_model, PART_BYTES)

    def encode(self, text: str) -> bytes:
        head, *rest = blank_chunks(text) if self.blank_leads else text.replace("\n", " ").split(" ")
        return self._by_library(head) + b"".join(map(self.memo.__getitem__, rest))

    def _by_library(self, chunk: str) -> bytes:
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def _follower(self, chunk: str) -> bytes:
        """The ids of a chunk behind a blank. Plain words skip the library's own normalising and cutting."""
        plain = _PLAIN_WORD.fullmatch(chunk)
        if not plain:
            return self._by_library(" " + chunk if self.blank_leads else chunk)
        word, marks = plain.groups()
        ids = self.parts[" " + word if self.blank_leads else word.lower()]
        return ids + self.parts[marks] if marks else ids

    def _by_model(self, part: str) -> bytes:
        """The ids of a word or of the marks behind it, which the tokenizer never joins."""
        spelled = part.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str, blank_leads: bool) -> WordIds:
    """One encoder for each worker process, so what it remembers serves all its tasks."""
    return WordIds(path, blank_leads)


def encoded_batches(batches, encoder: WordIds, end: bytes):
    """Yield (doc_id, ids with the end id) for Arrow batches of ``doc_id`` and ``text``; null text is empty."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            yield doc_id.as_py(), encoder.encode(text.as_py() or "") + end
