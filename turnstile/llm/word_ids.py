"""Token ids of whole texts with a public tokenizer file, remembered word by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from turnstile.llm.common import Memo


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The file's text. The folder may be left to the TOKENIZER_DIR variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts with a lower-casing word-end BPE, as ``tokenizers`` does.

    Such a tokenizer never joins text across a space or newline, nor letters with
    other characters. Words repeat, so most of them cost one dictionary lookup,
    and a run of letters meets the merges once. Ids come as bytes, little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._model = self._tokenizer.model
        shown = ByteLevel(add_prefix_space=False, use_regex=False)
        # The printable character that stands for each byte of a run of letters.
        letters = [chr(i) for i in range(0x250) if chr(i).isalpha() and len(chr(i).lower()) == 1]
        self._shown = {ord(c): shown.pre_tokenize_str(c)[0][0] for c in letters}
        self._latin = re.compile(f"([{''.join(letters)}]+)([^{''.join(letters)}]*)")
        self._letters = Memo(lambda run: array("I", [
            t.id for t in self._model.tokenize(run.translate(self._shown))]).tobytes(), 500_000)
        self._others = Memo(self._whole, 100_000)
        self._words = Memo(self._word, 500_000)

    def _whole(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        parts = self._latin.fullmatch(word)
        if parts and (not parts[2] or parts[2].isascii()) and "'" not in parts[2]:
            return self._letters[parts[1].lower()] + (self._others[parts[2]] if parts[2] else b"")
        return self._whole(word)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._words.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return WordEncoder(definition)
