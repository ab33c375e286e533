"""Token ids of whole texts, with the work for repeated words done once.

Byte-pair tokenizers split a text into words before merging, and none of the
merges crosses a blank that follows a visible character.  The text is cut at
such places, the tokenizers library encodes each distinct piece once per
worker, and the ids are joined again.  The result equals encoding whole texts.
"""

from __future__ import annotations

import os
import re
import threading
from array import array

import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

END_ID = 1
ID_BYTES = 4

_VISIBLE = "!-~À-ÿ"
_ALNUM = "A-Za-z0-9À-ÖØ-öø-ÿ"
_IRREGULAR = re.compile(f"[^{_VISIBLE}][^{_VISIBLE}]")
_LOOSE_STOP = re.compile(f"[.,](?<![{_ALNUM}][.,])")
_CUT = re.compile(f"(?<=[{_VISIBLE}])(?=[ \n])")
_LONG_PIECE = 64


def pieces(text: str) -> list[str]:
    """``text`` cut where tokens never cross; joined, the pieces give it back.

    Cuts stand before blanks that follow a visible character.  If all full stops
    and commas follow a letter or digit, there are cuts before those, too.
    """
    if "\0" in text or _IRREGULAR.search(text):
        return _CUT.split(text)
    marked = text.replace(" ", "\0 ").replace("\n", "\0\n\0")
    if not _LOOSE_STOP.search(text):
        marked = marked.replace(".", "\0.").replace(",", "\0,")
    return marked.split("\0")


class TextEncoder(dict):
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    The dictionary itself holds the ids of the first ``most_remembered`` pieces met.
    """

    def __init__(self, tokenizer_path: str, most_remembered: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)", re.IGNORECASE)
        self.most_remembered = most_remembered
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"

    def __missing__(self, piece: str) -> bytes:
        ids = self._whole(piece)
        if len(piece) <= _LONG_PIECE and len(self) < self.most_remembered:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._whole(t) if self.special.search(t) else self._by_pieces(t) for t in texts]

    def _whole(self, text: str) -> bytes:
        """Ids of a text that spells out one of the tokenizer's own marks, which may swallow blanks around it."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _by_pieces(self, text: str) -> bytes:
        if self.ignores_case:
            text = text.encode().lower().decode()  # A-Z only, so that more pieces are equal
        return b"".join(map(self.__getitem__, pieces(text)))


IDLE_SECONDS = 10.0
_encoders: dict[str, TextEncoder] = {}
_release: list[threading.Timer] = []


def encoder(tokenizer_path: str) -> TextEncoder:
    """One encoder per worker process and file, so later tasks find its words remembered.

    Workers outlive a job, so an encoder is let go once none was asked for in ``IDLE_SECONDS``.
    """
    while _release:
        _release.pop().cancel()
    timer = threading.Timer(IDLE_SECONDS, _encoders.clear)
    timer.daemon = True
    timer.start()
    _release.append(timer)
    found = _encoders.get(tokenizer_path)
    if found is None:
        found = TextEncoder(tokenizer_path)
    _encoders[tokenizer_path] = found
    return found


def encode_column(texts: pa.Array, tokenizer_path: str, rows: int = 256) -> list[bytes]:
    """Ids of each text with the end id appended; a null text counts as empty."""
    encode, end = encoder(tokenizer_path).encode, END_ID.to_bytes(ID_BYTES, "little")
    out = []
    for start in range(0, len(texts), rows):
        out += [ids + end for ids in encode([t or "" for t in texts.slice(start, rows).to_pylist()])]
    return out
