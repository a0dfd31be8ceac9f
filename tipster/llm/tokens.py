"""Token ids of texts by a fixed public vocabulary, with the tokenizers library.

Nearly all text is words seen before, so a text is cut where the vocabulary's own rules
always cut (before the space that starts a word, and after its letters) and each distinct piece is encoded
once per Python worker.  The ids are those of the whole text encoded in one go.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

# A piece is a word of Latin letters with the space before it, where neither a letter nor an
# accent follows; or any character and all after it but a space that starts the next word.
PIECE = re.compile(r"(?s) ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\x00-@\[-`{-\x7f]|\Z)|.(?:[^ ]++| (?!\S))*+")
# Pieces that a byte-level vocabulary never cuts further before its merges.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write a byte as its Latin-1 character if that is printable, the others as those from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)} - PRINTABLE))}
REMEMBERED = 600_000
AT_ONCE = 1_000_000  # characters


class TokenIds:
    """Encodes texts to little-endian unsigned 32-bit ids; one instance a worker and vocabulary."""

    workers: dict[int, TokenIds] = {}

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        rules = json.loads(vocabulary)
        cut = rules["pre_tokenizer"] or {}
        self.merges_words = (rules["normalizer"] is None and all(token["special"] for token in rules["added_tokens"])
                             and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) == ("ByteLevel", False, True))

    @classmethod
    def of(cls, vocabulary: str) -> TokenIds:
        key = hash(vocabulary)
        if key not in cls.workers:
            cls.workers[key] = cls(vocabulary)
        return cls.workers[key]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(PIECE.findall(text or ""))
            size += len(text or "")
            if size >= AT_ONCE:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        distinct = set().union(*texts)
        new = [piece for piece in distinct if piece not in self.known]
        known = self.known
        if len(known) + len(new) > REMEMBERED:  # the first pieces seen are the common ones; the rest is forgotten again
            known = {piece: known[piece] for piece in distinct if piece in known}
        if self.merges_words:  # the model alone takes half the time of a whole encoding
            merge, rest = self.tokenizer.model.tokenize, []
            for piece in new:
                if WORD.fullmatch(piece):
                    characters = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                    known[piece] = array("I", [token.id for token in merge(characters)]).tobytes()
                else:
                    rest.append(piece)
            new = rest
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[piece] = array("I", found.ids).tobytes()
        for pieces in texts:
            yield b"".join([known[piece] for piece in pieces])


def vocabulary_text(path: str) -> str:
    """The tokenizer file's content, read once where the job is planned; tasks get the text, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()
