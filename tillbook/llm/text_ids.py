"""Token ids of whole texts, encoded once per distinct word.

Encoding with a byte-pair tokenizer is dominated by merging the pieces of each
word, and most words of a corpus repeat. `WordEncoder` cuts a text where the
tokenizer's own word splitting cuts it anyway, has the library encode each
distinct piece once and joins the remembered ids. The result equals encoding
the whole text in one call; `tests/llm/test_tokens.py` compares the two.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

# A piece is one optional space and a run of other characters, or white space
# that belongs to no word. Both supported tokenizers never merge across these cuts.
_PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python counts these control characters as white space and the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PUNCTUATION = ".,;:!?#&%$*"
_LATIN_END = "\u0250"
_LINE = 500


def id_dtype(vocabulary: int) -> np.dtype:
    """The narrowest little-endian unsigned type that holds every id of the vocabulary."""
    return np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")


class WordEncoder:
    """Encodes texts with the tokenizer stored at `path`; `remembered` bounds the words kept in memory."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = id_dtype(self.tokenizer.get_vocab_size())
        self.remembered = remembered
        # Which ids end a word, in vocabularies that mark word ends, and which start one with its space.
        self.last, self.first = np.zeros((2, self.tokenizer.get_vocab_size()), dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.last[i], self.first[i] = token.endswith("</w>"), token.startswith("\u0120")
        # A special token ends the text before it, which changes how white space in front of it is cut.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def _pieces(self, text: str | None) -> list[str]:
        """The pieces of a text that can be encoded one by one; none if only the whole text gives its ids."""
        if not text or _SEPARATORS.search(text) or any(x in text for x in self.special):
            return []
        return _PIECES.findall(text)

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in encoded]

    def _learn(self, pieces: set[str]) -> None:
        """Encode unknown pieces; punctuation after a Latin letter or digit starts a token of its own.

        The exception is \u0130, whose lower case ends in a combining dot that joins the punctuation.
        """
        cut = {}
        for piece in pieces:
            body = piece.rstrip(_PUNCTUATION)
            if body and body != piece and body[-1].isalnum() and body[-1] < _LATIN_END and body[-1] != "\u0130":
                cut[piece] = (body, piece[len(body):])
            else:
                cut[piece] = (piece,)
        missing = {x for parts in cut.values() for x in parts if x not in self.words}
        # Plain words can share a call, which costs less than a call for each.
        plain = [x for x in missing if x[0] == " " and x[1:].isalpha() and max(x) < "\u0100"]
        lines = [plain[i:i + _LINE] for i in range(0, len(plain), _LINE)]
        for line, encoded in zip(lines, self.tokenizer.encode_batch_fast(["".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype=self.dtype)
            if self.last.any():
                ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
            else:
                ends = [*np.flatnonzero(self.first[ids])[1:].tolist(), len(ids)]
            if len(ends) == len(line):
                self.words.update((x, ids[a:b].tobytes()) for x, a, b in zip(line, [0, *ends], ends))
        rest = [x for x in missing if x not in self.words]
        self.words.update(zip(rest, self._whole(rest)))
        for piece, parts in cut.items():
            if len(parts) > 1:
                self.words[piece] = self.words[parts[0]] + self.words[parts[1]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text as packed little-endian integers of `dtype`; null counts as empty."""
        pieces = [self._pieces(t) for t in texts]
        unknown = set().union(*pieces).difference(self.words)
        if unknown:
            if len(self.words) + len(unknown) > self.remembered:
                # The words met first are the most frequent ones.
                self.words = dict(islice(self.words.items(), self.remembered // 2))
                unknown = set().union(*pieces).difference(self.words)
            self._learn(unknown)
        find = self.words.__getitem__
        return [
            b"".join(map(find, found)) if found or not text else self._whole([text])[0] for text, found in zip(texts, pieces)
        ]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and Python worker, so its words outlive a task."""
    return WordEncoder(path)
