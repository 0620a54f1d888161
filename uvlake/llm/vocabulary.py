"""Token ids and token counts by way of a cache of the pieces between spaces.

Tokenizers cut a text into pieces before they merge anything, and merges never
cross those cuts. The same few pieces make up most of any corpus, so a worker
remembers the ids of each piece and hands only new ones to the tokenizer
library. The result equals the library's output for the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each worker keeps at most twice this many pieces.
CACHE_PIECES = 500_000
# Above this, the table for whole batches of texts drops the pieces met only once.
KNOWN_PIECES = 800_000

# Unicode white space. A tokenizer always cuts where other text is followed by it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class PieceCache(dict):
    """What ``measure`` gives for each piece, for the pieces seen lately.

    ``stops`` holds the values of marks that are cut off after a plain letter,
    so that "word" and "word," share an entry. When the young half is full it
    becomes the old half; pieces still in use move back, the others go.
    """

    def __init__(self, measure, stops: dict | None = None, limit: int = CACHE_PIECES):
        super().__init__()
        self._measure, self._stops, self._limit, self._old = measure, stops or {}, limit, {}

    def __missing__(self, piece: str):
        stop = self._stops.get(piece[-1:])
        # The lower case of U+0130 ends with an accent, which holds on to the mark.
        if stop is not None and "\u0130" != piece[-2:-1] < "\u0250" and piece[-2:-1].isalpha():
            return self[piece[:-1]] + stop
        value = self._old.get(piece)
        if value is None:
            value = self._measure(piece)
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        self[piece] = value
        return value


# Letters that every tokenizer keeps together; at most their case changes.
_PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


# Texts in which a run of white space may be more than one token, or is not made of
# spaces and line ends.
_WIDE_SPACE = (r"[ \n]{3}|[ \n]{2}\z|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {byte: chr(byte) for byte in own} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIds:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library. Special
    tokens are not added; where their strings stand in a text, that text goes to
    the library whole, which treats them in its usual way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        added = [token.content for token in self._library.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, added))) if added else None
        # Where white space yields no tokens, every space is a place to cut.
        self._keeps_space = bool(self._whole(" "))
        self._lowers = self._whole("A") == self._whole("a")
        self._lead = " " if self._keeps_space else ""
        self._letters = _byte_letters()
        stops = {mark: self._whole(mark) for mark in ".,"}
        self._later = PieceCache(self._measure, stops)
        self._first = PieceCache(self._whole, stops, CACHE_PIECES // 4)
        self._spaced = PieceCache(self._whole, stops, CACHE_PIECES // 4)
        self._newline = self._whole("\n")
        self._apart = "|".join([_WIDE_SPACE, *map(re.escape, added)])
        # Which tokens begin with a space or a line end.
        spaces = tuple(self._letters[ord(space)] for space in " \n")
        self._opens = np.zeros(max(self._library.get_vocab().values()) + 1, dtype=bool)
        self._opens[[at for token, at in self._library.get_vocab().items() if token.startswith(spaces)]] = True
        # Known pieces: a place in ``_starts`` for each, and all their ids in a row.
        alone = self._whole(" "), self._newline
        self._places = {"": 0, "\n": 1}
        self._ids = np.frombuffer(b"".join(alone), dtype="<u4")
        self._starts = np.array([0, len(alone[0]) // 4, len(self._ids)])
        self._again = np.zeros(2, dtype=bool)

    def _whole(self, text: str) -> bytes:
        return _packed(self._library.encode(text, add_special_tokens=False).ids)

    def _measure(self, piece: str) -> bytes:
        if _PLAIN_WORD.fullmatch(piece):
            if self._lowers and piece != piece.lower():
                return self._later[piece.lower()]
            # Nothing to normalise or cut: the merges alone give the ids.
            letters = (self._lead + piece).encode().decode("latin-1").translate(self._letters)
            return _packed([token.id for token in self._library.model.tokenize(letters)])
        return self._whole(self._lead + piece)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self._special is not None and self._special.search(text):
            return self._whole(text)
        later = self._later
        if not self._keeps_space:
            return b"".join([later[piece] for piece in text.replace("\n", " ").split(" ") if piece])
        if " ".join(text.split()) != text.replace("\n", " "):
            # White space other than single spaces and line ends: it stays with what follows.
            return b"".join([self._spaced[piece] for piece in _SPACED_PIECE.findall(text)])
        first, lines = self._first, [line.split(" ") for line in text.split("\n")]
        return self._newline.join(
            [first[line[0]] + b"".join([later[piece] for piece in line[1:]]) for line in lines])

    def _forget_rare(self) -> None:
        """Keep only the pieces that were met again since the last time."""
        self._again[:2] = True
        sizes = np.diff(self._starts)
        self._places = {piece: place for place, piece in enumerate(compress(self._places, self._again.tolist()))}
        self._ids = self._ids[np.repeat(self._again, sizes)]
        self._starts = np.append(0, np.cumsum(sizes[self._again]))
        self._again = np.zeros(len(self._places), dtype=bool)

    def _look_up(self, pieces: list[str]) -> np.ndarray:
        """The place of each of the different ``pieces``; the library encodes all new ones in one text."""
        if len(self._places) > KNOWN_PIECES:
            self._forget_rare()
        places = np.fromiter(map(self._places.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        unknown = np.flatnonzero(places < 0)
        self._again[places[places >= 0]] = True
        if len(unknown):
            new = [pieces[at] for at in unknown.tolist()]
            text = "".join([piece if piece[0] == "\n" else " " + piece for piece in new])
            ids = np.array(self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.append(np.flatnonzero(self._opens[ids])[1:], len(ids))
            first = len(self._places)
            places[unknown] = np.arange(first, first + len(new))
            self._places.update(zip(new, range(first, first + len(ends)), strict=True))
            self._starts = np.concatenate((self._starts, len(self._ids) + ends))
            self._ids = np.concatenate((self._ids, ids))
            self._again = np.concatenate((self._again, np.zeros(len(ends), dtype=bool)))
        return places

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of texts without wide space; a line end's id stands before each text."""
        lines = pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), "")
        split = pc.split_pattern(lines, " ")
        pieces = split.flatten().dictionary_encode()
        # Joined and split again, which is the fastest way to Python strings.
        different = pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary)
        different = pc.binary_join(different, " ")[0].as_py().split(" ")
        order = self._look_up(different)[pieces.indices.to_numpy()]
        taken = np.diff(self._starts)[order]
        at = np.repeat(self._starts[order] - (np.cumsum(taken) - taken), taken)
        at += np.arange(len(at))
        counts = pc.list_value_length(split).to_numpy()
        return self._ids[at], np.add.reduceat(taken, np.cumsum(counts) - counts)

    def encode_all(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each ended by ``end_id``, in a row, and how many each text has.

        The result is that of ``encode``. Each different piece is looked up once,
        however often the texts repeat it.
        """
        apart = np.ones(len(texts), dtype=bool)
        if self._keeps_space:
            apart = pc.match_substring_regex(texts, self._apart).to_numpy(zero_copy_only=False)
        single = [self.encode(text) + _packed([end_id]) for text in texts.filter(pa.array(apart)).to_pylist()]
        sizes = np.zeros(len(texts), dtype=np.int64)
        sizes[apart] = [len(ids) // 4 for ids in single]
        ids = np.frombuffer(b"".join(single), dtype="<u4")
        if not apart.all():
            plain, sizes[~apart] = self._encode_plain(texts.filter(pa.array(~apart)))
            # The line end before each text makes room for the end of the text before it.
            plain = np.append(plain[1:], plain[:1])
            plain[np.cumsum(sizes[~apart]) - 1] = end_id
            if single:
                row = np.repeat(apart, sizes)
                both = np.empty(len(row), dtype="<u4")
                both[row], both[~row] = ids, plain
                return both, sizes
            ids = plain
        return ids, sizes


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """The worker's encoder for a tokenizer file; its cache lasts between tasks."""
    return TokenIds(path)
