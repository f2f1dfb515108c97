"""SentencePiece merge vocabularies: encoding and decoding whole texts.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the piece
that they would form, and merges the best pair until none is left.  Every Arrow batch
is also encoded and decoded by the sentencepiece library, and each row says whether
both agree.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flipwatch.llm.batches import map_texts

SPACE = "▁"
LETTER = r"[^\W\d_²³¹¼½¾]"
# Ways to cut a text into parts, finest first, each with what a piece must not contain:
# runs of letters with the spaces before them, words with the spaces before them, no cut.
CUTS = (
    (rf"{SPACE}*{LETTER}+|\n|{SPACE}*(?:(?!{LETTER})[^{SPACE}\n])+|{SPACE}+",
     rf"\n|[^{SPACE}]{SPACE}|{LETTER}(?!{LETTER})[\s\S]|(?!{LETTER})[^{SPACE}]{LETTER}"),
    (rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", rf"\n|[^{SPACE}]{SPACE}"),
    (r"[\s\S]+", r"(?!)"),
)
# Word encodings that a worker takes along to the next texts (about 250 bytes each).
MEMORY_WORDS = 400_000
# Words up to this length are merged side by side, so many at a time.
SHORT, MERGED_AT_ONCE = 32, 8192
CODED_CHARS = 500_000  # about how much text is coded at once
SCHEMA = "doc_id long, ids array<int>, decoded string, library_agrees boolean"


class PieceCodec:
    """Encoder and decoder for one merge-type model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        special = {i for i in range(size) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        self.pieces = {sp.id_to_piece(i): i for i in range(size) if i not in special and not sp.is_unused(i)}
        places = {score: k for k, score in enumerate(sorted({sp.get_score(i) for i in self.pieces.values()}, reverse=True))}
        self.order = {p: places[sp.get_score(i)] for p, i in self.pieces.items()}
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in special if sp.is_byte(i)}
        self.unknown, self.end_bytes = sp.unk_id(), np.array([sp.eos_id()], "i4").tobytes()
        self.raw = [b"" if sp.is_control(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.byte_ids.items():
            self.raw[i] = bytes([value])
        self.raw[self.unknown] = " ⁇ ".encode()
        # Text is cut where no piece reaches across, and the parts are encoded alone.
        self.words = re.compile(next(cut for cut, crossing in CUTS if not any(map(re.compile(crossing).search, self.pieces))))
        self.spaced = not any(map(re.compile(rf"[^{SPACE}]{SPACE}").search, self.pieces))
        self.known: dict[str, bytes] = {}
        self._tabulate()

    def _tabulate(self) -> None:
        """Tables to look up many pairs at once."""
        self.none, at_place = len(self.order), Counter(self.order.values())
        tied = [p for p, place in self.order.items() if at_place[place] > 1 and len(p) > 1]
        self.tied = re.compile("|".join(re.escape(p) for p in tied if not any(q in p[1:] or q in p[:-1] for q in tied)) or "(?!)")
        self.simple = {p for p in self.pieces if len(p) == 1}
        self.char_ids = np.full(max(map(ord, self.simple), default=0) + 1, -1)
        self.char_ids[[ord(c) for c in self.simple]] = [self.pieces[c] for c in self.simple]
        self.id_at = np.zeros(self.none, "i8")
        self.id_at[list(self.order.values())] = [self.pieces[p] for p in self.order]
        pairs = sorted(((self.pieces[p[:i]] + 1) * (len(self.raw) + 1) + self.pieces[p[i:]] + 1, place)
                       for p, place in self.order.items() for i in range(1, len(p)) if p[:i] in self.pieces and p[i:] in self.pieces)
        self.pairs, places = np.array([*pairs, (2**62, self.none)]).T.copy()
        self.pair_places = places.astype("i4")

    def merge(self, word: str) -> list[int]:
        """Ids of one word, merging the best-scored adjacent pair first, leftmost on ties."""
        ids = []
        for piece in self._merge_long(word):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in piece.encode())
            else:
                ids.append(self.unknown)
        return ids

    def _places_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places by score of the pieces that pairs of ids form; pairs that form none come last."""
        keys = (left.astype("i8") + 1) * (len(self.raw) + 1) + right + 1
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_places[at], np.int32(self.none))

    def _merge_short(self, words: list[str]) -> list[bytes]:
        """Packed ids of many short words whose characters all are pieces, and without pieces of equal score.

        Each word has a row of symbols and one of places, its agenda.  In every step each
        word merges its best pair.
        """
        sizes = np.fromiter(map(len, words), "i8", len(words))
        columns = np.arange(sizes.max() + 1)
        symbols = np.full((len(words), len(columns)), -1, "i4")
        symbols[columns < sizes[:, None]] = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le"), "u4")]
        agenda = self._places_of(symbols[:, :-1], symbols[:, 1:])
        rows, own, places = np.arange(len(words)), symbols, agenda
        while True:
            at = places.argmin(axis=1)
            best = places[np.arange(len(rows)), at]
            going = best < self.none
            symbols[rows[~going]] = own[~going]
            if not going.any():
                break
            rows, own, places, at, best = (x[going] for x in (rows, own, places, at, best))
            each, after = np.arange(len(rows)), at[:, None]
            own = np.take_along_axis(own, np.minimum(columns + (columns > after), len(columns) - 1), axis=1)
            places = np.take_along_axis(places, np.minimum(columns[:-1] + (columns[:-1] >= after), len(columns) - 2), axis=1)
            own[each, at], own[:, -1], places[:, -1] = self.id_at[best], -1, self.none
            places[each, at] = self._places_of(own[each, at], own[each, at + 1])
            inner = at > 0
            places[each[inner], at[inner] - 1] = self._places_of(own[each[inner], at[inner] - 1], own[each[inner], at[inner]])
        kept = symbols >= 0
        packed, ends = symbols[kept].astype("i4").tobytes(), np.cumsum(4 * kept.sum(axis=1)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: str) -> list[str]:
        """Keeps the agenda as a heap of (place by score, start, middle, end)."""
        order, n = self.order, len(word)
        end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once merged away
        before = list(range(-1, n))
        agenda = [(order[p], i, i + 1, i + 2) for i in range(n - 1) if (p := word[i:i + 2]) in order]
        heapify(agenda)
        while agenda:
            _, left, middle, stop = heappop(agenda)
            if end[left] != middle or end[middle] != stop:
                continue
            end[left], end[middle] = stop, 0
            if stop < n:
                before[stop] = left
                if (p := word[left:end[stop]]) in order:
                    heappush(agenda, (order[p], left, stop, end[stop]))
            if (first := before[left]) >= 0 and (p := word[first:stop]) in order:
                heappush(agenda, (order[p], first, left, stop))
        return [word[i:stop] for i, stop in enumerate(end) if stop]

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words and remember them: first their parts, then what these make up."""
        parts = {word: self.words.findall(word) for word in words}
        new = sorted({p for found in parts.values() for p in found if p not in self.known}, key=len)
        short = [p for p in new if len(p) <= SHORT and self.simple.issuperset(p) and not self.tied.search(p)]
        for start in range(0, len(short), MERGED_AT_ONCE):
            some = short[start:start + MERGED_AT_ONCE]
            self.known.update(zip(some, self._merge_short(some)))
        for part in new:
            if part not in self.known:
                self.known[part] = np.array(self.merge(part), "i4").tobytes()
        for word, found in parts.items():
            if len(found) != 1:
                self.known[word] = b"".join(map(self.known.__getitem__, found))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, followed by the end id."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, followed by the end id."""
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        words = []
        for text in map(self.library.normalize, texts):
            # A normalised text has no plain spaces, so they can mark where words begin.
            words.append(text.replace(SPACE, " " + SPACE).replace(SPACE + " ", SPACE).split(" ") if self.spaced else [text])
        self._learn({w for found in words for w in found if w not in self.known})
        coded = [np.frombuffer(b"".join([*map(self.known.__getitem__, found), self.end_bytes]), "i4") for found in words]
        return coded

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space put before the first word is left out."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


_CODECS: dict[str, PieceCodec] = {}


def codec_of(model: bytes) -> PieceCodec:
    """The worker's codec for a model, made once."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every whole text, with an end id, and the text decoded from them.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and gives the
    end id alone.  ``model_file`` is read once, by the calling process.  Columns:
    ``doc_id``, ``ids``, ``decoded`` and ``library_agrees``.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def make():
        codec = codec_of(model)

        def apply(texts):
            coded = codec.encode_all(texts)
            ends = np.cumsum([0, *map(len, coded)], dtype="i4")
            ids = [c.tolist() for c in coded]
            decoded = [codec.decode(i) for i in ids]
            theirs = codec.library.encode(texts, add_eos=True, num_threads=1)
            back = codec.library.decode(theirs, num_threads=1)
            return {"ids": pa.ListArray.from_arrays(ends, np.concatenate(coded)), "decoded": decoded,
                    "library_agrees": [a == b and c == d for a, b, c, d in zip(ids, theirs, decoded, back)]}

        return apply

    return map_texts(docs, make, SCHEMA, max_chars=CODED_CHARS)
