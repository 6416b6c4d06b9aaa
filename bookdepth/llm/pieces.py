"""SentencePiece BPE models: encoding, decoding and token counts.

BPE joins the neighbours with the best-scored union first. The outcome has a
property that allows reading from left to right: the last token of each prefix
is the only vocabulary entry that ends there and is *compatible* with the last
token before it, that is, the two stay apart when encoded on their own. Hence

* a Viterbi search needs one backpointer per position, and can commit ids as
  soon as all paths that can still grow share a boundary (`encode_stream`);
* what comes next depends on a window no longer than the longest entry, so it
  compiles, on demand, into a deterministic transducer whose transitions carry
  the piece found and the number of tokens added (`State`).

No entry has a space after another character, so a text falls into units, each
some spaces and what follows them, which are encoded apart from each other.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import sentencepiece

SPACE = "▁"
#: A run of spaces with the characters behind it; a line feed is always alone.
UNITS = re.compile(r"\n|▁*[^▁\n]+|▁+")
#: Units, and longest unit, whose tokens are kept; pairs of pieces; states of the transducer.
CACHED, LONGEST_CACHED, PAIRS, STATES = 200_000, 64, 500_000, 125_000


class PieceModel:
    """Vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, data: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        ids = range(model.vocab_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.id_of = {self.pieces[i]: i for i in plain}
        self.score = {self.pieces[i]: model.get_score(i) for i in plain}
        self.byte_id = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.raw = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.encode() for i, p in enumerate(self.pieces)]
        self.longest = max(map(len, self.id_of))
        self.starts = {p[:i] for p in self.id_of for i in range(1, len(p))}
        order = {x: i for i, x in enumerate(sorted(set(self.score.values()), reverse=True))}
        #: When a piece is formed while encoding; single characters are there from the start.
        self.turn = {p: order[x] for p, x in self.score.items() if len(p) > 1}
        self.halves: dict[str, list[str]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.endings = ahocorasick.Automaton()
        for piece in self.id_of:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        self.forget()
        if any(SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1 for p in self.id_of):
            raise ValueError("units need a model whose pieces have spaces in front only and line feeds alone")

    def forget(self) -> None:
        """Drops the compiled states, between units, to bound memory."""
        self.states: dict[tuple, State] = {}
        self.start = State(self)

    def merge(self, text: str, until: int = 1) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, the leftmost of equals."""
        parts = list(text)
        while len(parts) > until:
            scores = [(self.score[u], -i) for i in range(len(parts) - 1) if (u := parts[i] + parts[i + 1]) in self.score]
            if not scores:
                break
            i = -max(scores)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def half(self, piece: str, side: int) -> str:
        """What a piece was joined from: left (0) or right (-1)."""
        if (found := self.halves.get(piece)) is None:
            found = self.halves[piece] = self.merge(piece, 2)
        return found[side]

    def compatible(self, before: str | None, piece: str) -> bool:
        """Whether two neighbours stay apart.

        Steps back through the unions that formed them, the latest first. Had
        the parts then at the border had a union due earlier, it would have
        been made.
        """
        if before is None:
            return True
        if (known := self.apart.get((before, piece))) is None:
            turn, left, right, due = self.turn, before, piece, len(self.turn)
            while (known := turn.get(left + right, due) >= due) and (len(left) > 1 or len(right) > 1):
                if turn.get(left, -1) > turn.get(right, -1):
                    due, left = turn[left], self.half(left, -1)
                else:
                    due, right = turn[right] + 1, self.half(right, 0)
            if len(self.apart) > PAIRS:
                self.apart.clear()
            self.apart[before, piece] = known
        return known

    def last_pieces(self, text: str, before: str | None) -> list[str]:
        """The last piece of every prefix of a text that follows on the piece ``before``.

        A character outside the vocabulary is a piece of its own.
        """
        last, apart = list(text), self.apart
        settled = -1
        for end, piece in self.endings.iter(text):
            if end > settled:
                start = end - len(piece)
                left = last[start] if start >= 0 else before
                if (known := apart.get((left, piece))) is None:
                    known = self.compatible(left, piece)
                if known:
                    last[end], settled = piece, end
        return last

    def ids(self, piece: str) -> list[int]:
        """A piece's id; for a character outside the vocabulary, those of its bytes."""
        known = self.id_of.get(piece)
        return [self.byte_id[b] for b in piece.encode()] if known is None else [known]


def marked(text: str) -> str:
    """A text as the model sees it: spaces marked, and one more in front."""
    return (SPACE + text.replace(" ", SPACE)) if text else ""


class State(dict):
    """A state of the transducer: character -> (next state, piece that ends there, tokens added).

    ``text`` is the longest end of what has been read with which an entry can
    begin. For every boundary in it, ``lasts`` holds the last piece before it
    and ``counts`` the tokens up to it, less those up to the end. A later piece
    can take back earlier tokens, so a transition may add none or fewer.
    """

    __slots__ = ("counts", "lasts", "model", "text")

    def __init__(self, model: PieceModel, text: str = "", lasts: tuple = (None,), counts: tuple = (0,)):
        self.model, self.text, self.lasts, self.counts = model, text, lasts, counts

    def __missing__(self, char: str) -> tuple[State, str, int]:
        model, text, last = self.model, self.text + char, len(self.text)
        for i in range(last, -1, -1):
            piece = text[i:]
            if (i == last or piece in model.id_of) and model.compatible(self.lasts[i], piece):
                break
        added = self.counts[i] + len(model.ids(piece))
        cut = next((k for k in range(len(text)) if text[k:] in model.starts), len(text))
        key = text[cut:], (*self.lasts, piece)[cut:], tuple(c - added for c in (*self.counts, added)[cut:])
        if (state := model.states.get(key)) is None:
            state = model.states[key] = State(model, *key)
        self[char] = found = state, piece, added
        return found


def encode_stream(model: PieceModel, text: str) -> Iterator[str]:
    """Pieces of one unit, read in windows of a few times the longest piece.

    Within a window, the last piece before each position is found from left to
    right. The paths from all positions at which a later piece may still start
    are then traced back; what lies before the boundary they share is final, and
    the next window begins there.
    """
    at, before, size = 0, None, 8 * model.longest
    while at < len(text):
        back = model.last_pieces(text[at : at + size], before)
        end = len(back)
        if at + size < len(text):
            ends = set(range(end - model.longest + 1, end + 1))
            while len(ends) > 1:
                ends.remove(top := max(ends))
                ends.add(top - len(back[top - 1]))
            end = ends.pop()
            if not end:
                size *= 2
                continue
        found, left = [], end
        while left > 0:
            found.append(back[left - 1])
            left -= len(found[-1])
        yield from reversed(found)
        at, before, size = at + end, found[0], 8 * model.longest


class Recent(dict):
    """What was worked out for the keys used lately, ``size`` to twice that many.

    When full, all becomes old; an old entry that is used again is new again,
    and the others go the next time.
    """

    def __init__(self, size: int = CACHED):
        self.size, self.old = size, {}

    def __missing__(self, key: str) -> object:
        found = self.old.get(key)
        if found is None:
            found = self.work_out(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[key] = found
        return found


class Encoder(Recent):
    """Ids of a unit as packed 32-bit numbers, checked by decoding them when they are worked out."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model, self.packed = model, {p: struct.pack("=i", i) for p, i in model.id_of.items()}

    def pack(self, pieces: Iterable[str]) -> bytes:
        return b"".join([self.packed.get(p) or struct.pack(f"={len(ids := self.model.ids(p))}i", *ids) for p in pieces])

    def work_out(self, unit: str) -> bytes:
        spaces, word = leading_spaces(self.model, unit)
        packed = self.pack([*spaces, *encode_stream(self.model, word)])
        if spelled(self.model, struct.unpack(f"={len(packed) // 4}i", packed)) != unit:
            raise ValueError(f"the ids of {unit!r} don't give it back")
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, UNITS.findall(marked(text)))), np.int32)


class Counter(Recent):
    """Number of tokens of a unit."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def work_out(self, unit: str) -> int:
        if len(self.model.states) > STATES:
            self.model.forget()
        spaces, word = leading_spaces(self.model, unit)
        state, n = self.model.start, len(spaces)
        for char in word:
            state, _, added = state[char]
            n += added
        return n

    def count(self, units: Iterable[str]) -> int:
        return sum(map(self.__getitem__, units))


def leading_spaces(model: PieceModel, unit: str) -> tuple[list[str], str]:
    """Splits the pieces made of spaces alone off a unit with more than one in front.

    Unions of spaces all score alike and lowest, so they come last, when the
    word has taken the one space that it joins with, if any.
    """
    word = unit.lstrip(SPACE)
    spaces = len(unit) - len(word)
    if spaces < 2:
        return [], unit
    if word and next(encode_stream(model, SPACE + word)) != SPACE:
        spaces, word = spaces - 1, SPACE + word
    step = 2 * model.longest
    return [p for i in range(0, spaces, step) for p in model.merge(SPACE * min(step, spaces - i))], word


def spelled(model: PieceModel, ids: Iterable[int]) -> str:
    """The text of some ids as the model sees it."""
    text = "".join(map(model.pieces.__getitem__, ids))
    if "<0x" in text:
        text = b"".join(map(model.raw.__getitem__, ids)).decode(errors="replace")
    return text


def decode(model: PieceModel, ids: Iterable[int]) -> str:
    """The text of some ids; the space that encoding puts in front goes."""
    return spelled(model, ids).replace(SPACE, " ")[1:]
