"""Exact merge-type (BPE) SentencePiece encoding by backtracking, and decoding.

Merging pairs one by one gives a token sequence in which every two neighbours
are compatible: merged again from their characters, they come out as the same
two tokens.  There is only one such sequence.  The encoder finds it directly:
it takes the longest piece at each position (an Aho-Corasick automaton lists
them), keeps it if it is compatible with the piece before, tries shorter
pieces otherwise, and steps back when none fits, marking the position as
failed so that it is not tried again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from farebox.llm.corpus import release_memory, text_steps

SPACE = "▁"
NEVER = float("inf")
# Stands for no piece; models have it as the id of unknown characters.
NONE = 0
# Encoded words that a worker keeps, twice over, and the longest word that is kept.
KEPT_WORDS, KEPT_CHARS = 50_000, 40
# Answers about neighbouring pieces that a worker keeps.
KEPT_PAIRS = 1_000_000


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does with a BPE model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, ids = self.library, range(len(self.library))
        if (any(lib.is_unused(i) for i in ids) or not any(lib.is_byte(i) for i in ids)
                or lib.unk_id() != NONE):
            raise ValueError("only models with byte fallback and no unused pieces are supported")
        self.bytes = {int(lib.id_to_piece(i)[1:-1], 16): i for i in ids if lib.is_byte(i)}
        self.pieces = {lib.id_to_piece(i): i for i in ids
                       if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        if not {c for p in self.pieces for c in p} <= self.pieces.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.rank = {p: (-lib.get_score(i)) for p, i in self.pieces.items()}
        # Words can be encoded one by one unless a piece reaches across a space.
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.automaton = ahocorasick.Automaton()
        for p, i in self.pieces.items():
            self.automaton.add_word(p, (len(p) - 1, i))
        self.automaton.make_automaton()
        # Of each piece: its characters, its length, and the longest piece that
        # it starts with, itself excluded (NONE where there is none).
        self.text = [p if p in self.pieces else "" for p in map(lib.id_to_piece, ids)]
        self.size = [len(p) for p in self.text]
        self.shorter = [next((self.pieces[p[:n]] for n in range(len(p) - 1, 0, -1)
                              if p[:n] in self.pieces), NONE) for p in self.text]
        self.fits: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_before: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best rank first, then leftmost."""
        rank, parts = self.rank, list(text)
        ranks = [rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank.get(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank.get(parts[at] + parts[at + 1], NEVER)
        return parts

    def compatible(self, before: int, piece: int) -> bool:
        """Whether two neighbours survive being merged again (``before`` may be NONE)."""
        if len(self.fits) >= KEPT_PAIRS:
            self.fits.clear()
        parts = [self.text[before], self.text[piece]]
        fits = self.merge("".join(parts)) == [p for p in parts if p]
        self.fits[before << 32 | piece] = fits
        return fits

    def split(self, text: str) -> list[int]:
        """Ids of the pieces of ``text``; a character outside the vocabulary gives ``~ord``."""
        fits, shorter, size = self.fits, self.shorter, self.size
        longest = [NONE] * (len(text) + 1)
        for end, (reach, piece) in self.automaton.iter(text):
            longest[end - reach] = piece  # of one start, longer pieces come later
        failed = bytearray(len(text) + 1)
        found: list[int] = []
        at, before, piece = 0, NONE, longest[0]
        while at < len(text):
            while piece:
                if not failed[at + size[piece]]:
                    fit = fits.get(before << 32 | piece)
                    if fit or fit is None and self.compatible(before, piece):
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                before = piece
                at += size[piece]
            elif not longest[at]:
                found.append(~ord(text[at]))
                before = NONE
                at += 1
            else:
                failed[at] = 1
                last = found.pop()
                at -= size[last]
                before = found[-1] if found and found[-1] > 0 else NONE
                piece = shorter[last]
                continue
            piece = longest[at]
        return found

    def encode_word(self, word: str) -> tuple[int, ...]:
        ids = self.known_before.get(word)
        if ids is None:
            ids = self.split(word)
            if min(ids) < 0:
                ids = [i for piece in ids for i in (
                    [piece] if piece > 0 else [self.bytes[b] for b in chr(~piece).encode()])]
            ids = tuple(ids)
        if len(word) <= KEPT_CHARS:
            if len(self.known) >= KEPT_WORDS:
                self.known, self.known_before = {}, self.known
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(
            [self.known.get(w) or self.encode_word(w)
             for w in self.words.findall(self.library.normalize(text))]))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


# A worker serves many tasks, so it keeps its encoder and the words known to it.
_encoder = lru_cache(maxsize=1)(PieceEncoder)


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for step in text_steps(batches):
        ids = [encoder.encode(t or "") for t in step.column("text").to_pylist()]
        yield pa.record_batch({"doc_id": step.column("doc_id"),
                               "ids": pa.array(ids, pa.list_(pa.int32())),
                               "decoded": pa.array([encoder.decode(i) if i else "" for i in ids],
                                                   pa.string())})
    release_memory()


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text, ...), and the ids decoded again.

    Returns doc_id, ids and decoded, one row for each input row.  No begin or
    end ids are added.  A null text counts as empty and has no ids; any other
    columns are ignored.  ``model_file`` is read once, where the job is
    started, and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, model=model), f"doc_id {kind}, ids array<int>, decoded string")
