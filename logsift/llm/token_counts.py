"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character, and dynamic
programming keeps only the best score and its number of pieces. Of equally good paths to a
character, the one whose last piece starts first is taken, which is the tokenizer's own rule.
A character that no piece covers costs the lowest score less ten; it counts as its UTF-8 bytes
if the vocabulary has byte pieces, and else as one unknown token for each run of such characters.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.tables import blocks

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
_BYTE_PIECE = re.compile(r"<0x[0-9A-F]{2}>")


def model_vocabulary(name: str, folder: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model in ``folder`` (by default the one TOKENIZER_DIR names).

    Control and unknown pieces are left out: their strings in a text are ordinary text.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = (k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k)))
    return tuple((model.id_to_piece(k), model.get_score(k)) for k in ids)


class PieceCounter(dict):
    """Token counts of words (a blank and what follows it), remembered for the first ``capacity`` words."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...], capacity: int = 1_000_000):
        import ahocorasick

        super().__init__()
        self.capacity, self.automaton = capacity, ahocorasick.Automaton()
        pieces = [(piece, score) for piece, score in vocabulary if not _BYTE_PIECE.fullmatch(piece)]
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.bytes_known = len(vocabulary) - len(pieces) == 256
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.longest = max((len(piece) for piece, _ in pieces), default=1)
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        #: Then no path crosses a line end, and the parts beside it count by themselves.
        self.cut_lines = self.bytes_known and not any("\n" in piece for piece, _ in pieces)

    def __missing__(self, word: str) -> int:
        count = self.count_pieces(BLANK + word)
        if len(self) < self.capacity and len(word) <= 64:
            self[word] = count
        return count

    def count_pieces(self, text: str) -> int:
        if self.cut_lines and "\n" in text:
            first, *rest = text.split("\n")
            return self.best_path(first)[1] + sum(1 + self.best_path(line)[1] for line in rest)
        return self.best_path(text)[1]

    def best_path(self, text: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation.

        Only as many characters are remembered as the longest piece has, so memory doesn't grow with the text.
        """
        size = len(text)
        room = min(size, self.longest) + 1
        scores, counts, unknown = [0.0] * room, [0] * room, False
        matches = self.automaton.iter(text)
        last, piece = next(matches, (size, None))
        for end in range(1, size + 1):
            best, count, covered = None, 0, True
            while last == end - 1:  # longest first
                length, score = piece
                total = scores[(end - length) % room] + score
                if best is None or total > best:
                    best, count = total, counts[(end - length) % room] + 1
                last, piece = next(matches, (size, None))
            if text[end - 1] not in self.single:
                total = scores[(end - 1) % room] + self.unknown
                if best is None or total > best:
                    more = len(text[end - 1].encode()) if self.bytes_known else not unknown
                    best, count, covered = total, counts[(end - 1) % room] + more, False
            scores[end % room], counts[end % room], unknown = best, count, not covered
        return scores[size % room], counts[size % room]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, with a blank before it unless it has one; 0 for null and empty."""
        if not text:
            return 0
        return sum(map(self.__getitem__, (text[1:] if text[0] == " " else text).split(" ")))


@functools.lru_cache(maxsize=2)
def piece_counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """The counter of this process: a Python worker keeps it from task to task."""
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; repeated rows are counted each by itself."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in blocks(batches):
            counts = [counter.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_tokens long")
