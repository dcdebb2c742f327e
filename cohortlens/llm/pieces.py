"""The merge rules of a SentencePiece BPE model, as the token counter and the encoder need them.

Merging starts from single characters and always joins the adjacent pair whose
joint piece ranks best, leftmost first. A sequence of pieces is what merging
yields exactly when each adjacent pair of it survives merging on its own, which
``survives`` tests.
"""

from __future__ import annotations

import os
from functools import lru_cache

import sentencepiece

SPACE = "▁"


def read_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file's bytes; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Pieces:
    """Pieces by text, and the tests for which of them may stand side by side."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        plain = [i for i in range(size)
                 if not (self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i))]
        self.ids = {self.processor.id_to_piece(i): i for i in plain}
        self.rank = {piece: -self.processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in self.joined):
            raise ValueError("pieces of this model cross word starts")
        if self.processor.normalize("ﬁ  Å ") != f"{SPACE}ﬁ{SPACE * 2}Å{SPACE}":
            raise ValueError("this model rewrites texts before it splits them")
        # Answers are kept up to this many, then asked anew.
        self.remembered = 500_000
        self._fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """``text`` merged step by step; for short texts."""
        parts, rank, never = list(text), self.rank.get, float("inf")
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def survives(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``; an empty ``left`` is a start of text."""
        if left and (left[-1], right[0]) not in self.joined:
            left = ""
        return self.merge(left + right) == [left, right][not left:]

    def fits(self, left: str, right: str) -> bool:
        """``survives``, with answers kept."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= self.remembered:
                self._fits.clear()
            known = self._fits[left, right] = self.survives(left, right)
        return known


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """Built once per Python process and model."""
    return Pieces(model)
