"""Pieces and scores of an existing subword vocabulary."""

from __future__ import annotations

import os
from dataclasses import dataclass

MARK = "▁"  # stands for the space before a word
DEFAULT_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    scores: dict[str, float]  # pieces that may stand in a text
    bytes: bool  # whether characters without a piece are written as bytes

    @property
    def unknown(self) -> float:
        """Score of a character without a piece: the usual penalty below the lowest score."""
        return min(self.scores.values(), default=0.0) - 10.0


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Vocabulary of a ``.model`` file, by default the one in the folder ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    pieces = range(model.get_piece_size())
    plain = [i for i in pieces if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, pieces)))
