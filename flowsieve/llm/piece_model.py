"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any

from flowsieve.arguments import InputError

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# A merge's priority is -(rank * RANK_STEP + position): lowest rank first, with ties broken by leftmost position.
RANK_STEP = 1 << 32


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary. Pieces use plain spaces instead of the space marker.

    ``serialized`` is the original model file. ``verbatim`` is a variant without normalisation or byte fallback,
    whose pieces reproduce the input character for character.
    """

    serialized: bytes
    verbatim: bytes
    is_bpe: bool
    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    unknown_id: int
    first_byte_id: int | None
    adds_space: bool
    rewrites_text: bool

    def spell(self, character: str) -> list[int]:
        """Encode a single character as its piece id, falling back to byte ids and then to the unknown id."""
        if character in self.ids or self.first_byte_id is None:
            return [self.ids.get(character, self.unknown_id)]
        return [self.first_byte_id + byte for byte in character.encode()]

    def gains(self) -> dict[str, float]:
        """Return each piece's log probability minus the summed log probabilities of its characters."""
        unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        return {
            piece: score
            - sum(self.scores.get(character, unknown_score) for character in piece)
            for piece, score in self.scores.items()
        }

    def merge_priorities(self) -> dict[str, list[int]]:
        """Map each piece reachable by BPE to the priorities of the merges that build it at the start of a word."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        ranks = {piece: rank_by_score[score] for piece, score in self.scores.items()}
        merges = {piece: _merges(piece, ranks) for piece in ranks}
        return {
            piece: priorities
            for piece, priorities in merges.items()
            if len(priorities) == len(piece) - 1
        }


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file from the driver's local file system."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    serialized = Path(path).read_bytes()
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
    ):
        raise InputError(
            f"{path} must be a unigram or BPE model with spaces at the start of words"
        )
    texts = [entry.piece.replace(SPACE_MARK, " ") for entry in model.pieces]
    ids = {
        texts[piece_id]: piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == types.NORMAL
    }
    first_id_by_type = {
        entry.type: piece_id
        for piece_id, entry in reversed(list(enumerate(model.pieces)))
    }
    if types.USER_DEFINED in first_id_by_type or types.UNUSED in first_id_by_type:
        raise InputError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    special_surfaces = {types.CONTROL: b"", types.UNKNOWN: trainer.unk_surface.encode()}
    return PieceModel(
        serialized=serialized,
        verbatim=_build_verbatim_model(ModelProto.FromString(serialized)),
        is_bpe=trainer.model_type == trainer.BPE,
        ids=ids,
        scores={piece: model.pieces[piece_id].score for piece, piece_id in ids.items()},
        surfaces=[
            (
                bytes.fromhex(text[3:5])
                if entry.type == types.BYTE
                else special_surfaces.get(entry.type, text.encode())
            )
            for entry, text in zip(model.pieces, texts)
        ],
        unknown_id=first_id_by_type[types.UNKNOWN],
        first_byte_id=first_id_by_type.get(types.BYTE),
        adds_space=normalizer.add_dummy_prefix,
        rewrites_text=bool(normalizer.precompiled_charsmap)
        or normalizer.remove_extra_whitespaces,
    )


def _build_verbatim_model(model: Any) -> bytes:
    """Disable normalisation and byte fallback on a parsed model in place, and serialize it."""
    model.ClearField("normalizer_spec")
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.remove_extra_whitespaces
    ) = False
    model.trainer_spec.byte_fallback = False
    for entry in model.pieces:
        if entry.type == entry.BYTE:
            entry.type = entry.CONTROL
    return model.SerializeToString()


def _merges(piece: str, ranks: Mapping[str, int]) -> list[int]:
    boundaries = list(range(len(piece) + 1))
    priorities = []
    while candidates := [
        (ranks[piece[start:stop]] * RANK_STEP + start, middle)
        for (start, middle), (_, stop) in pairwise(pairwise(boundaries))
        if piece[start:stop] in ranks
    ]:
        sort_key, middle = min(candidates)
        boundaries.remove(middle)
        priorities.append(-sort_key)
    return priorities
