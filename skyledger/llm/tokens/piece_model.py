"""SentencePiece model data: normaliser settings, vocabulary pieces and byte fallback ids."""

from dataclasses import dataclass
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2 as proto

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. ``texts`` (space marks replaced by spaces) and ``costs`` hold the normal pieces, keyed by id.

    A cost is the negated merge score if ``is_bpe`` is set, otherwise the negative log probability.
    ``character_map`` is the precompiled map from the model file, or empty if no characters are rewritten.
    """

    texts: dict[int, str]
    costs: dict[int, float]
    byte_ids: tuple[int, ...]
    is_bpe: bool
    adds_leading_space: bool = True
    squeezes_spaces: bool = False
    character_map: bytes = b""

    @property
    def n_ids(self) -> int:
        return max(*self.texts, *self.byte_ids) + 1


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE or unigram model with byte fallback. User-defined pieces and denormalisers are not supported."""
    model = proto.ModelProto.FromString(Path(path).read_bytes())
    piece_types = proto.ModelProto.SentencePiece
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    character_map = normaliser.precompiled_charsmap
    replacements = character_map[4 + int.from_bytes(character_map[:4], "little") :]
    checks = {
        "is neither BPE nor unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "has no byte fallback": not trainer.byte_fallback,
        "has a cut-off character map": character_map
        and not replacements.endswith(b"\0"),
        "has a denormaliser": model.denormalizer_spec.precompiled_charsmap,
        "does not mark leading spaces": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    if reasons := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"the model in {path} {' and '.join(reasons)}")
    normal_pieces = {
        piece_id: piece
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.NORMAL
    }
    byte_ids = {
        piece.piece: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.BYTE
    }
    return PieceModel(
        texts={
            piece_id: piece.piece.replace(SPACE_MARK, " ")
            for piece_id, piece in normal_pieces.items()
        },
        costs={piece_id: -piece.score for piece_id, piece in normal_pieces.items()},
        byte_ids=tuple(byte_ids[f"<0x{byte:02X}>"] for byte in range(256)),
        is_bpe=trainer.model_type == trainer.BPE,
        adds_leading_space=normaliser.add_dummy_prefix,
        squeezes_spaces=normaliser.remove_extra_whitespaces,
        character_map=character_map,
    )
