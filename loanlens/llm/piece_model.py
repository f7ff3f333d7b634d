"""A SentencePiece vocabulary as a table of pieces, with executor-side helpers for pre-tokenisation and decoding.

A unigram model encodes a text as the highest-scoring path of pieces. Byte-pair encoding (BPE) instead produces the
unique path on which no two adjacent pieces would have merged across their boundary before both were complete. To check
this, each piece records the split position of its final merge (``joint``) and the rank at which each of its prefixes
(``heads``) and suffixes (``tails``) was merged into a longer part.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loanlens.llm.piece_borders import best_borders, merged_borders
from loanlens.llm.texts import Words, get_bytes_and_offsets

SPACE_MARK = "▁"
MAX_WORD_BYTES = 1024
TEXTS_PER_BATCH = 256
UNKNOWN_PENALTY = 10
NO_MERGE_RANK = 2**31 - 1


@dataclass(frozen=True)
class WordCutter:
    """Pre-tokeniser that splits texts between bytes that no piece can span, so words can be encoded independently.

    A run with no such split point is split about every ``MAX_WORD_BYTES``, at piece boundaries found by ``borders``.
    """

    can_cut: np.ndarray
    borders: Callable[[str], np.ndarray]

    @classmethod
    def of(cls, pieces: pa.Table) -> "WordCutter":
        """Build a pre-tokeniser from a ``piece_table``."""
        texts, ranks, gains = (
            pieces[name].to_pylist() for name in ("piece", "rank", "gain")
        )
        can_cut = np.tile(np.arange(256) >> 6 != 2, 256)
        can_cut[
            [
                left << 8 | right
                for text in texts
                for left, right in pairwise(text.encode())
            ]
        ] = False
        if None in ranks:
            return cls(
                can_cut,
                partial(best_borders, dict(zip(texts, gains)), max(map(len, texts))),
            )
        return cls(can_cut, partial(merged_borders, dict(zip(texts, ranks))))

    def _cuts_within(self, run: np.ndarray) -> np.ndarray:
        boundaries = np.flatnonzero(run >> 6 != 2)[self.borders(run.tobytes().decode())]
        return boundaries[np.diff(boundaries // MAX_WORD_BYTES, prepend=0) > 0]

    def words(self, texts: pa.StringArray) -> Words:
        """Split each text into words, after prepending the space that the model adds to non-empty texts."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, offsets = get_bytes_and_offsets(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self.can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        for i in np.flatnonzero(np.diff(splits) > MAX_WORD_BYTES):
            is_split[splits[i] + self._cuts_within(data[splits[i] : splits[i + 1]])] = (
                True
            )
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.string(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return Words.of(words, np.searchsorted(splits, offsets))


@dataclass(frozen=True)
class Decoder:
    """Decodes token ids to text. ``surfaces`` maps each id to its bytes."""

    surfaces: pa.BinaryArray
    first_byte_id: int
    unknown_id: int

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        texts = []
        sizes = np.diff(get_bytes_and_offsets(self.surfaces)[1])
        space_ids = (self.unknown_id, self.first_byte_id + ord(" "))
        for batch in (
            id_lists[start : start + TEXTS_PER_BATCH]
            for start in range(0, len(id_lists), TEXTS_PER_BATCH)
        ):
            token_ids = batch.flatten().fill_null(self.unknown_id).to_numpy()
            token_ids = np.where(
                (token_ids >= 0) & (token_ids < len(sizes)), token_ids, self.unknown_id
            )
            data, offsets = get_bytes_and_offsets(self.surfaces.take(token_ids))
            for start, stop in pairwise(
                [0, *np.cumsum(batch.value_lengths().fill_null(0)).tolist()]
            ):
                content = data[offsets[start] : offsets[stop]].tobytes()
                first_id = next(
                    (token_id for token_id in token_ids[start:stop] if sizes[token_id]),
                    None,
                )
                texts.append(
                    (
                        content if first_id in space_ids else content.removeprefix(b" ")
                    ).decode(errors="replace")
                )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


@dataclass(frozen=True)
class PieceModel:
    """A loaded model. ``pieces`` is the ``piece_table``, and ``characters`` maps single-character pieces to ids."""

    pieces: pa.Table
    characters: dict[str, int]
    cutter: WordCutter
    decoder: Decoder


def _merge_history(piece: str, ranks: dict[str, int]) -> dict | None:
    """Replay BPE merges on a piece's characters and return its merge metadata, or None if the piece is unreachable."""
    parts, split_pos = list(piece), 0
    heads = [-1] * (len(piece) - 1) + [NO_MERGE_RANK]
    tails = [-1] * (len(piece) - 1) + [NO_MERGE_RANK]
    while len(parts) > 1:
        rank, i = min(
            (ranks.get(left + right, NO_MERGE_RANK), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == NO_MERGE_RANK:
            return None
        if i == 0:
            heads[len(parts[0]) - 1] = rank
        if i == len(parts) - 2:
            tails[len(parts[-1]) - 1] = rank
        split_pos = len(parts[i])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return {"rank": ranks[piece], "joint": split_pos, "heads": heads, "tails": tails}


def piece_table(ids: dict[str, int], scores: dict[str, float]) -> pa.Table:
    """Build a table of the reachable multi-character pieces, each with its score ``gain`` over its characters.

    If all scores are integers, they are interpreted as a BPE merge order instead.
    """
    multi_char = [piece for piece in ids if len(piece) > 1]
    if all(score.is_integer() for score in scores.values()):
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        attrs = {piece: _merge_history(piece, ranks) for piece in multi_char}
    else:
        unk_score = min(scores.values()) - UNKNOWN_PENALTY
        attrs = {
            piece: {
                "gain": scores[piece] - sum(scores.get(c, unk_score) for c in piece)
            }
            for piece in multi_char
        }
    rows = [
        {"piece": piece, "id": ids[piece], "gain": 0.0} | fields
        for piece, fields in attrs.items()
        if fields
    ]
    int_type = pa.int32()
    int_list_type = pa.list_(pa.int32())
    types = {
        "piece": pa.string(),
        "id": int_type,
        "gain": pa.float64(),
        "rank": int_type,
        "joint": int_type,
    }
    return pa.Table.from_pylist(
        rows, pa.schema(types | {"heads": int_list_type, "tails": int_list_type})
    )


@cache
def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. The model must use byte fallback, add a leading space and not normalise text."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    vocab = {
        model.id_to_piece(i).replace(SPACE_MARK, " "): i
        for i in ids
        if not any(fn(i) for fn in special_checks)
    }
    first_byte_id = model.piece_to_id("<0x00>")
    probe = "ﬁ  A\t "
    if model.normalize(probe).replace(
        SPACE_MARK, " "
    ) != f" {probe}" or not model.is_byte(first_byte_id):
        raise ValueError(
            f"{path} is not a model with byte fallback and without normalisation"
        )

    surfaces = [b""] * len(ids)
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    surfaces[first_byte_id : first_byte_id + 256] = (
        bytes([byte]) for byte in range(256)
    )
    for piece, i in vocab.items():
        surfaces[i] = piece.encode()
    pieces = piece_table(
        vocab, {piece: model.get_score(i) for piece, i in vocab.items()}
    )
    decoder = Decoder(pa.array(surfaces, pa.binary()), first_byte_id, model.unk_id())
    characters = {piece: i for piece, i in vocab.items() if len(piece) == 1}
    return PieceModel(pieces, characters, WordCutter.of(pieces), decoder)
