"""Random segmentations of texts into the pieces of a SentencePiece model.

All ways to write a word with the model's pieces form a lattice.  A forward
pass sums the weights of all ways up to each character; a backward pass draws
one way, piece by piece, in proportion to its weight.  The draws are hashes of
the row's key and the character's place, so a row always gets the same pieces.
Words are handled together, as arrays, and each distinct word's lattice is
built once for a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.word_hashing import batches_by_size, mix

BLANK = 0x2581  # stands for a space inside pieces
LITERAL_BLANK = 0x110000  # the same character in a text, which no piece has
LONGEST_PIECE = 16
#: Longer words are sampled one by one.
LONGEST_WORD = 32
_BLOCK = 1 << 16
#: A piece weighs (1 + its rank) to this power, scaled by its length so that sums stay in range.
RANK_POWER = -1.0
LENGTH_SCALE = 100.0
BYTES_WEIGHT = 1e-9
BUCKET_BITS = 20
_STEP = 0x9E3779B97F4A7C15


class Pieces(NamedTuple):
    """Pieces by the hash of their characters, byte pieces, and what each id decodes to.

    Hashes are sorted.  ``first`` says where those with the same leading bits
    begin (-1: none); no more than ``deepest`` share them.
    """

    hashes: np.ndarray
    first: np.ndarray
    deepest: int
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    texts: list[bytes]


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """``(rows, width + 1)``: hash state before each character."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    scattered = mix(codes.astype(np.uint64) + np.uint64(1))
    for k in range(codes.shape[1]):
        out[:, k + 1] = out[:, k] * np.uint64(_STEP) + scattered[:, k]
    return out


_powers = [np.uint64(pow(_STEP, k, 2**64)) for k in range(LONGEST_PIECE + 1)]


@cache
def load_pieces(model_path: str) -> Pieces:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    hashes, ids, weights, byte_ids, texts = [], [], [], np.zeros(256, np.int64), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
            continue
        normal = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        texts.append(piece.replace(chr(BLANK), " ").encode() if normal else b"")
        if normal and len(piece) <= LONGEST_PIECE:
            codes = np.array([[ord(c) for c in piece]])
            hashes.append(_prefix_hashes(codes)[0, -1])
            ids.append(i)
            weights.append((1.0 + min(-model.get_score(i), i)) ** RANK_POWER * LENGTH_SCALE ** len(piece))
    order = np.argsort(np.array(hashes))
    ordered = np.array(hashes)[order]
    buckets, begins, sizes = np.unique(_bucket(ordered), return_index=True, return_counts=True)
    first = np.full(1 << BUCKET_BITS, -1, np.int32)
    first[buckets] = begins
    deepest = int(sizes.max())
    return Pieces(ordered, first, deepest, np.array(ids)[order], np.array(weights)[order], byte_ids, texts)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BUCKET_BITS)


def _find(hashes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are pieces, and where these stand among all pieces."""
    at = pieces.first[_bucket(hashes)]
    which = np.flatnonzero(at >= 0)
    at, wanted = at[which], hashes[which]
    for _ in range(pieces.deepest - 1):
        at += (pieces.hashes[at] < wanted) & (at < len(pieces.ids) - 1)
    known = pieces.hashes[at] == wanted
    return which[known], at[known]


def _lattice(codes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Forward pass over words of one length.

    ``ids[w, e, n]`` is the piece of ``n + 1`` characters that ends before
    character ``e`` (-1: none, -2: written in bytes), ``upto[w, e, n]`` the
    share of the ways to ``e`` whose last piece has at most ``n + 1`` characters.
    """
    words, length = codes.shape
    widest = min(length, LONGEST_PIECE)
    state = np.ascontiguousarray(_prefix_hashes(codes).T)
    ids = np.full((length + 1, widest, words), -1, np.int32)
    ways = np.zeros((length + 1, widest, words))
    total = np.zeros((length + 1, words))
    total[0] = 1
    seen = 1
    for end in range(1, length + 1):
        ids[end, 0] = -2
        ways[end, 0] = total[end - 1] * BYTES_WEIGHT
        for n in range(1, min(end, widest) + 1):
            own = state[end] - state[end - n] * _powers[n]
            word, at = _find(own, pieces)
            if len(word):
                seen = max(seen, n)
                ids[end, n - 1, word] = pieces.ids[at]
                ways[end, n - 1, word] = total[end - n, word] * pieces.weights[at]
        total[end] = ways[end].sum(axis=0)
        ways[end] /= total[end]
        # Only ratios within a piece's reach matter, and this keeps long words in range.
        total[max(end - widest, 0) : end + 1] /= total[end].copy()
    upto = np.cumsum(ways[:, :seen], axis=1, dtype=np.float32)
    return ids[:, :seen].transpose(2, 0, 1).copy(), upto.transpose(2, 0, 1).copy()


def _sample_long(codes: np.ndarray, draws: np.ndarray, pieces: Pieces) -> np.ndarray:
    """One random way through a long run's lattice: at each piece's first character its id, else -1.

    Only pieces that occur are stored, by the character before which they end.
    ``draws[e]`` in [0, 1) picks the piece that ends before character ``e``.
    """
    length = len(codes)
    scattered = mix(codes.astype(np.uint64) + np.uint64(1))
    own = np.zeros(length + 1, np.uint64)
    ends, sizes, ids, weights = [], [], [], []
    for n in range(1, min(length, LONGEST_PIECE) + 1):
        own = own[1:] + scattered[: length - n + 1] * _powers[n - 1]
        which, at = _find(own, pieces)
        if n == 1:
            spelled = np.setdiff1d(np.arange(length), which)
            ends.append(spelled + 1)
            sizes.append(np.ones(len(spelled), np.int64))
            ids.append(np.full(len(spelled), -2))
            weights.append(np.full(len(spelled), BYTES_WEIGHT))
        ends.append(which + n)
        sizes.append(np.full(len(which), n))
        ids.append(pieces.ids[at])
        weights.append(pieces.weights[at])
    order = np.argsort(np.concatenate(ends), kind="stable")
    size, weight, piece = (np.concatenate(a)[order] for a in (sizes, weights, ids))
    first = np.searchsorted(np.concatenate(ends)[order], np.arange(length + 2))

    upto = np.zeros(len(size))
    recent = [1.0]  # ways up to each of the last characters
    for start in range(1, length + 1, _BLOCK):
        bounds = first[start : start + _BLOCK + 1].tolist()
        low = bounds[0]
        own_size, own_weight = size[low : bounds[-1]].tolist(), weight[low : bounds[-1]].tolist()
        sums = []
        for a, b in pairwise(bounds):
            total = 0.0
            for i in range(a - low, b - low):
                total += recent[-own_size[i]] * own_weight[i]
                sums.append(total)
            recent.append(total)
            if not 1e-100 < total < 1e100:
                recent = [r / total for r in recent[-LONGEST_PIECE:]]
        upto[low : bounds[-1]] = sums
        recent = recent[-LONGEST_PIECE:]

    chosen = np.full(length, -1, np.int32)
    end = length
    while end:
        a, b = first[end], first[end + 1]
        i = min(a + int(np.searchsorted(upto[a:b], draws[end] * upto[b - 1], side="right")), b - 1)
        end -= int(size[i])
        chosen[end] = piece[i]
    return chosen


def sample_pieces(texts: list[str | None], keys: np.ndarray, pieces: Pieces, seed: int = 0) -> list[np.ndarray]:
    """Ids of one random segmentation of each text, fixed by the row's key and ``seed``."""
    marked = [" " + (t or "") for t in texts]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.int64)
    codes = np.where(codes == BLANK, LITERAL_BLANK, np.where(codes == 32, BLANK, codes))
    row_starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(marked)), lengths)

    # Words begin at blanks that follow another character.
    begins = np.zeros(len(codes), bool)
    begins[1:] = (codes[1:] == BLANK) & (codes[:-1] != BLANK)
    begins[row_starts] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(codes)))

    chosen = np.full(len(codes), -1, np.int32)
    row_seed = mix(mix(keys.astype(np.uint64) + np.uint64(seed)) + np.uint64(1))

    def draw(place: np.ndarray) -> np.ndarray:
        """A number in [0, 1) for the piece that ends before each of the characters."""
        own_row = row[place - 1]
        hashed = mix(row_seed[own_row] + (place - row_starts[own_row]).astype(np.uint64) * np.uint64(_STEP))
        return (hashed >> np.uint64(11)).astype(np.float64) / (1 << 53)

    for start, size in zip(starts[sizes > LONGEST_WORD].tolist(), sizes[sizes > LONGEST_WORD].tolist()):
        draws = np.concatenate([[0.0], draw(np.arange(start + 1, start + size + 1))])
        chosen[start : start + size] = _sample_long(codes[start : start + size], draws, pieces)
    for length in np.unique(sizes[sizes <= LONGEST_WORD]):
        at = starts[sizes == length]
        grid = codes[at[:, None] + np.arange(length)]
        hashed = _prefix_hashes(grid)[:, -1]
        _, first, word = np.unique(hashed, return_index=True, return_inverse=True)
        ids, upto = _lattice(grid[first], pieces)
        left = np.full(len(at), length)
        going = np.arange(len(at))
        while len(going):
            end, w = left[going], word[going]
            place = at[going] + end
            u = draw(place)
            # The last step with any weight ends at 1, but for rounding.
            shares = upto[w, end]
            n = np.minimum((shares <= (u * shares[:, -1])[:, None]).sum(axis=1), shares.shape[1] - 1) + 1
            chosen[place - n] = ids[w, end, n - 1]
            left[going] = end - n
            going = going[left[going] > 0]

    plain = (chosen == -2) & (codes < 128)
    chosen[plain] = pieces.byte_ids[codes[plain]]
    out = []
    for start, size in zip(row_starts.tolist(), lengths.tolist()):
        own = chosen[start : start + size]
        own = own[own != -1]
        if (own == -2).any():
            own = _spell_bytes(own, chosen[start : start + size], codes[start : start + size], pieces)
        out.append(own)
    return out


def _spell_bytes(own: np.ndarray, chosen: np.ndarray, codes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Replace characters that no piece has by the pieces of their UTF-8 bytes."""
    spelled = []
    for i, code in zip(own.tolist(), codes[chosen != -1].tolist()):
        if i != -2:
            spelled.append(i)
        else:
            char = chr({LITERAL_BLANK: BLANK, BLANK: 32}.get(code, code))
            spelled += pieces.byte_ids[list(char.encode())].tolist()
    return np.array(spelled, np.int32)


def decode_pieces(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that the pieces came from."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist())).decode()[1:]


def sampled_pieces(docs: DataFrame, model_path: str, seed: int = 0) -> DataFrame:
    """``(doc_id, ids, n_pieces, lossless)``: a sampled segmentation of every whole text.

    ``lossless`` says whether decoding the ids gives the text back.  A null text
    counts as empty; rows that share an id and a text get the same pieces.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_path)
        for batch in batches:
            keys = batch.column("doc_id").fill_null(-1).to_numpy()
            for a, b in batches_by_size(batch.column("text"), 8 << 20):
                texts = batch.column("text").slice(a, b - a).to_pylist()
                ids = sample_pieces(texts, keys[a:b], pieces, seed)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(a, b - a),
                        "ids": pa.array(ids, pa.list_(pa.int32())),
                        "n_pieces": pa.array([len(i) for i in ids], pa.int64()),
                        "lossless": pa.array([decode_pieces(i, pieces) == (t or "") for i, t in zip(ids, texts)]),
                    }
                )

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(sample, "doc_id long, ids array<int>, n_pieces long, lossless boolean")
