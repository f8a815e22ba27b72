"""SentencePiece encoding and decoding of whole tables with a public BPE model.

Text is encoded through a lattice of its distinct words. Every substring of bounded
length is looked up in the table of pieces, which gives the edges of each word, and
a fold over the edges joins neighbouring symbols, best piece first, until no edge
spans two of them. That is how such models define their encoding, so the ids equal
those of the reference implementation. Words repeat a lot, so each is folded once
per few megabytes of text.

The lattice is built with numpy inside the scan tasks. Words never leave their task:
there is no shuffle, and only the piece table is sent to the executors.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import BASE, schema_with, slices
from ordermart.sources.raw import source_path

SPACE = "▁"  # stands for a space inside pieces
# No piece goes on after a space mark or joins a line break to anything.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
NONE = np.iinfo(np.int32).max
FILTER_BITS = 22
LONG_WORD = 200  # characters


@dataclass
class Pieces:
    """The piece table of a model: pieces of several characters by rank, and single characters."""

    names: list[bytes]  # what each id decodes to
    ranked: list[str]  # mergeable pieces, best first
    ranked_ids: np.ndarray
    single: dict[str, int]
    byte_ids: list[int]
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.ranked), default=1)
        hashes = np.array([_hash(p) for p in self.ranked], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ranks = hashes[order], order.astype(np.int32)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[_slot(hashes)] = True


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * BASE) >> np.uint64(64 - FILTER_BITS)


def _hash(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value * int(BASE) + ord(char) + 1) % (1 << 64)
    return value


def load_pieces(model_file: str) -> Pieces:
    """Read the pieces of a BPE model with byte fallback and without text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    text = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    names = [text[i].replace(SPACE, " ").encode() for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    for i in ids:
        if model.is_byte(i):
            names[i] = bytes([int(text[i][3:5], 16)])
        elif model.is_control(i):
            names[i] = b""
    ranked = sorted((i for i in plain if len(text[i]) > 1), key=lambda i: (-model.get_score(i), i))
    if across := [text[i] for i in ranked if not WORD.fullmatch(text[i])]:
        raise ValueError(f"pieces of {model_file} span several words, such as {across[0]!r}")
    single = {text[i]: i for i in plain if len(text[i]) == 1}
    return Pieces(names, [text[i] for i in ranked], np.array(ranked, np.int32), single, byte_ids)


def edges(codes: np.ndarray, room: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Rank of the piece that spans ``length`` characters from each position, by length.

    ``room`` is the number of characters left in the word at each position.
    """
    found = np.full((pieces.longest + 1, len(codes)), NONE, np.int32)
    hashes = codes.astype(np.uint64) + np.uint64(1)
    letters = hashes
    for length in range(2, pieces.longest + 1):
        if len(hashes) < 2:
            break
        hashes = hashes[:-1] * BASE + letters[length - 1 :]
        at = np.flatnonzero(pieces.filter[_slot(hashes)] & (room[: len(hashes)] >= length))
        place = np.minimum(np.searchsorted(pieces.hashes, hashes[at]), len(pieces.hashes) - 1)
        same = pieces.hashes[place] == hashes[at]
        found[length, at[same]] = pieces.ranks[place[same]]
    return found


def fold(found: np.ndarray, word: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join neighbouring symbols of each word, best edge first; start and length of what remains.

    ``word`` and ``start`` say which word each character belongs to and where it stands.
    """
    length = np.ones(len(word), np.int64)
    done, most = [], len(found) - 1
    while len(start):
        span = length[:-1] + length[1:]
        rank = np.full(len(start), NONE, np.int32)
        near = np.flatnonzero((word[:-1] == word[1:]) & (span <= most))
        rank[near] = found[span[near], start[near]]
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        size = np.diff(np.append(first, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, first), size)
        ended = best == NONE
        done.append((start[ended], length[ended]))
        join = np.flatnonzero((rank == best) & ~ended)
        join = join[np.concatenate([[True], word[join][1:] != word[join][:-1]])[: len(join)]]
        length[join] += length[join + 1]
        keep = ~ended
        keep[join + 1] = False
        start, length, word = start[keep], length[keep], word[keep]
    if not done:
        return start, length
    start, length = (np.concatenate(x) for x in zip(*done, strict=True))
    return start, length


def fold_long(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``fold`` does to one word, given its own edges, with a heap of the possible joins."""
    most, end = len(found) - 1, found.shape[1]
    length, before = [1] * end, list(range(-1, end - 1))
    # A join is its rank, the start of the left symbol and the length of both.
    joins = [(int(found[2, at]), at, 2) for at in np.flatnonzero(found[2, : end - 1] != NONE).tolist()]
    heapify(joins)
    while joins:
        _, left, span = heappop(joins)
        right, after = left + length[left], left + span
        if not length[left] or right >= after or right + length[right] != after:
            continue  # one of the two has been joined to another symbol since
        length[left], length[right] = span, 0
        if after < end:
            before[after] = left
        for first, second in ((before[left], left), (left, after)):
            if first >= 0 and second < end and (both := length[first] + length[second]) <= most:
                rank = int(found[both, first])
                if rank != NONE:
                    heappush(joins, (rank, first, both))
    left = np.array(length)
    return np.flatnonzero(left), left[left > 0]


def fold_all(found: np.ndarray, word: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold every word; ``ends`` says where each ends. Rounds suit many short words, the heap one long word."""
    size = np.diff(ends, prepend=0)
    short = np.flatnonzero(size[word] <= LONG_WORD)
    parts = [fold(found, word[short], short)]
    for end, chars in zip(ends[size > LONG_WORD], size[size > LONG_WORD], strict=True):
        start, length = fold_long(found[:, end - chars : end])
        parts.append((start + end - chars, length))
    start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(start)
    return start[order], length[order]


def encode_words(words: pa.Array, pieces: Pieces) -> pa.ListArray:
    """Piece ids of every word."""
    text = words.to_pylist()
    size = np.array([len(w) for w in text], np.int64)
    codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
    word, ends = np.repeat(np.arange(len(text)), size), np.cumsum(size)
    start, length = fold_all(edges(codes, ends[word] - np.arange(len(codes)), pieces), word, ends)
    found = np.zeros(len(start), np.int32)
    alone = length == 1
    if not alone.all():
        # The edges are gone by now, so look the joined pieces up by their text.
        found[~alone] = _ids_of(codes, start[~alone], length[~alone], pieces)
    chars, index = np.unique(codes[start[alone]], return_inverse=True)
    singles = [pieces.single.get(chr(c), -1) for c in chars.tolist()]
    found[alone] = np.array(singles, np.int32)[index] if len(chars) else 0
    owner = word[start]
    missing = np.flatnonzero(found < 0)
    if len(missing):
        # Characters without a piece become their UTF-8 bytes.
        spelled = [[pieces.byte_ids[b] for b in chr(c).encode()] for c in codes[start[missing]].tolist()]
        size = np.ones(len(found), np.int64)
        size[missing] = [len(x) for x in spelled]
        owner, filled = np.repeat(owner, size), np.repeat(found, size)
        filled[filled < 0] = np.concatenate(spelled)
        found = filled
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(text)))])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found))


def _ids_of(codes: np.ndarray, start: np.ndarray, length: np.ndarray, pieces: Pieces) -> np.ndarray:
    value = np.zeros(len(start), np.uint64)
    for k in range(int(length.max())):
        more = length > k
        value[more] = value[more] * BASE + codes[start[more] + k] + np.uint64(1)
    return pieces.ranked_ids[pieces.ranks[np.searchsorted(pieces.hashes, value)]]


def encode_texts(texts: pa.Array, pieces: Pieces) -> pa.ListArray:
    """Piece ids of every text; a null text gives null and an empty one no pieces."""
    words, count = [], []
    for text in texts.to_pylist():
        found = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        words += found
        count.append(len(found))
    coded = pa.array(words, pa.string()).dictionary_encode()
    lists = encode_words(coded.dictionary, pieces).take(coded.indices)
    ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
    offsets = lists.offsets.to_numpy()[ends] if len(lists) else np.zeros(len(ends), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), lists.flatten(), mask=texts.is_null())


def decode_pieces(lists: pa.ListArray, names: pa.Array) -> pa.Array:
    """Text of every list of ids; bytes that are no valid UTF-8 become U+FFFD."""
    values = names.take(lists.flatten())
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, values), pa.scalar(b"", pa.binary()))
    try:
        text = joined.cast(pa.string())
    except pa.ArrowInvalid:
        text = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
    text = pc.if_else(pc.starts_with(text, " "), pc.utf8_slice_codeunits(text, 1), text)
    return pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), text)


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {**{c: batch[c] for c in batch.schema.names if c != name}, name: column}
    )


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the ids of ``text``, to a table; an earlier ``piece_ids`` is replaced.

    A null text gives null, an empty text an empty list.
    """
    pieces = load_pieces(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _with(part, "piece_ids", encode_texts(part["text"], pieces))

    return documents.mapInArrow(run, schema_with(documents, "piece_ids", T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, model_file: str, into: str = "text") -> DataFrame:
    """Add the text of ``piece_ids`` as column ``into``, replacing an earlier one.

    Decoding an encoded text gives the same text, but for the character U+2581, which
    these models use for the space.
    """
    names = load_pieces(model_file).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(names, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield _with(part, into, decode_pieces(part["piece_ids"], table))

    return encoded.mapInArrow(run, schema_with(encoded, into, T.StringType()))


def public_model() -> str:
    """The public 32k BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    documents = spark.read.parquet(source_path(sf_dir, "documents")).select("doc_id", "text")
    decoded = decode(encode(documents, public_model()), public_model(), into="decoded")
    return decoded.select(
        "doc_id",
        "piece_ids",
        F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )
