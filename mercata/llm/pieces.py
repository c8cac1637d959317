"""SentencePiece encoding with sampled segmentations, and decoding that gives back every text.

All ways to cut a text into pieces form a lattice. Going forward, each place gets the total weight of all ways to reach it; going backward
from the end, pieces are drawn in proportion to the weight of the ways they close. So each segmentation comes up as often as its weight says. The draws are
numbers made from the row's key and the place in the text, so the same row is always cut the same way, wherever and
whenever it runs.

No piece has a space behind another character, so every space that follows a word parts the lattice. Each distinct word of a
batch is therefore filtered only once, however often it is drawn from. Long words, such as whole sentences in scripts without spaces, also part
wherever no piece runs over the border of two characters, which changes no segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from mercata.llm.words import Texts, hash_spans, mix, slices, spans

#: The mark that stands for a space in pieces.
MARK = "▁"
#: Words of more bytes than this are searched for places where they part, and their weights are scaled anew as often.
STRETCH = 64
#: Evens out the weights of long and short words; it cancels out between the segmentations of one word.
PER_BYTE = 2.5


@dataclass
class Pieces:
    """`moves` is a trie over the pieces' bytes (node * 256 + byte, 0 for none), `ends` the piece that ends at each node or -1."""

    moves: np.ndarray
    ends: np.ndarray
    weight: np.ndarray
    byte_piece: np.ndarray
    longest: int
    data: np.ndarray
    bounds: np.ndarray


def load_pieces(model: bytes, sharpness: float) -> Pieces:
    """Reads a SentencePiece model with byte fallback. A piece's weight falls with its rank to the power `sharpness`."""
    processor = SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    content, nodes, ends = [], [{}], [-1]
    byte_piece = np.full(256, -1, np.int32)
    for i in range(size):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            content.append(bytes([int(piece[3:5], 16)]))
            byte_piece[content[-1][0]] = i
        elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
            content.append(b"")
        else:
            content.append(piece.replace(MARK, " ").encode())
            at = 0
            for b in content[-1]:
                if b not in nodes[at]:
                    nodes[at][b] = len(nodes)
                    nodes.append({})
                    ends.append(-1)
                at = nodes[at][b]
            ends[at] = i
    if (byte_piece < 0).any():
        raise ValueError("the model has no piece for some bytes, so not every text could be decoded")
    moves = np.zeros((len(nodes), 256), np.int32)
    for at, node in enumerate(nodes):
        moves[at, list(node)] = list(node.values())
    rank = np.array([-processor.get_score(i) for i in range(size)])
    lengths = np.array([len(x) for x in content])
    if lengths.max() > 255:
        raise ValueError("the model has a piece of more than 255 bytes")
    weight = (np.maximum(rank, 0) + 100.0) ** -sharpness * np.exp(PER_BYTE * lengths)
    weight[byte_piece] = (size + 100.0) ** -sharpness * np.exp(PER_BYTE)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    return Pieces(moves.ravel(), np.array(ends, np.int32), weight, byte_piece, int(lengths.max()), np.frombuffer(b"".join(content), np.uint8), bounds)


def stretches(pieces: Pieces, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the lattice parts: at each text, at each space behind another character, and in long words between characters that no piece joins."""
    space = data == 32
    starts = space & np.concatenate(([True], ~space[:-1]))
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(starts)
    size = np.diff(np.concatenate((start, [len(data)])))
    long = size > STRETCH
    if long.any():
        place = spans(start[long], size[long])
        end, length, _ = find_edges(pieces, data[place], size[long])
        joined = np.bincount(end - length + 2, minlength=len(place) + 2) - np.bincount(end + 1, minlength=len(place) + 2)
        apart = np.cumsum(joined)[: len(place)] == 0
        starts[place[apart & (data[place] & 0xC0 != 0x80)]] = True
    return np.flatnonzero(starts)


@dataclass
class Lattice:
    """Distinct stretches of text and the pieces that may end behind each of their bytes.

    Stretches go from long to short, so those that have a byte at some place are the first ones, and that byte of stretch i is spot
    base[place] + i. Its pieces are edges[spot]:edges[spot + 1], longest first, with the summed up chances of each.
    """

    base: np.ndarray
    edges: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    chance: np.ndarray


def find_edges(pieces: Pieces, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in stretches that lie one after the other: last byte, length and piece."""
    last = np.repeat(np.cumsum(size), size)
    at, node = np.arange(len(data)), np.zeros(len(data), np.int32)
    ends, lengths, found = [], [], []
    letter = np.zeros(len(data), bool)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.concatenate((first, [len(data)])))
    char = np.zeros(len(data), np.int8)
    char[first] = width
    for length in range(1, pieces.longest + 1):
        node = pieces.moves[node * 256 + data[at + length - 1]]
        piece = pieces.ends[node]
        whole = (node > 0) & (piece >= 0)
        ends.append(at[whole] + length - 1)
        lengths.append(np.full(len(ends[-1]), length))
        found.append(piece[whole])
        if length <= 4:
            letter[at[whole & (char[at] == length)]] = True
        alive = (node > 0) & (at + length < last[at])
        at, node = at[alive], node[alive]
    # Characters that are no piece are spelt in bytes.
    missing = ~letter[first]
    spelt = spans(first[missing], width[missing])
    ends.append(spelt)
    lengths.append(np.ones(len(spelt), np.int64))
    found.append(pieces.byte_piece[data[spelt]])
    return np.concatenate(ends), np.concatenate(lengths), np.concatenate(found)


def filter_forward(pieces: Pieces, data: np.ndarray, size: np.ndarray) -> Lattice:
    """Builds the lattice of stretches that lie one after the other, sorted from long to short."""
    end, length, piece = find_edges(pieces, data, size)
    alive = np.searchsorted(-size, -np.arange(int(size[0]) + 1), "left")
    base = np.concatenate(([0], np.cumsum(alive)))
    place = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    spot = base[place] + np.repeat(np.arange(len(size)), size)
    packed = np.sort(spot[end] << 32 | (255 - length) << 24 | piece)
    spot, length, piece = packed >> 32, 255 - (packed >> 24 & 255), packed & 0xFFFFFF
    edges = np.searchsorted(spot, np.arange(len(data) + 1))
    weight = pieces.weight[piece]
    chance = np.empty(len(packed))
    # The total weight of all ways to the place behind `at` bytes of stretch i is reached[level[at] + i].
    level = np.concatenate(([0], len(size) + base))
    reached = np.ones(len(size) + len(data))
    for at in range(int(size[0])):
        own = slice(edges[base[at]], edges[base[at + 1]])
        lane = spot[own] - base[at]
        ways = reached[level[at + 1 - length[own]] + lane] * weight[own]
        now = np.bincount(lane, ways, alive[at])
        reached[level[at + 1] : level[at + 2]] = now
        summed = np.cumsum(ways / np.maximum(now[lane], 1e-300))
        before = np.concatenate(([0.0], summed))[edges[base[at] : base[at + 1]] - own.start]
        chance[own] = summed - before[lane]
        if (at + 1) % STRETCH == 0 and alive[at + 1]:
            recent = level[max(0, at + 2 - pieces.longest) : at + 2, None] + np.arange(alive[at + 1])
            reached[recent] /= reached[recent].max(axis=0)
    return Lattice(base, edges, length, piece, chance)


def sample_pieces(pieces: Pieces, texts: Texts, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draws a segmentation of each text; gives the piece ids in order and the bounds of the texts in them.

    As SentencePiece does, a text that is not empty gets a space in front.
    """
    filled = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][filled], 32)
    bounds = texts.bounds + np.concatenate(([0], np.cumsum(filled)))
    if len(data) == 0:
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    start = stretches(pieces, data, bounds)
    size = np.diff(np.concatenate((start, [len(data)])))
    _, first, same = np.unique(hash_spans(data, start, start + size), return_index=True, return_inverse=True)
    order = np.argsort(-size[first], kind="stable")
    first, rank = first[order], np.argsort(order)
    net = filter_forward(pieces, data[spans(start[first], size[first])], size[first])
    row = np.searchsorted(bounds, start, "right") - 1
    seed, offset = mix(keys.astype(np.uint64))[row], (start - bounds[row]).astype(np.uint64)
    chosen = np.full(len(data), -1, np.int32)
    left, stretch, lane = size, rank[same], np.arange(len(start))
    while len(lane):
        spot = net.base[left - 1] + stretch
        edge, last = net.edges[spot], net.edges[spot + 1] - 1
        draw = (mix(seed + offset + left.astype(np.uint64)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        more = np.flatnonzero((net.chance[edge] <= draw) & (edge < last))
        while len(more):
            edge[more] += 1
            more = more[(net.chance[edge[more]] <= draw[more]) & (edge[more] < last[more])]
        left = left - net.length[edge]
        chosen[start[lane] + left] = net.piece[edge]
        alive = left > 0
        left, stretch, lane, seed, offset = left[alive], stretch[alive], lane[alive], seed[alive], offset[alive]
    taken = np.concatenate(([0], np.cumsum(chosen >= 0)))
    return chosen[chosen >= 0], taken[bounds]


def decode_pieces(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts and their bounds. The space in front of each text goes."""
    size = np.diff(pieces.bounds)[ids]
    data = pieces.data[spans(pieces.bounds[:-1][ids], size)]
    ends = np.concatenate(([0], np.cumsum(size)))[bounds]
    filled = np.diff(ends) > 0
    return np.delete(data, ends[:-1][filled]), ends - np.concatenate(([0], np.cumsum(filled)))


def read_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: str | None = None, sharpness: float = 1.0, key: str = "doc_id") -> DataFrame:
    """Cuts each document (doc_id, text) into pieces: rows (doc_id, pieces, n_pieces, restored).

    The segmentation is drawn by the value of the integer column `key`; null counts as 0. A higher `sharpness` favours segmentations of few, frequent pieces. restored says
    whether decoding gives back the text, which it always should. Null texts give null pieces, empty ones none. Repeated rows are cut alike, an empty table gives
    an empty result, and other columns are not read. Texts of any length are cut whole. `model` is a SentencePiece model with byte
    fallback on the driver's disk, by default the one in the folder TOKENIZER_DIR.
    """
    loaded = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(loaded.value, sharpness)
        for batch in batches:
            keys = batch["key"].to_numpy()
            for texts in slices(batch["text"]):
                at = slice(texts.first, texts.first + len(texts))
                ids, bounds = sample_pieces(pieces, texts, keys[at])
                data, ends = decode_pieces(pieces, ids, bounds)
                same = np.concatenate(([0], np.cumsum(data != texts.data))) if len(data) == len(texts.data) else None
                right = (np.diff(same[texts.bounds]) == 0) & (ends[1:] == texts.bounds[1:]) if same is not None else np.zeros(len(texts), bool)
                null = batch["text"][at].is_null()
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                lists = pa.compute.if_else(null, pa.scalar(None, lists.type), lists)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][at], lists, pa.array(np.diff(bounds)), pa.array(right)], ["doc_id", "pieces", "n_pieces", "restored"]
                )

    rows = docs.selectExpr("doc_id", f"coalesce(cast(`{key}` AS long), 0L) AS key", "text")
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The texts of encoded documents (doc_id, pieces): rows (doc_id, text). Null pieces give a null text."""
    loaded = encoded.sparkSession.sparkContext.broadcast(read_model(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(loaded.value, 1.0)
        for batch in batches:
            for at in range(0, len(batch), 500):
                lists = batch["pieces"].slice(at, 500)
                size = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                data, ends = decode_pieces(pieces, lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(size))))
                content = data.tobytes()
                texts = [None if null else content[a:b].decode() for a, b, null in zip(ends[:-1], ends[1:], lists.is_null().to_pylist())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, 500), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document of a folder that holds `documents`."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
