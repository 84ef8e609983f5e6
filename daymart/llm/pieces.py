"""Encoding texts as SentencePiece ids, with keyed merge-dropout, and decoding them again."""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.words import EXACT, mix, slices, span_hashes, utf8

SPACE = "▁"
#: Bytes of text encoded at once. Without dropout, words that repeat within them are segmented once,
#: so more text at a time is faster; with dropout every word stands for itself and takes memory.
SLICE_BYTES = 8 << 20
DROPOUT_SLICE_BYTES = 1 << 20
#: Words segmented at once, which bounds the memory that a single long text takes.
SEGMENT_WORDS = 1 << 18
#: Ids decoded at once, or those of one longer text.
SLICE_IDS = 1 << 20
#: Words up to so many characters are merged side by side, longer ones by an agenda each.
SIDE_BY_SIDE = 32
_NONE = np.int32(1 << 30)


@dataclass
class Pieces:
    """A BPE vocabulary: ``char`` gives the id of a code point, or minus the code point less 1
    if it has none; ``pairs`` finds what two ids merge into, see `find_merged`;
    ``rank`` the order in which ids are preferred and ``ids`` the ids by that order. ``alone``
    are bytes of ASCII characters that never merge. ``data`` and ``offsets`` spell the ids."""

    size: int
    char: np.ndarray
    pairs: list[tuple[np.ndarray, np.ndarray]]
    rank: np.ndarray
    ids: np.ndarray
    byte: np.ndarray
    alone: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _slot(pairs: np.ndarray, table: int) -> np.ndarray:
    """A pair's place in one of the tables of 2**18."""
    return ((pairs.view(np.uint64) ^ np.uint64(table << 40)) * _SPREAD >> np.uint64(46)).view(np.int64)


def merge_tables(merges: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables of pairs and what they merge into. A pair whose place is taken goes into the next."""
    pairs, merged, tables = np.array(list(merges), np.int64), np.array(list(merges.values()), np.int32), []
    while len(pairs):
        slot = _slot(pairs, len(tables))
        _, own = np.unique(slot, return_index=True)
        keys, values = np.full(1 << 18, -1), np.zeros(1 << 18, np.int32)
        keys[slot[own]], values[slot[own]] = pairs[own], merged[own]
        tables.append((keys, values))
        pairs, merged = np.delete(pairs, own), np.delete(merged, own)
    return tables


def find_merged(tables: list[tuple[np.ndarray, np.ndarray]], pairs: np.ndarray) -> np.ndarray:
    """What each pair merges into, or -1. Three look-ups take less time than a binary search."""
    found = np.full(pairs.shape, -1, np.int32)
    for k, (keys, values) in enumerate(tables):
        slot = _slot(pairs, k)
        found = np.where(keys[slot] == pairs, values[slot], found)
    return found


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback whose pieces hold the space mark only
    in front."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    plain = {n: i for i, n in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if len({*byte.tolist()}) < 256 or any(SPACE in n.lstrip(SPACE) for n in plain):
        raise ValueError("the model needs byte pieces, and pieces with spaces in front only")
    char = -np.arange(0x110000, dtype=np.int32) - 1
    merges, joined = {}, set()
    for name, i in plain.items():
        if len(name) == 1:
            char[ord(name)] = i
        else:
            joined.update(name)
            merges |= {plain[name[:k]] * size + plain[name[k:]]: i for k in range(1, len(name)) if name[:k] in plain and name[k:] in plain}
    char[ord(" ")], char[ord(SPACE)] = char[ord(SPACE)], -ord(SPACE) - 1
    ids = np.array(sorted(range(size), key=lambda i: (-model.get_score(i), i)), np.int32)
    rank = np.empty(size, np.int32)
    rank[ids] = np.arange(size)
    spelt = [b"" if model.is_control(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
    for b, i in enumerate(byte.tolist()):
        spelt[i] = bytes([b])
    alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in spelt])])
    return Pieces(size, char, merge_tables(merges), rank, ids, byte, alone, np.frombuffer(b"".join(spelt), np.uint8), offsets)


def candidates(pieces: Pieces, left: np.ndarray, right: np.ndarray, key: np.ndarray, start: np.ndarray, dropout: float) -> np.ndarray:
    """The rank of what two neighbours merge into, or `_NONE`. A merge is skipped when the hash
    of its word's key, its place and its result falls below ``dropout``."""
    merged = find_merged(pieces.pairs, np.where((left >= 0) & (right >= 0), left.astype(np.int64) * pieces.size + right, -2))
    good = merged >= 0
    if dropout:
        draw = mix(key ^ mix(merged.astype(np.uint64) * np.uint64(1 << 32) + start.astype(np.uint64) + np.uint64(1)))
        good &= (draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 >= dropout
    return np.where(good, pieces.rank[merged], _NONE)


def merge_side_by_side(pieces: Pieces, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    """Merge many words of the same length, the best merge of each unfinished word at a time,
    so that these keep a common length. Returns how many symbols each word has left; they are
    the first ones in its row of ``symbols``."""
    n, width = symbols.shape
    sizes, live = np.full(n, width), np.arange(n)
    start = np.tile(np.arange(width, dtype=np.int16), (n, 1))
    now, rank = symbols, candidates(pieces, symbols[:, :-1], symbols[:, 1:], keys[:, None], start[:, :-1], dropout)
    for size in range(width, 1, -1):
        best = rank.argmin(1)
        found = rank[np.arange(len(live)), best] < _NONE
        done = live[~found]
        symbols[done, :size], sizes[done] = now[~found], size
        live, now, start, rank, best, keys = (x[found] for x in (live, now, start, rank, best, keys))
        if not len(live):
            return sizes
        row, moved = np.arange(len(live)), np.arange(size - 1) > best[:, None]
        now[row, best] = pieces.ids[rank[row, best]]
        now, start = (np.where(moved, x[:, 1:], x[:, :-1]) for x in (now, start))
        rank = np.where(moved[:, :-1], rank[:, 1:], rank[:, :-1])
        for at in (best - 1, best):
            inside = np.flatnonzero((at >= 0) & (at < size - 2))
            at = at[inside]
            rank[inside, at] = candidates(pieces, now[inside, at], now[inside, at + 1], keys[inside], start[inside, at], dropout)
    symbols[live, :1], sizes[live] = now, 1
    return sizes


def merge_by_agenda(pieces: Pieces, symbols: np.ndarray, key: np.uint64, dropout: float) -> list[int]:
    """Merge one long word: an agenda yields its merges by rank, then from left to right."""
    symbols, n = symbols.tolist(), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    first = candidates(pieces, np.array(symbols[:-1], np.int32), np.array(symbols[1:], np.int32), key, np.arange(n - 1), dropout)
    agenda = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(first.tolist()) if r < _NONE]
    heapq.heapify(agenda)
    while agenda:
        rank, i, left, right = heapq.heappop(agenda)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = int(pieces.ids[rank]), None, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a in (before[i], i):
            if a >= 0 and (b := after[a]) < n:
                r = int(candidates(pieces, np.array([symbols[a]], np.int32), np.array([symbols[b]], np.int32), key, np.array([a]), dropout)[0])
                if r < _NONE:
                    heapq.heappush(agenda, (r, a, symbols[a], symbols[b]))
    return [s for s in symbols if s is not None]


def segment(pieces: Pieces, joined: np.ndarray, sizes: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word, one after another, and where each word's begin. ``joined`` are the
    words' bytes and ``sizes`` how many of them each word has."""
    codes = np.frombuffer(joined.tobytes().decode().encode("utf-32-le"), np.uint32)
    points = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])
    first = points[np.concatenate([[0], np.cumsum(sizes)])]
    symbols, n = pieces.char[codes], np.diff(first)
    left = n.copy()
    for width in np.unique(n[n <= SIDE_BY_SIDE]).tolist():
        which = np.flatnonzero(n == width)
        place = first[which][:, None] + np.arange(width)
        rows = symbols[place]
        left[which] = merge_side_by_side(pieces, rows, keys[which], dropout)
        symbols[place] = rows
    for i in np.flatnonzero(n > SIDE_BY_SIDE).tolist():
        made = merge_by_agenda(pieces, symbols[first[i] : first[i + 1]], keys[i], dropout)
        symbols[first[i] : first[i] + len(made)], left[i] = made, len(made)
    symbols = symbols[np.arange(len(symbols)) - np.repeat(first[:-1], n) < np.repeat(left, n)]
    begin = np.concatenate([[0], np.cumsum(left)])
    unknown = np.flatnonzero(symbols < 0)
    spelt = [pieces.byte[list(chr(-s - 1).encode())] for s in symbols[unknown].tolist()]
    size = np.ones(len(symbols), np.int64)
    size[unknown] = [len(x) for x in spelt]
    total = np.concatenate([[0], np.cumsum(size)])
    out = np.repeat(symbols, size)
    for at, x in zip(total[unknown].tolist(), spelt, strict=True):
        out[at : at + len(x)] = x
    return out, total[begin]


def encode_column(pieces: Pieces, column: pa.Array, dropout: float = 0.0, seed: int = 0) -> pa.ListArray:
    """The ids of each text, as the model's own library gives them where there is no dropout."""
    data, offsets = utf8(column)
    full = offsets[1:] > offsets[:-1]
    data = np.insert(data, offsets[:-1][full], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(full)])
    space, alone = data == 32, pieces.alone[data]
    begins = space | alone
    begins[1:] &= alone[1:] | ~space[:-1]
    begins[1:] |= alone[:-1]
    begins[offsets[:-1][full]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array([], pa.int32()))
    keys = span_hashes(data, starts, ends, EXACT)
    if dropout:
        n = np.diff(first)
        place = (np.arange(len(keys)) - np.repeat(first[:-1], n)).astype(np.uint64)
        texts = np.add.reduceat(mix(keys + place), first[:-1][n > 0])
        keys = mix(mix(keys + np.uint64(seed % (1 << 32))) + mix(np.repeat(texts, n[n > 0]) + place))
        at = which = np.arange(len(keys))
    else:
        keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
    ids, begin = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for k in range(0, len(keys), SEGMENT_WORDS):
        some = at[k : k + SEGMENT_WORDS]
        sizes = ends[some] - starts[some]
        before = np.cumsum(sizes) - sizes
        joined = data[np.arange(sizes.sum()) + np.repeat(starts[some] - before, sizes)]
        made, ends_at = segment(pieces, joined, sizes, keys[k : k + SEGMENT_WORDS], dropout)
        ids.append(made)
        begin.append(ends_at[1:] + begin[-1][-1])
    ids, begin = np.concatenate(ids), np.concatenate(begin)
    sizes = np.diff(begin)[which]
    total = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(total[-1]) + np.repeat(begin[which] - total[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(total[first], pa.int32()), pa.array(ids[source]))


def decode_ids(pieces: Pieces, ids: np.ndarray) -> str:
    """The text of one list of ids."""
    sizes = np.diff(pieces.offsets)[ids]
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(total[-1]) + np.repeat(pieces.offsets[ids] - total[:-1], sizes)
    return pieces.data[at].tobytes().decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, model: str, dropout: float = 0.0, seed: int = 0, text_col: str = "text", to: str = "pieces") -> DataFrame:
    """Replace a text column by ``to``, its SentencePiece ids; null and empty texts give none.

    With ``dropout`` each possible merge is skipped with that probability, decided by a hash of
    ``seed``, the text, the word's place in it and the merge: another seed gives other segmentations, the same seed the
    same ones, and all decode to the same text. Other columns and all rows stay as they are;
    one named ``to`` is replaced.
    """
    spark = docs.sparkSession
    pieces = spark.sparkContext.broadcast(load_pieces(model))
    docs = docs.select(*[c for c in docs.columns if c == text_col or c != to])

    def encode(batches):
        for batch in slices(batches, text_col, DROPOUT_SLICE_BYTES if dropout else SLICE_BYTES):
            ids = encode_column(pieces.value, batch.column(text_col), dropout, seed)
            yield pa.RecordBatch.from_arrays([ids if n == text_col else batch.column(n) for n in batch.schema.names], [to if n == text_col else n for n in batch.schema.names])

    schema = ", ".join(f"`{to}` array<int>" if f.name == text_col else f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model: str, ids_col: str = "pieces", to: str = "text") -> DataFrame:
    """Replace a column of ids by ``to``, the text they spell; null gives an empty text. Other
    columns and all rows stay as they are; one named ``to`` is replaced."""
    # Decoding needs the spellings alone.
    pieces = encoded.sparkSession.sparkContext.broadcast(replace(load_pieces(model), pairs=[], char=np.zeros(0, np.int32)))
    encoded = encoded.select(*[c for c in encoded.columns if c == ids_col or c != to])

    def decode(batches):
        for whole in batches:
            total = np.concatenate([[0], np.cumsum(whole.column(ids_col).value_lengths().fill_null(0))])
            at = 0
            while at < len(whole):
                to_row = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_IDS, "right")) - 1)
                batch, at = whole.slice(at, to_row - at), to_row
                texts = [decode_ids(pieces.value, x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)) for x in batch.column(ids_col)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == ids_col else batch.column(n) for n in batch.schema.names], [to if n == ids_col else n for n in batch.schema.names])

    schema = ", ".join(f"`{to}` string" if f.name == ids_col else f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, schema)


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """All documents as ids with a tenth of the merges skipped, beside a digest of the text
    that the ids decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, default_model(), dropout, seed).withColumn("ids", F.col("pieces"))
    decoded = decode_texts(encoded, default_model())
    return decoded.select("doc_id", F.col("ids").alias("pieces"), F.sha2("text", 256).alias("decoded_sha256"))
