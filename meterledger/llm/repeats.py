"""Remove every byte that lies in a long string which occurs more than once.

Suffixes are compared by their first ``length`` bytes only, and a difference
cover decides which of them to sort first:

1. Of every 273 byte positions of a text the 17 of a perfect difference cover
   are sampled.  For any two positions there is a shift below 273 that moves
   both onto the sample.  So of two equal strings of ``length`` bytes, sampled
   suffixes at the same place share their first ``length - 272`` bytes.  These
   prefixes are named by hashes, the names are sorted over the cluster and
   compared with their neighbours.  Starts without a repeated name in the
   272 bytes after them cannot repeat.
2. The remaining starts are merged into pieces that end at places chosen by
   content, so that copies are cut alike, and the pieces are named by all bytes
   that their starts reach.  A repeated name settles all its starts at once.
3. Only starts of other pieces, and of one copy of each repeated piece, are
   named one by one, sorted and compared.

Names are 64-bit hashes in place of ranks: sorting compares them for equality,
which is all that counts here.  Each step keeps the repeated names as sorted
arrays in the shared checkpoint folder, and the next maps them into memory.

Strings never cross texts.  A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.hashing import EXACT, hash_ranges, mix, text_blocks
from meterledger.llm.names import Names, array_folder, repeated_names
from meterledger.llm.shipping import ship_package

# A perfect difference cover: every shift below 273 is a difference of two of these, modulo 273.
PERIOD = 273
COVER = np.array([0, 1, 3, 7, 15, 31, 63, 90, 116, 127, 136, 181, 194, 204, 233, 238, 255])
# Pieces end where the hash of this many bytes is 0 modulo PIECE.
CUT_BYTES = 16
PIECE = 64
# Bytes of text looked at together.
TEXTS_BLOCK = 1 << 20


def sampled(offsets: np.ndarray, reach: int) -> np.ndarray:
    """Positions of the difference cover in each text that have ``reach`` bytes after them."""
    found = []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if stop - start >= reach:
            at = (np.arange(0, stop - start, PERIOD)[:, None] + COVER).ravel()
            found.append(start + at[at <= stop - start - reach])
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def _name(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_ranges(data, starts, ends, EXACT)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int, samples: Names) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one starts of the pieces that may hold repeated strings."""
    at = sampled(offsets, length - PERIOD + 1)
    at = at[samples.find(_name(data, at, at + length - PERIOD + 1))[0]] if len(at) else at
    if not len(at):
        return at, at
    marks = np.zeros(len(data) + 1, dtype=np.int32)
    text = np.searchsorted(offsets, at, side="right") - 1
    np.add.at(marks, np.maximum(at - PERIOD + 1, offsets[text]), 1)
    last = offsets[text + 1] - length + 1  # starts beyond have too few bytes after them
    np.add.at(marks, np.maximum(np.minimum(at + 1, last), np.maximum(at - PERIOD + 1, offsets[text])), -1)
    open_ = np.cumsum(marks[:-1]) > 0
    starts = np.flatnonzero(open_)
    if not len(starts):
        return starts, starts
    cut = _name(data, starts, starts + CUT_BYTES) % np.uint64(PIECE) == 0
    edge = cut | np.concatenate(([True], np.diff(starts) > 1)) | np.isin(starts, offsets)
    first = np.flatnonzero(edge)
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + 1


def _spread(firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions of the ranges, in order."""
    sizes = stops - firsts
    return np.repeat(firsts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


def _settle(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, length: int, samples: Names,
            pieces: Names) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces, which of them are repeated, and which of those this text holds first."""
    first, stop = _pieces(data, offsets, length, samples)
    if not len(first):
        return first, stop, np.zeros(0, bool), np.zeros(0, bool)
    known, marks = pieces.find(_name(data, first, stop + length - 1))
    return first, stop, known, known & (marks == _marks(first, offsets, ids))


def _marks(first: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A number for each occurrence of a piece, from the text's own hash and the place in it; never 0."""
    text = np.searchsorted(offsets, first, side="right") - 1
    return mix(ids[text] + (first - offsets[text]).astype(np.uint64)) | np.uint64(1)


def remove_repeated_strings(documents: DataFrame, length: int = 400, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Texts without the bytes of strings of ``length`` bytes that start at two places or more.

    ``length`` must be 300 or more.  Returns a row for each row of
    ``documents``: ``id``, ``n_bytes``, ``spans`` (removed byte ranges, which
    neither overlap nor touch) and ``kept``, the remaining bytes.
    """
    if length < 300:
        raise ValueError("length must be at least 300 bytes")
    spark = documents.sparkSession
    ship_package(spark)
    folder = array_folder(spark, "repeats")
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("mark"), F.col(text_col).alias("text"))

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, offsets, data in text_blocks(batch["text"], TEXTS_BLOCK):
            yield row, data, offsets, batch["mark"].to_numpy(zero_copy_only=False)[row:row + len(offsets) - 1].view(np.uint64)

    def name_samples(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, data, offsets, _ in blocks(batch):
            at = sampled(offsets, length - PERIOD + 1)
            yield _name(data, at, at + length - PERIOD + 1), None

    samples = repeated_names(texts, folder, name_samples)

    def name_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, data, offsets, ids in blocks(batch):
            first, stop = _pieces(data, offsets, length, samples)
            yield _name(data, first, stop + length - 1), _marks(first, offsets, ids)

    pieces = repeated_names(texts, folder, name_pieces)

    def name_starts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, data, offsets, ids in blocks(batch):
            first, stop, known, own = _settle(data, offsets, ids, length, samples, pieces)
            at = _spread(first[~known | own], stop[~known | own])
            yield _name(data, at, at + length), None

    starts = repeated_names(texts, folder, name_starts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            for row, data, offsets, ids in blocks(batch):
                first, stop, known, _ = _settle(data, offsets, ids, length, samples, pieces)
                single = _spread(first[~known], stop[~known])
                single = single[starts.find(_name(data, single, single + length))[0]] if len(single) else single
                marks = np.zeros(len(data) + 1, dtype=np.int32)
                for low, high in ((first[known], stop[known] + length - 1), (single, single + length)):
                    np.add.at(marks, low, 1)
                    np.add.at(marks, high, -1)
                gone = np.cumsum(marks[:-1]) > 0
                spans, kept = [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    own = gone[a:b]
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0]))))
                    spans.append([{"first": int(x), "stop": int(y)} for x, y in zip(edges[::2], edges[1::2])])
                    kept.append(data[a:b][~own].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(kept)), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "spans", "kept"])

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, "
                                 "spans array<struct<first:long,stop:long>>, kept binary")
