"""Count the unigram tokens of every text.

A text is cut into pre-tokens, and each pre-token into the pieces of a
vocabulary with the highest total score.  The best scores up to each byte (the
forward scores) depend only on the bytes before it, so the distinct pre-tokens
of a batch are visited in the order of their trie: what two pre-tokens have in
common at their start is scored once, and each terminal stores its count.
Counts of pre-tokens seen before are kept by the worker.

The vocabulary is a file of ranked byte pieces (base64 piece and rank in each
line) that holds every single byte.  Piece scores follow from the rank by
Zipf's law: -log(rank + 1).  A null or empty text has no tokens.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.llm.hashing import SPACE, hash_ranges, text_blocks
from meterledger.llm.shipping import ship_package

# Pre-tokens whose counts a worker keeps, at about 100 bytes each.
REMEMBERED = 1_000_000

# Byte classes: white space, letters and digits (with all bytes beyond ASCII), other signs.
CLASSES = np.full(256, 2, dtype=np.uint8)
CLASSES[SPACE] = 0
CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def read_pieces(spark: SparkSession, path: str) -> dict[bytes, float]:
    """Scores of the pieces in a vocabulary file: a path on the driver, or a URL that Spark can read."""
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]  # bounded: a model's vocabulary
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(piece): -math.log(int(rank) + 1) for piece, rank in (x.split() for x in lines if x)}


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of one byte class; a single space goes with the run after it."""
    kind = CLASSES[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    # The last blank of a run of white space opens the next pre-token.
    lead = np.flatnonzero((data[:-1] == 32) & (kind[1:] != 0))
    edge[lead + 1] = False
    edge[lead] = True
    edge[offsets] = True
    at = np.flatnonzero(edge)
    return at[:-1], at[1:]


def count_pieces(tokens: list[bytes], scores: dict[bytes, float], longest: int) -> list[int]:
    """Number of pieces in the best segmentation of each token; ``tokens`` must be sorted."""
    best, pieces = [0.0], [0]  # forward scores and piece counts along the current path of the trie
    before, counts = b"", []
    for token in tokens:
        shared = 0
        for a, b in zip(before, token):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(token) + 1):
            top, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(token[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(count)
        counts.append(pieces[-1])
        before = token
    return counts


def _count(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = vocabulary.value
        longest = max(map(len, scores))
        known: dict[int, int] = {}
        for batch in batches:
            totals = []
            for _, offsets, data in text_blocks(batch["text"]):
                if not len(data):
                    totals.append(np.zeros(len(offsets) - 1, dtype=np.int64))
                    continue
                starts, ends = pre_tokens(data, offsets)
                hashes, at, back = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
                raw = data.tobytes()
                counts = [known.get(h, 0) for h in hashes.tolist()]
                new = sorted((raw[starts[at[i]]:ends[at[i]]], i) for i, c in enumerate(counts) if not c)
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                for (_, i), count in zip(new, count_pieces([t for t, _ in new], scores, longest)):
                    counts[i] = count
                    if len(known) < REMEMBERED:
                        known[int(hashes[i])] = count
                sums = np.concatenate(([0], np.cumsum(np.array(counts, dtype=np.int64)[back])))
                totals.append(np.diff(sums[np.searchsorted(starts, offsets)]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.concatenate(totals) if totals else np.empty(0, np.int64))], names=["id", "n_tokens"])
    return run


def count_tokens(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` for each row of ``documents``, with the pieces in the file ``vocabulary``."""
    spark = documents.sparkSession
    ship_package(spark)
    scores = spark.sparkContext.broadcast(read_pieces(spark, vocabulary))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_count(scores), f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long")
