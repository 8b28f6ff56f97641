"""Remove lines that a document has in common with an earlier one, by alignment.

Two documents are compared if they share ``min_lines`` consecutive lines or a
long line, one of at least ``min_words`` words: each such run names one partner
for every later document that holds it, the first document with that run.  So
every repeated block has a partner that holds it, and a run in half the corpus
gives as many pairs as documents, not their square.  A document is also compared
with the first one that equals it line by line.

A pair is aligned with a patience diff: lines that occur once in both texts and
in the same order are anchors, and anchors grow over equal neighbours.  The gaps
between them are aligned in the same way; where no line occurs once in both, the
longest common run is the anchor.  Common blocks of at least ``min_lines`` lines
or with a long line are deleted from the later document.  Blocks that the
two texts hold in another order are not aligned all at once, so some of them stay.

Lines without a character are not compared.  Null texts stay null.  Rows that
repeat both id and text are one document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.hashing import (NOT_SPACE, hash_ranges, hash_sequences, text_blocks, token_ranges,
                                     without_ranges)
from meterledger.llm.shipping import ship_package
from meterledger.llm.words import window_hashes
from meterledger.sources.sinks import checkpoint_root

IN_LINE = np.ones(256, dtype=bool)
IN_LINE[10] = False


def _line_hashes(min_words: int):
    """The hashes of the lines of each text; those of long lines are odd, all others even."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes = [np.zeros(1, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
            for _, offsets, data in text_blocks(batch["text"]):
                starts, ends = token_ranges(data, offsets, IN_LINE)
                words, _ = token_ranges(data, offsets, NOT_SPACE)
                long = np.searchsorted(words, ends) - np.searchsorted(words, starts) >= min_words
                hashes.append(hash_ranges(data, starts, ends) & ~np.uint64(1) | long.astype(np.uint64))
                counts.append(np.diff(np.searchsorted(starts, offsets)))
            lines = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                                             pa.array(np.concatenate(hashes).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], lines], names=["id", "text_hash", "lines"])
    return run


def _unique_anchors(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """The longest run of lines that occur once in both texts, in the same order."""
    in_later, in_earlier = Counter(later), Counter(earlier)
    where = {line: j for j, line in enumerate(earlier) if in_earlier[line] == 1}
    unique = [(i, where[line]) for i, line in enumerate(later) if in_later[line] == 1 and line in where]
    tops: list[int] = []
    chain: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(unique):
        pile = bisect_left(tops, j)
        before.append(chain[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [j]
        chain[pile:pile + 1] = [k]
    anchors = []
    k = chain[-1] if chain else -1
    while k >= 0:
        anchors.append(unique[k])
        k = before[k]
    return anchors[::-1]


def _longest_run(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Where the longest common run of lines starts in both texts; nothing where they share no line."""
    sides = [np.array(side, dtype=np.int64).view(np.uint64) for side in (later, earlier)]
    found: list[tuple[int, int]] = []
    low, high = 0, min(len(later), len(earlier)) + 1
    while high - low > 1:
        size = (low + high) // 2
        runs = [hash_sequences(side, np.arange(len(side) - size + 1), np.arange(size, len(side) + 1)) for side in sides]
        _, i, j = np.intersect1d(*runs, return_indices=True)
        if len(i):
            low, found = size, [(int(i.min()), int(j[i.argmin()]))]
        else:
            high = size
    return found


def common_blocks(later: list[int], earlier: list[int], min_lines: int = 2,
                  long: set[int] | frozenset[int] = frozenset()) -> list[tuple[int, int]]:
    """Line ranges of ``later`` that a patience diff aligns with ``earlier``.

    Each has at least ``min_lines`` lines or one of the lines in ``long``.
    """
    if later == earlier:
        return [(0, len(later))]
    blocks: list[tuple[int, int]] = []
    gaps = [(0, len(later), 0, len(earlier))]
    while gaps:
        done_i, end_i, done_j, end_j = gaps.pop()
        a, b = later[done_i:end_i], earlier[done_j:end_j]
        # Lines outside any common block would only keep blocks from being aligned.
        runs = {tuple(b[j:j + min_lines]) for j in range(len(b) - min_lines + 1)}
        shared = long.intersection(b)
        usable = {i for i, line in enumerate(a) if line in shared} | {
            i + k for i in range(len(a) - min_lines + 1) if tuple(a[i:i + min_lines]) in runs for k in range(min_lines)}
        if not usable:
            continue
        absent = next(line for line in count() if line not in b)
        a = [line if i in usable else absent for i, line in enumerate(a)]
        anchors = _unique_anchors(a, b) or _longest_run(a, b)
        first_i, first_j = done_i, done_j
        for i, j in ((first_i + i, first_j + j) for i, j in anchors):
            if i < done_i or j < done_j:
                continue  # inside the block before
            low = 0
            while i - low > done_i and j - low > done_j and later[i - low - 1] == earlier[j - low - 1]:
                low += 1
            high = 1
            while i + high < end_i and j + high < end_j and later[i + high] == earlier[j + high]:
                high += 1
            blocks.append((i - low, i + high))
            gaps.append((done_i, i - low, done_j, j - low))
            done_i, done_j = i + high, j + high
        gaps.append((done_i, end_i, done_j, end_j))
    return sorted((a, b) for a, b in blocks if b - a >= min_lines or not long.isdisjoint(later[a:b]))


def _align(min_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [common_blocks(a, b, min_lines, {line for line in a if line % 2})
                      for a, b in zip(batch["lines"].to_pylist(), batch["earlier"].to_pylist())]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array([[{"first": a, "stop": b} for a, b in x] for x in blocks], kind)],
                names=["id", "text_hash", "blocks"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, blocks in zip(batch["text"], batch["blocks"].to_pylist()):
            body = text.as_py()
            data = np.frombuffer((body or "").encode(), dtype=np.uint8)
            starts, ends = token_ranges(data, np.array([0, len(data)]), IN_LINE) if len(data) else ([], [])
            gone = np.zeros(len(starts), dtype=bool)
            for b in (x for part in blocks or () for x in part):
                gone[b["first"]:b["stop"]] = True
            if gone.any():
                body = without_ranges(data.tobytes(), starts[gone], np.minimum(ends[gone] + 1, len(data))).decode()
            texts.append(body)
            totals.append(len(starts))
            removed.append(np.flatnonzero(gone).tolist())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["text_hash"], pa.array(totals, pa.int64()), pa.array(removed, pa.list_(pa.int64())),
             pa.array(texts, pa.string())], names=["id", "text_hash", "n_lines", "removed", "text"])


def remove_common_lines(documents: DataFrame, min_lines: int = 2, min_words: int = 20,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the blocks of lines that they have in common with an earlier document.

    Returns a row for each row of ``documents``: ``id``, ``text_hash`` (of the
    input), ``n_lines``, ``removed`` (positions, from 0, of deleted lines among
    those with a character) and the remaining ``text``.
    """
    ship_package(documents.sparkSession)
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                             F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    listed = (texts.mapInArrow(_line_hashes(min_words), f"id {id_type}, text_hash long, lines array<long>")
              .where("size(lines) > 0").checkpoint())
    own = F.struct("id", "text_hash")
    runs = (f"array_distinct(concat({window_hashes('lines', min_lines)}, array(xxhash64(lines)), "
            "filter(lines, line -> line % 2 != 0)))")
    held = listed.select(own.alias("later"), F.explode(F.expr(runs)).alias("run"))
    # Written before it is joined, so that adaptive execution can split the partition of a frequent run.
    shared = (held.groupBy("run").agg(F.min("later").alias("partner"), F.max("later").alias("last"))
              .where("last > partner").drop("last").checkpoint())
    pairs = held.join(shared, "run").where("later > partner").select("later", "partner").distinct()
    sides = listed.select(own.alias("doc"), "lines").dropDuplicates(["doc"])
    aligned = (pairs.join(sides.select(F.col("doc").alias("partner"), F.col("lines").alias("earlier")), "partner")
               .join(sides.withColumnRenamed("doc", "later"), "later")
               .select("later.id", "later.text_hash", "lines", "earlier")
               .mapInArrow(_align(min_lines), f"id {id_type}, text_hash long, blocks array<struct<first:int,stop:int>>"))
    deleted = (aligned.where("size(blocks) > 0").groupBy(F.col("id").alias("d_id"), F.col("text_hash").alias("d_hash"))
               .agg(F.collect_set("blocks").alias("blocks")))
    return (texts.join(deleted, texts["id"].eqNullSafe(deleted["d_id"]) & (texts["text_hash"] == deleted["d_hash"]), "left")
            .select("id", "text_hash", "text", "blocks")
            .mapInArrow(_cut, f"id {id_type}, text_hash long, n_lines long, removed array<long>, text string"))
