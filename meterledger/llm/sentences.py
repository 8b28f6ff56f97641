"""Remove passages that repeat across a corpus, sentence by sentence.

For every sentence, the shortest runs of at least ``min_sentences`` sentences
with at least ``min_words`` words that start and that end with it are hashed.
Equal runs meet in a global join; the first occurrence (smallest document id,
then position) stays, and every sentence that any later occurrence covers is
removed.  Of a repeated passage, the runs that start in it reach its last
sentences only if these are long enough by themselves; the run that ends with
the last one covers them in any case.

Sentences end with ``.``, ``!`` or ``?`` before white space, with a line or
with the text.  Runs compare words without regard to the case of A-Z or to
white space.  Null texts stay null and empty ones empty.  Rows that repeat both
id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.hashing import (LOWERED, NOT_SPACE, hash_ranges, hash_sequences, text_blocks, token_ranges,
                                     without_ranges)
from meterledger.llm.shipping import ship_package
from meterledger.sources.sinks import checkpoint_root

ENDS = np.zeros(256, dtype=bool)
ENDS[[ord(c) for c in ".!?"]] = True


def sentence_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends of a block of texts, and the first word of each sentence plus the number of words."""
    starts, ends = token_ranges(data, offsets, NOT_SPACE)
    if not len(starts):
        return starts, ends, np.zeros(1, dtype=np.int64)
    lines = np.flatnonzero(data == 10)
    new_line = np.searchsorted(lines, starts[1:]) > np.searchsorted(lines, ends[:-1])
    new_text = np.searchsorted(offsets, starts[1:], side="right") > np.searchsorted(offsets, starts[:-1], side="right")
    breaks = ENDS[data[ends[:-1] - 1]] | new_line | new_text
    return starts, ends, np.concatenate(([0], np.flatnonzero(breaks) + 1, [len(starts)]))


def _runs(min_sentences: int, min_words: int):
    """Place, hash and length of the shortest runs that start and that end with each sentence of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch["text"]):
                starts, ends, first = sentence_bounds(data, offsets)
                words = hash_ranges(data, starts, ends, LOWERED)
                own = np.searchsorted(starts[first[:-1]], offsets)  # first sentence of each text, and the end
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(own))
                at = np.arange(len(first) - 1)
                stop = np.maximum(at + min_sentences, np.searchsorted(first, first[:-1] + min_words))
                start = np.minimum(at + 1 - min_sentences, np.searchsorted(first, first[1:] - min_words, side="right") - 1)
                onward = stop <= own[text + 1]
                # A run that is the shortest from both ends counts once.
                back = (start >= own[text]) & (stop[np.maximum(start, 0)] != at + 1)
                for low, high in ((at[onward], stop[onward]), (start[back], at[back] + 1)):
                    rows = pa.array(text[low] + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(rows), batch["text_hash"].take(rows), pa.array((low - own[text[low]]).astype(np.int32)),
                         pa.array(hash_sequences(words, first[low], first[high]).view(np.int64)),
                         pa.array((high - low).astype(np.int32))], names=["id", "text_hash", "at", "run", "sentences"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the sentences named by ``repeats``, with the white space after them."""
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, repeats in zip(batch["text"], batch["repeats"].to_pylist()):
            body = text.as_py()
            data = np.frombuffer((body or "").encode(), dtype=np.uint8)
            starts, _, first = sentence_bounds(data, np.array([0, len(data)]))
            gone = np.zeros(len(first), dtype=np.int32)
            for r in repeats or ():
                gone[r["at"]] += 1
                gone[r["at"] + r["sentences"]] -= 1
            gone = np.flatnonzero(np.cumsum(gone)[:-1])
            if len(gone):
                edges = np.append(starts[first[:-1]], len(data))
                body = without_ranges(data.tobytes(), edges[gone], edges[gone + 1]).decode()
            texts.append(body)
            totals.append(len(first) - 1)
            removed.append(gone.tolist())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["text_hash"], pa.array(totals, pa.int64()), pa.array(removed, pa.list_(pa.int64())),
             pa.array(texts, pa.string())], names=["id", "text_hash", "n_sentences", "removed", "text"])


def remove_repeated_passages(documents: DataFrame, min_sentences: int = 2, min_words: int = 20,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages that an earlier document, or an earlier place of the same one, holds.

    Returns a row for each row of ``documents``: ``id``, ``text_hash`` (of the
    input), ``n_sentences``, ``removed`` (positions, from 0, of removed
    sentences) and the remaining ``text``.
    """
    ship_package(documents.sparkSession)
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                             F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(_runs(min_sentences, min_words), f"id {id_type}, text_hash long, at int, run long, sentences int")
    # Written before they are joined, so that adaptive execution can split the partition of a frequent run.
    repeated = runs.groupBy("run").count().where("count > 1").select("run").checkpoint()
    found = runs.join(repeated, "run").checkpoint()
    place = F.struct("id", "text_hash", "at")
    firsts = found.groupBy("run").agg(F.min(place).alias("first")).checkpoint()
    repeats = (found.join(firsts, "run").where(place > F.col("first"))
               .groupBy(F.col("id").alias("r_id"), F.col("text_hash").alias("r_hash"))
               .agg(F.collect_set(F.struct("at", "sentences")).alias("repeats")))
    return (texts.join(repeats, texts["id"].eqNullSafe(repeats["r_id"]) & (texts["text_hash"] == repeats["r_hash"]), "left")
            .select("id", "text_hash", "text", "repeats")
            .mapInArrow(_cut, f"id {id_type}, text_hash long, n_sentences long, removed array<long>, text string"))
