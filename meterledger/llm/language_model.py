"""An interpolated modified Kneser-Ney model of bigrams or trigrams, trained and applied with Spark.

Counting runs in three shuffles over the same hash ranges of words: the words,
the words that follow each word, and the number of different words before each
word.  A trigram model counts the words after each pair first; its bigrams then
count the different words before them.  Tasks send sums of equal keys, not tokens.  For every range the model
holds plain arrays sorted by hash in the shared checkpoint folder.  Workers map
these files into memory and read only the pages that their texts touch, so the
model may be larger than a worker's memory.

Texts are split at ASCII white space, A-Z count as a-z, and an end token closes
every text and opens the next.  A null or empty text is the end token alone.
Words never seen share one unknown word's probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.hashing import mix, text_blocks, words_of
from meterledger.llm.names import array_folder, by_part, load_array, part_of, store_array
from meterledger.llm.shipping import ship_package

# Hash of the token that ends a text.
END = np.uint64(0x5DEECE66D)
# Keys a task gathers before it adds up equal ones.
PENDING = 2_000_000

# A trigram: the numbers of its first two words as one, and that of the third.
TRIGRAM = np.dtype([("context", "<u8"), ("word", "<u4")])

COUNTED = "part int, keys binary, counts binary"
STORED = "part int, file string, size long, sums array<long>"


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys["word"], keys["context"])) if keys.dtype == TRIGRAM else np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of runs of texts, and where each text's tokens start and end."""
    for _, offsets, data in text_blocks(texts):
        words, at = words_of(data, offsets)
        yield np.insert(words, at[1:], END), at + np.arange(len(at))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; every text follows an end token."""
    return np.concatenate((tokens[-1:], tokens[:-1]))


def _counts(parts: int, keys_of: Callable) -> Callable:
    """Sum equal keys of a task; ``keys_of`` makes (part, key) arrays of a run of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = keys_of()
        pending: dict[str, list] = {"part": [], "key": [], "count": []}
        size = 0

        def flush() -> pa.RecordBatch:
            part, key, count = (np.concatenate(pending[k]) for k in ("part", "key", "count"))
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in range(parts):
                own = order[edges[p]:edges[p + 1]]
                if len(own):
                    keys, counts = _sum_equal(key[own], count[own])
                    rows.append((p, keys.tobytes(), counts.astype(np.uint32).tobytes()))
            for k in pending:
                pending[k].clear()
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                                              names=["part", "keys", "counts"])

        for batch in batches:
            for tokens, _ in _tokens(batch["text"]):
                part, key = find(tokens)
                pending["part"].append(part)
                pending["key"].append(key)
                pending["count"].append(np.ones(len(key), dtype=np.int64))
                size += len(key)
                if size > PENDING:
                    yield flush()
                    size = 0
        if size:
            yield flush()
    return run


def _merge(finish: Callable, schema: list[str], kind: type | np.dtype = np.uint64) -> Callable:
    """Add up the counts of each part and hand its sorted keys and counts to ``finish``, which makes output rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["part"].to_pylist(), b["keys"], b["counts"]))
        for part, own in groupby(rows, key=lambda r: r[0]):
            keys, counts = [], []
            for _, k, c in own:
                keys.append(np.frombuffer(k.as_buffer(), dtype=kind))
                counts.append(np.frombuffer(c.as_buffer(), dtype=np.uint32).astype(np.int64))
            for row in finish(part, *_sum_equal(np.concatenate(keys), np.concatenate(counts))):
                yield pa.RecordBatch.from_pylist([dict(zip(schema, row))], schema=_SCHEMAS[len(schema)])
    return run


_SCHEMAS = {4: pa.schema([("part", pa.int32()), ("file", pa.string()), ("size", pa.int64()), ("sums", pa.list_(pa.int64()))]),
            5: pa.schema([("part", pa.int32()), ("file", pa.string()), ("sums", pa.list_(pa.int64())),
                          ("keys", pa.binary()), ("counts", pa.binary())])}


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(n: list[int]) -> list[float]:
    """Discounts of counts 1, 2 and from 3 on, from the numbers of keys counted once to four times."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return [min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else 0.5 * k for k in (1, 2, 3)]


def _discounted(counts: np.ndarray, cuts: list[float]) -> np.ndarray:
    return counts - np.array([0.0, *cuts])[np.minimum(counts, 3)]


@dataclass
class NgramModel:
    """Where the arrays of a trained model lie, and its totals.  Small; tasks open the arrays themselves."""

    folder: str
    parts: int
    words: dict[int, tuple[str, int]]   # part -> file of (hash, count) arrays, number of words
    followers: dict[int, str]           # part -> file of bigram keys and counts
    histories: dict[int, str]           # part -> file with the number of words before each word
    tokens: int = 0
    distinct: int = 0
    bigrams: int = 0
    cuts: tuple = ()                    # discounts of bigram counts
    low_cuts: tuple = ()                # discounts of history counts
    low_left: float = 0.0               # share that the lower order leaves to all words alike
    # Trigram models only: part -> files of word pairs and of what follows them, number of pairs
    pairs: dict[int, tuple[str, str, int]] = field(default_factory=dict)
    top_cuts: tuple = ()                # discounts of trigram counts

    def starts(self) -> np.ndarray:
        return np.cumsum([0] + [self.words.get(p, ("", 0))[1] for p in range(self.parts)])


class Reader:
    """Looks words and bigrams up in the mapped arrays of a model."""

    def __init__(self, model: NgramModel):
        self.model, self.first = model, model.starts()
        self.open: dict[tuple, np.ndarray] = {}

    def _array(self, name: str, kind: type) -> np.ndarray:
        if (name, kind) not in self.open:
            self.open[name, kind] = load_array(self.model.folder, name, kind)
        return self.open[name, kind]

    def _parts(self, part: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Ranges of a sorted array of part numbers."""
        edges = np.searchsorted(part, np.arange(self.model.parts + 1))
        for p in np.flatnonzero(np.diff(edges)):
            yield int(p), slice(edges[p], edges[p + 1])

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and training count of each of the sorted ``hashes``."""
        number, count = np.full(len(hashes), -1, dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
        for p, own in self._parts(part_of(hashes, self.model.parts)):
            name, size = self.model.words.get(p, ("", 0))
            if size:
                stored = self._array(name, np.uint64)
                at = np.minimum(np.searchsorted(stored[:size], hashes[own]), size - 1)
                known = stored[at] == hashes[own]
                number[own] = np.where(known, at + self.first[p], -1)
                count[own] = np.where(known, stored[size + at].astype(np.int64), 0)
        return number, count

    def histories(self, number: np.ndarray) -> np.ndarray:
        """How many different words come before each of the words, given in order of their numbers."""
        out = np.zeros(len(number), dtype=np.int64)
        for p, own in self._parts(np.searchsorted(self.first, number, side="right") - 1):
            if p in self.model.histories:
                out[own] = self._array(self.model.histories[p], np.uint32)[number[own] - self.first[p]]
        return out

    def contexts(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens follow each word, and the share that discounts leave to the lower order."""
        total, left = np.zeros(len(number)), np.ones(len(number))
        for p, own in self._parts(np.searchsorted(self.first, number, side="right") - 1):
            if p in self.model.followers:
                size = self.model.words[p][1]
                stats = self._array(self.model.followers[p], np.uint64)[:4 * size].reshape(4, size)[:, number[own] - self.first[p]]
                total[own] = stats[0]
                left[own] = np.where(stats[0] > 0, (np.array(self.model.cuts) @ stats[1:]) / np.maximum(stats[0], 1), 1.0)
        return total, left

    def bigrams(self, keys: np.ndarray) -> np.ndarray:
        """Training counts of the sorted bigram ``keys``."""
        out = np.zeros(len(keys), dtype=np.int64)
        for p, own in self._parts(np.searchsorted(self.first, (keys >> np.uint64(32)).astype(np.int64), side="right") - 1):
            if p in self.model.followers:
                stored = self._array(self.model.followers[p], np.uint64)[4 * self.model.words[p][1]:]
                size = len(stored) // 2
                at = np.minimum(np.searchsorted(stored[:size], keys[own]), size - 1)
                out[own] = np.where(stored[at] == keys[own], stored[size + at].astype(np.int64), 0)
        return out


    def trigrams(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training counts of trigrams, of their first two words, and the share that discounts leave to bigrams."""
        seen, total, left = np.zeros(len(word), dtype=np.int64), np.zeros(len(word)), np.ones(len(word))
        part = part_of(mix(context), self.model.parts)
        order = np.lexsort((word, context, part))
        for p, own in self._parts(part[order]):
            names, followers, size = self.model.pairs.get(p, ("", "", 0))
            if size:
                stored, own = self._array(names, np.uint64), order[own]
                at = np.minimum(np.searchsorted(stored, context[own]), size - 1)
                known = stored[at] == context[own]
                own, at = own[known], at[known]
                stored = self._array(followers, np.uint64)
                stats = stored[:4 * size].reshape(4, size)[:, at]
                total[own], left[own] = stats[0], (np.array(self.model.top_cuts) @ stats[1:]) / stats[0]
                stored = stored[4 * size:]
                size = len(stored) // 2
                keys = (at.astype(np.uint64) << np.uint64(32)) | word[own]
                at = np.minimum(np.searchsorted(stored[:size], keys), size - 1)
                seen[own] = np.where(stored[at] == keys, stored[size + at].astype(np.int64), 0)
        return seen, total, left


def _pairs_before(number: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The two tokens before each as one key; what comes before the end of the last text doesn't count."""
    before = _before(number)
    return (np.where(_before(ends), before, _before(before)) << np.uint64(32)) | before


def _trigram_keys(model: NgramModel) -> Callable:
    def start() -> Callable:
        reader = Reader(model)

        def find(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            distinct, back = np.unique(tokens, return_inverse=True)
            number = reader.find_words(distinct)[0].astype(np.uint64)[back]
            keys = np.empty(len(tokens), dtype=TRIGRAM)
            keys["context"], keys["word"] = _pairs_before(number, tokens == END), number
            return part_of(mix(keys["context"]), model.parts), keys
        return find
    return start


def _follower_stats(context: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """For each of ``size`` contexts: how many tokens follow, and how many keys were counted once, twice and more often."""
    return [np.bincount(context, weights=counts, minlength=size).astype(np.uint64)] + [
        np.bincount(context[own], minlength=size).astype(np.uint64) for own in (counts == 1, counts == 2, counts >= 3)]


def _bigram_keys(model: NgramModel) -> Callable:
    def start() -> Callable:
        reader = Reader(model)

        def find(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            distinct, back = np.unique(tokens, return_inverse=True)
            number = reader.find_words(distinct)[0].astype(np.uint64)[back]
            before = _before(number)
            return part_of(_before(tokens), model.parts), (before << np.uint64(32)) | number
        return find
    return start


def train(documents: DataFrame, text_col: str = "text", order: int = 2) -> NgramModel:
    """Count ``documents`` and store the model in the shared checkpoint folder.

    ``order`` is 2 for bigrams or 3 for trigrams, which predict better and
    take about three times the disk space.  A model numbers its words, fewer
    than 2^32 different ones.
    """
    if order not in (2, 3):
        raise ValueError(f"order is 2 or 3, not {order}")
    spark = documents.sparkSession
    ship_package(spark)
    folder = array_folder(spark, "bigrams")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(text_col).alias("text"))

    def word_keys() -> Callable:
        return lambda tokens: (part_of(tokens, parts), tokens)

    def store_words(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        yield part, store_array(folder, np.concatenate((keys, counts.view(np.uint64)))), len(keys), [int(counts.sum())]

    stored = by_part(texts.mapInArrow(_counts(parts, word_keys), COUNTED), parts).mapInArrow(
        _merge(store_words, ["part", "file", "size", "sums"]), STORED).collect()  # a row for each part
    model = NgramModel(folder, parts, {r.part: (r.file, r.size) for r in stored}, {}, {},
                        tokens=sum(r.sums[0] for r in stored), distinct=sum(r.size for r in stored))
    if model.distinct >= 1 << 32:
        raise ValueError("a bigram model numbers at most 2^32 distinct words")
    first = model.starts()

    def store_followers(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        size = model.words[part][1]
        before = (keys >> np.uint64(32)).astype(np.int64) - first[part]
        name = store_array(folder, np.concatenate(_follower_stats(before, counts, size) + [keys, counts.view(np.uint64)]))
        words, histories = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        edges = np.searchsorted(words.astype(np.int64), first)
        for p in range(parts):
            own = slice(edges[p], edges[p + 1])
            if edges[p] < edges[p + 1] or p == part:
                yield (p, name if p == part else None, _count_of_counts(counts) if p == part else None,
                       words[own].tobytes(), histories[own].astype(np.uint32).tobytes())

    def store_trigrams(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        pairs, context = np.unique(keys["context"], return_inverse=True)
        followers = (context.astype(np.uint64) << np.uint64(32)) | keys["word"]
        names = store_array(folder, pairs), store_array(folder, np.concatenate(
            _follower_stats(context, counts, len(pairs)) + [followers, counts.view(np.uint64)]))
        yield part, " ".join(names), [*_count_of_counts(counts), len(pairs)], b"", b""
        # The same last two words after different first ones.
        ends, before = np.unique((keys["context"] << np.uint64(32)) | keys["word"], return_counts=True)
        edges = np.searchsorted((ends >> np.uint64(32)).astype(np.int64), first)
        for p in np.flatnonzero(np.diff(edges)):
            own = slice(edges[p], edges[p + 1])
            yield int(p), None, None, ends[own].tobytes(), before[own].astype(np.uint32).tobytes()

    sent = ["part", "file", "sums", "keys", "counts"]
    sent_types = "part int, file string, sums array<long>, keys binary, counts binary"
    if order == 3:
        grown = by_part(texts.mapInArrow(_counts(parts, _trigram_keys(model)), COUNTED), parts).mapInArrow(
            _merge(store_trigrams, sent, TRIGRAM), sent_types).checkpoint()
        named = grown.where("file IS NOT NULL").select("part", "file", "sums").collect()  # a row for each part
        model.pairs = {r.part: (*r.file.split(), r.sums[4]) for r in named}
        model.top_cuts = tuple(discounts([sum(r.sums[k] for r in named) for k in range(4)]))
        bigrams = grown.where("file IS NULL").select("part", "keys", "counts")
    else:
        bigrams = texts.mapInArrow(_counts(parts, _bigram_keys(model)), COUNTED)
    followed = by_part(bigrams, parts).mapInArrow(_merge(store_followers, sent), sent_types).checkpoint()
    named = followed.where("file IS NOT NULL").select("part", "file", "sums").collect()
    model.followers = {r.part: r.file for r in named}
    model.cuts = tuple(discounts([sum(r.sums[k] for r in named) for k in range(4)]))

    def store_histories(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        dense = np.zeros(model.words[part][1], dtype=np.uint32)
        dense[keys.astype(np.int64) - first[part]] = counts
        yield part, store_array(folder, dense), len(keys), [*_count_of_counts(counts), int((counts >= 3).sum()), int(counts.sum())]

    last = by_part(followed.where("octet_length(keys) > 0").select("part", "keys", "counts"), parts).mapInArrow(
        _merge(store_histories, ["part", "file", "size", "sums"]), STORED).collect()
    model.histories = {r.part: r.file for r in last}
    n = [sum(r.sums[k] for r in last) for k in range(6)]
    model.low_cuts, model.bigrams = tuple(discounts(n[:4])), n[5]
    model.low_left = (model.low_cuts[0] * n[0] + model.low_cuts[1] * n[1] + model.low_cuts[2] * n[4]) / n[5] if n[5] else 1.0
    return model


def _scores(model: NgramModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        even = 1 / (model.distinct + 1)
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for tokens, at in _tokens(batch["text"]):
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))
                distinct, back = np.unique(tokens, return_inverse=True)
                number, count = reader.find_words(distinct)
                known = np.flatnonzero(number >= 0)  # hashes in order have numbers in order
                low = np.full(len(distinct), model.low_left * even)
                total, left = np.zeros(len(distinct)), np.ones(len(distinct))
                if model.bigrams:
                    low[known] += np.maximum(_discounted(reader.histories(number[known]), model.low_cuts), 0) / model.bigrams
                total[known], left[known] = reader.contexts(number[known])
                before = _before(back)
                keys = (number[before].astype(np.uint64) << np.uint64(32)) | number[back].astype(np.uint64)
                whole = (number[before] >= 0) & (number[back] >= 0)
                pairs, again = np.unique(keys[whole], return_inverse=True)
                seen = np.zeros(len(tokens), dtype=np.int64)
                seen[whole] = reader.bigrams(pairs)[again]
                high = np.maximum(_discounted(seen, model.cuts), 0) / np.maximum(total[before], 1)
                chance = high + left[before] * low[back]
                if model.pairs:
                    context = _pairs_before(number[back].astype(np.uint64), tokens == END)
                    seen, total, left = reader.trigrams(context, number[back].astype(np.uint64))
                    chance = np.maximum(_discounted(seen, model.top_cuts), 0) / np.maximum(total, 1) + left * chance
                score = np.log10(chance)
                base = np.log10((count + 1) / (model.tokens + model.distinct + 1))[back]
                rows = len(at) - 1
                for out, values in zip(columns, (np.diff(at), np.bincount(text, weights=count[back] > 0, minlength=rows).astype(np.int64),
                                                 np.bincount(text, weights=base, minlength=rows),
                                                 np.bincount(text, weights=score, minlength=rows))):
                    out.append(values)
            kinds = (np.int64, np.int64, np.float64, np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(np.concatenate(c or [np.empty(0)]).astype(k)) for c, k in zip(columns, kinds))],
                names=["id", "n_tokens", "n_known", "unigram_score", "score"])
    return run


def score(documents: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The model's log10 probability of every text.

    Returns a row for each row of ``documents``: ``id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``unigram_score`` (log10 probability
    under add-one unigram counts), ``score`` and ``perplexity``.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(_scores(model), f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
                             "unigram_score double, score double")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
