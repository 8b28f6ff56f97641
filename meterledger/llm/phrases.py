"""Find phrases whose words occur together far more often than apart.

A phrase is rated by how often it occurs against its parts: cut after its
first words, a phrase that occurs ``a`` times and parts that occur ``l`` and
``r`` times give ``2a / (l + r)``, and the worst cut counts.

1. Counting.  A phrase can only be frequent if its words are, and then its word
   pairs.  Three passes over the texts count hashes of words, of pairs of frequent
   words, and of longer phrases made of frequent pairs; bit tables of fixed size
   mark the frequent ones.  A last pass sends only marked phrases, and counts them
   exactly by their text.  A bit set by chance costs an extra row, never a wrong
   count.
2. Rating.  The counts are kept as two sorted streams, one in the order of
   first words and one in the order of last words.  In the first, a phrase comes
   right after the phrases it begins with, so one scan that remembers these gives
   every phrase the counts of its beginnings, and of its longest-lived extension
   by a word after it.  The second does the same for endings.  A merge join of
   both streams brings the parts of every cut together.

Groups, such as languages, are rated apart; a null group is ``und``.  Phrases do
not cross sentence marks, line ends or texts.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.llm.hashing import BASE, LOWERED, hash_ranges, mix, text_blocks, token_ranges
from meterledger.llm.shipping import ship_package
from meterledger.sources.sinks import checkpoint_root

# Bytes that end a piece of text, and those that end a word.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?\n\v\f\r"]] = True
IN_WORD = ~PIECE_ENDS
IN_WORD[[*b" \t"]] = False
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Bits of the table of frequent hashes (8 MB), whatever the size of the corpus.
TABLE_BITS = 1 << 26
# Parts that hashes are dealt to.  The part and 32 more bits are counted; phrases that share them are at worst
# counted once more by their text.
PART_BITS = 10
# Hashes that a task gathers before it counts them, and bytes of text whose phrases it counts together.
PENDING = 4_000_000
PHRASE_BLOCK = 4 << 20
# Parts of each group that are ranked apart before the best of all are.
RANKED_APART = 64


class Words:
    """The words of a block of texts: their places, hashes within their group, and pieces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray):
        self.starts, self.ends = token_ranges(data, offsets, IN_WORD)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(self.starts, offsets)))
        self.hashes = hash_ranges(data, self.starts, self.ends, LOWERED) ^ groups[self.text]
        marks = np.flatnonzero(PIECE_ENDS[data])
        cut = np.searchsorted(marks, self.starts[1:]) > np.searchsorted(marks, self.ends[:-1])
        self.piece = np.concatenate(([0], np.cumsum(cut | (np.diff(self.text) > 0))))

    def together(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on lie in one piece."""
        return self.piece[size - 1:] == self.piece[:len(self.piece) - size + 1]

    def phrases(self, size: int) -> np.ndarray:
        """Hashes of every ``size`` consecutive words."""
        out = self.hashes[:len(self.hashes) - size + 1]
        for k in range(1, size):
            out = mix(out * np.uint64(BASE) + self.hashes[k:len(self.hashes) - size + 1 + k])
        return out


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    at = hashes & np.uint64(TABLE_BITS - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def frequent_pairs(words: Words, table: np.ndarray) -> np.ndarray:
    """For each word but the last, whether it and the next lie in one piece and are both marked."""
    known = marked(table, words.hashes)
    return words.together(2) & known[1:] & known[:-1]


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple]:
    for batch in batches:
        groups = batch["mark"].to_numpy(zero_copy_only=False).view(np.uint64)
        for row, offsets, data in text_blocks(batch["text"], limit):
            yield batch["lang"].slice(row, len(offsets) - 1), data, Words(data, offsets, groups[row:row + len(offsets) - 1])


def pack(hashes: np.ndarray, enough: int) -> pa.RecordBatch:
    """Hashes with their counts, as one list of 32-bit names for every part and count.

    Most hashes of a task occur once or twice, so a hash costs little more than
    its 4 bytes.  Counts of ``enough`` or more are as good as ``enough``.
    """
    keys, counts = np.unique(hashes & np.uint64((1 << 32 + PART_BITS) - 1), return_counts=True)
    parts, counts = (keys >> np.uint64(32)).astype(np.int32), np.minimum(counts, enough).astype(np.int32)
    order = np.lexsort((counts, parts))
    keys, parts, counts = keys[order], parts[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(parts) != 0) | (np.diff(counts) != 0)))[:len(keys)])
    names = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)).astype(np.int32)), pa.array(keys.astype(np.uint32).view(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(parts[first]), pa.array(counts[first]), names], names=["part", "count", "names"])


def _count(hashes_of: Callable[[Words], np.ndarray], enough: int) -> Callable:
    """Count hashes inside a task, so that a pair that a third of all texts repeat is sent once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for _, _, words in _blocks(batches, PENDING):
            if len(words.starts):
                pending.append(hashes_of(words))
                size += len(pending[-1])
            if size > PENDING:
                yield pack(np.concatenate(pending), enough)
                pending, size = [], 0
        if size:
            yield pack(np.concatenate(pending), enough)
    return run


def frequent_table(texts: DataFrame, hashes_of: Callable[[Words], np.ndarray], min_count: int) -> Broadcast:
    """A bit for every hash that occurs ``min_count`` times or more, sent to all workers."""
    # The lists are unpacked after the shuffle, which already brings equal names together.
    counts = (texts.mapInArrow(_count(hashes_of, min_count), "part int, count int, names array<int>").repartition("part")
              .select("part", "count", F.explode("names").alias("name")).groupBy("part", "name").agg(F.sum("count").alias("count")))
    # Positions of bits start at 1 in Spark's bitmap functions.
    place = counts.where(F.col("count") >= min_count).select(F.expr(f"CAST(name & {TABLE_BITS - 1} AS BIGINT) + 1").alias("place"))
    bits = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for part in bits.collect():  # the table, at most
        own = np.frombuffer(part.bits, dtype=np.uint8)
        table[(part.part - 1) * len(own):part.part * len(own)] = own
    return texts.sparkSession.sparkContext.broadcast(table)


def chains(words: Words, longest: int, known: Broadcast, pairs: Broadcast) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every size up to ``longest``: the places of phrases whose words and pairs are all frequent, and their hashes."""
    joined = frequent_pairs(words, known.value) & marked(pairs.value, words.phrases(2))
    keep = marked(known.value, words.hashes)
    for size in range(1, min(longest, len(words.starts)) + 1):
        if size > 1:
            keep = keep[:-1] & joined[size - 2:]
        yield size, np.flatnonzero(keep), words.phrases(size)[keep]


def _spell(longest: int, known: Broadcast, pairs: Broadcast, longer: Broadcast) -> Callable:
    """Texts and counts of all phrases that may be frequent; the empty phrase counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, data, words in _blocks(batches, PHRASE_BLOCK):
            lower = data.tobytes().translate(LOWER)
            per_text = np.bincount(words.text, minlength=len(langs))
            found: list[tuple] = [(np.arange(len(langs)), [b""] * len(langs), per_text)]
            for size, at, hashes in chains(words, longest, known, pairs):
                if size > 2:
                    own = marked(longer.value, hashes)
                    at, hashes = at[own], hashes[own]
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                at = at[first]
                spans = [(words.starts[at + k].tolist(), words.ends[at + k].tolist()) for k in range(size)]
                parts = [[lower[a:b] for a, b in zip(*span)] for span in spans]
                found.append((words.text[at], [b" ".join(p) for p in zip(*parts)], counts))
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(np.concatenate([f[0] for f in found]))),
                 pa.array([p for f in found for p in f[1]], pa.binary()).cast(pa.string()),
                 pa.array(np.concatenate([f[2] for f in found]))], names=["lang", "phrase", "count"])
    return run


def phrase_counts(documents: DataFrame, min_count: int, longest: int = 4, text_col: str = "text",
                  group_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to ``longest`` words that occur ``min_count`` times or more.

    The empty phrase has the number of words of the group.
    """
    ship_package(documents.sparkSession)
    lang = F.coalesce(F.col(group_col), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("mark"), F.col(text_col).alias("text"))
    known = frequent_table(texts, lambda w: w.hashes, min_count)
    pairs = frequent_table(texts, lambda w: w.phrases(2)[frequent_pairs(w, known.value)], min_count)
    longer = frequent_table(texts, lambda w: np.concatenate(
        [w.hashes[:0], *(hashes for size, _, hashes in chains(w, longest, known, pairs) if size > 2)]), min_count)
    return (texts.mapInArrow(_spell(longest, known, pairs, longer), "lang string, phrase string, count long")
            .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= min_count) | (F.col("phrase") == "")))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every phrase of a sorted stream the counts of its beginnings and of its most frequent extension."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("parts", pa.list_(pa.int64())), ("longer", pa.int64())])
    open_: list[list] = []  # phrases that the next one may begin with: group, words, counts of beginnings, own count, extension

    def close(out: list) -> None:
        lang, words, parts, _, longer = open_.pop()
        out.append({"lang": lang, "words": words, "parts": parts, "longer": longer})

    for batch in batches:
        out: list[dict] = []
        for lang, words, count in zip(*(c.to_pylist() for c in batch.columns)):
            while open_ and (open_[-1][0] != lang or open_[-1][1] != words[:len(open_[-1][1])]):
                close(out)
            parts = []
            if open_:
                above = open_[-1]
                parts = [*above[2], above[3]]
                above[4] = max(above[4], count)
            open_.append([lang, words, parts, count, 0])
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    rest: list[dict] = []
    while open_:
        close(rest)
    yield pa.RecordBatch.from_pylist(rest, schema=schema)


def _stream(counts: DataFrame) -> DataFrame:
    """The counts in the order of their words, scanned."""
    ordered = (counts.repartitionByRange("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
               .select("lang", "words", "count"))
    return ordered.mapInArrow(_scan, "lang string, words array<string>, parts array<long>, longer long")


def rate_phrases(counts: DataFrame, covered: int = 80) -> DataFrame:
    """Phrases of two words or more with the parts ``l`` and ``r`` of their worst cut and its ``score`` in millionths.

    Phrases are left out if one with a word more occurs at least ``covered``
    percent as often.  Scores are whole numbers, rounded down.
    """
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    onward = _stream(phrases).select("lang", F.array_join("words", " ").alias("phrase"), F.col("parts").alias("firsts"), F.col("longer").alias("after"))
    backward = _stream(phrases.withColumn("words", F.reverse("words"))).select(
        "lang", F.array_join(F.reverse("words"), " ").alias("phrase"), F.reverse("parts").alias("lasts"), F.col("longer").alias("before"))
    # After k words: the beginning of k words, and the ending of all others.
    cuts = F.expr("""transform(firsts, (l, k) -> struct(
        CAST(2000000 * CAST(count AS DECIMAL(20,0)) div (CAST(l AS DECIMAL(20,0)) + lasts[k]) AS BIGINT) AS score, k, l, lasts[k] AS r))""")
    return (phrases.select("lang", "phrase", F.col("count"))
            .join(onward.where("size(firsts) > 0").hint("merge"), ["lang", "phrase"])
            .join(backward.hint("merge"), ["lang", "phrase"])
            .where(F.expr(f"100 * CAST(greatest(after, before) AS DECIMAL(20,0)) < {covered} * CAST(count AS DECIMAL(20,0))"))
            .withColumn("cut", F.array_min(cuts))
            .select("lang", "phrase", "count", "cut.l", "cut.r", "cut.score"))


def best_phrases(documents: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each group: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a``, ``l`` and ``r`` are the occurrences of the phrase and of its parts at
    the worst cut, ``n`` the words of the group.  Ties go to the more frequent
    phrase, then to the first in byte order.
    """
    checkpoint_root(documents.sparkSession)
    counts = phrase_counts(documents, min_count, longest, text_col, group_col).checkpoint()
    rated = rate_phrases(counts, covered).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)))
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    for keys in (["lang", "share"], ["lang"]):  # no task ranks a whole group
        rated = rated.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return rated.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
