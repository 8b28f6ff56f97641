"""Near-duplicate documents: a Jaccard join on word shingles, and its groups.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent`` / 100.  The join filters by prefixes that demand
several shared tokens at once:

* A linked pair of which one set has n tokens differs in at most
  ``d = n * (100 - percent) / percent`` tokens.  The tokens, in the order of
  their hashes, are cut into groups; ``d + 1`` non-empty groups make the
  prefix.  The difference can spoil ``d`` groups only, so a linked pair has
  at least one whole group in common.
* A longer prefix has groups of more tokens, so that a pair must share more
  tokens before it is looked at.  It costs no further signatures, while the
  expected number of chance candidates falls with every token of a group.  The
  prefix of each size class is therefore lengthened for as long as ``d + 1``
  non-empty groups remain certain (to 1 in 10^12), which gives six or seven
  tokens a group at 90 percent.  Small sets use single tokens.

Documents with equal sets are one class and enter the join once.  Classes that
share a signature meet at the smallest of them, the hub.  Its members are
compared exactly, in blocks of bounded size, and only the links that connect
them are kept: a group of thousands of near copies never becomes millions of
rows.  Each block is compared with itself and with the hub.  That connects near
copies as a rule, and members in one component need no further comparison.  Only
those outside the hub's largest component are then compared with all blocks, so
texts are copied once for each of these few and not for each pair of blocks.

Null and empty texts have an empty set, link with nothing and form their own
groups.  Rows that repeat both id and text count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.hashing import mix, shingle_hashes, text_blocks, words_of
from meterledger.llm.names import Names, array_folder, repeated_names
from meterledger.llm.rows import free_names, without_rows
from meterledger.llm.shipping import ship_package
from meterledger.operators.graph import connected_components
from meterledger.sources.sinks import checkpoint_root

# Ratio of the largest to the smallest set of a size class.
CLASS_RATIO = 1.4
# Tokens of one side of a comparison in one task; larger hubs are compared block by block.
BLOCK_TOKENS = 2_000_000
# Cells of the token matrices multiplied at a time.
MATRIX_CELLS = 8_000_000
# Pairs of sets compared at a time.
PAIRS = 1_000_000
SINGLE_TOKENS = 1 << 31
# Bytes of text hashed together; the arrays for their words fit the processor's cache.
TEXT_BLOCK = 1 << 18

BOUNDS = np.unique(np.ceil(CLASS_RATIO ** np.arange(100)).astype(np.int64))


def _most_different(size: int, percent: int) -> int:
    return size * (100 - percent) // percent


@lru_cache(maxsize=None)
def groups_of_class(level: int, percent: int) -> int:
    """Into how many groups the hash range is cut for sets of one size class.

    The fewest, and so the longest prefix, that leave every set of the class
    enough non-empty groups but for a chance of 10^-12.
    """
    low, high = int(BOUNDS[level - 1]) * percent // 100, int(BOUNDS[level])

    def enough(groups: int) -> bool:
        for size in {max(1, low), (low + high) // 2, high}:
            spoilt = _most_different(size, percent)
            if groups <= spoilt:
                return False
            ways = math.lgamma(groups + 1) - math.lgamma(spoilt + 1) - math.lgamma(groups - spoilt + 1)
            if spoilt and ways + size * math.log(spoilt / groups) > math.log(1e-12):
                return False
        return True

    groups = 1
    while groups < high:
        if enough(groups):
            return groups
        groups += max(1, groups // 50)
    return SINGLE_TOKENS


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the prefix groups of a sorted token set, for each size class where a partner may look."""
    size = len(tokens)
    spoilt = _most_different(size, percent)
    if not spoilt:  # only an equal set can link, and equal sets are one class already
        return tokens[:0]
    own, last = np.searchsorted(BOUNDS, [size, size * 100 // percent], side="right")
    mixed, high = mix(tokens), tokens >> np.uint64(32)
    found = []
    for level in range(own, last + 1):
        group = (high * np.uint64(groups_of_class(level, percent))) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        found.append(np.add.reduceat(mixed, starts)[:spoilt + 1] + np.uint64(level))
    return mix(np.concatenate(found))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def token_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; those of a short text are one hash of all its words."""
    for _, offsets, data in text_blocks(texts, TEXT_BLOCK):
        words, at = words_of(data, offsets)
        hashes = shingle_hashes(words, shingle)  # also across texts; those are not taken
        for a, b in pairwise(at.tolist()):
            yield _distinct(hashes[a:b - shingle + 1] if b - a >= shingle else shingle_hashes(words[a:b], shingle))


def _profiles(shingle: int):
    """Size and fingerprint of each token set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints = [], []
            for tokens in token_sets(batch["text"], shingle):
                sizes.append(len(tokens))
                prints.append(mix(tokens).sum(dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                 pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], names=["id", "text_hash", "size", "print"])
    return run


def _signed(shingle: int, percent: int, copies: Names):
    """Signatures and fingerprint of each text that is the first with its token set."""
    def run(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.uint64]]:
        marks = batch["mark"].to_numpy().view(np.uint64)
        sets = list(token_sets(batch["text"], shingle))
        prints = np.array([mix(x).sum(dtype=np.uint64) for x in sets], dtype=np.uint64)
        repeated, first = copies.find(prints)
        for k in np.flatnonzero(~repeated | (first == marks)):
            if len(sets[k]):
                yield signatures(sets[k], percent), prints[k]
    return run


def _numbered(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The tokens of each set as numbers from 0, without those that no other set has."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    ordered = tokens[order]
    first = np.ones(len(tokens), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    alone = first & np.append(first[1:], True)
    numbers = np.empty(len(tokens), dtype=np.int64)
    numbers[order] = np.where(alone, -1, np.cumsum(first & ~alone) - 1)
    keep = numbers >= 0
    ends = np.cumsum([len(x) for x in sets])
    return np.split(numbers[keep], np.cumsum(keep)[ends[:-1] - 1])


def common_tokens(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set of ``left`` (rows) shares with each of ``right`` (columns).

    Tokens are numbers from 0.  The counts are products of 0/1 matrices over the tokens that both sides hold.
    """
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    if not len(a) or not len(b):
        return common
    both, other = np.zeros((2, max(a.max(), b.max()) + 1), dtype=bool)
    both[a] = other[b] = True
    both &= other
    place = np.cumsum(both) - 1
    shared = int(place[-1]) + 1
    width = max(1, MATRIX_CELLS // (len(left) + len(right)))

    def columns(sets: list[np.ndarray], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = both[tokens]
        at, rows = place[tokens[keep]], np.repeat(np.arange(len(sets)), [len(x) for x in sets])[keep]
        if shared <= width:
            return at, rows
        order = np.argsort(at, kind="stable")
        return at[order], rows[order]

    sides = [(len(sets), *columns(sets, tokens)) for sets, tokens in ((left, a), (right, b))]
    for low in range(0, shared, width):
        high = min(low + width, shared)
        parts = []
        for count, col, row in sides:
            s, e = (0, len(col)) if shared <= width else np.searchsorted(col, [low, high])
            part = np.zeros((count, high - low), dtype=np.float32)
            part[row[s:e], col[s:e] - low] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return common


def connected_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """For each set the first one that links connect it to; ``right`` is counted after ``left``.

    Without ``right`` the links are those within ``left``, else those between the two sides.

    Members of one component need no comparison with each other.  So a large
    group first grows the component of its first set: sets found are compared
    only with those not reached yet, which soon are few among near copies.
    This goes on while it finds large components; the rest is compared in full.
    """
    sets = left + (right or [])
    label = np.arange(len(sets))
    rest = np.arange(len(left))
    sizes, sets = np.array([len(x) for x in sets]), _numbered(sets)

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = common_tokens([sets[i] for i in a], [sets[i] for i in b]).astype(np.int64)
        return common * (100 + percent) >= (sizes[a][:, None] + sizes[b]) * percent

    while right is None and len(rest) ** 2 > PAIRS:
        before, found, rest = len(rest), rest[:1], rest[1:]
        first, done = found[0], 0
        while done < len(found) and len(rest):
            some = found[done:done + max(1, PAIRS // len(rest) if done else 1)]
            done += len(some)
            near = compare(some, rest).any(axis=0)
            label[rest[near]] = first
            found, rest = np.concatenate([found, rest[near]]), rest[~near]
        if len(found) * 8 < before:
            break

    others = rest if right is None else np.arange(len(left), len(sets))
    step = max(1, PAIRS // max(1, len(others)))
    for low in range(0, len(rest), step):
        some = rest[low:low + step]
        if right is None:
            others = rest[low:]
        for i, hit in zip(some, compare(some, others)):
            joined = np.append(label[others[hit]], label[i])
            if (joined != joined[0]).any():
                label[np.isin(label, joined)] = joined.min()
    return label


def _rows(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[k].to_pylist() for k in ("hub", "low", "high", "node", "block")), token_sets(batch["text"], shingle))


def _links(shingle: int, percent: int):
    """Compare the members of each pair of blocks of a hub; emit the links that connect them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, keys = [], []
        for (_, low, high), members in groupby(_rows(batches, shingle), key=lambda r: r[:3]):
            sides: tuple[dict, dict] = ({}, {})
            for _, _, _, node, block, tokens in members:
                sides[block != low][node] = tokens
            left, right = sides
            if not left or (low == high and len(left) < 2) or (low != high and not right):
                continue
            ids = [*left, *right]
            label = connected_sets([*left.values()], [*right.values()] if low != high else None, percent)
            for i in np.flatnonzero(label != np.arange(len(ids))):
                nodes += [ids[i], ids[label[i]]]
                keys += [ids[label[i]], ids[label[i]]]
            if len(nodes) > 10_000:
                yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "key": pa.array(keys, pa.int64())})
                nodes, keys = [], []
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "key": pa.array(keys, pa.int64())})
    return run


def _strays(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of hubs that are not connected with most of their hub yet."""
    placed = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    most = (placed.groupBy("hub", "component").count().groupBy("hub")
            .agg(F.max(F.struct("count", "component"))["component"].alias("most")))
    return placed.join(most, "hub").where("component <> most").drop("component", "most")


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of near-duplicate texts.

    Returns a row for each row of ``documents``: ``id``, ``text_hash``,
    ``size`` (number of distinct shingles), ``component_id`` (the smallest id
    of the group; its own for a document without links) and ``keep`` (true for
    the one document of a group that has the smallest id).
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                             F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profiles = texts.mapInArrow(_profiles(shingle), f"id {id_type}, text_hash long, size long, print long").checkpoint()

    # Of equal token sets only the first text enters the join.
    folder = array_folder(spark, "similar")
    mark = F.xxhash64("id", "text_hash").alias("mark")
    copies = repeated_names(profiles.where("size > 0").select("print", mark), folder, lambda batch: [
        (batch["print"].to_numpy().view(np.uint64), batch["mark"].to_numpy().view(np.uint64))])
    signed = _signed(shingle, percent, copies)
    marked = texts.select(mark, "text")
    repeated = repeated_names(marked, folder, lambda batch: ((found, None) for found, _ in signed(batch)))

    def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [*signed(batch)]
            found = np.concatenate([r[0] for r in rows] or [np.empty(0, np.uint64)])
            owner = np.repeat(np.array([r[1] for r in rows], dtype=np.uint64), [len(r[0]) for r in rows])
            known = repeated.find(found)[0]
            yield pa.RecordBatch.from_arrays([pa.array(owner[known].view(np.int64)), pa.array(found[known].view(np.int64))],
                                             names=["node", "signature"])

    node = F.col("print").alias("node")
    classes = (profiles.where("size > 0").groupBy(node)
               .agg(F.min(F.struct("id", "text_hash")).alias("first"), F.max("size").alias("size")).checkpoint())
    shared = marked.mapInArrow(keep_repeated, "node long, signature long").checkpoint()
    hubs = shared.groupBy("signature").agg(F.min("node").alias("hub")).checkpoint()
    members = shared.join(hubs, "signature").select("hub", "node").distinct().checkpoint()

    def compare(places: DataFrame) -> DataFrame:
        """Send texts to their ``places`` (node, hub, low, high, block) and return the links found there."""
        wanted = (places.groupBy("node").agg(F.collect_list(F.struct("hub", "low", "high", "block")).alias("places"))
                  .join(classes.select("node", "first"), "node")
                  .select("node", "places", F.col("first.id").alias("id"), F.col("first.text_hash").alias("text_hash")))
        found = (texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]) & (texts["text_hash"] == wanted["text_hash"]))
                 .select("node", "text", F.inline("places")))
        return (found.repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
                .mapInArrow(_links(shingle, percent), "node long, key long").checkpoint())

    tokens = F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int")
    sized = members.join(classes.select("node", "size"), "node")
    sized = (sized.join(sized.groupBy("hub").agg(tokens.alias("blocks")), "hub")
             .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")).checkpoint())
    # Every block is compared with itself and with the hub, its first member.
    everywhere = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = compare(sized.select("node", "hub", F.explode(everywhere).alias("low")).select(
        "node", "hub", "low", F.col("low").alias("high"), F.col("low").alias("block")))
    large = sized.where("blocks > 1")
    if not large.isEmpty():
        strays = _strays(large, connected_components(links.select("node"), links)).checkpoint()
        if not strays.isEmpty():
            # These may still link with members of other blocks.
            groups = strays.groupBy("hub").agg(tokens.alias("groups"))
            guests = (strays.join(groups, "hub").withColumn("high", F.pmod(F.xxhash64("node", F.lit(2)), F.col("groups")).cast("int") - F.col("groups"))
                      .select("node", "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"), "high", F.col("high").alias("block")))
            hosts = (large.join(groups, "hub")
                     .select("node", "hub", F.col("block").alias("low"), F.explode(F.sequence(-F.col("groups"), F.lit(-1))).alias("high"), "block"))
            links = links.union(compare(guests.union(hosts)))

    parts = connected_components(links.select("node"), links)
    named = profiles.where("size > 0").select("id", "text_hash", node)
    joined = named.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = joined.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("head"))
    groups = (classes.select("node").join(parts, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component"))
              .join(heads, "component").select("node", "head"))
    return (profiles.select("id", "text_hash", "size", F.when(F.col("size") > 0, node).alias("node"))
            .join(groups, "node", "left")
            .select("id", "text_hash", "size",
                    F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
                    (F.col("head").isNull() | (F.struct("id", "text_hash") == F.col("head"))).alias("keep")))


def drop_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each group of near-duplicate texts: the one with the smallest id.

    Rows that repeat both id and text are one document, of which one row stays.
    """
    groups = similar_groups(documents, id_col, text_col, shingle, percent).checkpoint()
    left = without_rows(documents, groups.where("NOT keep"), id_col, text_col)
    repeated = groups.where("keep").groupBy("id", "text_hash").count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return left
    own_hash, kept_id, kept_hash = free_names(documents.columns, "kept_text_hash", "kept_id", "kept_hash")
    once = (left.withColumn(own_hash, F.xxhash64(text_col))
            .join(repeated.select(F.col("id").alias(kept_id), F.col("text_hash").alias(kept_hash)),
                  left[id_col].eqNullSafe(F.col(kept_id)) & (F.col(own_hash) == F.col(kept_hash)), "left_semi")
            .dropDuplicates([id_col, own_hash]).drop(own_hash))
    return without_rows(left, repeated, id_col, text_col).unionByName(once)
