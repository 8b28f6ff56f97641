"""Find benchmark passages in training documents, and remove them.

Benchmark texts are cut into n-grams of ``size`` consecutive normalised words
(a shorter item is one n-gram).  The distinct n-grams are broadcast as a hash
table, each under its longest pair of neighbouring words, which is rare in most
texts.  Every pair of neighbouring words of every document is looked up in it,
and a hit counts only if all words of the n-gram around the pair are equal.
Each document is read and cut into words once, and only hits are shuffled.

A broadcast holds at most ``BROADCAST_WINDOWS`` windows.  A larger benchmark is
looked up part by part, with the same result.

Null and empty texts have no words and no hits; neither has an empty benchmark
item.  Rows that repeat both id and text each get their row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.rows import free_names, without_rows
from meterledger.llm.words import NOT_ALPHANUMERIC, lower_ascii, split_words, window_hashes
from meterledger.sources.sinks import checkpoint_root

# Windows of one broadcast: about 200 bytes each, so 100 MB at most.
BROADCAST_WINDOWS = 500_000


def _words(text: str) -> Column:
    return split_words(lower_ascii(F.col(text)), NOT_ALPHANUMERIC)


def benchmark_windows(benchmark: DataFrame, size: int = 10, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """The distinct n-grams of the benchmark, the items that hold them, and the word pair they are looked up by.

    ``pair_at`` is where the pair starts in the n-gram; an n-gram of one word has that word alone for a pair.
    """
    items = benchmark.select(F.col(id_col).alias("item"), _words(text_col).alias("item_words")).where("size(item_words) > 0")
    pairs = ("transform(sequence(0, greatest(size(window_words) - 2, 0)), i -> "
             "struct(length(concat_ws('', slice(window_words, i + 1, 2))) AS chars, i AS at))")
    return (items.select("item", F.expr(
                f"explode(transform(sequence(1, greatest(1, size(item_words) - {size - 1})), "
                f"i -> slice(item_words, i, {size})))").alias("window_words"))
            .groupBy("window_words").agg(F.collect_set("item").alias("items"))
            .withColumn("pair_at", F.expr(f"array_max({pairs}).at"))
            .withColumn("pair_words", F.expr("least(size(window_words), 2)"))
            .withColumn("pair_hash", F.expr("""IF(pair_words = 1, xxhash64(window_words[0]),
                xxhash64(xxhash64(window_words[pair_at]), xxhash64(get(window_words, pair_at + 1))))""")))


def _lookup(texts: DataFrame, windows: DataFrame, pair_sizes: list[int]) -> DataFrame:
    """A row for each hit of a text, and one row without a hit for each text."""
    found = [f"transform({window_hashes('hashes', n)}, (h, i) -> struct(i AS at, h AS hash))" for n in pair_sizes]
    none = "array(CAST(NULL AS struct<at:int,hash:bigint>))"
    looked = texts.select("id", "text_hash", "words", F.expr(f"explode(concat({', '.join([none, *found])}))").alias("w"))
    hit = ((F.col("w.hash") == F.col("pair_hash")) & (F.col("w.at") >= F.col("pair_at"))
           & (F.expr("slice(words, greatest(w.at - pair_at, 0) + 1, size(window_words))") == F.col("window_words")))
    return (looked.join(F.broadcast(windows), hit, "left")
            .where("w IS NULL OR pair_hash IS NOT NULL")
            .select("id", "text_hash", F.when(F.col("w").isNull(), F.size("words")).alias("n_words"),
                    F.expr("IF(w IS NULL, NULL, struct(w.at - pair_at AS at, size(window_words) AS length))").alias("hit"),
                    "items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark hits of every document.

    Returns a row for each row of ``documents``: ``id``, ``text_hash``,
    ``n_words``, ``hit_words`` (positions, from 0, of words inside a hit) and
    ``item_ids`` (items of which a window occurs).
    """
    windows = benchmark_windows(benchmark, size)
    counts = windows.groupBy("pair_words").count().collect()  # two rows at most
    parts = -(-sum(r["count"] for r in counts) // BROADCAST_WINDOWS) or 1
    texts = (documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                              _words(text_col).alias("words"))
             .withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))")))
    sizes = sorted(r["pair_words"] for r in counts)
    hits = reduce(DataFrame.union, (
        _lookup(texts, windows.where(F.pmod("pair_hash", F.lit(parts)) == k), sizes).withColumn("part", F.lit(k))
        for k in range(parts)))
    return (hits.groupBy("id", "text_hash")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.count_if(F.col("hit").isNull() & (F.col("part") == 0)).cast("int").alias("copies"),
                 F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
            .select("id", "text_hash", "n_words",
                    F.expr("array_distinct(flatten(transform(hits, h -> sequence(h.at, h.at + h.length - 1))))").alias("hit_words"),
                    F.array_distinct(F.flatten("items")).alias("item_ids"),
                    F.expr("explode(sequence(1, copies))").alias("copy"))
            .drop("copy"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark window."""
    checkpoint_root(documents.sparkSession)
    found = find_contamination(documents, benchmark, size, id_col, text_col)
    return without_rows(documents, found.where("size(hit_words) > 0"), id_col, text_col)


def cut_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the words of benchmark windows, and what stands before each of them, cut from their texts."""
    own_id, own_hash, hits = free_names(documents.columns, "bad_id", "bad_hash", "hit_words")
    bad = (find_contamination(documents, benchmark, size, id_col, text_col).where("size(hit_words) > 0")
           .select(F.col("id").alias(own_id), F.col("text_hash").alias(own_hash), F.col("hit_words").alias(hits)).distinct())
    joined = documents.join(bad, documents[id_col].eqNullSafe(bad[own_id])
                            & (F.xxhash64(documents[text_col]) == bad[own_hash]), "left")
    # Every word with the separators before it, then what follows the last word.
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*(?:[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|\z))"), F.lit(1))
    kept = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains(hits, i)), "")
    return (joined.withColumn(text_col, F.when(F.col(hits).isNull(), F.col(text_col)).otherwise(kept))
            .select(*documents.columns))
