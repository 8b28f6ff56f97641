"""Corpus operators against brute-force versions on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterledger.llm import (contamination, language_model, lines, mixing, quality, repeats, sentences, sharding,
                             similar, token_counts)

LOWER = {c: c + 32 for c in range(65, 91)}
SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text, pattern=SPACE_WORDS):
    return pattern.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("shingle, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups(documents, texts, shingle, percent):
    sets = {}
    for k, t in texts.items():
        w = words(t)
        sets[k] = {tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:  # labels settle after as many rounds as there are documents at most
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = similar.similar_groups(documents, shingle=shingle, percent=percent).collect()
    assert {r.id: (r.size, r.component_id) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}
    assert {r.id for r in got if r.keep} == {k for k in sets if group[k] == k}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """A few near copies of one text, near copies of these, and others that only share a part, in blocks of a few texts."""
    rng = random.Random(8)
    base, made = [f"w{k}" for k in range(120)], {}
    for k in range(60):
        own = list(base)
        for _ in range(rng.choice([1, 3, 9, 30])):
            own[rng.randrange(len(own))] = f"x{rng.random()}"
        made[k] = own
    for k in range(60, 90):  # chains: each is near to another one, but not to the first
        own = list(made[rng.randrange(k)])
        for _ in range(5):
            own[rng.randrange(len(own))] = f"y{rng.random()}"
        made[k] = own
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in made.items()], "doc_id long, text string")
    monkeypatch.setattr(similar, "BLOCK_TOKENS", 700)
    sets = {k: {tuple(w[i:i + 3]) for i in range(len(w) - 2)} for k, w in made.items()}
    group = {k: k for k in sets}
    near = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.id: r.component_id for r in similar.similar_groups(frame, shingle=3, percent=80).collect()} == group


def test_comparisons_of_near_copies_do_not_follow_the_square_of_their_number(monkeypatch):
    rng = np.random.default_rng(5)
    base = np.arange(200)
    copies = []
    for k in range(3000):
        changed = base.copy()
        changed[rng.integers(0, 200, 4)] = rng.integers(1000, 10**9, 4)
        copies.append(np.unique(changed).astype(np.uint64))
    strangers = [np.arange(k, k + 200, dtype=np.uint64) for k in range(10**10, 10**10 + 500_000, 1000)]
    pairs = []
    count = similar.common_tokens
    monkeypatch.setattr(similar, "common_tokens", lambda a, b: pairs.append(len(a) * len(b)) or count(a, b))
    monkeypatch.setattr(similar, "PAIRS", 10_000)
    found = similar.connected_sets(copies + strangers, None, 80)
    assert found.tolist() == [0] * 3000 + list(range(3000, 3500))
    assert sum(pairs) < 3500 ** 2 / 4


def test_similar_rows_that_repeat_or_clash(documents, nothing):
    twice = documents.union(documents.where("doc_id < 5")).withColumn("size", F.lit("mine")).withColumn("node", F.lit(1))
    kept = similar.drop_similar(twice)
    assert kept.columns == twice.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(
        r.doc_id for r in similar.drop_similar(documents).select("doc_id").collect())
    assert similar.drop_similar(nothing).count() == 0


def test_contamination(spark, documents, texts, nothing):
    shared = " ".join(words(texts[60], PLAIN_WORDS)[70:100])
    items = {1: shared.upper(), 2: "one", 3: "never seen words at all", 4: None, 5: "", 6: " ".join(words(texts[3], PLAIN_WORDS)[:6])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = defaultdict(set)
    for k, t in items.items():
        w = words(t, PLAIN_WORDS)
        for i in range(max(1, len(w) - 9)) if w else []:
            windows[tuple(w[i:i + 10])].add(k)
    want = {}
    for k, t in texts.items():
        w, hit, found = words(t, PLAIN_WORDS), set(), set()
        for window, own in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= own
        want[k] = (len(w), hit, found)
    got = contamination.find_contamination(documents, benchmark).collect()
    assert {r.id: (r.n_words, set(r.hit_words), set(r.item_ids)) for r in got} == want
    bad = {k for k, v in want.items() if v[1]}
    assert {r.doc_id for r in contamination.drop_contaminated(documents, benchmark).collect()} == set(texts) - bad
    cut = {r.doc_id: r.text for r in contamination.cut_contaminated(documents, benchmark).collect()}
    for k, t in texts.items():
        w = words(t, PLAIN_WORDS)
        assert words(cut[k], PLAIN_WORDS) == [x for i, x in enumerate(w) if i not in want[k][1]]
        assert k in bad or cut[k] == t
    assert contamination.find_contamination(nothing, benchmark).count() == 0
    assert contamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_a_large_benchmark_is_looked_up_in_parts(spark, documents, texts, monkeypatch):
    benchmark = spark.createDataFrame([(k, texts[k]) for k in (1, 2, 60)], "item_id long, text string")
    want = {(r.id, len(r.hit_words), r.n_words) for r in contamination.find_contamination(documents, benchmark).collect()}
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", 40)
    assert {(r.id, len(r.hit_words), r.n_words) for r in contamination.find_contamination(documents, benchmark).collect()} == want


def test_mixing(spark, nothing):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 0.5), ("large", 0.5)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(15000, rel=0.05) and counts["large"] == pytest.approx(15000, rel=0.05)
    often = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    for k in (3, 5, 7):  # Poisson with mean 5
        assert often[k] == pytest.approx(3000 * math.exp(-5) * 5**k / math.factorial(k), rel=0.2)
    assert mixed.exceptAll(mixing.mix_sources(docs, weights)).count() == 0
    order = [r.doc_id for r in mixed.limit(200).collect()]
    assert order != sorted(order)
    assert mixing.mix_sources(nothing).count() == 0
    steps = {r.source: r.steps for r in mixing.poisson_steps(spark.createDataFrame(
        [(None, 2.5), ("often", 60000.0)], "source string, rate double")).collect()}
    assert steps[None][:3] == pytest.approx([math.exp(-2.5), 3.5 * math.exp(-2.5), 6.625 * math.exp(-2.5)])
    assert steps["often"][-1] == pytest.approx(1) and steps["often"][60000] == pytest.approx(0.501, abs=0.001)


def test_mixing_keeps_sources_without_text(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'some text', IF(id % 3 = 1, '', NULL)) AS text",
                                       "concat('s', id % 3) AS source")
    assert {r.source for r in mixing.mix_sources(docs).select("source").distinct().collect()} == {"s0", "s1", "s2"}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"))
    placed = docs.select(*[sharding.best_draw(F.col("doc_id"), sharding.shard_tree(n))["shard"].alias(f"of{n}") for n in range(1, 41)])
    for row in placed.collect():
        assert all(b in (a, n) for n, (a, b) in enumerate(zip(row, row[1:]), start=1))


def test_any_extra_column_comes_through(spark, documents, texts):
    """Documents with columns named as the operators name their own."""
    taken = ["mix_source", "mix_steps", "mix_draw", "mix_count", "mix_copy", "mix_order", "dropped_id", "dropped_hash", "bad_id", "bad_hash",
             "hit_words", "slot_bucket", "slot_inside", "of_shard", "of_bucket", "slot_start", "id", "text_hash", "node", "component", "keep",
             "KEPT_text_hash", "kept_id", "kept_hash", "size", "count", "row", "rate", "words", "mark", "copy", "failed_rules", "kept", "stratum"]
    named = documents.select("*", *[F.lit(k).alias(c) for k, c in enumerate(taken)])
    benchmark = spark.createDataFrame([(1, " ".join(words(texts[60], PLAIN_WORDS)[70:100]))], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    for change in (mixing.mix_sources, lambda d: quality.drop_rejected(d, labels),
                   lambda d: contamination.drop_contaminated(d, benchmark), lambda d: contamination.cut_contaminated(d, benchmark),
                   lambda d: sharding.number_slots(sharding.assign_shards(d, sharding.shard_tree(3)), ["doc_id"]).drop("shard", "slot"),
                   lambda d: similar.drop_similar(d.union(d))):
        got, plain = change(named), change(documents)
        assert got.columns == named.columns
        assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(r.doc_id for r in plain.select("doc_id").collect())
        assert got.select(*taken).distinct().collect() == [tuple(range(len(taken)))]


def test_sharding(spark, nothing):
    docs = spark.range(40000).select(F.col("id").alias("doc_id"))
    rows = sharding.assign_shards(docs, sharding.shard_tree(16))
    rows = sharding.assign_shards(rows, sharding.shard_tree(17), name="grown").collect()
    assert all(r.grown in (r.shard, 16) for r in rows)
    for name, shards in (("shard", 16), ("grown", 17)):
        sizes = Counter(r[name] for r in rows)
        assert len(sizes) == shards and all(n == pytest.approx(40000 / shards, rel=0.12) for n in sizes.values())
    small = sharding.number_slots(sharding.assign_shards(docs.limit(500).union(docs.limit(20)), sharding.shard_tree(3)), ["doc_id"])
    slots = defaultdict(list)
    for r in small.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(sharding.assign_shards(nothing, sharding.shard_tree(4)), ["doc_id"]).count() == 0


def test_quality_features(documents, texts, nothing):
    for r in quality.measure(documents).collect():
        t = texts[r.doc_id] or ""
        w = SPACE_WORDS.findall(t)
        often = Counter(zip(w, w[1:], w[2:]))
        inside = {j for i in range(len(w) - 2) if often[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        own = [line for line in t.split("\n") if SPACE_WORDS.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(own) - len(set(own)), len(inside))


def test_allowed_rejections(spark):
    for n, level in ((100, 0.01), (2000, 0.05), (30, 0.05)):
        total, best = 0.0, -1
        for k in range(n + 1):
            total += math.comb(n, k) * 0.02**k * 0.98 ** (n - k)
            if total > level:
                break
            best = k
        assert spark.range(1).select(F.expr(quality.allowed_rejections(f"{n}L", 0.02, f"{level}D"))).first()[0] == best


def test_quality_cutoffs_keep_good_documents(spark, nothing):
    text = "concat_ws(' ', transform(sequence(1, 80), i -> concat('w', hash(id, i), {junk})))"
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
        F.expr(f"IF(id % 6 = 0, {text.format(junk=chr(39) + '###' + chr(39))}, {text.format(junk=chr(39) * 2)})").alias("text"))
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.expr("IF(doc_id % 6 = 0, 0, 1)").alias("quality"))
    verdict = quality.judge(docs, labels.union(labels.limit(3)), risk=0.01).collect()
    assert all(not r.kept for r in verdict if r.id % 6 == 0)
    assert sum(not r.kept for r in verdict if r.id % 6) <= 0.05 * 5000
    assert quality.drop_rejected(docs, labels.limit(0)).count() == 6000  # no labels, no cutoffs
    assert quality.drop_rejected(nothing, labels).count() == 0


def test_small_strata_share_quality_cutoffs(spark):
    # Made-up texts; those to reject are full of symbols.
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.expr("IF(id < 40, 'unlabelled', concat('l', id % 9))").alias("lang"),
        F.expr("concat_ws(' ', transform(sequence(1, 80), i -> concat('w', hash(id, i), IF(id % 5 = 0, '###', ''))))").alias("text"))
    labels = docs.where("doc_id >= 40").select("doc_id", F.expr("IF(doc_id % 5 = 0, 0, 1)").alias("quality"))
    kept = {r.id: r.kept for r in quality.judge(docs, labels, risk=0.01).collect()}  # 352 good labels a language, 459 needed
    assert not any(kept[k] for k in range(40, 4000, 5))
    assert sum(not kept[k] for k in range(4000) if k % 5) <= 0.05 * 3200
    assert all(kept[k] for k in range(40))


def test_strata_apart(spark):
    def apart(**sizes):
        return quality.strata_apart(spark.createDataFrame(list(sizes.items()), "stratum string, n long"), 0.01, 0.05)
    assert apart(a=9000, b=800, c=300, d=300) == (["a", "b"], 0.05 / 15)
    assert apart(a=9000, b=800, c=300) == (["a"], 0.05 / 10)  # c alone has too few
    assert apart(a=9000, b=800) == (["a", "b"], 0.05 / 10)
    assert apart(a=500, b=300) == apart(a=50) == ([], 0.05 / 5)


def test_repeated_passages(documents, texts, nothing):
    got = {r.id: r for r in sentences.remove_repeated_passages(documents).collect()}
    assert set(got) == set(texts)
    first = SPACE_WORDS.findall(got[60].text)
    assert len(first) >= len(SPACE_WORDS.findall(texts[60])) - 9
    for k in range(61, 70):  # the passage of 90 words goes, the rest stays
        assert 90 <= len(SPACE_WORDS.findall(texts[k])) - len(SPACE_WORDS.findall(got[k].text)) <= 110
    assert got[81].text == "" and got[82].text is None
    assert all(got[k].text == texts[k] for k in range(60) if not got[k].removed)
    assert sum(bool(got[k].removed) for k in range(60)) == 0
    assert sentences.remove_repeated_passages(nothing).count() == 0


def test_repeated_passages_go_to_their_last_sentence(spark):
    def said(name, *lengths):
        return " ".join(" ".join(f"{name}{k}x{i}" for i in range(n)) + "." for k, n in enumerate(lengths))
    passage = said("p", 12, 15, 4, 3)  # the last two sentences have 7 words
    rows = [(1, passage), (2, passage), (3, f"{said('a', 9, 30)} {passage} {said('b', 5, 30)}"), (4, said("p", 12, 7))]
    got = {r.id: r for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].removed for k in (1, 2, 3, 4)] == [[], [0, 1, 2, 3], [2, 3, 4, 5], []]
    assert got[3].text == f"{said('a', 9, 30)} {said('b', 5, 30)}"


def test_common_blocks():
    a, b = [1, 2, 3, 4, 5, 9, 9, 6], [7, 2, 3, 4, 8, 9, 9, 6]
    assert lines.common_blocks(a, b) == [(1, 4), (5, 8)]
    assert lines.common_blocks([1, 2, 3], [3, 2, 1]) == []
    assert lines.common_blocks([1, 1, 2], [1, 1, 2]) == [(0, 3)]
    assert lines.common_blocks([], [1]) == []
    assert lines.common_blocks([1, 2, 3], [4, 2, 5], long={2}) == [(1, 2)]
    assert lines.common_blocks([1, 2, 3], [3, 2, 4, 1], long={2}) == [(1, 2)]  # 1 and 3 are in no common block
    # Lines that one text holds twice: found between anchors, and where there is no anchor.
    assert lines.common_blocks([5, 6, 1, 2, 7, 8, 5, 6], [5, 6, 9, 1, 2, 5, 6]) == [(0, 2), (2, 4), (6, 8)]
    assert lines.common_blocks([3, 5, 6, 4], [5, 6, 1, 5, 6]) == [(1, 3)]
    assert lines.common_blocks([1, 9, 9], [9, 5, 9, 7, 1, 1], long={9}) == [(1, 2), (2, 3)]
    assert lines.common_blocks([5, 6] * 4000, [7] + [5, 6] * 3000) == [(0, 6000)]


def test_common_lines(documents, texts, nothing):
    got = {r.id: r for r in lines.remove_common_lines(documents).collect()}
    assert set(got) == set(texts)
    assert got[81].text == "" and got[82].text is None
    for k in range(61, 70):
        assert len(got[k].text) < len(texts[k]) - 300
    for k, r in got.items():
        own = [x for x in (texts[k] or "").split("\n") if x]
        assert r.n_lines == len(own)
        assert [x for x in (r.text or "").split("\n") if x] == [x for i, x in enumerate(own) if i not in set(r.removed)]
    assert lines.remove_common_lines(nothing).count() == 0


def test_common_long_lines(spark):
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"a\n{line}\nb"), (2, f"c\n{line}\nd"), (3, f"c\n{line[:-4]}\nd"), (4, f"e\n{line[:-4]}\nf")]
    got = lines.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.removed for r in got} == {1: [], 2: [1], 3: [], 4: []}


def test_common_lines_of_many_documents(spark):
    # The block is in 150 documents, its lines also apart in earlier ones; every later document shares rarer lines too.
    rows = [(0, "block one\nalone"), (1, "other\nblock two")]
    rows += [(k, f"top {k // 2}\nrare {k // 2}\nown {k}\nblock one\nblock two\nend {k}") for k in range(2, 152)]
    got = {r.id: r for r in lines.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].removed == got[1].removed == got[2].removed == []
    assert all(got[k].removed == ([0, 1, 3, 4] if k % 2 else [3, 4]) for k in range(3, 152))


def test_token_counts(spark, documents, texts, nothing, tmp_path):
    import base64
    pieces = [bytes([b]) for b in range(256)] + [b"ta", b"re", b" ta", b"sol", b"mita", " é".encode(), b"nor", b" nor", b"la"]
    file = tmp_path / "pieces"
    file.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(reversed(pieces))))
    scores = {p: -math.log(i + 1) for i, p in enumerate(reversed(pieces))}

    def best(token):
        top = [(0.0, 0)]
        for j in range(1, len(token) + 1):
            top.append(max(((top[i][0] + scores[token[i:j]], top[i][1] + 1) for i in range(max(0, j - 5), j)
                            if token[i:j] in scores), key=lambda x: x[0]))
        return top[-1][1]

    split = re.compile(rb" ?[0-9A-Za-z\x80-\xff]+| ?[^0-9A-Za-z\x80-\xff\s]+|\s+(?= [^\s])|\s+")
    want = {k: sum(best(t) for t in split.findall((x or "").encode())) for k, x in texts.items()}
    assert {r.id: r.n_tokens for r in token_counts.count_tokens(documents, str(file)).collect()} == want
    assert token_counts.count_tokens(nothing, str(file)).count() == 0


def test_language_model(spark, documents, texts, nothing):
    model = language_model.train(documents.where("doc_id % 4 != 0"))
    rows = language_model.score(documents, model).collect()
    held_out = [r for r in rows if r.id % 4 == 0 and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.unigram_score for r in held_out)
    unseen = spark.createDataFrame([(0, "unseen-word"), (1, None)], "doc_id long, text string")
    rare, empty = (r for r in sorted(language_model.score(unseen, model).collect()))
    assert (rare.n_tokens, rare.n_known, empty.n_tokens, empty.n_known) == (2, 1, 1, 1)
    assert rare.score < empty.score < 0
    assert language_model.score(nothing, model).count() == 0
    empty = language_model.train(nothing)
    assert all(math.isfinite(r.score) for r in language_model.score(documents, empty).collect())


def kneser_ney(texts, order):
    """Probability of a word after the ``order - 1`` words before it, from plain counts; None stands for the end of a text."""
    def grams():
        for t in texts:
            tokens = [None] * (order - 1) + words(t) + [None]
            yield from (tuple(tokens[i:i + order]) for i in range(len(tokens) - order + 1))

    levels = [Counter(grams())]
    while len(levels) < order:  # shorter n-grams count the different words before them
        levels.append(Counter(g[1:] for g in levels[-1]))
    known = {g[-1] for g in levels[0]}
    rules = []
    for counts in levels:
        n = [0] + [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        y = n[1] / max(1, n[1] + 2 * n[2])
        cuts = [0.0] + [min(k, max(0.0, k - (k + 1) * y * n[k + 1] / n[k])) if n[k] else k / 2 for k in (1, 2, 3)]
        total, left = Counter(), Counter()
        for g, c in counts.items():
            total[g[:-1]] += c
            left[g[:-1]] += cuts[min(c, 3)]
        rules.append((counts, cuts, total, left))

    def chance(gram, level=0):
        if level == order:
            return 1 / (len(known) + 1)
        counts, cuts, total, left = rules[level]
        lower, context = chance(gram[1:], level + 1), gram[:-1]
        if not total[context]:
            return lower
        c = counts[gram]
        return (c - cuts[min(c, 3)] + left[context] * lower) / total[context]
    return chance, known


@pytest.mark.parametrize("order", [2, 3])
def test_model_equals_plain_counts(documents, texts, nothing, order):
    chance, known = kneser_ney([t for k, t in texts.items() if k % 4], order)
    seen = [w for w in known if w is not None]
    for context in ([None] * (order - 1), [seen[0]] * (order - 1), [None, seen[1]][1 - order:], ["never seen"] * (order - 1)):
        assert math.isclose(sum(chance((*context, w)) for w in [*known, "never seen"]), 1)
    model = language_model.train(documents.where("doc_id % 4 != 0"), order=order)
    for r in language_model.score(documents, model).collect():
        tokens = [None] * (order - 1) + words(texts[r.id]) + [None]
        want = sum(math.log10(chance(tuple(tokens[i:i + order]))) for i in range(len(tokens) - order + 1))
        assert math.isclose(r.score, want, rel_tol=1e-9), r.id
    empty = language_model.train(nothing, order=order)
    assert all(math.isfinite(r.score) for r in language_model.score(documents, empty).collect())


def test_repeated_strings(documents, texts, nothing):
    length = 300
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    for r in repeats.remove_repeated_strings(documents, length=length).collect():
        b = data[r.id]
        gone = set()
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone.update(range(i, i + length))
        assert r.n_bytes == len(b) and bytes(r.kept) == bytes(x for i, x in enumerate(b) if i not in gone)
        assert sum(s.stop - s.first for s in r.spans) == len(gone)
    assert repeats.remove_repeated_strings(nothing).count() == 0
