"""Text operators against brute force on small texts made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm import decontamination, quality_rules, shards, simhash, token_counts, token_files, word_bpe
from shopledger.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, quality string, component string, n_tokens string"


@pytest.fixture(scope="module")
def texts():
    """Plain texts, near and exact copies, and odd rows: NULLs, empty, one very long, one symbol."""
    rng = random.Random(3)
    found = [" ".join(rng.choices(WORDS, k=80)) for _ in range(60)]
    found += [found[0] + " more", found[1], found[1], found[2].upper(), "#*| " * 90, "a\n\n  b\t c \n", "", None]
    return [*found, " ".join(rng.choices(WORDS, k=60_000)), "é<|endoftext|> ½  x  y", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "web", "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_rules(docs, texts):
    found = {r.doc_id: r.verdict for r in quality_rules.judge(docs, into="verdict").collect()}
    assert len(found) == len(texts)
    assert all(found[i].kept for i in range(60)) and not found[64].kept
    assert found[67].base_failed and found[67].n_words == 0 and found[65].n_words == 3
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(v.kept for v in found.values())
    assert quality_rules.judge(docs.limit(0), into="verdict").count() == 0
    assert quality_rules.count_text("a b c a b c\na b c a b c\nx") == (13, 13, 0, 3, 1, 12)


def test_limits_follow_the_source(spark):
    symbols = "cost $5 & more " * 20 + " ".join(WORDS[:60])
    plain = [(i, " ".join(random.Random(i).sample(WORDS, 90)), "en", "prose") for i in range(150)]
    priced = [(1000 + i, symbols + f" {i} " + plain[i][1], "en", "shop") for i in range(150)]
    rows = spark.createDataFrame([*plain, *priced, (1, symbols + plain[1][1], "en", "prose")], "doc_id long, text string, lang string, source string")
    dropped = rows.exceptAll(quality_rules.keep_good(rows)).collect()
    assert [(r.doc_id, r.source) for r in dropped] == [(1, "prose")]


def _usual(values, measure):
    """The usual range of ``values`` by the rule's words, from the sorted values themselves."""
    values = sorted(v for v in values if v or measure not in quality_rules.REPETITION)
    if not values:
        return None
    at = lambda share: values[max(0, math.ceil(round(share * len(values), 6)) - 1)]
    if measure in quality_rules.REPETITION:
        tail = quality_rules.REPETITION[measure]
        return len(values), 0, min(1, at(1 - tail) * max(at(1 - tail) / at(tail), quality_rules.LEAST_RATIO))
    tail, times, least = quality_rules.SPREADS[measure]
    reach = max(times * (at(1 - tail) - at(tail)), least)
    return len(values), at(tail) - reach, at(1 - tail) + reach


def test_limits_equal_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        source = rng.choice(["a", "a", "a", "b", None])
        words = [w + "x" * rng.choice([0, 0, 1, 9 * (i % 40 == 0)]) for w in rng.sample(WORDS, 70)]
        words += ["$"] * rng.choice([0, 0, 0, i % 9]) + words[:5] * (i % 7 == 0)
        rows.append((i, " ".join(words), rng.choice(["en", "en", "en", None]), source))
    measured = {}
    for i, text, *group in rows:
        words, chars, symbols, lines, again, repeated = quality_rules.count_text(text)
        measured[i] = (tuple(group), {"symbols_per_word": symbols / words, "repeated_lines": again / lines, "repeated_words": repeated / words, "word_length": chars / words})
    distinct = {(group, rows[i][1]): values for i, (group, values) in measured.items()}
    want, close = {}, set()
    for i, (group, values) in measured.items():
        want[i] = True
        for name, value in values.items():
            low, high = -math.inf, math.inf
            for n, inside in enumerate((lambda g: True, lambda g: g[0] == group[0], lambda g: g == group)):
                own = _usual([v[name] for (g, _), v in distinct.items() if inside(g)], name)
                if own:
                    weight = own[0] / (own[0] + quality_rules.PRIOR_TEXTS) if n else 1
                    low, high = (weight * x + (1 - weight) * y if n else x for x, y in zip(own[1:], (low, high)))
            want[i] &= low <= value <= high
            if any(limit and abs(value - limit) < 0.02 * abs(limit) for limit in (low, high)):  # the sketch may round to the other side
                close.add(i)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.quality.kept for r in quality_rules.judge(frame).collect()}
    assert len(found) == 600 and len(close) < 60 and 0 < sum(want.values()) < 590
    assert {i for i in found if found[i] != want[i]} <= close


def test_copies_leave_the_range_wide(spark):
    """A source of which most is one text and its copies keeps its other texts."""
    own = [(" ".join(random.Random(i).sample(WORDS, 60)) + " " + "longer " * (i % 3), "en", "web") for i in range(40)]
    rows = spark.createDataFrame(own + own[:1] * 400, "text string, lang string, source string")
    assert quality_rules.keep_good(rows).count() == 440
    named = rows.withColumn("quality", F.lit("own"))
    assert quality_rules.judge(named).columns == ["text", "lang", "source", "quality"]


def _components(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(600, 640)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    want = _components({x for l in links for x in l if l[0] != l[1]}, [l for l in links if l[0] != l[1]])
    found = connected_components(spark.createDataFrame([*links, (7, None)], "a long, b long")).collect()
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash(docs, texts):
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _components(prints, links)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component for i, r in found.items()} == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_in_many_tiles(spark, monkeypatch):
    """Links across tiles are found too, in a dense group and a sparse one."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(5)
    center = rng.getrandbits(64)
    prints = {center ^ sum(1 << b for b in rng.sample(range(64), 5)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(150)}
    rows = [(p - (1 << 64) if p >> 63 else p, n) for n, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "print long, node long"), 4).collect()
    ordered = sorted(prints)
    want = [(a, b) for a in range(len(rows)) for b in range(a) if (ordered[a] ^ ordered[b]).bit_count() <= 4]
    assert _components(range(len(rows)), links) == _components(range(len(rows)), want)


def test_decontamination(spark):
    asked = "If Anna buys 12 apples for 3 dollars each and sells 5 kg of flour, how much money does Anna have left?"
    items = spark.createDataFrame([(1, asked), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [
        (1, f"Homework. {asked} Thanks."),
        (2, asked.replace("Anna", "Peter").replace("12", "45").replace("5 kg", "9 kg")),
        (3, asked.replace("does Anna", "does Peter")),  # one name stands for two
        (4, "nothing of the kind is asked in this text at all"),
        (5, None),
        (6, ""),
        (None, asked),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.changed for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {1: 0, 2: 3}
    kept = decontamination.drop_leaks(docs, items)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, None}
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == len(rows)


def _leaks(spark, question, *texts):
    """Ids of the made-up texts in which the made-up question is found, with the values changed."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    return {r.doc_id: r.changed for r in found.collect()}


def test_leaks_in_other_letter_case(spark):
    question = "On Monday Ann sold clips to Bob and then Carl asked Dora whether Eve still had any left over."
    assert _leaks(spark, question, question.lower(), question.upper(), question, "Nothing of it") == {0: 0, 1: 0, 2: 0}


def test_leaks_whose_values_became_equal(spark):
    question = "a shop packs 12 boxes with 5 pens each and sells all of them before noon, so how many pens were sold"
    same, torn = question.replace("12", "8").replace("5", "8"), question + " if 5 boxes with 12 pens are left"
    assert _leaks(spark, question, same) == {0: 2}
    assert _leaks(spark, torn, torn.replace("12", "8", 1)) == {}  # 12 stands for both 8 and 12


def test_leaks_with_longer_and_shorter_names(spark):
    question = "yesterday the baker John Smith sold 12 loaves to his neighbour and kept 5 more for the next morning at home"
    assert _leaks(spark, question, question.replace("John Smith", "Ann"), question.replace("John Smith", "Ann Mary Lee")) == {0: 1, 1: 1}
    first = "Ann has 12 loaves and sells some to her neighbour before Ann bakes 5 more for the next morning"
    assert _leaks(spark, first, "Question " + first.replace("Ann", "John Smith")) == {0: 1}


def test_word_bpe_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in word_bpe.encode_and_decode(docs, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_token_files_and_counts(spark, docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    token_files.write_token_files(docs, path, f"{scratch}/files")
    before = 0
    for row, ids in zip(token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect(), want, strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (before, [*ids, token_files.END_ID])
        before += len(ids) + 1
    token_files.write_token_files(docs.limit(0), path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    for _ in range(2):  # the second time from the cache alone
        counted = token_counts.count_tokens(docs, path, f"{scratch}/cache")
        assert {r.doc_id: r.n_tokens for r in counted.collect()} == dict(enumerate(map(len, want)))
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in texts})


def test_code_lengths():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    free, limited = token_files.code_lengths(counts, 20), token_files.code_lengths(counts, 5)
    assert (0.5**free).sum() == 1 and free.max() == 9
    assert limited.max() == 5 and (0.5**limited).sum() == 1 and (limited * counts).sum() >= (free * counts).sum()


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_shards(spark, n):
    rows = spark.range(n).select((F.col("id") % 500).alias("key"), F.lit("own").alias("slot"))
    found = shards.shuffle_into_shards(rows, ["key"], shards=3, seed=n).collect()
    by_shard = [sorted(r.slot for r in found if r.shard == s) for s in range(3)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1 and len(found) == n
    there = spark.range(n).withColumn("p", shards.permuted(F.col("id"), n, 9)).withColumn("back", shards.permuted(F.col("p"), n, 9, False))
    assert all(r.id == r.back for r in there.collect())
    assert shards.shuffle_into_shards(rows.limit(0), ["key"]).count() == 0


def test_leaks_with_other_numbers_in_words(spark):
    question = "a shop packs three boxes with five pens each and sells all of them before noon how many pens does it sell"
    assert _leaks(spark, question, question.replace("three", "seven").replace("five", "nine"), question.replace("three", "no")) == {0: 2}
