"""The shingle join against a comparison of all pairs."""

import random

from shopledger.llm.shingle_join import similar_texts

SCHEMA = "doc_id long, text string, size string"


def _expected(rows, shingle, percent):
    sets = {}
    for key, text, _ in rows:
        words = (text or "").encode().lower().split()
        own = set(zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else {tuple(words)} - {()}
        sets.setdefault(key, []).append(own)
    component = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if any(100 * len(x & y) >= percent * len(x | y) > 0 for x in sets[a] for y in sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return sorted((key, len(own), component[key]) for key, many in sets.items() for own in many)


def _found(spark, rows, **options):
    return sorted(map(tuple, similar_texts(spark.createDataFrame(rows, SCHEMA), **options).collect()))


def test_components_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = pick.choices(words, k=60)
    texts = [None, "", " \n", "one", "ONE", "one two", "one  Two", "É one two", "é one two"]
    for size in (5, 20, 100, 100, 800):
        base = pick.choices(words, k=size)
        for _ in range(25):
            copy = list(base)
            for _ in range(pick.randrange(0, 2 + size // 40)):
                copy[pick.randrange(size)] = pick.choice(words)
            texts.append(" ".join(copy))
        texts += [" ".join(passage + pick.choices(words, k=pick.randrange(40))) for _ in range(15)]
    pick.shuffle(texts)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    for shingle, percent in ((3, 90), (5, 80)):
        assert _found(spark, rows, shingle=shingle, percent=percent) == _expected(rows, shingle, percent)


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    rows = [(7, "a b c d", ""), (7, "a b c d", ""), (9, "A b c d", ""), (None, "a b c d", ""), (None, "x y z", ""), (3, None, "")]
    found = similar_texts(spark.createDataFrame(rows, SCHEMA), shingle=3, percent=90)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        map(str, [(7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 2, 7), (None, 1, None), (3, 0, 3)])
    )
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
