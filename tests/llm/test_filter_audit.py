"""The filter audit against running the filters one after the other."""

import re
from itertools import permutations

from shopledger.llm.filter_audit import audit_filters

FILLER = " ".join(f"word{i}" for i in range(220))


def _fails(text):
    words, found = text.encode().split(), set()
    if len(words) < 200:
        found.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        found.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
        found.add("C")
    if re.search("[#$%&*|]", text):
        found.add("D")
    return found


def test_every_order_and_step(spark):
    texts = [FILLER, FILLER, FILLER + " #", "A B C", "", None, "a " * 300, "LOUD " * 250, FILLER.upper(), FILLER, "é ü $", "a " * 300]
    docs = [(i, t, ("en", "de", None)[i % 3], "extra") for i, t in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, 0), (3, 0, 1), (3, 0, 0), (7, None, 1), (9, 1, 1), (None, 1, 1)]
    found = audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).toPandas()
    good, toxic, seen, parts = {0, 1, 9}, {3, 7, 9}, set(), {}
    for i, text, lang, _ in docs:
        fails = _fails(text or "") | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
        parts.setdefault(lang or "", []).append((i, fails))
    expected = {}
    for part, members in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            rest = members
            for step, name in enumerate(order, 1):
                gone = [m for m in rest if name in m[1]]
                rest = [m for m in rest if name not in m[1]]
                shapley[name] += len(gone)
                expected[part, "".join(order), step] = (
                    *(len(rest), len(gone), sum(name in f for _, f in members) - len(gone), sum(f == {name} for _, f in members)),
                    *(len({i for i, _ in gone} & good), len({i for i, _ in gone} & toxic)),
                )
        expected |= {k: (*v, shapley[k[1][k[2] - 1]]) for k, v in expected.items() if k[0] == part}
    rows = {tuple(r[:3]): tuple(r[3:]) for r in found.itertuples(index=False)}
    assert rows == expected


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, FILLER, "en"), (None, FILLER, "en"), (4, FILLER, "en"), (4, FILLER, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = audit_filters(docs, labels).where("filter_order = 'ABCDE' AND step = 5").first()
    assert (last.kept, last.removed) == (1, 3)
    assert audit_filters(docs.limit(0), labels).count() == 0
