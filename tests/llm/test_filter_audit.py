"""The filter audit against plain Python that applies every order to every document."""

from __future__ import annotations

import re
from itertools import permutations

from tripflow.llm.filter_audit import failure_cells, filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VARIED = " ".join(f"word{k}" for k in range(60))
TEXTS = [None, "", "few words", VARIED, VARIED, VARIED, "same " * 60, VARIED + " 5%", VARIED.upper(), "A B c|", "é" * 30 + "AB", "é" * 50 + "AB", "wide\x1cword " * 70, VARIED + " | " + "same " * 80]
DOCS = [(k, x, ["a", "b", None, ""][k % 4]) for k, x in enumerate(TEXTS * 3)]
LABELS = [(k, [1, 0, None][k % 3], [0, None, 1][k % 3 - k % 2]) for k in range(0, len(DOCS), 2)]


def fails(k, text):
    text = text or ""
    words = WORD.findall(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(j < k and (other or "") == text for j, other, _ in DOCS),
    }


def expected():
    labels = {k: (good == 1, toxic == 1) for k, good, toxic in LABELS}
    docs = [(source or "", fails(k, text), *labels.get(k, (False, False))) for k, text, source in DOCS]
    result = {}
    for part in {x[0] for x in docs}:
        own, by_filter = [x[1:] for x in docs if x[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [x for x in left if x[0][f]]
                failing = [x for x in own if x[0][f]]
                left = [x for x in left if not x[0][f]]
                only = sum(1 for x in failing if sum(x[0].values()) == 1)
                by_filter[f] += len(gone)
                result[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), only, sum(x[1] for x in gone), sum(x[2] for x in gone)]
        for (where, order, step), row in result.items():
            if where == part:
                row.append(by_filter[order[step - 1]])
    return result


def test_every_order_equals_brute_force(spark):
    docs = spark.createDataFrame([(*x, "x") for x in DOCS], "doc_id long, text string, source string, failed string").repartition(5)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_interactions(failure_cells(docs, labels)).collect()
    assert len(found) == 3 * 600
    assert {tuple(x)[:3]: list(x)[3:] for x in found} == expected()


def test_repeated_rows_and_missing_ids(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, VARIED, "a"), (1, VARIED, "a"), (2, VARIED, "a"), (None, VARIED, "a"), (None, "alone", "a")]
    cells = failure_cells(spark.createDataFrame(rows, "doc_id long, text string, source string"), labels)
    assert {(x["failed"], x["docs"], x["good"], x["toxic"]) for x in cells.collect()} == {(0, 2, 2, 2), (16, 2, 0, 0), (1, 1, 0, 0)}


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_interactions(failure_cells(docs, labels)).collect() == []
