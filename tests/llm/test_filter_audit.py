"""The filter audit against filters that are really applied in every order."""

from itertools import permutations

from fundlake.llm import filter_audit


def failures(docs):
    found = {}
    for doc_id, _, text in docs:
        text = text or ""
        words = text.replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        found[doc_id] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(other < doc_id and (t or "") == text for other, _, t in docs),
        }
    return found


def test_equals_applying_the_filters_in_every_order(spark):
    many = " ".join(f"w{i}é" for i in range(120))
    docs = [  # made up for the test
        (1, "en", many), (2, "en", many), (3, "de", many), (4, "en", "A B # c"), (5, "en", None), (6, None, ""),
        (7, "en", many + " #"), (8, "en", many.upper()), (9, "en", "word\t" * 200), (10, "en", "Up " * 200), (11, "de", " \n"),
        (12, "en", many + " x"), (13, "en", many.upper()), (14, "en", many + "\xa0same word"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (9, 1, 0), (9, 0, 1), (12, None, None), (99, 1, 1)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, lang string, text string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(frame, marks).collect()}
    fails = failures(docs)
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    want, totals = {}, {}
    for part in {d[1] or "" for d in docs}:
        mine = {d[0] for d in docs if (d[1] or "") == part}
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                failing = {d for d in mine if fails[d][name]}
                here = left & failing
                left -= here
                only = {d for d in failing if sum(fails[d].values()) == 1}
                want[part, "".join(order), step] = (
                    len(left), len(here), len(failing - here), len(only), len(here & good), len(here & toxic))
                totals[part, name] = totals.get((part, name), 0) + len(here)
    assert got == {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0


def test_rows_that_repeat_an_id_are_no_copies_of_each_other(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (2, "en", "a"), (None, "en", "a"), (None, "en", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = filter_audit.document_failures(frame).collect()
    assert sorted((r.doc_id or 9, bool(r.failed & filter_audit.REPEATED)) for r in found) == [
        (1, False), (1, False), (2, True), (9, False), (9, True)]
