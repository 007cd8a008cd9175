"""The filter audit against a plain run of all orders; texts are made up for the test."""

import re
from itertools import permutations

from trailkit.llm.queries import filter_interactions
from trailkit.session import work_path


def brute_force(docs, labels):
    """Apply every order of the filters to lists of documents, one by one."""
    first, fails = {}, {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
    out = {}
    for part in {p or "" for *_, p in docs}:
        ids = [i for i, _, p in docs if (p or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                shares[f] += len(gone)
                failing = [i for i in ids if fails[i][f]]
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(sum(fails[i].values()) == 1 for i in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_every_order_equals_filtering_one_by_one(spark):
    many = " ".join(f"w{i}" for i in range(120))
    texts = [many, many + " #", many.upper(), "a " * 150, "Ab C", None, "", many, "x\x0by\x85z $", many + " end", "A" * 9 + "b"]
    langs = ["en", "fr", None, "", "en"]
    docs = [(100 - i, texts[i * i % len(texts)], langs[i % 5]) for i in range(60)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(41, 90)}
    folder = work_path(spark, "filter-audit-test")
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5)
    rows.selectExpr("*", "1 part", "2 failed").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    marks = [(i, q, int(t)) for i, (q, t) in labels.items()] + [(5000, None, 1)]
    marks = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    marks.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_interactions(spark, folder).collect()}
    assert got == brute_force(docs, labels)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    from trailkit.llm.filter_audit import audit_filters

    docs = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (None, "y", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, None)], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (got.kept, got.removed, got.good_lost, got.toxic_lost) == (2, 2, 1, 0)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).count() == 600
