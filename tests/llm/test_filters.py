import os
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dailycast.llm import licenses, queries, resampling, toxicity, url_templates


def test_disguised_words_are_restored():
    # a made-up letter model in which only the letters of two words follow each other readily
    model = np.full((28, 28, 28), np.log(0.001))
    for word in ("idiot", "scum"):
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            model[a, b, c] = np.log(0.5)
    for text, word in (("1d10t", "idiot"), ("i d i o t", "idiot"), ("i.d.i.o.t", "idiot"), ("idiooooot", "idiot"), ("$cum", "scum")):
        spans = toxicity.disguised(f"so {text} it is".encode())
        assert [toxicity.restore(s, model) for s in spans] == [word]
    for text, word in (("idiiot", "idiot"), ("i d i o t!", "idiot"), ("i d i o t?", "idiot"), ('"i d i o t"', "idiot"), ("1d10t!", "idiot"), ("($cum)", "scum")):
        assert word in [toxicity.restore(s, model) for s in toxicity.disguised(f"so {text} it is".encode())]
    assert toxicity.disguised(b"plain words, ended*** here$$$ and 2024") == []


def test_toxic_documents_are_found_and_clean_ones_kept(spark, data_dirs):
    scored = queries.document_toxicity(spark, data_dirs["sf0.1"])
    labels = spark.read.parquet(os.path.join(data_dirs["sf0.1"], "labels.parquet"))
    held = scored.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"), F.count("*")).collect()
    share = {r.toxic: r.share for r in held}
    assert share[1] > 0.8 and share[0] < 0.02
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_scoring_takes_odd_texts(spark):
    model = toxicity.ToxicityModel(np.zeros((28, 28, 28)), np.zeros(0, np.uint64), np.zeros(0), (-1.0, 1.0))
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (2, "", 5.0), (3, "x" * 100_000, None)], "doc_id long, text string, toxicity double")
    assert [round(r.toxicity, 3) for r in toxicity.score(docs, model).collect()] == [0.269] * 4
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_long_unspaced_texts_are_restored_in_time():
    model = np.full((28, 28, 28), np.log(0.02)).tolist()
    started = time.perf_counter()
    assert len(toxicity.restore("ab1" * 350_000, model)) == 1_050_000
    assert time.perf_counter() - started < 30


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(9)
    values = [rng.choice([0.0, 1.5, rng.gauss(0, 100)]) for _ in range(25_000)]
    table = spark.createDataFrame([(v,) for v in values], "v double").cache()
    ordered = sorted(values, reverse=True)
    for k in (1, 9_000, 12_000, 25_000):
        assert resampling.kth_largest(table, "v", k) == ordered[k - 1]


def test_quality_draw_keeps_good_and_drops_bad_texts(spark):
    rng = random.Random(10)

    def good() -> str:
        return " ".join(rng.choice(["the", "river", "was", "calm", "and", "wide"]) for _ in range(60))

    rows = [(i, good() if i % 5 else "### $$$ %%% " * 20) for i in range(1000)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 1000, 2)], "doc_id long, quality int")
    chosen = {r.doc_id: r.selected for r in queries.select_quality(docs, labels).collect()}
    assert sum(chosen[i] for i in range(1000) if i % 5) >= 0.98 * 800 and not any(chosen[i] for i in range(0, 1000, 5))
    assert len(chosen) == 1002
    assert queries.select_quality(docs.limit(0), labels).count() == 0


def test_weights_equal_a_plain_count(spark):
    texts = {1: "the river was calm", 2: "the river was wide", 3: "xx yy zz xx yy", 4: None, 5: "", 6: "abc", 7: "łódź łódź"}
    wanted = {1, 7}

    def cells(text: str | None) -> list[int]:
        raw = (text or "").encode()
        return [(int.from_bytes(raw[i : i + 4], "little") * 0x9E3779B1 % 2**32) >> 17 for i in range(len(raw) - 3)]

    every = Counter(c for text in texts.values() for c in cells(text))
    good = Counter(c for i in wanted for c in cells(texts[i]))
    n, m, size = every.total(), good.total(), resampling.CELLS
    share = {c: (every[c] + 1 / size) / (n + 1) for c in every}
    ratio = {c: np.log((good[c] + size * share[c]) / (m + size) / share[c]) for c in every}

    docs = spark.createDataFrame([(i, t, True, "kept") for i, t in texts.items()], "doc_id long, text string, selected boolean, draw_key string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (7, 1), (3, 0), (2, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in queries.select_quality(docs, labels).collect()}
    assert len(got) == len(texts) and {r.draw_key for r in got.values()} == {"kept"}
    for i, text in texts.items():
        assert abs(got[i].log_weight - sum(ratio[c] for c in cells(text))) < 1e-9


def test_urls_follow_rules_then_templates(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    urls = ["http://A.Example.ORG/es/1?x", "https://b.org/x", "http://c.com/fr/1", "http://corg/fr/2", "no url", None, "http://d.org", "http://d.net?u=http://e.org/"]
    rows = [(i, u, False) for i, u in enumerate(urls)] + [(100 + i, f"http://bad.net/win/{i}", None if i % 2 else True) for i in range(20)]
    got = {r.page_id: r for r in url_templates.judge(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(8)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("b.org", "/x", "org/", "allow"), ("c.com", "/fr/1", "com/fr/", "allow"),
        ("corg", "/fr/2", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("d.org", "", None, "allow"), ("d.net", "", None, "allow"),
    ]
    assert {got[100 + i].verdict for i in range(20)} == {"block"} and got[101].template == "/win/*"


def verdicts(spark, sections) -> dict:
    """Verdicts of each section's pages, for a made-up host with ``sections`` of so many pages, bad or not."""
    rows = [(i, f"http://host.net{section}/{section.count('/')}{i}", bad) for section, (n, bad) in sections.items() for i in range(n)]
    judged = url_templates.judge(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), []).collect()
    return {section: {r.verdict for r in judged if r.path.startswith(f"{section}/")} for section in sections}


def test_bad_section_below_a_shared_segment_is_blocked(spark):
    assert verdicts(spark, {"/en/news": (900, False), "/en/casino": (100, True)}) == {"/en/news": {"allow"}, "/en/casino": {"block"}}


def test_bad_section_among_many_is_blocked(spark):
    letters = "abcdefgh"
    sections = {f"/{a}{b}": (15, a + b == "cd") for a in letters for b in letters}
    assert verdicts(spark, sections) == {s: {"block" if s == "/cd" else "allow"} for s in sections}


def test_bad_section_deep_in_a_path_is_blocked(spark):
    got = verdicts(spark, {"/en/shop/items/all/books": (60, False), "/en/shop/items/all/casino": (40, True)})
    assert got == {"/en/shop/items/all/books": {"allow"}, "/en/shop/items/all/casino": {"block"}}


def test_licence_lines_are_found(spark, data_dirs):
    docs = spark.read.parquet(os.path.join(data_dirs["sf0.01"], "documents.parquet")).select("doc_id", "text")
    found = {(r.doc_id, r.family) for r in licenses.find_licenses(docs).filter("confirmed").collect()}
    lines = {"Released under the MIT License": "MIT", "Licensed under the Apache License": "Apache-2.0", "CC BY-NC": "CC-BY-NC-4.0", "GNU General Public License, version 3": "GPL-3.0", "All rights reserved": "Proprietary"}
    want = {(r.doc_id, family) for line, family in lines.items() for r in docs.filter(F.col("text").contains(line)).collect()}
    assert found == want and len(want) > 10


def test_wrapped_notices_are_confirmed_and_unlisted_licences_unknown(spark, data_dirs):
    docs = spark.read.parquet(os.path.join(data_dirs["sf0.01"], "documents.parquet")).select("doc_id", "text")
    mit = "Copyright (c) 2020 A. Nobody\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify and merge it."
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nMore text."
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    unlisted = ["Licensed under the Eclipse Public License, Version 2.0.", "Licensed under CC BY-ND 4.0.", "Released under the Acme Studio License.", "Licensed under the Mulan Permissive Software License, Version 2."]
    odd = [None, "", " \n\n ", "no sentence end " * 20_000, "Released under the MIT License."]
    added = [mit, gpl, bsd, *unlisted, *odd, odd[-1]]
    more = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(added)], docs.schema)
    found = [(r.doc_id, r.family) for r in licenses.find_licenses(docs.union(more)).filter("confirmed AND doc_id < 0").collect()]
    assert sorted(found, reverse=True) == [(-1, "MIT"), (-2, "GPL-3.0"), (-3, "BSD"), (-12, "MIT"), (-13, "MIT")]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_licences_are_learned_from_every_text(spark, monkeypatch):
    """Each different passage weighs in training, however many documents there are; repeated ones count once."""
    fitted = []
    fit = licenses.LogisticRegression._fit
    monkeypatch.setattr(licenses.LogisticRegression, "_fit", lambda self, rows: fitted.append(rows.filter("label = 0 AND size(pairs) = 0").agg(F.sum("weight")).first()[0]) or fit(self, rows))
    lines = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain words "), F.col("id")).alias("text"))
    licenses.train(lines.union(lines))
    held_out = lines.filter(F.pmod(F.xxhash64("text"), F.lit(5)) == 0).count()
    assert fitted == [6000 - held_out]
