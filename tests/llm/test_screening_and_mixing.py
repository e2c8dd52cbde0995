"""Licence wording, toxicity, pseudonyms and mixing."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starlayer.llm import license_scan, mixing, pseudonyms, toxicity

from .conftest import words


def spans(row):
    return {(m.label, m.start, m.words) for m in row.matches}


def test_phrases_are_found_at_every_place(make_docs, odd_texts):
    texts = odd_texts + ["CC BY, cc-by cc bye. All Rights\nreserved: all rights reserved éall rights reserved", "General Public License2 general_public.license"]
    phrases = license_scan.PHRASES
    for r in license_scan.license_matches(make_docs(texts)).collect():
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        expected = {(label, i, len(p.split())) for p, label in phrases.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split()}
        assert r.n_words == len(found)
        assert {(m.label, m.start, m.words) for m in r.matches if m.phrase} == expected


def test_templates_take_optional_and_replaceable_words(make_docs):
    template = {"x": "one <<beginOptional>>big <<beginOptional>>red<<endOptional>><<endOptional>> house <<var;words=0-2>> end"}
    texts = ["One house end", "one big house a end", "one big red house a b end", "one red house end", "one house a b c end", "the one one house end end"]
    rows = license_scan.license_matches(make_docs(texts), phrases={}, templates=template).orderBy("doc_id").collect()
    assert [spans(r) for r in rows] == [{("x", 0, 3)}, {("x", 0, 5)}, {("x", 0, 7)}, set(), set(), {("x", 2, 4)}]


def test_notices_have_their_labels(make_docs):
    texts = [
        "Released under the MIT License.", "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-NC 4.0.",
        "licensed under the GNU General Public License, version 3", "Copyright 2020 by A. Person. All rights reserved.",
    ]
    rows = license_scan.license_matches(make_docs(texts)).orderBy("doc_id").collect()
    assert [sorted({m.label for m in r.matches}) for r in rows] == [
        ["mit"], ["apache-2.0"], ["cc-by", "cc-by-nc"], ["gpl", "gpl-notice"], ["copyright-notice", "reserved"],
    ]


def test_whole_licences_have_their_labels(make_docs):
    """Holders are made up for this test; the second of each pair lacks the wording by one word."""
    texts, expected = [], []
    for label, wordings in license_scan.TEMPLATES.items():
        for wording in wordings:
            text = re.sub(r"<<var;words=(\d+)-\d+>>", lambda m: " Foo" * max(1, int(m[1])), wording)
            kept = re.sub(r"<<(begin|end)Optional>>", " ", text)
            while text != (text := re.sub(r"<<beginOptional>>((?!<<beginOptional>>).)*?<<endOptional>>", " ", text, flags=re.S)):
                pass
            must = text.split()
            must[len(must) // 2] = "otherwise"
            texts += [f"Read this: {kept}", f"Read this: {text}", " ".join(must)]
            expected += [(label, True), (label, True), (label, False)]
    rows = license_scan.license_matches(make_docs(texts), phrases={}).collect()
    assert len(rows) > 60 and {"mit", "isc", "bsd-2-clause", "bsd-3-clause", "mpl-2.0", "gpl-3.0", "apache-2.0", "cc-by-nc-sa"} <= {x for x, _ in expected}
    for r in rows:
        label, found = expected[r.doc_id]
        assert (label in {m.label for m in r.matches}) == found, (label, texts[r.doc_id][:300])


def test_licence_names_and_texts_in_prose(make_docs):
    """The holder is made up for this test."""
    mit = (
        "Copyright (c) 2021 Ada Example and friends\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use,"
        " copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished"
        " to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT"
        " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL ADA EXAMPLE BE LIABLE FOR"
        " ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE"
        " SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    )
    curly = mit.replace('"AS IS"', "“AS IS”").replace('"Software"', "“Software”").replace("and/or", "and –\u00a0or")
    texts = [mit, mit.replace("merge, ", ""), curly, curly.replace("merge, ", ""), "Under Creative Commons Attribution 4.0.", "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License"]
    rows = license_scan.license_matches(make_docs(texts), phrases={}).orderBy("doc_id").collect()
    assert [{m.label for m in r.matches} for r in rows] == [{"mit"}, set(), {"mit"}, set(), {"cc-by"}, {"cc-by-nc-sa"}]


def test_typographic_marks_part_words_of_templates_only(make_docs):
    texts = ["see “cc by” and cc by", "x — licensed under the “MIT” license …"]
    rows = license_scan.license_matches(make_docs(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, [(m.label, m.start, m.words) for m in r.matches]) for r in rows] == [
        (6, [("cc-by", 4, 2)]), (8, [("mit", 2, 5), ("mit", 3, 4)]),
    ]


def test_held_out_toxic_texts_are_told_apart(make_docs, spark, odd_texts):
    """The insults are invented stems with endings, made up for this test."""
    rng = random.Random(6)
    texts, labels = list(odd_texts), [None] * len(odd_texts)
    for _ in range(600):
        toxic = rng.random() < 0.2
        text = words(rng, rng.choice([8, 60, 300])).split()
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grumbo", "skleech"]) + rng.choice(SUFFIXES))
        texts.append(" ".join(text))
        labels.append(int(toxic))
    docs = make_docs(texts)
    table = spark.createDataFrame([*enumerate(labels), (None, 1), (10**6, 1)], "doc_id long, toxic int")
    machine = toxicity.learn(docs, table, F.col("doc_id") % 3 != 1)
    rows = toxicity.toxicity_scores(docs, machine).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id % 3 == 1 and labels[r.doc_id] is not None]
    assert sum((r.score >= 0.7) == labels[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    clean = toxicity.without_toxic(docs, machine)
    assert clean.columns == docs.columns
    assert clean.count() == sum(r.score < 0.7 for r in rows)


SUFFIXES = ["ka", "lo", "miren", "tu", "sha"]


def test_a_much_copied_text_hides_no_insults(make_docs, spark):
    """The insults and the copied text are made up for this test."""
    rng = random.Random(8)
    copied = " ".join("".join(rng.choices("bcdfghjkqwxy", k=8)) for _ in range(1100))
    texts, labels = [copied] * 200, [1] * 200
    for i in range(400):
        labels.append(int(i % 5 == 0))
        texts.append(words(rng, 60) + labels[-1] * f" {rng.choice(['grumbo', 'skleech'])}{rng.choice(SUFFIXES)}")
    docs, table = make_docs(texts), spark.createDataFrame([*enumerate(labels)], "doc_id long, toxic int")
    machine = toxicity.learn(docs, table, F.col("doc_id") % 3 != 1)
    rows = [r for r in toxicity.toxicity_scores(docs, machine).collect() if r.doc_id >= 200 and r.doc_id % 3 == 1]
    assert sum((r.score >= 0.7) == labels[r.doc_id] for r in rows) >= 0.97 * len(rows)


def test_evenly_spread_terms_count_in_pairs():
    """Term 2 is as frequent with either label, but decides which of the terms 1 and 3 counts."""
    import numpy as np

    rng = np.random.default_rng(3)
    held = rng.random((1500, 3)) < 0.5
    label = np.where(held[:, 1], held[:, 2], held[:, 0]).astype(np.float32)
    lists = [np.concatenate([np.flatnonzero(h) + 1, np.unique(rng.integers(10, 3000, 40))]) for h in held]
    machine = toxicity.fit_all_terms(lists, label)
    assert {1, 2, 3} <= set(machine.known.tolist())
    present = np.array([np.isin(machine.known, x) for x in lists], np.float32)
    assert ((machine.scores(present) >= 0.5) == label).mean() > 0.99


def test_no_labels_and_no_documents(make_docs, spark):
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    docs = make_docs(["a", "b", None])
    for known, table in ((docs, labels), (docs, labels.filter("false")), (docs.filter("false"), labels)):
        machine = toxicity.learn(known, table)
        assert all(r.score < 0.1 for r in toxicity.toxicity_scores(docs, machine).collect())
        assert toxicity.toxicity_scores(docs.filter("false"), machine).collect() == []


def test_pairs_of_terms_count_beyond_their_weights():
    import numpy as np

    present = np.array([[1, 0], [0, 1], [1, 1], [0, 0]] * 50, np.float32)
    machine = toxicity.fit(np.array([3, 9]), present, present.prod(1))
    scores = machine.scores(present[:4])
    assert scores[2] > 0.9 and max(scores[0], scores[1], scores[3]) < 0.1


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_form_and_links(make_docs):
    """Names, numbers and keys are made up for this test."""
    values = {
        "email": ["jo.doe7@mail.example.com", "amy@x.example.org"], "ip": ["10.20.30.40", "192.168.0.1"],
        "card": ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004"], "phone": ["+1 (017) 555-7713", "017-555-7713"],
        "date": ["2021-02-28", "28.02.2021", "02/28/2021", "31/12/1999"], "social": ["123-45-6789"], "key": ["AKIA" + "ABCD1234" * 2, "9b0b3c6a43eb78aa99cbd7049c572391"],
    }
    alike = ["4111111111111112", "300.1.1.1", "2021-02-30", "31/31/1999", "000-45-6789", "1.2.3", "12345", "v2.0.1", "a@b"]
    texts = [f"é {v}, then ({v}) end.\n" for vs in values.values() for v in vs] + [f"see {v} here" for v in alike] + [None, "", "no numbers"]
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "k").collect()}
    again = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    other = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "another").collect()}
    new = {}
    for i, value in enumerate(v for vs in values.values() for v in vs):
        first, second = re.fullmatch(r"é (.*), then \((.*)\) end\.\n", rows[i].text).groups()
        assert first == second != value and rows[i].n_replaced == 2
        assert again[i] == rows[i].text != other[i]
        if value not in values["ip"]:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value) or "@" in value or value in values["key"]
        new[value] = first
    assert all(luhn(new[v]) for v in values["card"]) and all(max(map(int, new[v].split("."))) < 256 for v in values["ip"])
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert re.sub(r"\D", "", new["+1 (017) 555-7713"]) == "1" + re.sub(r"\D", "", new["017-555-7713"])
    assert re.fullmatch("[0-9a-f]{32}", new[values["key"][1]])
    year, month, day = new["2021-02-28"].split("-")
    assert new["28.02.2021"] == f"{day}.{month}.{year}" and new["02/28/2021"] == f"{month}/{day}/{year}"
    for i, text in list(enumerate(texts))[-len(alike) - 3 :]:
        assert (rows[i].text, rows[i].n_replaced) == (text, 0)


def test_dates_and_phones_of_other_countries(make_docs):
    """Numbers are made up for this test."""
    values = [
        "5.3.1980", "3/25/1980", "2024-5-1", "2024/05/01", "01 23 45 67 89", "+33 1 23 45 67 89", "+49 30 1234567", "030 1234567", "030/1234567", "+49 (0)30 1234567",
        "+44 20 7946 0958", "020 7946 0958", "+34 912 345 678", "912 34 56 78", "+491701234567", "0170 1234567", "(030) 123 45 67",
    ]
    alike = ["31.2.1980", "1.2.3", "0123 4567 8901 2345", "1 612 345 678", "+5 %", "2024-05-01-7"]
    texts = [f"a {v}, b" for v in values] + ["at 2024-05-01T10:00Z", *alike]
    rows = [r.text for r in pseudonyms.pseudonymise(make_docs(texts), "k").orderBy("doc_id").collect()]
    new = {v: t[2:-3] for v, t in zip(values, rows)}
    assert all(v != w and (re.sub(r"\d+", "9", v) == re.sub(r"\d+", "9", w)) for v, w in new.items()), new
    assert all(re.sub(r"\d", "9", v) == re.sub(r"\d", "9", new[v]) for v in values[3:])
    assert rows[len(values)] == f"at {new['2024/05/01'].replace('/', '-')}T10:00Z"
    assert [int(x) for x in new["2024-5-1"].split("-")] == [int(x) for x in new["2024/05/01"].split("/")]
    bare = {v: re.sub(r"\D", "", w) for v, w in new.items()}
    for abroad, national in (("+33 1 23 45 67 89", "01 23 45 67 89"), ("+49 30 1234567", "030 1234567"), ("+44 20 7946 0958", "020 7946 0958"), ("+34 912 345 678", "912 34 56 78"), ("+491701234567", "0170 1234567")):
        assert abroad[1:3] == bare[abroad][:2] and bare[abroad][2:] == bare[national][-len(bare[abroad]) + 2 :]
    assert rows[len(values) + 1 :] == alike


def test_pseudonyms_are_permutations(spark):
    pairs = spark.range(75 * 487).select(pseudonyms.permute_pair(F.floor(F.col("id") / 487), F.col("id") % 487, (75, 487), "k").alias("p"))
    assert pairs.distinct().count() == 75 * 487
    texts = spark.range(10_000).select(pseudonyms.permute_text(F.format_string("%04d", "id"), "k").alias("t"))
    assert texts.filter("t rlike '^[0-9]{4}$'").distinct().count() == 10_000


def test_days_of_a_century_have_their_own_pseudonyms_in_all_notations(spark, make_docs):
    for first in (dt.date(1932, 1, 1), dt.date(1832, 1, 1)):  # the second lacks a leap day
        days = [first + dt.timedelta(i) for i in range((first.replace(year=first.year + 100) - first).days)]
        new = [r.d for r in spark.createDataFrame([(d,) for d in days], "d date").select(pseudonyms.permute_day(F.col("d"), "k").alias("d")).collect()]
        assert sorted(new) == days
    forms = ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%Y/%m/%d"]
    some = days[::7]
    rows = pseudonyms.pseudonymise(make_docs([" , ".join(d.strftime(f) for f in forms) for d in some]), "k").collect()
    read = defaultdict(set)
    for row in rows:
        for form, text in zip(forms, row.text.split(" , ")):
            day = some[row.doc_id]
            if form == "%m/%d/%Y" and day.day <= 12:  # reads as day first
                day = day.replace(month=day.day, day=day.month)
            read[text.replace("/", "-").replace(".", "-")].add(day)
    assert all(len(d) == 1 for d in read.values())


def test_pseudonyms_of_odd_tables(make_docs):
    docs = make_docs([(1, "on 2021-02-28"), (1, "on 2021-02-28"), (None, "on 28.02.2021"), (None, None)])
    rows = pseudonyms.pseudonymise(docs, "k").collect()
    assert len(rows) == 4 and len({r.text for r in rows if r.doc_id == 1}) == 1 and [r.n_replaced for r in rows if r.text is None] == [0]
    assert pseudonyms.pseudonymise(docs.filter("false"), "k").collect() == []


def test_sources_reach_their_weights(make_docs, spark):
    texts = ["x" * 99] * 6000
    docs = make_docs(texts, source=lambda i: None if i % 10 == 0 else "large" if i % 10 < 9 else "small")
    mixed = mixing.mix(docs, {"large": 1.0, "small": 3.0}, copy_column="copy")
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    counts = Counter(r.source for r in rows)
    assert abs(counts["small"] - 4500) < 500 and abs(counts["large"] - 1500) < 200 and None not in counts
    copies = defaultdict(list)
    for r in rows:
        copies[r.doc_id].append(r["copy"])
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    small = Counter(len(copies[i]) for i in range(9, 6000, 10))
    mean = sum(k * n for k, n in small.items()) / 600
    spread = sum((k - mean) ** 2 * n for k, n in small.items()) / 600
    assert 0.75 < spread / mean < 1.3  # as in a Poisson distribution
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix(docs, {"large": 1.0, "small": 3.0}, copy_column="copy").collect()))


def test_mixing_odd_documents(make_docs, odd_texts):
    docs = make_docs([*odd_texts, (None, None), (None, "x")])
    rows = mixing.mix(docs, evenness=1, epochs=30).collect()
    assert {r.text for r in rows} == set(odd_texts) | {"x"}
    assert mixing.mix(docs.filter("false")).collect() == [] == mixing.mix(docs, {}).collect()
