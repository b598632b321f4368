"""Licence notices against a plain search of every place."""

import os
import re

from tierline.llm.licences import NAMES, document_licences, scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def test_all_places_in_documents(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in document_licences(spark, sf01).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        (n, places), r = plain(text), found[i]
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_odd_texts(spark):
    rows = [
        (1, "MIT License, mit-license; CC BY 4.0"), (2, None), (3, ""), (4, "cc cc by by mit"), (5, "the mit licence"),
        (6, "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files"),
        (7, "Permission is hereby granted, for a charge, to any person obtaining a copy of this software and associated documentation files"),
        (8, "word " * 300_000 + "apache license"), (None, "GNU General Public License, version 2"),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows + rows[:1]], "doc_id long, text string, places int")
    found = {}
    for r in scan(docs).collect():
        found[r.row.doc_id] = [(p.label, p.start) for p in r.places]
        assert r.n_words == plain(r.row.text)[0]
    assert found == {1: [("mit", 0), ("mit", 2), ("cc-by", 4)], 2: [], 3: [], 4: [("cc-by", 1)], 5: [], 6: [("mit-text", 0)], 7: [], 8: [("apache", 300_000)], None: [("gpl", 0)]}
    assert scan(docs.limit(0), NAMES).count() == 0


def test_usual_wordings(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
    rows = [
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", {"isc"}),
        ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby granted", set()),
        (gnu.format("", 2), {"gpl", "gpl-2.0"}), (gnu.format("", 3), {"gpl", "gpl-3.0"}),
        (gnu.format("Lesser ", 3), {"lgpl"}), (gnu.format("Affero ", 3), {"agpl"}),
        ("under the terms of the GNU General Public License version 2 as published by the Free Software Foundation", {"gpl", "gpl-2.0"}),
        ("under the GNU Lesser General Public License version 3", {"lgpl"}),
        ("Licensed under the Apache License, Version 2.0", {"apache", "apache-2.0"}),
        ("Licensed under the Educational Community License, Version 2.0", set()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = {r.row.doc_id: {p.label for p in r.places} for r in scan(docs).collect()}
    assert found == {i: labels for i, (_, labels) in enumerate(rows)}
