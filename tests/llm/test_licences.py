"""The licence scan on paragraphs that training doesn't hold. All texts are made up for the tests."""

import random

from logsift.llm.license_scan import FEATURES, find_licences, train

PARAGRAPHS = [
    ("lgpl", "You may redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "GNU Affero General Public License, version 3"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "// SPDX-License-Identifier: GPL-2.0-or-later"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "This package is dual licensed under MIT or Apache-2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("apache", '# Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache", "# you may not use this file except in compliance with the License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("reserved", "Copyright 2020 the authors. All rights reserved."),
    (None, "Entry is free of charge, to any person who brings a friend"),
    (None, "The rooms are provided that the following conditions are met by the guests"),
    (None, "Everyone has a right to the general education that public schools offer"),
    (None, "All rooms are reserved for guests of the hotel"),
    (None, "The license plate of the car was stolen in the night"),
    (None, ""),
    (None, None),
]


def test_families_are_told_apart(spark):
    pick = random.Random(1)
    ordinary = ["the", "train", "left", "for", "a", "small", "town", "by", "the", "sea", "and", "we", "saw", "boats"]
    prose = [" ".join(pick.choices(ordinary, k=40)) for _ in range(30)]
    inside = f"{prose[0]} Released under the MIT License. {prose[1]}\n\n{prose[2]}"
    texts = [text for _, text in PARAGRAPHS] + [inside, *prose, PARAGRAPHS[0][1]]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(None, PARAGRAPHS[4][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    found = {r["doc_id"]: (r["line"], r["family"]) for r in find_licences(docs).collect()}
    wanted = {k: (1, family) for k, (family, _) in enumerate(PARAGRAPHS) if family}
    assert found == wanted | {len(PARAGRAPHS): (1, "mit"), len(texts) - 1: (1, "lgpl"), None: (1, "mit")}


def test_no_documents_have_no_notices(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_plan_does_not_spell_out_the_weights(spark):
    docs = spark.createDataFrame([(1, "This package is released under the MIT License")], "doc_id long, text string")
    # Written out, each weight takes more than two characters.
    assert len(find_licences(docs)._jdf.queryExecution().toString()) < 2 * FEATURES


def test_the_family_model_does_not_grow_with_the_words_of_ordinary_text(spark):
    texts = [(k, " ".join(f"word{k}x{i}" for i in range(100))) for k in range(30)]
    assert train(spark.createDataFrame(texts, "doc_id long, text string")).family_model.numFeatures < 3000
