from __future__ import annotations

import pytest

from tallyhouse.llm import licences

SCHEMA = "path string, text string, score string, doc_id long"
FILES = {
    "LICENSE": ("Licensed under the Apache License, Version 2.0.", "Apache-2.0", "own", None),
    "a.txt": ("nothing here", "Apache-2.0", "inherited", ""),
    "lib/x/a.py": ("code\ncode", "Apache-2.0", "inherited", ""),
    "lib/y/COPYING.txt": ("long text\nThis work is licensed under the GNU General Public License, version 3.\nmore", "GPL-3.0", "own", None),
    "lib/y/deep/er/a.py": (None, "GPL-3.0", "inherited", "lib/y"),
    "lib/y/own.py": ("released under the mit license", "MIT", "own", None),
    "lib/yy/a.py": ("", "Apache-2.0", "inherited", ""),
    "lib/x/notes.md": ("A license to read a version of the public work, said the general to the creative source of all this noise and fury " * 3,
                       "Apache-2.0", "inherited", ""),
}


def test_notices_and_nearest_folders(spark):
    rows = [(p, t, "x", i) for i, (p, (t, *_)) in enumerate(FILES.items())] + [(None, "Licensed under CC BY-NC 4.0.", "x", 99), (None, "none", "x", 98)]
    found = licences.scan(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    assert len(found) == 2 * len(rows)
    for r in found:
        if r.path is None:
            assert (r.licence, r.origin) == (("CC-BY-NC-4.0", "own") if r.doc_id == 99 else (None, "none"))
        else:
            assert (r.licence, r.origin, r.origin_folder) == FILES[r.path][1:], r.path
        assert r.licence is None or r.score >= licences.SIMILARITY


def test_versions_are_told_apart_and_unknown_licences_end_the_inheritance(spark):
    files = {
        "LICENSE": ("Released under the MIT License.", "MIT"), "a.txt": ("plain words", "MIT"),
        "x/a.txt": ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        "x/b.txt": ("GNU General Public License, version 3", "GPL-3.0"), "x/c.txt": ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        "x/d.txt": ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), "x/e.txt": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
        "x/f.txt": ("This work is licensed under the GNU General Public License, version 1.", "MIT"),
        "own/LICENSE": ("All of this belongs to nobody else.", "unknown"), "own/deep/a.txt": (None, "unknown"),
        "own/deep/er/COPYING": ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), "own/deep/er/a.txt": ("", "Apache-2.0"),
    }
    rows = [(p, t) for p, (t, _) in files.items()] + [(f"z/{i}", f"other text number {i}") for i in range(300)]
    found = {r.path: r.licence for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: found[p] for p in files} == {p: name for p, (_, name) in files.items()}


def test_other_words_around_a_notice_do_not_hide_it(spark):
    # Made-up copyright lines.
    texts = {
        "Copyright (c) 2024 Jane Doe. Released under the MIT License.": "MIT",
        "Copyright 2020 The Foo Authors. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "# Copyright 2021 Some Very Long Company Name, all rights reserved. Licensed under the Apache\n# License, Version 2.0; see elsewhere": "Apache-2.0",
        "MIT License\n\nCopyright 2019 Jane Doe": "MIT",
        "the public version of this story was released by its author": None,
    }
    rows = [(f"{i}/a.txt", t) for i, t in enumerate(texts)] + [(f"x/{i}", f"other text number {i}") for i in range(500)]
    found = {r.text: r.licence for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {t: found[t] for t in texts} == texts


@pytest.mark.parametrize("licence,notice", licences.NOTICES)
def test_each_notice_is_nearest_to_itself(licence, notice):
    own = set(licences._terms(notice))
    nearest = max(licences.NOTICES, key=lambda n: len(own & set(licences._terms(n[1]))) / (len(own | set(licences._terms(n[1])))))
    assert nearest == (licence, notice)


def test_an_empty_table_gives_no_rows(spark):
    assert licences.scan(spark.createDataFrame([], SCHEMA)).collect() == []
