"""Licence notices: each wording, altered wordings, several in one text, and look-alikes."""

from __future__ import annotations

import random

from laborlens.llm.license_scan import find_licenses
from laborlens.llm.license_texts import NOTICES

FILLER = "Some plain words about nothing.\n"


def test_every_wording_is_found(spark):
    docs = [(i, FILLER * 3 + wording.replace("; ", ";\n") + "\n" + FILLER) for i, (_, wording) in enumerate(NOTICES)]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.license) for row in rows} == {(i, name) for i, (name, _) in enumerate(NOTICES)}
    assert len(rows) == len(NOTICES)
    for row in rows:
        assert row.missing == row.added == []


def test_differences_and_odd_texts(spark):
    changed = NOTICES[1][1].replace("free of charge", "gratis").replace("any person", "any one person")
    docs = [
        (1, None, 1),
        (2, "", 1),
        (3, "The driving license of a dog. All dogs reserved.", 1),
        (4, changed, 1),
        (5, "x " * 100_000 + "\nAll rights reserved.\nLicensed under CC BY-NC 4.0.", 1),
        (6, "Licensed under CC BY-SA 4.0.", 1),
        (6, "Licensed under CC BY-SA 4.0.", 1),
    ]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string, License int")).collect()
    found = sorted((row.doc_id, row.license) for row in rows)
    assert found == [(4, "MIT"), (5, "CC-BY-NC-4.0"), (5, "LicenseRef-all-rights-reserved"), (6, "CC-BY-SA-4.0"), (6, "CC-BY-SA-4.0")]
    row = next(row for row in rows if row.doc_id == 4)
    assert (row.missing, row.added) == (["free", "of", "charge"], ["gratis", "one"])
    late = next(row for row in rows if row.license == "LicenseRef-all-rights-reserved")
    assert docs[4][1][late.start : late.end] == "All rights reserved"


def test_notices_inside_long_lines(spark):
    rng = random.Random(3)
    prose = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(3_000))
    docs = []
    for i, (_, wording) in enumerate(NOTICES):
        cut = prose.index(" ", rng.randrange(len(prose) - 100))
        docs.append((i, f"{prose[:cut]} {wording} {prose[cut:]}"))
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in rows) == [(i, name) for i, (name, _) in enumerate(NOTICES)]


def test_notice_whose_last_lines_do_not_mention_licensing(spark):
    wording = next(text for name, text in NOTICES if name == "GPL-3.0-or-later")
    text = "# " + wording.replace("the Free", "\n# the Free").replace("(at", "\n# (at").replace("any later", "\n# any later")
    (row,) = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.license, row.matched, row.missing, row.added) == ("GPL-3.0-or-later", 1.0, [], [])


def test_similar_licences_keep_their_names(spark):
    # Public wordings; the name in the third BSD clause is made up for the test.
    notice = (
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
        "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice,\nthis list of conditions and the following disclaimer.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the following disclaimer in the "
        "documentation\nand/or other materials provided with the distribution.\n"
    )
    third = (
        "3. Neither the name of Example Ltd nor the names of its contributors\nmay be used to endorse or promote products derived from this "
        "software\nwithout specific prior written permission.\n"
    )
    wanted = {
        "GPL-2.0-or-later": notice.format("General Public License", 2),
        "GPL-3.0-or-later": notice.format("General Public License", 3),
        "LGPL-2.1-or-later": notice.format("Lesser General Public License", 2.1),
        "AGPL-3.0-or-later": notice.format("Affero General Public License", 3),
        "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + third,
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    }
    rows = find_licenses(spark.createDataFrame(list(enumerate(wanted.values())), "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in rows) == list(enumerate(wanted))


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
