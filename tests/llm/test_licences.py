import textwrap

import pytest

from barsmith.llm import licences


def test_finds_licences_in_other_wording(spark):
    mit = licences.TEXTS["MIT"]
    wrapped = "MIT LICENCE\n\nCopyright (c) 2020 A. Person\n\n" + mit.replace("copyright notice", "\ncopyright notice").replace(",", " ,\n").replace('"', "“").lower()
    rows = [(1, wrapped), (2, mit + " And more."), (3, "Text.\n  Released under the MIT license\nmore\n* This work is licenced under CC BY-NC 4.0."), (4, None), (5, ""),
            (6, licences.TEXTS["ISC"].replace("COPYRIGHT", "copyright")), (6, licences.TEXTS["0BSD"]), (None, "Copyright 2001 nobody"), (7, "© 1999 X\n" + mit + "\nAll rights reserved.")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, license string, digest string")
    got = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert sorted((str(r.doc_id), str(r.license), r.notices) for r in got) == [
        ("1", "MIT", []), ("2", "None", []), ("3", "None", ["CC-BY-NC-4.0", "MIT"]), ("4", "None", []), ("5", "None", []), ("6", "0BSD", []), ("6", "ISC", []), ("7", "MIT", []), ("None", "None", [])]
    assert licences.find_licences(docs.limit(0), licences.known_licences(spark)).count() == 0


@pytest.mark.parametrize("width", [None, 50, 71])
def test_finds_full_texts(spark, width):
    wrap = lambda text: text if width is None else "\n\n".join(textwrap.fill(x, width, break_long_words=False) for x in text.split("\n\n"))
    full = licences.FULL_TEXTS
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0"} <= full.keys()
    bsd = full["BSD-3-Clause"].split("reserved.")[1].replace("the University", "Example Inc").replace("THE REGENTS", "THE COPYRIGHT HOLDERS").replace("1.", "*")
    owner = "\n\nCopyright The Example Authors\n\n"
    rows = [(name, text if "copyright (c) " in text.lower() else wrap(text)) for name, text in full.items()]
    rows += [("MIT", "The MIT License (MIT)" + owner + wrap(licences.TEXTS["MIT"])), ("MIT", "© Example Authors\n" + wrap(licences.TEXTS["MIT"])), ("BSD-3-Clause", "BSD 3-Clause License" + owner + wrap(bsd)),
             ("BSD-2-Clause", owner + wrap(bsd.split("3. Neither")[0]) + "\n\n" + wrap("THIS SOFTWARE" + bsd.split("THIS SOFTWARE", 1)[1])),
             ("Apache-2.0", full["Apache-2.0"].split("   APPENDIX")[0]), (None, full["GPL-3.0"][:9000]), (None, full["GPL-3.0"] + "More.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]
