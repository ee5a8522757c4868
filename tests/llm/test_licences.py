"""Licence notices, wrapped headers and whole licence texts in files."""

from __future__ import annotations

import textwrap

import pytest

from serieslake.llm import licence_texts as texts
from serieslake.llm.licences import scan_licences

PROSE = "The harvest was good this year, and the farmers sold most of their grain at the market. "
CODE = "import os\n\ndef license(public, general):\n    return version + 2\n"
WARRANTY = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY."


def header(text, mark, width=68):
    """Made-up source code below ``text`` as wrapped comment lines; blank lines stay."""
    lines = [line for part in text.split("\n\n") for line in [*textwrap.wrap(" ".join(part.split()), width), ""]]
    return "\n".join([f"{mark} Copyright (c) 2021 Ann Example", mark, *[f"{mark} {line}".rstrip() for line in lines], CODE])


def gnu(name):
    work, title, version, _ = texts.GNU[name]
    return texts.GNU_HEADER.format(work=work, title=title, version=version) + "\n\n" + WARRANTY


STATED = {
    "mit.py": ("MIT", header(texts.MIT, "#")),
    "isc.c": ("ISC", header(texts.ISC, " *", 50)),
    "bsd2.c": ("BSD-2-Clause", header(texts.BSD_TERMS + texts.BSD_WARRANTY, "//")),
    "bsd3.c": ("BSD-3-Clause", header((texts.BSD_TERMS + texts.BSD_NAMES + texts.BSD_WARRANTY).replace("the copyright holder nor", "Example Inc. nor"), " *")),
    "apache.py": ("Apache-2.0", header(texts.APACHE_HEADER + "\n\nhttp://www.apache.org/licenses/LICENSE-2.0", "#")),
    "mpl.js": ("MPL-2.0", header(texts.MPL_HEADER, " *")),
    **{f"{name}.c": (name, header(gnu(name), "#", width)) for name, width in zip(texts.GNU, (40, 60, 70, 80, 100))},
    "gpl.txt": ("GPL-3.0", "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007\n" + PROSE),
    "later.rs": ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later\n" + CODE),
    "spdx.py": ("MIT", "# SPDX-License-Identifier: MIT\n" + CODE),
    "page.txt": ("CC-BY-NC-4.0", f"{PROSE * 40}\nLicensed under CC BY-NC 4.0.\n{PROSE * 40}"),
    "long.txt": ("MIT", f"{PROSE * 20000}\nReleased under the MIT License."),
}
SILENT = {
    "prose": PROSE * 30,
    "code": CODE,
    "other.py": "# SPDX-License-Identifier: Zlib\n" + CODE,
    "talk": "We talked about the license of the software, and whether the public may use it.\n" * 3,
    "german": "Mit der Lizenz kam er nicht zurecht, mit der Software auch nicht.\n" * 50,
    "empty": "",
    "null": None,
    "lines": "\n\n \n",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(f"{name}/{name}", text, 1) for name, (_, text) in STATED.items()] + [(f"{name}/{name}", text, 2) for name, text in SILENT.items()]
    rows += [(f"more/{i}", PROSE + str(i), 3) for i in range(200)] + [rows[0]]  # one row is repeated
    files = spark.createDataFrame(rows, "path string, text string, similarity int")
    return scan_licences(files).collect()


def test_headers_notices_and_texts_are_found(found):
    stated = {r.path.split("/")[0]: r.stated for r in found}
    assert {name: stated[name] for name in STATED} == {name: licence for name, (licence, _) in STATED.items()}
    assert sum(r.path == "mit.py/mit.py" for r in found) == 2


def test_other_text_states_nothing(found):
    assert {r.path: (r.stated, r.similarity, r.licence) for r in found if r.path.split("/")[0] in SILENT} == {f"{n}/{n}": (None, None, None) for n in SILENT}


def test_nearest_folder_wins_and_ties_go_to_the_first_name(spark):
    notice = "Licensed under {}."
    rows = [
        ("LICENSE", notice.format(texts.NAMES["MIT"])),
        ("a/LICENSE.a", notice.format(texts.NAMES["ISC"])),
        ("a/LICENSE.b", notice.format(texts.NAMES["ISC"])),
        ("a/b/x", "x"), ("ab/x", "x"), ("x", None), (None, "x"),
    ]
    got = {r.path: (r.licence, r.inherited_from) for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/b/x"] == ("ISC", "a") and got["ab/x"] == got["x"] == ("MIT", "") and got[None] == (None, None)


def test_no_files_no_licences(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
