from __future__ import annotations

from importlib import resources

from staffline.llm.license_scan import find_licenses, known_licenses


def test_equivalent_texts_are_found(spark, documents):
    catalogue = known_licenses(spark)
    text = resources.files("staffline.llm").joinpath("known_licenses.txt").read_text()
    mit = text.split("\n= ")[0].removeprefix("= MIT\n")
    varied = mit.upper().replace("SUBLICENSE", "sub-licence").replace('"', "'").replace("\n", "\n\n")
    varied = "Copyright (c) 2019 Some Body\n\n" + varied
    rows = [(1, mit), (2, varied), (3, mit.replace("free of charge", "for a fee")), (4, None), (5, ""),
            (6, "words\r\nReleased under the MIT Licence!\nmore"), (7, "Licensed under the Apache License, Version 2.1."),
            (8, "word " * 100_000 + "\nlicensed under the Apache licence v. 2.0"), (None, "licensed under CC BY-NC 4.0"),
            (9, "He said: Released under the MIT License.")]
    got = sorted((r["doc_id"] or 0, r["license"], r["line"]) for r in find_licenses(documents(rows), catalogue).collect())
    assert got == [(0, "CC-BY-NC-4.0", 0), (0, "CC-BY-NC-4.0", 1), (1, "MIT", 0), (2, "MIT", 0), (6, "MIT", 2), (8, "Apache-2.0", 2)]
    assert find_licenses(documents([]), catalogue).count() == 0


MIT_FILE = """{heading}

Copyright (c) 2016 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def whole(found):
    """The licences of whole documents by id."""
    return {r["doc_id"]: r["license"] for r in found.where("line = 0").collect()}


def test_headings_do_not_hide_a_text(spark, documents):
    headings = ["", "MIT License", "The MIT License (MIT)\n=====================", "License", "Apache License"]
    rows = [(i, MIT_FILE.format(heading=h)) for i, h in enumerate(headings)]
    assert whole(find_licenses(documents(rows), known_licenses(spark))) == dict.fromkeys(range(4), "MIT")


BSD_END = """
THIS SOFTWARE IS PROVIDED BY {holder} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {holder} BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
  the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """* Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""


def test_common_texts_and_notices_are_listed(spark, documents):
    holder = "the copyright holders and contributors"
    texts = {
        "BSD-2-Clause": "BSD 2-Clause License\n\nCopyright (c) 2020, Some Body\n" + (BSD_START + BSD_END).format(holder=holder),
        "BSD-3-Clause": (BSD_START + BSD_NAMES + BSD_END).format(holder="Example Ltd."),
        "Apache-2.0": "SPDX-License-Identifier: Apache-2.0",
        "GPL-2.0": "This program is distributed under the terms of the GNU GPL v2 or later.",
        "LGPL-2.1": "Licensed under the LGPLv2.1",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
                   " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "MIT": "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "": "This work is not licensed under the MIT License.",
    }
    found = whole(find_licenses(documents(list(enumerate(texts.values()))), known_licenses(spark)))
    assert found == {i: name for i, name in enumerate(texts) if name}


def test_long_texts_are_listed(spark, documents):
    text = resources.files("staffline.llm").joinpath("known_licenses.txt").read_text()
    entries = [e.split("\n", 1) for e in text.removeprefix("= ").split("\n= ")]
    long = {name: body for name, body in entries if len(body) > 5000}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(long)
    rows = [(i, body.split("END OF TERMS")[0].upper()) for i, body in enumerate(long.values())]
    assert whole(find_licenses(documents(rows), known_licenses(spark))) == dict(enumerate(long))


def test_only_copyright_statements_are_left_out(spark, documents):
    mit = MIT_FILE.format(heading="MIT License")
    rows = [(1, "Copyright 2020 Some Body. Released under the MIT License."),
            (2, mit.replace("The above copyright", "The above\ncopyright")),
            (3, " ".join(mit.split())),
            (4, mit.replace("Some Body", "J. Some, Body Inc. and\n  others <some@example.org>")),
            (5, "(c) 2020 Some Body, released under the MIT License"),
            (6, "Copyright 2020 Some Body. Not released under the MIT License."),
            (7, "Copyright law is hard.\nReleased under the MIT License.")]
    assert whole(find_licenses(documents(rows), known_licenses(spark))) == dict.fromkeys(range(1, 6), "MIT")
