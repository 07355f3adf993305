"""Licences of small texts."""

from __future__ import annotations

from isotherm.llm.licences import find_licences

APACHE = """/* Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0 */"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission."""


def test_licences(spark):
    texts = {
        1: ("A title\nReleased under the MIT License.\nMore text", ["MIT"]),
        2: (APACHE, ["Apache-2.0"]),
        3: (BSD, ["BSD-2-Clause"]),
        4: (BSD + THIRD, ["BSD-3-Clause"]),
        5: ("Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        6: (THIRD, []),
        7: ("long text. " * 20_000 + "Released under the MIT License.", ["MIT"]),
        8: (None, None),
        9: ("", None),
        10: ("Not released under the MIT License at all", None),
    }
    rows = spark.createDataFrame([(i, text, 0) for i, (text, _) in texts.items()], "doc_id long, text string, place int")
    found = {row.doc_id: row.licences for row in find_licences(rows).collect()}
    assert found == {i: licences for i, (_, licences) in texts.items() if licences is not None}
    assert find_licences(rows.limit(0)).collect() == []


def test_lists_and_long_sentences(spark):
    tail = " see the files that come with this program, " + "where each part of it is described at length, " * 40
    texts = {
        1: ("## License\n\nLicensed under either of\n\n * Apache License, Version 2.0, ([LICENSE-APACHE](LICENSE-APACHE) or\n   http://www.apache.org/licenses/LICENSE-2.0)\n"
            " * MIT license ([LICENSE-MIT](LICENSE-MIT) or http://opensource.org/licenses/MIT)\n\nat your option.", ["Apache-2.0", "MIT"]),
        2: ("Released under the MIT License," + tail + ".", ["MIT"]),
        3: ("It is one of\n* many things\n* the MIT license", None),
    }
    rows = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    found = {row.doc_id: row.licences for row in find_licences(rows).collect()}
    assert found == {i: licences for i, (_, licences) in texts.items() if licences is not None}


HOLDER = "Copyright (c) 2020 A Name\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
GPL_2 = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""
GPL_3 = GPL_2.replace("software;", "software:").replace("Foundation;", "Foundation,").replace("version 2", "version 3")
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def _licences(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.licences for row in find_licences(rows).collect()}
    return [found.get(i, []) for i in range(len(texts))]


def test_standard_notices(spark):
    notices = {
        "MIT License\n\n" + HOLDER + "\n" + MIT: "MIT",
        "MIT License\n" + HOLDER + MIT: "MIT",
        "ISC License\n\n" + HOLDER + "\n" + ISC: "ISC",
        HOLDER + ISC: "ISC",
        HOLDER + "All rights reserved.\n\n" + BSD: "BSD-2-Clause",
        HOLDER + BSD + THIRD.replace("the copyright holder", "Some Company, Inc."): "BSD-3-Clause",
        "# " + HOLDER + GPL_2: "GPL-2.0-or-later",
        GPL_3: "GPL-3.0-or-later",
        MPL: "MPL-2.0",
        APACHE: "Apache-2.0",
    }
    assert _licences(spark, notices) == [[licence] for licence in notices.values()]


def test_usual_wordings(spark):
    gnu = GPL_2.replace("version 2 of", "version 2.1 of").replace("General", "Lesser General")
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        gnu: ["LGPL-2.1-or-later"],
        GPL_3.replace("General", "Affero General"): ["AGPL-3.0-or-later"],
        GPL_2.replace("either version 2 of the License, or\n# (at your option) any later version.", "version 2 of the License."): ["GPL-2.0-only"],
        "License: GPLv3+": ["GPL-3.0-or-later"],
        "This tool is released under the GPL.": ["GPL-1.0-or-later"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "All texts are available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "The data is released under CC0 1.0 Universal.": ["CC0-1.0"],
        "This program and the accompanying materials are made available under the terms of the\nEclipse Public License v2.0 which accompanies this distribution.": ["EPL-2.0"],
        "This project is not licensed under the MIT License.": [],
        "The code is not\nlicensed under the MIT License.": [],
    }
    assert _licences(spark, texts) == list(texts.values())
