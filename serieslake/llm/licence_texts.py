"""Usual wordings of common licences: notices, file headers, and the texts themselves.

Each template is ``(SPDX id, words that must occur, wording)``.  The words tell
licences apart whose wordings are nearly the same.
"""

from __future__ import annotations

#: Names by which notices call a licence.
NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}
OPENINGS = ["Licensed under", "Released under", "This work is licensed under"]

#: The GNU licences: what their headers call the work, and the title and date of their texts.
GNU = {
    "GPL-2.0": ("program", "GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("program", "GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("library", "GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3", "19 November 2007"),
}
GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS"'
MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

{AS_IS} AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

TEMPLATES = [
    ("MIT", "permission granted sublicense", MIT),
    ("MIT", "permission granted charge", MIT.split("\n\n")[0]),
    ("ISC", "permission granted fee", ISC),
    ("ISC", "permission granted fee", ISC.split("\n\n")[0]),
    ("BSD-2-Clause", "redistributions", BSD_TERMS + BSD_WARRANTY),
    ("BSD-2-Clause", "redistributions", BSD_TERMS),
    ("BSD-3-Clause", "redistributions neither endorse", BSD_TERMS + BSD_NAMES + BSD_WARRANTY),
    ("BSD-3-Clause", "redistributions neither endorse", BSD_TERMS + BSD_NAMES),
    ("Apache-2.0", "apache 2", APACHE_HEADER),
    ("Apache-2.0", "apache 2", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "mozilla 2", MPL_HEADER),
    ("MPL-2.0", "mozilla 2", "Mozilla Public License Version 2.0"),
    ("Unlicense", "unencumbered", UNLICENSE),
    ("CC0-1.0", "cc0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "cc0", "SPDX-License-Identifier: CC0-1.0"),
]
for _id, (_work, _title, _version, _date) in GNU.items():
    _words = f"{_title} {_version}"
    TEMPLATES.append((_id, _words, GNU_HEADER.format(work=_work, title=_title, version=_version)))
    TEMPLATES.append((_id, _words, f"{_title} Version {_version}, {_date}"))
for _id, _name in NAMES.items():
    TEMPLATES += [(_id, _name, f"{opening} {_name}.") for opening in OPENINGS]
    TEMPLATES.append((_id, _id, f"SPDX-License-Identifier: {_id}"))
