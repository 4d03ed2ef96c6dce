"""Default templates for licence scanning: short notices, standard headers and full licence texts."""

from itertools import product
from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public_domain"


class LicenseTemplate(NamedTuple):
    """A reference text used to detect a licence. ``license`` is its SPDX identifier."""

    license: str
    category: str
    text: str


# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "licensed under the",
    "licensed under a",
    "under the terms of the",
    "License:",
)

# Maps each SPDX identifier to the licence's category and common names.
_LICENSE_NAMES = {
    "MIT": (PERMISSIVE, "MIT License"),
    "ISC": (PERMISSIVE, "ISC License"),
    "Apache-2.0": (PERMISSIVE, "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": (PERMISSIVE, "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": (PERMISSIVE, "3-Clause BSD License", "New BSD License"),
    "BSL-1.0": (PERMISSIVE, "Boost Software License, Version 1.0"),
    "Zlib": (PERMISSIVE, "zlib License"),
    "GPL-2.0": (COPYLEFT, "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": (COPYLEFT, "GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.1": (COPYLEFT, "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (COPYLEFT, "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": (COPYLEFT, "GNU Affero General Public License, version 3"),
    "GFDL-1.3": (COPYLEFT, "GNU Free Documentation License, version 1.3"),
    "MPL-2.0": (
        COPYLEFT,
        "Mozilla Public License, version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "EPL-2.0": (COPYLEFT, "Eclipse Public License 2.0"),
    "Unlicense": (PUBLIC_DOMAIN,),
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0 1.0 Universal"),
}

# Optional Creative Commons conditions in addition to attribution, and the licence versions in use.
_CC_CONDITIONS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Official licence texts and their standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either {} of the License, or (at your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in templates: short notices for every licence, plus longer texts for the most common ones."""
    names = _LICENSE_NAMES | _creative_commons_names()
    texts = [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD.format("")),
        ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
        ("Apache-2.0", _APACHE_HEADER),
        ("Unlicense", _UNLICENSE),
        *(
            (spdx_id, _GNU_HEADER.format(*names[spdx_id][1].split(", ")))
            for spdx_id in names
            if "GPL" in spdx_id
        ),
    ]
    for spdx_id, (_, *aliases) in names.items():
        texts.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        texts += [
            (spdx_id, f"{prefix} {name}")
            for prefix, name in product(_NOTICE_PREFIXES, (spdx_id, *aliases))
        ]
    all_rights_reserved = LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    )
    return [
        *(LicenseTemplate(spdx_id, names[spdx_id][0], text) for spdx_id, text in texts),
        all_rights_reserved,
    ]


def _creative_commons_names() -> dict[str, tuple[str, str]]:
    names = {}
    for usage_codes, derivative_codes, version in product(
        ((), ("NC",)), ((), ("SA",), ("ND",)), _CC_VERSIONS
    ):
        codes = usage_codes + derivative_codes
        category = {(): PERMISSIVE, ("SA",): COPYLEFT}.get(codes, RESTRICTED)
        full_name = "-".join(["Attribution", *map(_CC_CONDITIONS.get, codes)])
        names["-".join(["CC", "BY", *codes, version])] = (
            category,
            f"Creative Commons {full_name} {version}",
        )
    return names
