"""Default license texts, headers and notices for license detection, identified by SPDX ID."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    license: str
    # "text" for the full license, "header" for its standard file header, "notice" for a sentence that names it.
    form: str
    text: str
    # Keywords that a match must contain, to distinguish this license from similar ones.
    key_words: str = ""


# Text of the public licenses and their standard headers.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# GNU licenses as (SPDX ID, name, version), and Creative Commons abbreviations mapped to their full names.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Phrases that introduce a license notice.
_NOTICE_PREFIXES = (
    "This work is licensed under",
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)


def _iter_license_aliases() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX ID, alias, required keywords) for each license name used in notices."""
    yield "MIT", "the MIT License", "MIT"
    yield "ISC", "the ISC License", "ISC"
    yield "BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"
    yield "BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"
    yield "Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"
    yield "MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2.0"
    yield "CC0-1.0", "CC0 1.0", "CC0"
    for spdx_id, name, version in _GNU_LICENSES:
        yield f"{spdx_id}-only", f"the {name}, version {version}", f"{name} {version}"
    for version in ("3.0", "4.0"):
        for abbrev, full_name in _CREATIVE_COMMONS_TERMS.items():
            yield f"CC-{abbrev}-{version}", f"CC {abbrev} {version}", f"CC {abbrev} {version}"
            yield f"CC-{abbrev}-{version}", f"a Creative Commons {full_name} {version} License", f"{full_name} {version}"


def standard_templates() -> list[LicenseTemplate]:
    headers = (
        LicenseTemplate(
            f"{spdx_id}-or-later",
            "header",
            _GNU_HEADER.format(name=name, version=version),
            f"{name} {version}",
        )
        for spdx_id, name, version in _GNU_LICENSES
    )
    notices = (
        LicenseTemplate(spdx_id, "notice", f"{prefix} {alias}", keywords)
        for spdx_id, alias, keywords in _iter_license_aliases()
        for prefix in _NOTICE_PREFIXES
    )
    return [
        LicenseTemplate("MIT", "text", _MIT),
        LicenseTemplate("ISC", "text", _ISC),
        LicenseTemplate("BSD-2-Clause", "text", _BSD.format(third_clause="")),
        LicenseTemplate(
            "BSD-3-Clause",
            "text",
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
            "endorse",
        ),
        LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER, "Apache"),
        LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER, "Mozilla"),
        LicenseTemplate("Unlicense", "header", _UNLICENSE_HEADER, "unencumbered"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"
        ),
        *headers,
        *notices,
    ]
