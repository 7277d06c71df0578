"""Standard texts of common licences and licence notices, keyed by SPDX identifier."""

from collections.abc import Iterator

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Full licence texts, or the standard headers for licences too long to repeat in every file.
FULL_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0-or-later": _GNU_HEADER.format(
        name="GNU Affero General Public License", version=3
    ),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": _GNU_HEADER.format(
        name="GNU General Public License", version=2
    ),
    "GPL-3.0-or-later": _GNU_HEADER.format(
        name="GNU General Public License", version=3
    ),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0-or-later": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version=3
    ),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
}

# Names used for each licence in titles and notices, in addition to its SPDX identifier.
LICENSE_ALIASES = {
    "0BSD": ["BSD Zero Clause"],
    "AGPL-3.0-only": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": [
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License, version 2",
    ],
    "GPL-3.0-only": [
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License, version 3",
    ],
    "LGPL-3.0-only": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "Unlicense": [],
}
# Creative Commons licence conditions, and the combinations and versions in use.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSE_TYPES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Prefixes of one-line licence notices.
NOTICE_PREFIXES = (
    "Available under",
    "Distributed under",
    "Licensed under",
    "Released under",
    "This file is licensed under",
    "This project is licensed under",
    "This software is licensed under",
    "This work is licensed under",
)
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id in sorted({*FULL_TEXTS, *LICENSE_ALIASES}):
        yield from (
            (license_id, name)
            for name in (license_id, *LICENSE_ALIASES.get(license_id, ()))
        )
    for cc_type in CC_LICENSE_TYPES:
        full_name = "Creative Commons " + "-".join(
            map(CC_CONDITIONS.get, cc_type.split("-"))
        )
        for version, jurisdiction in CC_VERSIONS.items():
            names = (
                f"CC-{cc_type}-{version}",
                f"{full_name} {version}",
                f"{full_name} {version} {jurisdiction}",
            )
            yield from ((names[0], name) for name in names)


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` pairs for full texts, with and without a title, and for one-line notices."""
    yield RIGHTS_RESERVED, "All rights reserved."
    yield from FULL_TEXTS.items()
    for license_id, name in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {name}"
        yield license_id, f"License: {name}"
        article = "a" if license_id.startswith("CC-") else "the"
        for title in (
            name,
            f"{name} License",
            f"the {name}",
            f"the {name} License",
            f"{article} {name} License",
        ):
            yield from (
                (license_id, f"{prefix} {title}.") for prefix in NOTICE_PREFIXES
            )
            if license_id in FULL_TEXTS:
                yield license_id, f"{title}\n{FULL_TEXTS[license_id]}"
