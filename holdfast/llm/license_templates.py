"""Text templates for common licenses and license notices, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

from holdfast.llm import license_texts


class LicenseTemplate(NamedTuple):
    """A license text variant. A match must include the first occurrence of each ``required`` word.

    ``form`` is a full ``text``, a full file ``header``, a one-line ``notice``, or an
    ``excerpt``: the opening of a text or header, which is often quoted without the rest.
    """

    license: str
    form: str
    text: str
    required: str = ""


# Short standard license texts and file headers, with copyright lines and addresses removed.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
_GNU_DISCLAIMER = """
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{kind} Public License for more details. You should have received a copy of the GNU {kind} Public
License along with this {work}. If not, {source}
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
_UNLICENSE_TERMS = """
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means. In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
"""

# GNU licenses as (SPDX identifier, kind, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
# GNU header placeholder values by version: the term for the work and where to obtain the license.
_GNU_WORDING = {
    "2": {"work": "program", "source": "write to the Free Software Foundation, Inc."},
    "2.1": {"work": "library", "source": "write to the Free Software Foundation, Inc."},
    "3": {"work": "program", "source": "see"},
}
_CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# License names used in one-line notices, as (SPDX identifier, name, required distinguishing words).
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *[
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in _CREATIVE_COMMONS_TERMS
    ],
    *[
        (spdx, f"the GNU {kind} Public License, version {version}", f"{kind} {version}")
        for spdx, kind, version in _GNU_LICENSES
    ],
)
_NOTICE_OPENINGS = ("Licensed under", "Released under", "This work is licensed under")

TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "text", _ISC_GRANT + _ISC_DISCLAIMER, "notice"),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_CLAUSES + _BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-3-Clause",
        "text",
        _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
        "endorse",
    ),
    LicenseTemplate(
        "Unlicense", "text", _UNLICENSE_OPENING + _UNLICENSE_TERMS, "unencumbered"
    ),
    LicenseTemplate("Apache-2.0", "text", license_texts.APACHE_2),
    LicenseTemplate("CC0-1.0", "text", license_texts.CC0),
    LicenseTemplate("MPL-2.0", "text", license_texts.MPL_2),
    LicenseTemplate("GPL-2.0", "text", license_texts.GPL_2),
    LicenseTemplate("LGPL-3.0", "text", license_texts.LGPL_3),
    # A required preamble word distinguishes these two from the near-identical AGPL-3.0 and LGPL-2.0.
    LicenseTemplate("GPL-3.0", "text", license_texts.GPL_3, "abuse"),
    LicenseTemplate("LGPL-2.1", "text", license_texts.LGPL_2_1, "facto"),
    LicenseTemplate("ISC", "excerpt", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "excerpt", _BSD_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "excerpt", _BSD_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"
    ),
    LicenseTemplate("Unlicense", "excerpt", _UNLICENSE_OPENING, "unencumbered"),
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER, "Apache"),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER, "Mozilla"),
    *[
        LicenseTemplate(
            spdx,
            form,
            template.format(kind=kind, version=version, **_GNU_WORDING[version]),
            f"{kind} {version}",
        )
        for spdx, kind, version in _GNU_LICENSES
        for form, template in (
            ("header", _GNU_GRANT + _GNU_DISCLAIMER),
            ("excerpt", _GNU_GRANT),
        )
    ],
    *[
        LicenseTemplate(spdx, "notice", f"{prefix} {name}", required)
        for spdx, name, required in _LICENSE_NAMES
        for prefix in _NOTICE_OPENINGS
    ],
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
)
