"""Text templates for common public licenses and their notices.

Long licenses are stored verbatim in ``license_texts``, one file per SPDX identifier. They are search patterns only
and do not describe the license terms of this library.
"""

from importlib.resources import files
from typing import NamedTuple

from anteroom.llm import spdx


class Template(NamedTuple):
    """A license text to search for. A match must include the ``key_words`` that distinguish it from similar texts.

    If ``license`` is None, the template is a tag that is followed by a colon and an SPDX expression.
    """

    license: str | None
    text: str
    key_words: str = ""


# Common prefixes of one-line notices. Without one, a license name is only a mention, not a notice.
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# SPDX identifier, common name, and the keywords in that name that identify the license.
_LICENSE_NAMES = [
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("CC-BY-4.0", "CC BY 4.0", "CC BY 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "CC NC 4"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "CC NC ND 4"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "CC NC SA 4"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "CC ND 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "CC SA 4"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("ISC", "the ISC License", "ISC"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("MIT", "the MIT License", "MIT"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("Unlicense", "the Unlicense", "Unlicense"),
]

# Official license texts or their recommended file headers, as published by the license stewards.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public
License for more details. You should have received a copy of the GNU {name} Public License along with this program.
If not, see https://www.gnu.org/licenses/."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under
copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more
information, please refer to https://unlicense.org/"""

_FULL_TEXTS = sorted(
    files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name
)

TEMPLATES = (
    Template("AGPL-3.0", _GNU.format(name="Affero General", version="3"), "Affero 3"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("BSD-2-Clause", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE), "endorse"),
    Template("GPL-2.0", _GNU.format(name="General", version="2"), "General 2"),
    Template("GPL-3.0", _GNU.format(name="General", version="3"), "General 3"),
    Template("ISC", _ISC),
    Template("LGPL-2.1", _GNU.format(name="Lesser General", version="2.1"), "Lesser 2"),
    Template("LGPL-3.0", _GNU.format(name="Lesser General", version="3"), "Lesser 3"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", _MIT),
    Template("MPL-2.0", _MPL, "Mozilla 2"),
    Template("Unlicense", _UNLICENSE),
    *(
        Template(file.name.removesuffix(".txt"), file.read_text("utf-8").strip())
        for file in _FULL_TEXTS
    ),
    *(
        Template(spdx_id, f"{prefix} {name}.", f"{prefix} {keywords}")
        for spdx_id, name, keywords in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    Template(None, spdx.TAG),
)
