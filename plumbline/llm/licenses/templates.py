"""Text templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text variant. The required ``key_words`` distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str = ""


# Published texts of short licenses, and the standard file headers of longer ones.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {clause} THIS
SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {name} License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public", "2"),
    ("GPL-3.0", "General Public", "3"),
    ("LGPL-2.1", "Lesser General Public", "2.1"),
    ("LGPL-3.0", "Lesser General Public", "3"),
    ("AGPL-3.0", "Affero General Public", "3"),
)

# The short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifier, name used in one-line notices, and required keywords for each license.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (spdx, f"the GNU {name} License, version {version}", f"{name} {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        (
            f"CC-{terms}-4.0",
            f"a Creative Commons {name} 4.0 International License",
            f"{name} 4",
        )
        for terms, name in _CREATIVE_COMMONS_VARIANTS.items()
    ),
)

TEMPLATES = (
    Template("MIT", _MIT_TEXT),
    Template("ISC", _ISC_TEXT),
    Template("BSD-2-Clause", _BSD_TEXT.format(clause="")),
    Template(
        "BSD-3-Clause", _BSD_TEXT.format(clause=_NO_ENDORSEMENT_CLAUSE), "endorse"
    ),
    Template("Apache-2.0", _APACHE_TEXT, "Apache"),
    Template("MPL-2.0", _MOZILLA_TEXT, "Mozilla"),
    Template("Unlicense", _UNLICENSE_TEXT, "unencumbered"),
    *(
        Template(
            spdx, _GNU_TEXT.format(name=name, version=version), f"{name} {version}"
        )
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        Template(spdx, f"{verb} under {name}", keywords)
        for spdx, name, keywords in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    Template("All-Rights-Reserved", "All rights reserved"),
)
