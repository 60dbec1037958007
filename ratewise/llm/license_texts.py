"""Licence texts and notices that the scan knows, by SPDX identifier.

The texts are the public ones.  Long ones are files in ``known_licenses``, named
by identifier; ``_1`` marks another wording of the same licence.
"""

from pathlib import Path

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_ISC_TERMS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution.\n"
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n"
)
_BSD_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

_SHORT_TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:\nThe above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.\n" + _AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.\n" + _ISC_TERMS),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted.\n" + _ISC_TERMS),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_AS_IS),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_AS_IS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at\n"
                   "http://www.apache.org/licenses/LICENSE-2.0\nUnless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    # Notices of one sentence.
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: Names by which titles and notices call a licence.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPLv3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    **{
        f"{short}-{version}-only": [
            f"{name}, version {version}", f"{name} version {version}", f"{name} v{version}", f"{short} {version}",
            *([f"{name}, version {version[0]}", f"{name} version {version[0]}", f"{name} v{version[0]}", f"{short}v{version[0]}"]
              if version.endswith(".0") else [f"{short}v{version}"]),
        ]
        for short, name, versions in (
            ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
            ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
        ) for version in versions
    },
    **{
        f"MPL-{version}": [f"Mozilla Public License {version}", f"Mozilla Public License, version {version}", f"MPL {version}"]
        for version in ("1.0", "1.1", "2.0")
    },
    **{
        f"CC-{kind}-{version}": [
            f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {name} {version} {area} License",
            f"Creative Commons {name} {version}",
        ]
        for kind, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    },
}
_SUBJECTS = ("", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ", "This code is ")


def _forms(name: str, text: str) -> list[str]:
    """A text with and without its title, and without what follows its terms."""
    first, _, rest = text.strip().partition("\n\n")
    bodies = [text]
    if len(first) < 200 and "permi" not in first.lower() and len(rest) > 500:
        bodies.append(rest)
    bodies += [b[:b.index(end) + cut * len(end)] for b in bodies for end in ("END OF TERMS AND CONDITIONS",) if end in b for cut in (0, 1)]
    titles = [f"{the}{title}\n" for title in NAMES.get(name, []) for the in ("", "The ")]
    return [title + body for body in bodies for title in ("", *titles)]


def _known() -> list[tuple[str, str]]:
    files = sorted((Path(__file__).parent / "known_licenses").glob("*.txt"))
    texts = _SHORT_TEXTS + [(f.stem.removesuffix("_1"), f.read_text(encoding="utf-8")) for f in files]
    forms = [(name, form) for name, text in texts for form in (_forms(name, text) if len(text) > 300 else [text])]
    notices = [
        (name, f"{subject}{verb} under {the}{title}")
        for name, titles in NAMES.items() for title in titles for subject in _SUBJECTS
        for verb in ("licensed", "released", "distributed") for the in ("", "the ", "the terms of the ")
    ]
    return forms + notices + [(name, f"SPDX-License-Identifier: {name}") for name in NAMES]


LICENSE_TEXTS = _known()

#: Spellings that do not tell licences apart, each with the one that stands for it.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
