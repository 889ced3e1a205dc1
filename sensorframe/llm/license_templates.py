"""Templates for license detection: full license texts, notices and SPDX tags.

The ``license_texts`` folder contains the unmodified public texts of the long licenses, each named
after its SPDX identifier.
"""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a ``license``. The ``required`` words distinguish it from similar licenses.

    Braces in the text mark a placeholder, such as ``{holder}``, that matches a few arbitrary words.
    """

    license: str
    text: str
    required: str = ""


def load_templates(folder: str | Path) -> list[Template]:
    """Load a template from each ``<license>.txt`` file in a local folder."""
    paths = sorted(Path(folder).glob("*.txt"))
    return [Template(path.stem, path.read_text("utf-8")) for path in paths]


def _gnu_templates(
    prefix: str, title: str, version: str, keyword: str
) -> list[Template]:
    name = f"{prefix}-{float(version)}"
    required = f"{keyword} {version}"
    notice = (
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version"
    )
    short_notice = f"licensed under the GNU {title}, version {version}"
    return [Template(name, short_notice, required), Template(name, notice, required)]


def _creative_commons_templates(code: str, title: str) -> list[Template]:
    templates = []
    for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items():
        name = f"CC-{code}-{version}"
        short_version = version.removesuffix(".0")
        version_title = (
            title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
        )
        notice = f"licensed under a Creative Commons {version_title} {version} {jurisdiction} License"
        templates += [
            Template(
                name,
                f"licensed under CC {code} {version}",
                f"CC {code} {short_version}",
            ),
            Template(name, notice, f"{version_title} {short_version}"),
        ]
    return templates


def _prefix_templates(name: str, *parts: str) -> list[Template]:
    """Build templates for a full license and for each prefix that is commonly quoted alone."""
    return [
        Template(name, " ".join(parts[:count])) for count in range(1, len(parts) + 1)
    ]


def _spdx_tag_template(name: str) -> Template:
    tag = f"SPDX-License-Identifier: {name}"
    return Template(name, tag, tag)


_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# The public texts of the short licenses, split into paragraphs.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software,",
    "and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL {the authors or copyright holders} BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
    "SOFTWARE.",
)
_ISC = (
    "Permission to use, copy, modify, {and/or} distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS" AND {the author} DISCLAIMS ALL WARRANTIES WITH REGARD TO '
    "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT "
    "SHALL {the author} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
    "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE.",
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: {1.} Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "{2.} Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CONDITION = (
    "{3.} Neither the name of {the copyright holder} nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY {the copyright holders and contributors} "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {the "
    "copyright holder or contributors} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)

# The full texts and public notices of widely used licenses, by SPDX identifier.
_LICENSES = (
    *load_templates(Path(__file__).with_name("license_texts")),
    *_prefix_templates("MIT", *_MIT),
    *_prefix_templates("ISC", *_ISC),
    *_prefix_templates("BSD-2-Clause", _BSD_CONDITIONS, _BSD_DISCLAIMER),
    *_prefix_templates(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}", _BSD_DISCLAIMER
    ),
    Template("MIT", "released under the MIT License", "MIT License"),
    Template(
        "Apache-2.0", "licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Template("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    *_gnu_templates("GPL", "General Public License", "2", "GNU"),
    *_gnu_templates("GPL", "General Public License", "3", "GNU"),
    *_gnu_templates("LGPL", "Library General Public License", "2", "Library"),
    *_gnu_templates("LGPL", "Lesser General Public License", "2.1", "Lesser"),
    *_gnu_templates("LGPL", "Lesser General Public License", "3", "Lesser"),
    *_gnu_templates("AGPL", "Affero General Public License", "3", "Affero"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    *_LICENSES,
    *map(_spdx_tag_template, sorted({template.license for template in _LICENSES})),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
