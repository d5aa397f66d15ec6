"""Templates for common license texts and notices, written in SPDX template markup."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled template. `kind` is "phrase" (a mention), "notice" (a licensing statement) or "text" (full text)."""

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _variable(name: str, pattern: str = ".+", max_words: int = 12) -> str:
    return f'<<var;name="{name}";match="{pattern}";words="{max_words}">>'


_THE = _optional("the")
_LICENSE = _variable("license", "licen[cs]e", 1)
_VERSION = _optional(_variable("version", r"(version |v ?)?\d( \d)?", 3))
_CLAUSE_NUMBER = _variable("clause number", r"\w?", 1)
_COPYRIGHT_HOLDER = _variable("copyright holder")

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    {_CLAUSE_NUMBER} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {_CLAUSE_NUMBER} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_CLAUSE_NUMBER} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
    TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
    (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
    BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
    TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE.
"""
_MIT = f"""
    {_optional("MIT License")} {_optional(f"Copyright {_COPYRIGHT_HOLDER}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = f"""
    {_optional("ISC License")} {_optional(f"Copyright {_COPYRIGHT_HOLDER}")}
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE.
"""

# License names as they appear after "under the" in a notice, keyed by label.
_LICENSE_NAMES = {
    "agpl": f"GNU Affero General Public {_LICENSE} {_VERSION}",
    "apache-2.0": f"Apache {_optional(_LICENSE)} {_optional('Version')} 2.0",
    "gfdl": f"GNU Free Documentation {_LICENSE} {_VERSION}",
    "gpl": f"GNU General Public {_LICENSE} {_optional('as published by the Free Software Foundation')} {_VERSION}",
    "lgpl": f"GNU {_variable('edition', 'lesser|library', 1)} General Public {_LICENSE} {_VERSION}",
    "mit": f"MIT {_LICENSE}",
    "mpl": f"Mozilla Public {_LICENSE} {_VERSION}",
}
# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("cc-by", "phrase", "CC BY"),
    LicenseTemplate("gpl", "phrase", "General Public License"),
    LicenseTemplate("reserved", "phrase", "All rights reserved"),
    LicenseTemplate(
        "reserved", "notice", f"Copyright {_COPYRIGHT_HOLDER} All rights reserved"
    ),
    *(
        LicenseTemplate(
            label,
            "notice",
            f"{_optional('licensed')} under {_optional('the terms of')} {_THE} {name}",
        )
        for label, name in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(
            f"cc-{abbrev}",
            "notice",
            f"{_optional('licensed under')} {name} {_variable('version', '[1-4] [05]', 2)}",
        )
        for abbrev, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {abbrev}", f"Creative Commons {full_name}")
    ),
    LicenseTemplate(
        "cc0",
        "notice",
        f"CC0 1.0 {_optional('Universal')} {_optional('Public Domain Dedication')}",
    ),
    LicenseTemplate(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("mit", "text", _MIT),
)
