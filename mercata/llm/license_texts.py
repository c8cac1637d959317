"""Texts of common licences, and the notices by which works refer to them.

Words between << and >> tell a licence from its relatives: a text without them, in a row, has another licence.
"""

_CONDITIONS_1 = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_CONDITIONS_2 = (
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution."
)
_CONDITIONS_3 = (
    " 3. Neither the name of the copyright holder nor the names of its contributors <<may be used to endorse or promote products>> derived from"
    " this software without specific prior written permission."
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED"
    " TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR"
    " CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF"
    " LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS"
    " SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

LICENSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT"
        " NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR"
        " COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,"
        " OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
        " the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL"
        " WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE"
        " LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,"
        " WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS"
        " SOFTWARE."
    ),
    "BSD 2-Clause": _BSD + _CONDITIONS_1 + _CONDITIONS_2 + _BSD_DISCLAIMER,
    "BSD 3-Clause": _BSD + _CONDITIONS_1 + _CONDITIONS_2 + _CONDITIONS_3 + _BSD_DISCLAIMER,
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"
        " arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be"
        " misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the"
        " product documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be"
        " misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or"
        " distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "MIT notice": "Released under the <<MIT License>>.",
    "Apache 2.0 notice": "Licensed under the <<Apache License, Version 2.0>>.",
    "MPL 2.0": "This Source Code Form is subject to the terms of the <<Mozilla Public License, v. 2.0>>.",
    "EPL 2.0": "This program and the accompanying materials are made available under the terms of the <<Eclipse Public License 2.0>>.",
    "CC0 1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. <<CC0>> 1.0 Universal.",
}

#: The licences of the GNU project: short name, full name and versions.
GNU = (("GPL", "GNU General Public License", ("2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")), ("AGPL", "GNU Affero General Public License", ("3",)))
for _short, _name, _versions in GNU:
    for _version in _versions:
        LICENSES[f"{_short} {_version} notice"] = f"This work is licensed under the <<{_name}>>, <<version {_version}>>."
        LICENSES[f"{_short} {_version}"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the <<{_name}>> as published"
            f" by the Free Software Foundation, either <<version {_version} of the License>>, or (at your option) any later version."
        )

#: The conditions that Creative Commons licences combine: short and full name.
COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
for _short, _name in COMMONS:
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        LICENSES[f"CC {_short} {_version}"] = f"This work is licensed under a <<Creative Commons {_name} {_version}>> {_scope} License."
        LICENSES[f"CC {_short} {_version} notice"] = f"Licensed under <<CC {_short} {_version}>>."
