"""License text templates for the license scanner. Matching ignores case and punctuation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A labeled license text. A ``phrase`` must match in full; other templates are notices, which may match partially."""

    label: str
    text: str
    phrase: bool = False


# Generic phrases that indicate usage restrictions, regardless of the specific license.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Short license names, mapped to their lowercase SPDX identifier or license family.
NAMES = {
    "MIT License": "mit",
    "MIT Licence": "mit",
    "ISC License": "isc",
    "Apache License, Version 2.0": "apache-2.0",
    "Apache License 2.0": "apache-2.0",
    "BSD 2-Clause": "bsd-2-clause",
    "BSD 3-Clause": "bsd-3-clause",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GPLv2": "gpl-2.0",
    "GPLv3": "gpl-3.0",
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "Creative Commons Attribution": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC BY-NC": "cc-by-nc",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "Attribution-ShareAlike": "cc-by-sa",
    "Attribution-NoDerivatives": "cc-by-nd",
    "Attribution-NonCommercial": "cc-by-nc",
    "CC0 1.0": "cc0-1.0",
}

# Standard notices for common licenses, as published by their stewards for inclusion in licensed works.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be
misrepresented; you must not claim that you wrote the original software."""

NOTICES = {
    "mit": _MIT,
    "isc": _ISC,
    "apache-2.0": _APACHE,
    "bsd-2-clause": _BSD,
    "bsd-3-clause": f"{_BSD} {_NO_ENDORSEMENT}",
    "gpl-2.0": _GNU.format(name="General Public License", version="2"),
    "gpl-3.0": _GNU.format(name="General Public License", version="3"),
    "lgpl-2.1": _GNU.format(name="Lesser General Public License", version="2.1"),
    "lgpl-3.0": _GNU.format(name="Lesser General Public License", version="3"),
    "agpl-3.0": _GNU.format(name="Affero General Public License", version="3"),
    "mpl-2.0": _MOZILLA,
    "unlicense": _UNLICENSE,
    "zlib": _ZLIB,
}

TEMPLATES = (
    *(
        Template(label, text, phrase=True)
        for text, label in (BASE_PHRASES | NAMES).items()
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}", phrase=True)
        for label in NOTICES
    ),
    *(Template(label, text) for label, text in NOTICES.items()),
)
