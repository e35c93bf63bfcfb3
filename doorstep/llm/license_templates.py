"""Notice templates for common licenses, labelled with their SPDX identifiers."""

from dataclasses import dataclass

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Prefilter: every template contains one of these cues, and only text near a cue is fully matched.
CUE_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|"
    r"creative\s+commons|\bcc[-\s]?(?:by\b|0)|\b[al]?gpl|open\s+source|free\s+software"
)

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}
_NAME_PREFIXES = ("under the", "terms of the")
_IDENTIFIER_PREFIXES = ("SPDX-License-Identifier:", "License:", "licensed under")

# Grant clauses from the standard notices, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

_NOTICES = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MOZILLA,
    "Unlicense": _UNLICENSE,
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


@dataclass(frozen=True)
class Template:
    license: str
    wording: str


TEMPLATES = (
    *(Template(spdx_id, notice) for spdx_id, notice in _NOTICES.items()),
    *(
        Template(spdx_id, f"{prefix} {spdx_id}")
        for spdx_id in _LICENSE_NAMES
        for prefix in _IDENTIFIER_PREFIXES
    ),
    *(
        Template(spdx_id, f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NAME_PREFIXES
    ),
)
