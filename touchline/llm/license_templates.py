"""Notice templates for detecting common licences, labelled by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each licence.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

# Distinctive excerpts from licence texts and standard headers.
_GNU_HEADER = (
    "under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version"
)
_LICENSE_EXCERPTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL-2.0": _GNU_HEADER.format("", "2"),
    "GPL-3.0": _GNU_HEADER.format("", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero ", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain",
    ALL_RIGHTS_RESERVED: "All rights reserved",
}

# When a text matches several licences, higher precedence overrides a better match. Many licences begin
# with "All rights reserved", and BSD-3-Clause contains the text of BSD-2-Clause.
_PRECEDENCE = {ALL_RIGHTS_RESERVED: -2, "BSD-2-Clause": -1}

_NOTICE_VARIANTS = [
    *(
        (spdx_id, fmt.format(name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for fmt in _NOTICE_FORMATS
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *_LICENSE_EXCERPTS.items(),
]

# Rows of (SPDX identifier, precedence, template text).
TEMPLATES = tuple(
    (spdx_id, _PRECEDENCE.get(spdx_id, 0), text) for spdx_id, text in _NOTICE_VARIANTS
)

# A licence notice starts in a line or sentence that contains one of these keywords.
LICENSE_KEYWORDS = (
    *(
        "licen",
        "rights reserved",
        "permission",
        "redistribut",
        "public domain",
        "neither the name",
    ),
    *("cc by", "cc0", "gpl"),
)
