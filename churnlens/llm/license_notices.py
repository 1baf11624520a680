"""Wordings by which texts state their license: standard notices, short statements and permission clauses.

License names follow the SPDX list, without "only" or "or later"; ``GPL`` and
similar names without a number stand for statements that give no version.
"""

from __future__ import annotations

#: License and the names that short statements use for it.
NAMES = [
    ("MIT", "MIT License"),
    ("MIT", "terms of the MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-3-Clause", "New BSD License"),
    ("ISC", "ISC License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Zlib", "zlib License"),
    ("Unlicense", "terms of the Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons CC0 License"),
]

#: GNU licenses: short name, full name and versions.
GNU = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["3"]),
]

#: Creative Commons licenses: short name and full name; each has the versions below.
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

#: What comes before "under" where the name alone is too short to be told from other text.
VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]

#: Opening and clauses of the BSD licenses; the third clause is missing from the 2-clause license. Texts may number them.
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission.",
]

#: Standard notices and the clauses by which full license texts can be told.
NOTICES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute,"
        " execute, and transmit the Software",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,"
        " compile, sell, or distribute this software",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"
        " for any damages arising from the use of this software.",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("CC0-1.0", "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]


def _gnu_wordings() -> list[tuple[str, str]]:
    out = []
    for short, full, versions in GNU:
        for v in versions:
            license = f"{short}-{v if '.' in v else v + '.0'}"
            out += [(license, f"under the {name}") for name in (f"GNU {full} version {v}", f"GNU {full} v{v}", f"GNU {short} version {v}", f"GNU {short} v{v}")]
            terms = f"under the terms of the GNU {full} as published by the Free Software Foundation"
            program = "This program is free software; you can redistribute it and/or modify it"
            out += [(license, f"{program} {terms}; either version {v} of the License, or (at your option) any later version.")]
            out += [(license, f"{terms}; {word}version {v}") for word in ("", "either ")]
        out += [(short, f"under the GNU {full}"), (short, f"under the terms of the GNU {full}")]
    return out


def _bsd_wordings() -> list[tuple[str, str]]:
    return [
        (f"BSD-{n}-Clause", " ".join([BSD_OPENING, *(f"{i}. {clause}" if numbered else clause for i, clause in enumerate(BSD_CLAUSES[:n], 1))]))
        for n in (2, 3)
        for numbered in (False, True)
    ]


def _creative_commons_wordings() -> list[tuple[str, str]]:
    return [
        (f"CC-{short}-{v}", f"under {article}{name}")
        for short, full in CREATIVE_COMMONS
        for v in CREATIVE_COMMONS_VERSIONS
        for article, name in [("", f"CC {short} {v}"), ("a ", f"Creative Commons {full} {v}"), ("the ", f"Creative Commons {full} {v}")]
    ]


def license_wordings() -> list[tuple[str, str]]:
    """All known wordings: license and text, each of five words or more."""
    short = [(license, f"{verb} under the {name}") for license, name in NAMES for verb in VERBS]
    return sorted({*NOTICES, *short, *_bsd_wordings(), *_gnu_wordings(), *_creative_commons_wordings()})
