"""Wordings of licence notices, titles of licence texts, and permissions, each with the licence's identifier."""

from __future__ import annotations

from collections.abc import Iterator

LEADS = ("Licensed under", "Released under", "Distributed under", "Available under", "Under the terms of")

# Names that follow a lead and "the".
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "Apache": ["Apache License"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "Artistic": ["Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "EPL": ["Eclipse Public License"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License, v. 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                "MPL 2.0"],
    "MPL": ["Mozilla Public License"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

# Abbreviation, full name and versions.
GNU = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
]

CC_PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Headings of whole licence texts, and sentences that only one licence has.
TEXTS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("MIT", "The MIT License (MIT)"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement"),
    ("ISC-permission", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                       "without fee is hereby granted, provided that the above copyright notice and this permission "
                       "notice appear in all copies"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _gnu() -> Iterator[tuple[str, str]]:
    """Identifier and name, with and without version, and with later versions allowed."""
    for short, full, versions in GNU:
        yield from ((short, full), (short, f"GNU {short}"), (short, short))
        for version in versions:
            own = f"{short}-{version if '.' in version else version + '.0'}"
            for name in (f"{full}, version {version}", f"{full} v{version}", f"GNU {short} version {version}",
                         f"GNU {short} v{version}", f"{short} version {version}", f"{short} v{version}",
                         f"{short}v{version}", f"{short}-{version}"):
                yield own, name
                yield f"{own}-or-later", f"{name} or later"
                yield f"{own}-or-later", f"{name} or any later version"
            published = f"{full} as published by the Free Software Foundation"
            yield own, f"{published}, version {version}"
            yield own, f"{published}; version {version} of the License"
            yield f"{own}-or-later", \
                f"{published}, either version {version} of the License, or (at your option) any later version"


def _creative_commons() -> Iterator[tuple[str, str]]:
    for kind in CC_KINDS:
        name = "-".join(CC_PARTS[part] for part in kind.split("-"))
        for version in CC_VERSIONS:
            yield f"CC-{kind}-{version}", f"CC {kind} {version}"
            yield f"CC-{kind}-{version}", f"Creative Commons {name} {version}"
            yield f"CC-{kind}-{version}", f"Creative Commons {name} {version} International License"
        yield f"CC-{kind}", f"CC {kind}"
        yield f"CC-{kind}", f"Creative Commons {name} License"
    yield from (("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0"))


def wordings() -> Iterator[tuple[str, str]]:
    """``(identifier, wording)`` of everything in this module."""
    yield from TEXTS
    for lead in LEADS:
        for licence, names in NAMES.items():
            yield from ((licence, f"{lead} the {name}") for name in names)
        yield from ((licence, f"{lead} the {name}") for licence, name in _gnu())
        for licence, name in _creative_commons():
            yield licence, f"{lead} {name}"
            yield licence, f"{lead} a {name}"
