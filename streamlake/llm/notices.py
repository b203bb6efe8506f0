"""Licence notices by SPDX identifier: names that follow "under", sentences, and full texts."""

from __future__ import annotations

from importlib import resources

_GNU = [
    ("GPL", "GNU General Public License", "GNU GPL", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", "GNU LGPL", ["2.1", "3.0"]),
    ("LGPL", "GNU Library General Public License", "GNU LGPL", ["2.0"]),
    ("AGPL", "GNU Affero General Public License", "GNU AGPL", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", "GNU FDL", ["1.1", "1.2", "1.3"]),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_OTHERS = {
    "Apache-1.1": ["Apache License 1.1", "Apache Software License 1.1", "Apache 1.1"],
    "Apache-2.0": ["Apache License 2.0", "Apache Software License 2.0", "Apache 2.0"],
    "MIT": ["MIT License", "MIT"],
    "MIT-0": ["MIT No Attribution", "MIT-0"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["BSD Zero Clause License", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD", "Revised BSD", "Modified BSD"],
    "BSD-4-Clause": ["BSD 4-Clause", "Original BSD"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "BSL 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "zlib"],
}

#: ``(license, name)``: what stands after "under" in a notice.
NAMES = [(spdx, name) for spdx, names in _OTHERS.items() for name in names]
for _short, _long, _gnu, _versions in _GNU:
    NAMES += [(f"{_short}-{v}", f"{name} {v}") for v in _versions for name in (_long, _long[4:], _gnu, _short)]
for _code, _long in _CREATIVE_COMMONS.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES += [(f"CC-{_code}-{_v}", f"{name} {_v}") for name in (f"CC {_code}", f"Creative Commons {_code}", f"Creative Commons {_long}", _long)]

#: Names without a version. Such a notice allows every version, and one with a version says more.
ANY_VERSION = [
    ("GPL-1.0-or-later", "GNU General Public License"), ("GPL-1.0-or-later", "GNU GPL"), ("GPL-1.0-or-later", "GPL"),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License"), ("LGPL-2.0-or-later", "GNU LGPL"), ("LGPL-2.0-or-later", "LGPL"),
    ("AGPL-3.0", "GNU Affero General Public License"), ("AGPL-3.0", "GNU AGPL"), ("AGPL-3.0", "AGPL"),
]

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES"
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: ``(license, sentence)``: wording that belongs to one licence.
SENTENCES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", f"{_BSD}3. {_NO_ENDORSEMENT}{_BSD_END}"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
]

#: Sentences that leave the version open, or that several licences share; a notice with a name says more.
HINTS = [
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("GPL-1.0-or-later", "You should have received a copy of the GNU General Public License along with this program."),
    ("LGPL-2.0-or-later", "You should have received a copy of the GNU Lesser General Public License along with this library."),
    ("AGPL-3.0", "You should have received a copy of the GNU Affero General Public License along with this program."),
]


def full_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of the long licences, for whole licence files; they are found in a zipped package too."""
    folder = resources.files(__package__) / "license_texts"
    texts = sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt"))
    if not texts:
        raise FileNotFoundError(f"no licence texts in {folder}")
    return texts
