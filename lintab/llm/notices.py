"""Wordings by which files name their licences: titles, headers and whole texts."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class Wording(NamedTuple):
    """One template of a licence; ``whole`` marks the text of the licence itself."""

    licence: str
    text: str
    whole: bool = False


#: What notices call each licence, by SPDX name.
TITLES = {
    "0BSD": ["BSD Zero Clause License", "0BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPL-3.0 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0-1.0 License", "Creative Commons CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPL-2.0 License", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPL-3.0 License", "GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPLv2.1", "LGPL-2.1 License", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPLv3", "LGPL-3.0 License", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "MPL-1.1 License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "MPL 2.0 License", "MPL-2.0 License"],
    "Unlicense": ["Unlicense"],
}
FRAMES = [
    "{}", "The {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}", "Available under the {}",
    "This work is licensed under the {}", "This file is subject to the terms of the {}", "This project is licensed under the {} - see the LICENSE file for details",
]
_GNU = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation; "
    "either version {2} of the License, or (at your option) any later version."
)
_GNU_NAMES = {
    "AGPL-3.0": ("Affero General Public License", "3"), "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
}
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
     "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, _GNU.format(what, *called)) for name, called in _GNU_NAMES.items() for what in ("This program", "This library")),
]
#: Words that tell licences and their versions apart: a notice must have those of its template.
TELLING = frozenset(
    "0bsd zero affero agplv3 agpl-3.0 apache apache-2.0 bsd 2-clause 3-clause simplified new modified bsd-2-clause bsd-3-clause cc by by-nc by-sa cc-by-4.0 cc-by-nc-4.0 cc-by-sa-4.0 "
    "attribution attribution-noncommercial attribution-sharealike cc0 cc0-1.0 general gplv2 gplv3 gpl-2.0 gpl-3.0 isc lesser lgplv2.1 lgplv3 lgpl-2.1 lgpl-3.0 mit mozilla mpl-1.1 mpl-2.0 "
    "unlicense unencumbered 1.0 1.1 2 2.0 2.1 3 4.0 v2.0 v3.0".split()
)


def whole_texts() -> dict[str, str]:
    """The texts of the licences in ``licence_texts``, by SPDX name."""
    folder = resources.files("lintab.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # But for one section the two differ in the name alone.
    affero = texts["GPL-3.0"].replace("GNU General Public License", "GNU Affero General Public License")
    return texts | {"AGPL-3.0": affero.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE")}


def common_wordings() -> list[Wording]:
    short = [Wording(name, frame.format(title)) for name, titles in TITLES.items() for title in titles for frame in FRAMES]
    texts = whole_texts()
    # The grants of these two often stand in files as paragraphs of their own.
    grants = [Wording(name, next(p for p in texts[name].split("\n\n") if p.startswith("Permission"))) for name in ("MIT", "ISC")]
    return [*short, *(Wording(*h) for h in HEADERS), *grants, *(Wording(name, text, True) for name, text in texts.items())]
