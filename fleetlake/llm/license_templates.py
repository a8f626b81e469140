"""Templates for license detection: notices, standard headers and short license texts."""

from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A reference text for a license, with its SPDX identifier and ``terms`` (one of ``TERMS``).

    ``ends_in_name`` marks templates that identify a license only by the name in their last words.
    """

    license: str
    terms: str
    text: str
    ends_in_name: bool = False


# Each entry is (SPDX identifier, terms, *aliases).
_LICENSES = (
    ("CC0-1.0", "public_domain", "CC0 1.0", "Creative Commons Zero v1.0 Universal"),
    ("Unlicense", "public_domain", "the Unlicense license"),
    ("MIT", "permissive", "the MIT License"),
    ("ISC", "permissive", "the ISC License"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    (
        "Apache-2.0",
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    (
        "CC-BY-4.0",
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 License",
    ),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    (
        "GPL-2.0",
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    (
        "CC-BY-ND-4.0",
        "no_derivatives",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    (
        "CC-BY-NC-4.0",
        "noncommercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    ("CC-BY-NC-SA-4.0", "noncommercial", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "noncommercial", "CC BY-NC-ND 4.0"),
    ("LicenseRef-Reserved", "reserved"),
)

_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "Available under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# The officially published grant text of each license.
_GRANTS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "LicenseRef-Reserved": "All rights reserved.",
}


def _build_template_texts(spdx_id: str, aliases: list[str]) -> list[str]:
    notices = [notice.format(alias) for notice in _NOTICES for alias in aliases]
    grants = [_GRANTS[spdx_id]] if spdx_id in _GRANTS else []
    return [f"SPDX-License-Identifier: {spdx_id}", *notices, *grants]


TEMPLATES = tuple(
    LicenseTemplate(spdx_id, terms, text, ends_in_name=text != _GRANTS.get(spdx_id))
    for spdx_id, terms, *aliases in _LICENSES
    for text in _build_template_texts(spdx_id, aliases)
)
