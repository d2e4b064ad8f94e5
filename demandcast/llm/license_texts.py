"""Templates for the licence scanner: standard texts, file headers and one-line notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A reference licence text to match against.

    ``names`` lists the placeholder words in ``text`` that a project may replace with its own names.
    If ``grants`` is false, the template grants no rights, so surrounding clauses cannot restrict it.
    """

    license_id: str
    text: str
    names: str = ""
    grants: bool = True


# Standard texts and headers of public licences, named after their SPDX identifiers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# Disclaimers that follow the MIT, ISC, BSD, Apache and GNU texts. They do not restrict usage.
DISCLAIMERS = (
    """The software is provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the software or the use or other dealings in the software.""",
    """The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.""",
    """This software is provided by the copyright holders and contributors "as is" and any express
    or implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.""",
    """Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "as is" basis, without warranties or conditions of any kind, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
    """This program is distributed in the hope that it will be useful, but without any warranty;
    without even the implied warranty of merchantability or fitness for a particular purpose. You
    should have received a copy of the GNU General Public License along with this program; if not,
    write to the Free Software Foundation.""",
)

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Licensed under the terms of",
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_VERSION_SUFFIXES = (
    ("only", ""),
    ("only", " only"),
    ("or-later", " or later"),
    ("or-later", " or any later version"),
)
# Creative Commons licence conditions and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def standard_templates() -> list[Template]:
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD_2),
        Template("BSD-3-Clause", _BSD_3, names="copyright holder"),
        Template("Apache-2.0", _APACHE),
        Template("MPL-2.0", _MOZILLA),
        Template("Unlicense", _UNLICENSE),
        Template(
            "LicenseRef-All-Rights-Reserved", "All rights reserved.", grants=False
        ),
    ]
    titles = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for license_id, name, version in _GNU_LICENSES:
        header = _GNU_HEADER.format(name=name, version=version)
        templates.append(
            Template(f"{license_id}-or-later", header, names="this program")
        )
        for variant, suffix in _GNU_VERSION_SUFFIXES:
            titles.append(
                (f"{license_id}-{variant}", f"the {name}, version {version}{suffix}")
            )
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in ("3.0", "4.0"):
            for name in (f"CC {variant}", f"a Creative Commons {terms}"):
                titles.append((f"CC-{variant}-{version}", f"{name} {version}"))
    spdx_ids = dict.fromkeys(
        entry[0] for entry in (*templates, *titles) if "Ref" not in entry[0]
    )
    notices = [
        Template(license_id, f"{prefix} {title}.")
        for license_id, title in titles
        for prefix in _NOTICE_PREFIXES
    ]
    return (
        templates
        + notices
        + [
            Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in spdx_ids
        ]
    )
