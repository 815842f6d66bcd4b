"""Templates for common license statements, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in prose.
_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ],
    "ISC": ["the ISC License"],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v2.1",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License v3",
    ],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["under the Unlicense"],
    ALL_RIGHTS_RESERVED: ["All rights reserved"],
}

# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_GPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

# Standard notices and permission grants, which often appear without the license name.
_NOTICES = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_THIRD_CLAUSE,
    "GPL-2.0": _GPL_NOTICE.format(version=2),
    "GPL-3.0": _GPL_NOTICE.format(version=3),
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[Template]:
    """Return templates for the names, SPDX tags and notices of common software and content licenses."""
    names_by_license = _NAMES | {
        f"CC-{abbreviation}-{version}": [
            f"CC {abbreviation} {version}",
            f"Creative Commons {full_name} {version}",
        ]
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for version in ("2.0", "3.0", "4.0")
    }
    return [
        *(
            Template(license_id, name)
            for license_id, names in names_by_license.items()
            for name in names
        ),
        *(
            Template(license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in names_by_license
        ),
        *(Template(license_id, notice) for license_id, notice in _NOTICES.items()),
    ]
