"""Public wordings of common licence notices, by SPDX identifier."""

#: Names and versions of the GNU licences.
_GNU = (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    # Version 2 was called Library, but many notices say Lesser.
    ("LGPL-2.0", "GNU Lesser General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)


def _gnu_notices() -> list[tuple[str, str]]:
    """The notices that the GNU project suggests, for one version and for later ones too, and their short forms."""
    found = []
    for license, name, version in _GNU:
        for work in ("program", "library"):
            start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}"
            publisher = "as published by the Free Software Foundation"
            later = "or (at your option) any later version."
            found += [
                (f"{license}-or-later", f"{start} {publisher}, either version {version} of the License, {later}"),
                (f"{license}-or-later", f"{start} {publisher}, either version {version}, {later}"),
                (f"{license}-only", f"{start} {publisher}, version {version} of the License."),
                (f"{license}-only", f"{start} {publisher}, version {version}."),
                (f"{license}-only", f"{start} version {version} {publisher}."),
            ]
        for start in ("This work is licensed", "Licensed", "Released", "Distributed"):
            # Some write 2.0 or 3.0 for the same version.
            for number in dict.fromkeys((version, license.split("-")[1])):
                short = f"{start} under the {name}, version {number}"
                found += [
                    (f"{license}-only", f"{short}."),
                    (f"{license}-or-later", f"{short} or later."),
                    (f"{license}-or-later", f"{short} or any later version."),
                    (f"{license}-or-later", f"{short}, {later}"),
                ]
    return found


#: Names of the Creative Commons licences, as their versions spell them.
_CREATIVE_COMMONS = (
    ("BY", ("Attribution",)),
    ("BY-SA", ("Attribution-ShareAlike", "Attribution-Share Alike")),
    ("BY-NC", ("Attribution-NonCommercial",)),
    ("BY-ND", ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works")),
    ("BY-NC-SA", ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike")),
    (
        "BY-NC-ND",
        ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"),
    ),
)


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The notices that Creative Commons suggests, and their short forms."""
    found = []
    for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
        for kind, names in _CREATIVE_COMMONS:
            found.append((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."))
            for name in names:
                found.append((f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License."))
    return found


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_2_CLAUSES = (
    f"{_BSD_CONDITIONS} Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

#: (identifier, wording) of notices and short licences as projects publish them.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-2-Clause", _BSD_2_CLAUSES),
    (
        "BSD-3-Clause",
        f"{_BSD_2_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "BSD-4-Clause",
        f"{_BSD_2_CLAUSES} All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization. Neither the name of the copyright holder "
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
        "is furnished to do so, all subject to the following:",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
        "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    *[
        (license, f"{start} under the {name} License.")
        for license, name in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"))
        for start in ("Licensed", "Released", "Distributed")
        if (license, start) != ("MIT", "Released")
    ],
    *_gnu_notices(),
    *[
        (
            f"GFDL-{version}-or-later",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
            f"License, Version {version} or any later version published by the Free Software Foundation",
        )
        for version in ("1.1", "1.2", "1.3")
    ],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_creative_commons_notices(),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)

#: Words that every notice above has at least one of; only the words around one are looked at.
CUES = r"(?i)licen[sc]e|copyright|all rights reserved|permission is hereby|redistribut|hereby granted|public domain"
