"""License notice templates, labelled with their SPDX identifiers."""

from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
NON_COMMERCIAL = "non-commercial"
RESERVED = "reserved"


@dataclass(frozen=True)
class Template:
    """One variant of the notice for a `license` with the given `terms`.

    Notices can differ by only a few words, so a match must contain every keyword in `telling`,
    regardless of its overall coverage.
    """

    license: str
    terms: str
    telling: str
    text: str


def _build_templates(
    license: str, terms: str, keywords: str, *texts: str
) -> list[Template]:
    return [Template(license, terms, keywords, text) for text in texts]


def _build_gnu_templates(license: str, title: str, version: str) -> list[Template]:
    return _build_templates(
        license,
        COPYLEFT,
        f"{title} {version}",
        f"licensed under the {title}, version {version}",
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version",
    )


def _build_creative_commons_templates(
    code: str, title: str, terms: str
) -> list[Template]:
    long_notice = f"licensed under a Creative Commons {title} 4.0 International License"
    return [
        Template(
            f"CC-{code}-4.0", terms, f"CC {code} 4", f"licensed under CC {code} 4.0"
        ),
        Template(f"CC-{code}-4.0", terms, f"{title} 4", long_notice),
    ]


# Standard short notices and the grant clauses of the public license texts.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
NOTICE_TEMPLATES = (
    *_build_templates(
        "MIT",
        PERMISSIVE,
        "MIT",
        "released under the MIT License",
        "licensed under the MIT License",
    ),
    *_build_templates(
        "MIT",
        PERMISSIVE,
        "sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    *_build_templates(
        "Apache-2.0",
        PERMISSIVE,
        "Apache 2",
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", PERMISSIVE, "redistribution", BSD_CONDITIONS),
    *_build_templates(
        "BSD-3-Clause",
        PERMISSIVE,
        "endorse",
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    *_build_templates(
        "ISC",
        PERMISSIVE,
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    *_build_templates(
        "Unlicense",
        PERMISSIVE,
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "CC0-1.0", PERMISSIVE, "CC0", "CC0 1.0 Universal Public Domain Dedication"
    ),
    *_build_templates(
        "MPL-2.0",
        COPYLEFT,
        "Mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution", PERMISSIVE),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL
    ),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives", RESERVED),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESERVED
    ),
    Template(
        "LicenseRef-All-Rights-Reserved", RESERVED, "reserved", "All rights reserved"
    ),
)

# The one-line SPDX tag that source files use to declare each of these licenses.
SPDX_TEMPLATES = tuple(
    Template(license, terms, license, f"SPDX-License-Identifier: {license}")
    for license, terms in dict.fromkeys(
        (notice.license, notice.terms) for notice in NOTICE_TEMPLATES
    )
)
TEMPLATES = NOTICE_TEMPLATES + SPDX_TEMPLATES
