"""License templates keyed by SPDX identifier: short notices, standard headers and key clauses."""

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as"
    " published by the Free Software Foundation, either version {version} of the License, or (at your option) any"
    " later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)


def _build_notices(*names: str) -> tuple[str, ...]:
    """Build the common one-sentence notices for each license name."""
    formats = (
        "Licensed under {}.",
        "Released under {}.",
        "This work is licensed under {}.",
    )
    return tuple(fmt.format(name) for name in names for fmt in formats)


def _build_gnu_templates(name: str, short_name: str, version: str) -> tuple[str, ...]:
    notices = _build_notices(
        f"the {name}, version {version}", f"the {short_name} v{version}"
    )
    return (*notices, _GNU_HEADER.format(name=name, version=version))


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "MIT": (
        *_build_notices("the MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    "ISC": (
        *_build_notices("the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD-2-Clause": (*_build_notices("the BSD 2-Clause License"), _BSD_CLAUSES),
    "BSD-3-Clause": (
        *_build_notices("the BSD 3-Clause License"),
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission.",
    ),
    "Apache-2.0": (
        *_build_notices("the Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    "MPL-2.0": (
        *_build_notices("the Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "GPL", "3"),
    "LGPL-2.1": _build_gnu_templates(
        "GNU Lesser General Public License", "LGPL", "2.1"
    ),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "AGPL", "3"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _build_notices(
        "CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    name: (f"SPDX-License-Identifier: {name}", *texts)
    for name, texts in _LICENSE_TEXTS.items()
} | {"LicenseRef-Proprietary": ("All rights reserved.",)}
