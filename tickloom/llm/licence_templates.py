"""Templates for licence detection: licence names and the text of their standard public notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A `text` that identifies licence `label`. A match must contain all `key_phrases`, or the full text if none."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    is_base: bool = False


# The four licence names counted in every report.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License", is_base=True),
    Template("apache", "Apache License", is_base=True),
    Template("cc-by", "CC BY", is_base=True),
    Template("mit", "MIT License", is_base=True),
)

# SPDX identifiers of common licences.
_SPDX_IDS = (
    "AGPL-3.0",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "CC0-1.0",
    "EPL-2.0",
    "GPL-2.0",
    "GPL-3.0",
    "ISC",
    "LGPL-2.1",
    "LGPL-3.0",
    "MIT",
    "MPL-2.0",
    "Unlicense",
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} "
    "as published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENCES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# The conditions that Creative Commons licences add to attribution.
_CREATIVE_COMMONS_CONDITIONS = (
    ("nc", "NonCommercial"),
    ("nd", "NoDerivatives"),
    ("sa", "ShareAlike"),
)

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
    *(
        Template(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENCES
    ),
    *(
        Template(
            label,
            _GNU_NOTICE.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENCES
    ),
    Template("cc-by", "Creative Commons Attribution"),
    *(
        Template(f"cc-by-{code}", f"CC BY-{code}")
        for code, _ in _CREATIVE_COMMONS_CONDITIONS
    ),
    *(
        Template(f"cc-by-{code}", f"Creative Commons Attribution-{name}")
        for code, name in _CREATIVE_COMMONS_CONDITIONS
    ),
    Template("cc0-1.0", "CC0 1.0 Universal"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "epl-2.0",
        "the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
