"""License phrases and standard notice templates for detecting well-known licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the key phrase that distinguishes it from similar notices."""

    label: str
    key_phrase: str
    text: str


# Phrases that indicate a license regardless of context, mapped to their labels.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common names for each license, as they appear after "Licensed under the ...".
_LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": ["Apache License", "Apache License, Version 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": ["GNU General Public License"],
    "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License"],
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation"
)

# The opening sentences of each license's official notice.
_STANDARD_NOTICES = (
    *(
        LicenseTemplate(
            label,
            _LICENSE_NAMES[label][0],
            _GNU_NOTICE.format(_LICENSE_NAMES[label][0]),
        )
        for label in ("agpl", "gpl", "lgpl")
    ),
    LicenseTemplate(
        "apache",
        "Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate("reserved", "rights reserved", "All rights reserved."),
    LicenseTemplate(
        "unlicense",
        "unencumbered software",
        "This is free and unencumbered software released into the public domain.",
    ),
)

NOTICES = (
    *(
        LicenseTemplate(label, name, f"Licensed under the {name}")
        for label in _LICENSE_NAMES
        for name in _LICENSE_NAMES[label]
    ),
    *_STANDARD_NOTICES,
)
