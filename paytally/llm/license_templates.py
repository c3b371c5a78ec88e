"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the key phrases that a fuzzy match must contain.

    If ``key_phrases`` is empty, the entire notice must match word for word.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that indicate a license family wherever they appear.
PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Standard notices and opening sentences of common public licenses.
NOTICES = (
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("GNU Affero",),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "Apache License 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenseTemplate(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
        ("GNU Free Documentation License",),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            notice,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for notice in (
            f"under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("GNU Lesser",),
    ),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
