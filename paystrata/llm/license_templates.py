"""Text templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and the ``label`` assigned to its matches.

    A matching passage may differ slightly from ``text``, but must contain each of the ``key_phrases`` word for word.
    If none are given, the whole text is treated as a single key phrase.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of three license families.
FAMILY_NAMES = (
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("apache name", "apache", "Apache License"),
    LicenseTemplate("gpl name", "gpl", "General Public License"),
)

# Creative Commons license terms, mapped from abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses as (label, title, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Short statements that identify a specific license.
STATEMENTS = (
    LicenseTemplate(
        "apache-2.0 statement", "apache-2.0", "Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "mpl-2.0 statement", "mpl-2.0", "Mozilla Public License, Version 2.0"
    ),
    LicenseTemplate("cc0-1.0 statement", "cc0-1.0", "CC0 1.0"),
    LicenseTemplate(
        "reservation of rights", "all-rights-reserved", "All rights reserved"
    ),
    *(
        LicenseTemplate(f"{label} statement", label, f"{title}, version {version}")
        for label, title, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"cc-{terms}-4.0 statement", f"cc-{terms}-4.0", f"CC {terms} 4.0"
        )
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        LicenseTemplate(
            f"cc-{terms}-4.0 title", f"cc-{terms}-4.0", f"Creative Commons {title} 4.0"
        )
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
    ),
)

# Standard notices and grant clauses, as published by the license stewards.
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0 notice",
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        ("Apache", "2.0"),
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0 notice",
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(
            f"{label} notice",
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the {title} as
            published by the Free Software Foundation, either version {version} of the License""",
            (title, f"version {version}"),
        )
        for label, title, version in _GNU_LICENSES
    ),
)

TEMPLATES = (*FAMILY_NAMES, *STATEMENTS, *NOTICES)
