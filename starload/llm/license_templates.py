"""Notice templates and license names matched by the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Templates in a ``family`` are similar, so only the best match labels a block."""

    family: str
    label: str
    text: str


# License names that are reported on any mention, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The notices below use the standard public wording for applying each license to a work.
_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICES = (
    "licensed under the GNU {} Public License",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation",
)
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "CC {code} 4.0",
    "CC {code} 3.0",
    "licensed under a Creative Commons {name} 4.0 International",
)

TEMPLATES = (
    Template("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache",
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template("mit", "mit", "Released under the MIT License"),
    Template("mit", "mit", "Licensed under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "epl",
        "epl",
        "accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "cc0",
        "cc0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    Template("cc0", "cc0", "CC0 1.0 Universal"),
    Template("reserved", "all-rights-reserved", "All rights reserved"),
    *(
        Template("gnu", label, notice.format(name))
        for label, name in _GNU_NAMES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template("commons", f"cc-{code}", notice.format(code=code, name=name))
        for code, name in _CREATIVE_COMMONS_TERMS.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
)
