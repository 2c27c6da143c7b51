"""Key phrases and standard notice templates for license detection."""

# Maps a phrase to its license label. Any occurrence of these consecutive words is a match.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs, using each license's official or customary notice wording.
TEMPLATES = (
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("reserved", "All rights reserved."),
    *((label, f"licensed under the {name}") for label, name in _GNU_NAMES.items()),
    *(
        (
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            "by the Free Software Foundation",
        )
        for label, name in _GNU_NAMES.items()
    ),
    *((label, f"Licensed under {label} 4.0") for label in _CREATIVE_COMMONS_NAMES),
    *(
        (label, f"Creative Commons {name} 4.0 International")
        for label, name in _CREATIVE_COMMONS_NAMES.items()
    ),
)
