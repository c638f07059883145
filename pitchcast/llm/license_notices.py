"""Default notices for license scanning, used when the caller does not supply any."""

# (SPDX identifier, notice text) pairs: common one-line statements, then the opening of each license's standard notice.
_NOTICE_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("GPL-1.0", "licensed under the GNU General Public License, version 1"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("LicenseRef-Proprietary", "All rights reserved"),
    (
        "CC-BY-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    (
        "CC-BY-SA-4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    (
        "CC-BY-NC-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    (
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
    ),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
    ),
    (
        "LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License",
    ),
    (
        "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
_SPDX_TAGS = tuple(
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_NOTICE_TEXTS)
)
NOTICES = _NOTICE_TEXTS + _SPDX_TAGS

# Phrases that distinguish similar licenses. A notice containing one matches only if the text also contains it.
DISTINCTIVE_PHRASES = (
    "GNU General Public",
    "GNU Lesser General",
    "GNU Affero General",
    "License, version 1",
    "License, version 2",
    "License, version 3",
    "version 2 of",
    "version 2.1 of",
    "version 3 of",
    "License, v. 2",
)
# Maps a license to one with the same text plus an extra clause. If that clause follows, the extended license applies.
EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
